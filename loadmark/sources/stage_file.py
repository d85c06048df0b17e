r"""The delimited text format used to stage batches for bulk loaders.

Files are UTF-8, semicolon-delimited and unquoted, with a header line. A backslash starts an
escape sequence: ``\\``, ``\;``, ``\n``, ``\r``, ``\t`` and ``\0`` each encode one character,
a field of ``\N`` is null, and ``\e`` decodes to an empty string.
"""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    from_json,
    get,
    lit,
    replace,
    size,
    split,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    MapType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)

from loadmark.errors import QualityError
from loadmark.functions.amounts import sum_or_zero
from loadmark.functions.dates import strftime
from loadmark.functions.payloads import to_json_string

SEPARATOR = ";"
NULL_MARKER = r"\N"
TIMESTAMP_PATTERN = "%Y-%m-%d %H:%M:%S.%f%z"

_ESCAPES = {
    "\\": r"\\",
    SEPARATOR: r"\;",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
    "\0": r"\0",
}
_EMPTY_MARKER = r"\e"
# Placeholders mask escaped backslashes and delimiters while a line is split into fields.
_ESCAPE_PLACEHOLDERS = {r"\\": r"\b", r"\;": r"\s"}
# Unescape the backslash last so it cannot start another escape sequence.
_UNESCAPES = {_EMPTY_MARKER: ""} | {
    _ESCAPE_PLACEHOLDERS.get(escape, escape): character
    for character, escape in reversed(_ESCAPES.items())
}
_NESTED_TYPES = (StructType, ArrayType, MapType)


def write_stage_files(df: DataFrame, path: str) -> int:
    """Write ``df`` as staging files in a new directory and return the row count."""
    header = SEPARATOR.join(df.columns)
    line = col("line")
    # Spark's writer would quote a line that starts with #, and drop or quote an empty one.
    needs_escape = (line == "") | line.startswith("#") | (line == header)
    observation = Observation()
    lines_df = (
        df.select(concat_ws(SEPARATOR, *map(_encode, df.schema)).alias("line"))
        .select(when(needs_escape, concat(lit(_EMPTY_MARKER), line)).otherwise(line))
        .toDF(header)
        .observe(observation, count("*").alias("rows"))
    )
    # Each line is written as a single field; the CSV writer is only used to add a header per file.
    lines_df.write.csv(
        path,
        header=True,
        sep="\t",
        quote="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return observation.get["rows"]


def read_stage_files(
    spark: SparkSession, path: str, ddl: str, expected_rows: int | None = None
) -> DataFrame:
    """Read and validate a directory of staging files using the ``ddl`` schema.

    Raises:
        QualityError: A file's header does not match the schema, a line has the wrong number of
            fields, or the row count differs from ``expected_rows``.
    """
    schema = StructType.fromDDL(ddl)
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        (col("value") == SEPARATOR.join(schema.names)).alias("is_header"),
        split(_replace_all(col("value"), _ESCAPE_PLACEHOLDERS), SEPARATOR).alias(
            "fields"
        ),
    )
    _verify(lines_df, len(schema), expected_rows)
    values = (
        _decode(get("fields", index), column) for index, column in enumerate(schema)
    )
    return lines_df.filter(~col("is_header")).select(*values)


def _verify(lines_df: DataFrame, field_count: int, expected_rows: int | None) -> None:
    file_stats_df = lines_df.groupBy("file").agg(
        count_if("is_header").alias("headers"),
        count_if(~col("is_header")).alias("rows"),
        count_if(size("fields") != field_count).alias("ragged"),
    )
    bad_file_expr = F.min(when(col("headers") != 1, col("file")))
    bad_file, row_count, malformed_count = file_stats_df.agg(
        bad_file_expr, sum_or_zero("rows"), sum_or_zero("ragged")
    ).first()
    if bad_file:
        raise QualityError(
            f"the header of {bad_file} does not name the declared columns"
        )
    if malformed_count:
        raise QualityError(
            f"{malformed_count} stage line(s) do not have {field_count} fields"
        )
    if expected_rows is not None and row_count != expected_rows:
        raise QualityError(
            f"the stage holds {row_count} rows, but {expected_rows} were written"
        )


def _encode(column: StructField) -> Column:
    value = col(f"`{column.name}`")
    if isinstance(column.dataType, TimestampType):
        text = strftime(value, TIMESTAMP_PATTERN)
    elif isinstance(column.dataType, _NESTED_TYPES):
        text = _replace_all(to_json_string(value), _ESCAPES)
    elif isinstance(column.dataType, NumericType):
        text = value.cast("string")
    else:
        text = _replace_all(value.cast("string"), _ESCAPES)
    return coalesce(text, lit(NULL_MARKER))


def _decode(field: Column, column: StructField) -> Column:
    text = when(field != NULL_MARKER, _replace_all(field, _UNESCAPES))
    is_nested = isinstance(column.dataType, _NESTED_TYPES)
    value = (
        from_json(text, column.dataType) if is_nested else text.cast(column.dataType)
    )
    return value.alias(column.name)


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply the replacements in order, with a fast path for strings that cannot match."""
    replaced = text
    for old, new in replacements.items():
        replaced = replace(replaced, lit(old), lit(new))
    first_chars = sorted({old[0] for old in replacements})
    return when(
        reduce(operator.or_, map(text.contains, first_chars)), replaced
    ).otherwise(text)
