"""Reference DuckDB SQL for each job's output, over views named after the input tables.

The queries favor clarity over performance; the tests validate job output against them.
They assume the UTC time zone and return null where a job generates new surrogate keys.
"""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Read the statement in ``<name>.sql`` and expand its includes."""
    return expand_includes(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_includes(statement: str) -> str:
    """Recursively replace each ``{{name}}`` with the contents of ``<name>.sql`` in this package."""
    return re.sub(r"\{\{([\w/]+)\}\}", lambda match: load_sql(match[1]), statement)
