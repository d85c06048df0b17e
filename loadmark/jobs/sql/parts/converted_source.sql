-- The source with each text that a load converts read as its type; null where that fails.
WITH spelled AS (
    SELECT *,
        list_transform(
            [blck_nbr_raw_val, transaction_index, raw_id_str, raw_value_float],
            lambda text: CASE WHEN regexp_full_match(
                text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
            ) THEN trim(text, ' ') END
        ) AS numbers
    FROM tx_source
),
exact AS (
    SELECT *,
        list_transform(
            list_transform(numbers, lambda text: try_cast(text AS DECIMAL(38, 18))),
            lambda number: CASE WHEN number = trunc(number) THEN number END
        ) AS wholes,
        try_cast(numbers[4] AS DOUBLE) AS float_or_infinity
    FROM spelled
)
SELECT * EXCLUDE (numbers, wholes, float_or_infinity),
    try_cast(wholes[1] AS BIGINT) AS block_value,
    try_cast(wholes[2] AS INTEGER) AS index_value,
    try_cast(wholes[3] AS BIGINT) AS id_value,
    CASE WHEN isfinite(float_or_infinity) THEN float_or_infinity END AS float_value,
    CASE WHEN regexp_full_match(
        event_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'
    ) AND event_date[:4] <> '0000' THEN try_cast(event_date[:10] AS DATE) END AS date_value,
    NOT regexp_full_match(raw_value_float, '[\t-\r\x1c-\x1f\x85\pZ]*') AS has_float
FROM exact
