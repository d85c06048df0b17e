-- The cleaned rows of `load_window`, or none at all if one is bad or a hash repeats.
WITH extracted AS (
    SELECT cleaned.* FROM ({{clean_transactions}}) cleaned, load_window
    WHERE source_created_at BETWEEN sdt AND edt OR source_updated_at BETWEEN sdt AND edt
)
SELECT * EXCLUDE (is_bad) FROM extracted
WHERE (SELECT NOT bool_or(is_bad) AND count(*) = count(DISTINCT tax_hash) FROM extracted)
