WITH batch AS (
    SELECT * EXCLUDE (is_bad) FROM ({{clean_transactions}}) WHERE NOT is_bad
    QUALIFY row_number() OVER (PARTITION BY tax_hash ORDER BY source_updated_at DESC, id DESC) = 1
)
{{parts/merged_target}}
