WITH converted AS ({{parts/converted_source}}),
failures(column_name, raw_value, id) AS (
    SELECT 'blck_nbr_raw_val', blck_nbr_raw_val, id FROM converted WHERE block_value IS NULL
    UNION ALL
    SELECT 'transaction_index', transaction_index, id FROM converted WHERE index_value IS NULL
    UNION ALL
    SELECT 'raw_id_str', raw_id_str, id FROM converted WHERE id_value IS NULL
    UNION ALL
    SELECT 'raw_value_float', raw_value_float, id FROM converted
    WHERE has_float AND float_value IS NULL
    UNION ALL
    SELECT 'event_date', event_date, id FROM converted WHERE date_value IS NULL
)
SELECT column_name, raw_value, count(*) AS row_count, min(id) AS first_id
FROM failures WHERE raw_value <> '' GROUP BY ALL
