WITH newest AS (
    SELECT partner, file_date, file_name FROM revenue_files
    QUALIFY row_number() OVER (
        PARTITION BY partner, file_date ORDER BY delivered_at DESC, file_name DESC
    ) = 1
),
split AS (
    SELECT *, list_transform(
        regexp_extract_all(';' || line, '(?s);((?:[^;\\]|\\.|\\$)*)', 1),
        lambda field: regexp_replace(field, '(?s)\\(.?)', '\1', 'g')
    ) AS fields
    FROM revenue_files JOIN newest USING (partner, file_date, file_name)
),
headers AS (
    SELECT partner, file_date, list_transform(fields, lambda name: translate(
        name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    )) AS names
    FROM split WHERE line_no = 1
),
entries AS (
    SELECT file_name, line_no, partner, file_date,
        fields[list_position(names, 'entry_id')] AS entry_id,
        fields[list_position(names, 'amount')] AS amount,
        fields[list_position(names, 'memo')] AS memo
    FROM split JOIN headers USING (partner, file_date)
    WHERE line_no > 1 AND len(fields) = len(names)
)
SELECT * REPLACE (try_cast(amount AS DECIMAL(18, 2)) AS amount, nullif(memo, '') AS memo)
FROM entries
WHERE entry_id <> '' AND regexp_full_match(entries.amount, '(-?[0-9]{1,16}(\.[0-9]{1,2})?)?')
