WITH members AS (
    SELECT DISTINCT message_id, received_at, member.key AS field_name,
        CASE member.type
            WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
        END AS json_type
    FROM ({{parts/json_objects}}), json_each(object) member
)
SELECT field_name, json_type, count(*) AS messages, min(received_at) AS first_seen,
    max(received_at) AS last_seen,
    json_type <> 'null' AND count(*) FILTER (json_type <> 'null') OVER (PARTITION BY field_name) > 1
        AS type_conflict
FROM members GROUP BY field_name, json_type
