SELECT message_id, tx_hash, object IS NULL AS is_malformed,
    CASE WHEN json_type(object, '$.block') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(object ->> '$.block' AS BIGINT)
    END AS block_number,
    CASE WHEN json_type(object, '$.gas_used') IN ('BIGINT', 'UBIGINT')
        OR regexp_full_match((object -> '$.gas_used')::VARCHAR, '"[0-9]+"')
        THEN try_cast(object ->> '$.gas_used' AS BIGINT)
    END AS gas_used,
    CASE WHEN json_type(object, '$.network') = 'VARCHAR' THEN object ->> '$.network' END AS network,
    CASE WHEN json_type(object, '$.tags') = 'ARRAY'
        THEN json_array_length(object, '$.tags')::INTEGER
    END AS tag_count,
    CASE WHEN json_type(object, '$.priority.boosted') = 'BOOLEAN'
        THEN (object ->> '$.priority.boosted') = 'true'
    END AS is_boosted
FROM ({{parts/json_objects}})
