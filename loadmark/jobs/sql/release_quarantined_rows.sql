WITH loaded AS ({{quarantine_load}}),
bad AS (
    SELECT DISTINCT * FROM tx_source
    WHERE id IN (SELECT id FROM ({{clean_transactions}}) WHERE is_bad)
),
latest AS (
    SELECT id, arg_max(COLUMNS(* EXCLUDE (id, repair_id, repaired_at)), (repaired_at, repair_id))
    FROM tx_repairs GROUP BY id
),
corrected AS (
    SELECT bad.* REPLACE (
        coalesce(latest.tx_hash, bad.tx_hash) AS tx_hash,
        coalesce(latest.blck_nbr_raw_val, bad.blck_nbr_raw_val) AS blck_nbr_raw_val,
        coalesce(latest.transaction_index, bad.transaction_index) AS transaction_index,
        coalesce(latest.raw_id_str, bad.raw_id_str) AS raw_id_str,
        coalesce(latest.raw_value_float, bad.raw_value_float) AS raw_value_float,
        coalesce(latest.event_date, bad.event_date) AS event_date,
        coalesce(latest.source_created_at, bad.source_created_at) AS source_created_at,
        coalesce(latest.source_updated_at, bad.source_updated_at) AS source_updated_at
    )
    FROM bad JOIN latest USING (id)
),
sound AS (
    WITH tx_source AS (FROM corrected)
    SELECT *,
        row_number() OVER (PARTITION BY tax_hash ORDER BY source_updated_at DESC, id DESC) AS place
    FROM ({{clean_transactions}}) WHERE NOT is_bad
),
written AS (
    SELECT sound.* EXCLUDE (is_bad, place), old.tx_key,
        ({{parts/last_run_key}}) + 2 AS etl_runs_key,
        if(old.tax_hash IS NULL, TIMESTAMPTZ '2026-01-02', old.created_at) AS created_at,
        TIMESTAMPTZ '2026-01-02' AS modified_at,
        if(old.tax_hash IS NULL, 'inserted', 'updated') AS effect
    FROM sound LEFT JOIN loaded old USING (tax_hash)
    WHERE place = 1 AND (old.source_updated_at > sound.source_updated_at) IS NOT TRUE
),
stored AS (
    FROM written UNION ALL BY NAME FROM loaded ANTI JOIN written USING (tax_hash)
)
SELECT bad.id,
    CASE
        WHEN bad.id NOT IN (SELECT id FROM corrected) THEN 'waiting'
        WHEN sound.id IS NULL THEN 'still_bad'
        WHEN sound.place = 1 THEN coalesce(stored.effect, 'superseded')
        ELSE 'superseded'
    END AS outcome,
    if(sound.id IS NULL, NULL, TIMESTAMPTZ '2026-01-02') AS released_at,
    stored.tax_hash, stored.id AS stored_id, stored.tx_key, stored.etl_runs_key,
    stored.raw_number_value, stored.ethereum_amount, stored.transaction_index,
    stored.sender_address, stored.event_date, stored.raw_id_str, stored.raw_value_float,
    stored.source_created_at, stored.source_updated_at, stored.created_at, stored.modified_at
FROM bad LEFT JOIN sound USING (id) LEFT JOIN stored ON stored.tax_hash = sound.tax_hash
