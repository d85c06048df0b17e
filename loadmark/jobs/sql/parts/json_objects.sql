-- The distinct messages, with `object` where the payload is one JSON object.
SELECT DISTINCT *,
    CASE WHEN json_valid(payload) THEN
        CASE WHEN json_type(payload) = 'OBJECT' THEN payload END
    END AS object
FROM tx_feed
