-- Silver events in DuckDB over the view queue_messages: valid deliveries, one per message.
-- A delivery is valid when its body is a JSON object with an integer event_timestamp
-- (JSON integer or digit string) and string user_id, event_name and platform.
WITH decoded AS (
    SELECT *, try_cast(body AS JSON) AS j FROM queue_messages
), typed AS (
    SELECT *,
        json_type(j->'event_timestamp') AS ts_type,
        j->>'event_timestamp' AS ts_text
    FROM decoded
    WHERE json_type(j) = 'OBJECT'
), valid AS (
    SELECT * FROM typed
    WHERE ((ts_type IN ('UBIGINT', 'BIGINT')) OR (ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]+')))
      AND json_type(j->'user_id') = 'VARCHAR'
      AND json_type(j->'event_name') = 'VARCHAR'
      AND json_type(j->'platform') = 'VARCHAR'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY received_at, receipt_handle) AS rn FROM valid
)
SELECT
    md5('event:' || message_id) AS event_id,
    message_id,
    make_timestamp(CAST(ts_text AS BIGINT)) AS event_timestamp,
    CAST(ts_text AS BIGINT) AS event_timestamp_micros,
    j->>'user_id' AS user_id,
    j->>'event_name' AS event_name,
    j->>'platform' AS platform,
    try_cast(j->>'replay_timestamp' AS TIMESTAMPTZ) AS replay_timestamp,
    CAST(now() AS TIMESTAMPTZ) AS received_at
FROM ranked
WHERE rn = 1
