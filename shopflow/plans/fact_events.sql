-- Event facts in DuckDB over the view queue_messages: silver events sessionised per user
-- with a strict 30-minute gap, numbered over the user's whole history.
WITH decoded AS (
    SELECT *, try_cast(body AS JSON) AS j FROM queue_messages
), typed AS (
    SELECT *, json_type(j->'event_timestamp') AS ts_type, j->>'event_timestamp' AS ts_text
    FROM decoded WHERE json_type(j) = 'OBJECT'
), valid AS (
    SELECT * FROM typed
    WHERE ((ts_type IN ('UBIGINT', 'BIGINT')) OR (ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]+')))
      AND json_type(j->'user_id') = 'VARCHAR'
      AND json_type(j->'event_name') = 'VARCHAR'
      AND json_type(j->'platform') = 'VARCHAR'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY received_at, receipt_handle) AS rn FROM valid
), events AS (
    SELECT message_id, CAST(ts_text AS BIGINT) AS us, j->>'user_id' AS user_id,
           j->>'event_name' AS event_name, j->>'platform' AS platform
    FROM ranked WHERE rn = 1
), flagged AS (
    SELECT *, CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w > 1800000000 THEN 1 ELSE 0 END AS starts
    FROM events WINDOW w AS (PARTITION BY user_id ORDER BY us, message_id)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY us, message_id ROWS UNBOUNDED PRECEDING) AS session_number
    FROM flagged
)
SELECT
    md5('event:' || message_id) AS event_id,
    make_timestamp(us) AS event_timestamp,
    user_id,
    event_name,
    platform,
    substr(md5(user_id || '_' || CAST(session_number AS VARCHAR)), 1, 16) AS session_id,
    strftime(make_timestamp(us), '%Y-%m-%d') AS event_date,
    CAST(hour(make_timestamp(us)) AS INTEGER) AS event_hour,
    message_id AS raw_message_id,
    CAST(now() AS TIMESTAMPTZ) AS processed_at
FROM numbered
