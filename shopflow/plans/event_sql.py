"""DuckDB statements that state what some event-level jobs return, used to cross-check them.

Each statement reads a view named ``queue_messages`` with the queue schema. The
item-level jobs have no statement here: the ``k=v`` item text cannot be parsed
in plain SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

SILVER_EVENTS_SQL = (_HERE / "silver_events.sql").read_text()
FACT_EVENTS_SQL = (_HERE / "fact_events.sql").read_text()

# Per event name: events, distinct users and sessions, first and last event time.
EVENT_SUMMARY_SQL = f"""
WITH fact_events AS ({FACT_EVENTS_SQL})
SELECT event_name, count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS sessions, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM fact_events GROUP BY event_name ORDER BY event_count DESC, event_name
"""

# Per user: first and last platform (ties on message id), first and last appearance, sessions.
DIM_USERS_SQL = f"""
WITH fact_events AS ({FACT_EVENTS_SQL})
SELECT md5('user:' || user_id) AS user_sk, user_id,
       arg_min(platform, (event_timestamp, raw_message_id)) AS first_platform,
       arg_max(platform, (event_timestamp, raw_message_id)) AS last_platform,
       min(event_timestamp) AS first_seen_at, max(event_timestamp) AS last_seen_at,
       CAST(count(DISTINCT session_id) AS INTEGER) AS total_sessions, TRUE AS is_current
FROM fact_events GROUP BY user_id
"""

# Per event date: active users, users first seen that date, sessions and events.
DAILY_ACTIVE_USERS_SQL = f"""
WITH fact_events AS ({FACT_EVENTS_SQL}),
firsts AS (SELECT user_id, min(event_date) AS d FROM fact_events GROUP BY user_id)
SELECT f.event_date, count(DISTINCT f.user_id) AS active_users,
       (SELECT count(*) FROM firsts WHERE firsts.d = f.event_date) AS new_users,
       count(DISTINCT f.session_id) AS sessions, count(*) AS events
FROM fact_events f GROUP BY f.event_date
"""

# Per user: sessions, events and sessions with a purchase.
USER_SESSION_COUNTS_SQL = f"""
WITH fact_events AS ({FACT_EVENTS_SQL})
SELECT user_id, count(DISTINCT session_id) AS sessions, count(*) AS events,
       count(DISTINCT CASE WHEN event_name = 'purchase' THEN session_id END) AS purchase_sessions
FROM fact_events GROUP BY user_id
"""

# Deliveries delivered more than once.
REDELIVERY_REPORT_SQL = """
SELECT message_id, count(*) AS deliveries, count(DISTINCT receipt_handle) AS distinct_receipts,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       max(try_cast(trim(attributes['ApproximateReceiveCount']) AS INTEGER)) AS max_receive_count
FROM queue_messages GROUP BY message_id HAVING count(*) > 1
"""

BY_QUERY = {
    "silver_events": SILVER_EVENTS_SQL,
    "fact_events": FACT_EVENTS_SQL,
    "event_summary": EVENT_SUMMARY_SQL,
    "dim_users": DIM_USERS_SQL,
    "daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "user_session_counts": USER_SESSION_COUNTS_SQL,
    "redelivery_report": REDELIVERY_REPORT_SQL,
}
