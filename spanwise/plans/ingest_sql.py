"""DuckDB reference SQL defining the expected results of the ingest queries."""

from spanwise.plans.shared_sql import DEDUPLICATED_EVENTS, EVENT_FIELDS, HASHED_EVENTS

INGEST_EVENT_POLLS = f"""WITH {HASHED_EVENTS}
SELECT DISTINCT ON (event_hash) event_hash, {EVENT_FIELDS}, polled_at AS first_seen_at
FROM hashed WHERE event_hash IS NOT NULL ORDER BY polled_at, {EVENT_FIELDS}"""

# The event log deduplicated by JSON hash, excluding the hash column.
DISTINCT_EVENTS = f"""
SELECT {EVENT_FIELDS}, min(polled_at) AS first_seen_at FROM staging_events GROUP BY ALL"""

INGEST_POLLS_ALL_OR_NOTHING = f"""WITH RECURSIVE {HASHED_EVENTS},
copies AS (SELECT polled_at, event_hash, count(*) AS n FROM hashed GROUP BY ALL),
polls AS (
    SELECT row_number() OVER (ORDER BY polled_at) AS step, polled_at,
           sum(n)::BIGINT AS staged_rows, bool_and(event_hash IS NOT NULL) AS complete,
           list(event_hash) AS hashes, coalesce(list(event_hash) FILTER (n > 1), []) AS repeated
    FROM copies GROUP BY polled_at),
loads(step, accepted, logged) AS (
    SELECT 0::BIGINT, false, []::VARCHAR[]
    UNION ALL
    SELECT p.step, complete AND list_has_all(logged, repeated) AS sound,
           if(sound, list_distinct(logged || hashes), logged)
    FROM loads l JOIN polls p ON p.step = l.step + 1)
SELECT polled_at, staged_rows, l.accepted, len(l.logged) - len(e.logged) AS inserted_rows,
       len(l.logged) AS log_rows
FROM polls p JOIN loads l ON l.step = p.step JOIN loads e ON e.step = p.step - 1"""

UPSERT_LATEST_EVENTS = f"""WITH {DEDUPLICATED_EVENTS}
SELECT {EVENT_FIELDS}, min(seen) OVER w AS first_seen_at, seen AS updated_at,
       count(*) OVER w AS version_count
FROM contents WINDOW w AS (PARTITION BY event_id)
QUALIFY row_number() OVER (
    w ORDER BY seen DESC, user_id DESC, event_type DESC, occurred_at DESC, payload DESC) = 1"""

HASH_EVENTS_SHA256 = f"""WITH {HASHED_EVENTS}
SELECT event_id, polled_at, sha256(content) AS event_hash FROM hashed"""

STAGED_KEY_VIOLATIONS = f"""WITH {HASHED_EVENTS}
SELECT polled_at, event_hash, if(event_hash IS NULL, 'null_key', 'repeated_key') AS violation,
       count(*) AS row_count
FROM hashed GROUP BY polled_at, event_hash HAVING event_hash IS NULL OR count(*) > 1"""

HASH_SEPARATOR_AUDIT = f"""WITH {DEDUPLICATED_EVENTS}
SELECT {EVENT_FIELDS}, event_hash, count(*) OVER (PARTITION BY event_hash) AS contents_with_hash
FROM contents QUALIFY contains(concat(event_id, event_type, payload), '|')"""

POLL_LOAD_AUDIT = f"""WITH {DEDUPLICATED_EVENTS},
polls AS (
    SELECT polled_at, count(*) AS staged_rows, count(*) - count(event_hash) AS invalid_rows,
           lag(polled_at) OVER (ORDER BY polled_at) AS previous
    FROM hashed GROUP BY polled_at),
marked AS (
    SELECT *, EXISTS (FROM hashed h WHERE h.event_id = c.event_id AND h.event_hash IS NOT NULL
                      AND h.polled_at < c.seen) AS edited
    FROM contents c)
SELECT polled_at, staged_rows, invalid_rows, count(seen) AS new_rows,
       staged_rows - invalid_rows - count(seen) AS replayed_rows,
       count(*) FILTER (edited) AS edited_rows,
       count(*) FILTER (occurred_at < previous) AS late_rows
FROM polls LEFT JOIN marked ON seen = polled_at GROUP BY polled_at, staged_rows, invalid_rows"""

EVENT_LATENESS_SWEEP = f"""WITH {DEDUPLICATED_EVENTS}
SELECT lateness_hours, (SELECT count(*) FROM contents) AS events, count(seen) AS late_events,
       count(seen) / nullif((SELECT count(*) FROM contents), 0) AS late_share
FROM unnest([1, 6, 24, 72, 168]) AS t(lateness_hours)
LEFT JOIN contents ON seen > occurred_at + to_hours(lateness_hours) GROUP BY lateness_hours"""

STAGED_EVENTS_CSV_ROUND_TRIP = f"SELECT {EVENT_FIELDS}, polled_at FROM staging_events"

PUBLISH_TABLES_FOR_SQL = f"""WITH {DEDUPLICATED_EVENTS},
spans AS (
    SELECT DISTINCT ON (member_id, enrollment_start) * FROM enrollment_snapshots
    ORDER BY file_received_date DESC NULLS LAST, enrollment_end DESC NULLS LAST,
             plan_code DESC NULLS LAST)
SELECT md5(concat_ws(chr(31), {EVENT_FIELDS})) AS event_hash, event_id, user_id, event_type,
       occurred_at, seen AS first_seen_at, member_id IS NOT NULL AS enrolled, plan_code
FROM contents LEFT JOIN spans
  ON member_id = user_id AND occurred_at::DATE BETWEEN enrollment_start AND enrollment_end
WHERE NOT contains(event_id || event_type || payload, chr(31))
QUALIFY row_number() OVER (PARTITION BY {EVENT_FIELDS} ORDER BY enrollment_start DESC) = 1"""

LATEST_EVENT_OF_EACH_TYPE = f"""WITH {DEDUPLICATED_EVENTS}
SELECT DISTINCT ON (user_id, event_type) user_id, event_type, event_id, occurred_at, payload
FROM contents ORDER BY occurred_at DESC, seen DESC, event_id DESC, payload DESC"""
