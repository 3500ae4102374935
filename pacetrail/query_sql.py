"""DuckDB SQL stating what each batch query returns, over the tables as views.

Each constant is an independent, plain-SQL statement of one query's result
(views are named after the tables: wear_events, match_requests, ...).  The
test suite runs them in DuckDB and compares with the Spark jobs.
"""

# The validity rules for one landed row, in SQL.
VALID_ROW = r"""
  user_id IS NOT NULL AND name IS NOT NULL AND activity_type IS NOT NULL AND zip IS NOT NULL
  AND time IS NOT NULL AND regexp_full_match(time, '-?[0-9]+') AND TRY_CAST(time AS BIGINT) IS NOT NULL
  AND (activity_group_id IS NULL OR (regexp_full_match(activity_group_id, '-?[0-9]+')
       AND TRY_CAST(activity_group_id AS BIGINT) IS NOT NULL))
  AND lat IS NOT NULL AND regexp_full_match(lat, '[+-]?[0-9]+(\.[0-9]+)?')
  AND lon IS NOT NULL AND regexp_full_match(lon, '[+-]?[0-9]+(\.[0-9]+)?')"""

# Valid landed rows, typed.
VALID_EVENTS = r"""
typed AS (
  SELECT user_id, name, TRY_CAST(time AS BIGINT) AS time,
         TRY_CAST(activity_group_id AS BIGINT) AS activity_group_id, activity_type,
         TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon, zip, city, landed_file
  FROM wear_events
  WHERE """ + VALID_ROW + """
)"""

# Session ids filled per user timeline.
FILLED_EVENTS = VALID_EVENTS + r""",
marked AS (
  SELECT *, CASE WHEN lag(activity_type) OVER (PARTITION BY user_id
                   ORDER BY time, activity_type, activity_group_id NULLS FIRST) IS DISTINCT FROM activity_type
                 THEN time END AS b
  FROM typed
),
runs AS (
  SELECT *, max(b) OVER (PARTITION BY user_id ORDER BY time, activity_type, activity_group_id NULLS FIRST
                         ROWS UNBOUNDED PRECEDING) AS run_start
  FROM marked
),
filled AS (
  SELECT user_id, name, time,
         CASE WHEN activity_group_id IS NULL OR activity_group_id = 0 THEN run_start ELSE activity_group_id END
           AS activity_group_id,
         activity_type, lat, lon, zip, city
  FROM runs
)"""

# Stats as served: one row per (activity_type, zip, user_id).
SERVED_STATS = FILLED_EVENTS + r""",
sessions AS (
  SELECT user_id, zip, lat, lon, activity_type, activity_group_id,
         max(time) - min(time) AS duration, max(time) AS last_time
  FROM filled GROUP BY ALL
),
stats AS (
  SELECT user_id, zip, lat, lon, activity_type, CAST(sum(duration) AS DOUBLE) AS "sum",
         avg(duration) AS "avg", max(last_time) AS last_time
  FROM sessions GROUP BY user_id, zip, lat, lon, activity_type
),
served AS (
  SELECT activity_type, zip, user_id, lat, lon, "sum", "avg" FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_type, zip, user_id
                                 ORDER BY last_time DESC, lat DESC, lon DESC) AS rk
    FROM stats) WHERE rk = 1
),
directory AS (
  SELECT user_id, name, zip, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY time DESC, name DESC, zip DESC, lat DESC, lon DESC) AS rk
    FROM typed) WHERE rk = 1
)"""

TYPED_HISTORY_EVENTS_SQL = "WITH " + VALID_EVENTS + """
SELECT user_id, name, time, activity_group_id, activity_type, lat, lon, zip, city, landed_file FROM typed"""

REJECTED_HISTORY_ROWS_SQL = """
SELECT * FROM wear_events WHERE NOT coalesce(""" + VALID_ROW + """, false)"""

DEDUPED_RECORDS_SQL = """
SELECT user_id, name, time, activity_group_id, activity_type, lat, lon, zip, city,
       count(*) AS copies, min(landed_file) AS first_file
FROM wear_events GROUP BY ALL"""

FILE_QUALITY_SQL = "WITH " + VALID_EVENTS + """,
firsts AS (
  SELECT min(landed_file) AS landed_file FROM wear_events
  GROUP BY user_id, name, time, activity_group_id, activity_type, lat, lon, zip, city
),
news AS (SELECT landed_file, count(*) AS n FROM firsts GROUP BY 1),
valid AS (SELECT landed_file, count(*) AS v FROM typed GROUP BY 1),
rows_ AS (SELECT landed_file, count(*) AS r FROM wear_events GROUP BY 1)
SELECT r.landed_file, r.r AS row_count, coalesce(v.v, 0) AS valid_count, r.r - coalesce(v.v, 0) AS rejected_count,
       r.r - coalesce(n.n, 0) AS repeat_count
FROM rows_ r LEFT JOIN valid v USING (landed_file) LEFT JOIN news n USING (landed_file)"""

DISTINCT_USERS_SQL = "WITH " + VALID_EVENTS + """
SELECT DISTINCT user_id, name, zip, lat, lon FROM typed"""

USER_DIRECTORY_SQL = "WITH " + SERVED_STATS + """
SELECT * FROM directory"""

ASSIGNED_SESSIONS_SQL = "WITH " + FILLED_EVENTS + """
SELECT * FROM filled"""

SESSION_DURATIONS_SQL = "WITH " + VALID_EVENTS + """
SELECT user_id, zip, lat, lon, activity_type, coalesce(activity_group_id, 0) AS activity_group_id,
       max(time) - min(time) AS duration, max(time) AS last_time
FROM typed GROUP BY ALL"""

SESSIONS_WITHOUT_POSITION = """
SELECT user_id, zip, activity_type, activity_group_id, max(time) - min(time) AS duration,
       max(time) AS last_time,
       arg_max(lat, (time, lat, lon)) AS lat, arg_max(lon, (time, lat, lon)) AS lon
FROM src GROUP BY user_id, zip, activity_type, activity_group_id"""

SESSION_DURATIONS_STREAMING_KEY_SQL = "WITH " + VALID_EVENTS + """,
src AS (SELECT * REPLACE (coalesce(activity_group_id, 0) AS activity_group_id) FROM typed)
""" + SESSIONS_WITHOUT_POSITION

ACTIVITY_STATS_SQL = "WITH " + SERVED_STATS + """
SELECT user_id, zip, lat, lon, activity_type, "sum", "avg", last_time FROM stats"""

ACTIVITY_STATS_STREAMING_KEY_SQL = "WITH " + FILLED_EVENTS + """,
src AS (SELECT * FROM filled),
sessions AS (""" + SESSIONS_WITHOUT_POSITION + """)
SELECT user_id, zip, activity_type, CAST(sum(duration) AS DOUBLE) AS "sum", avg(duration) AS "avg",
       max(last_time) AS last_time,
       arg_max(lat, (last_time, lat, lon)) AS lat, arg_max(lon, (last_time, lat, lon)) AS lon
FROM sessions GROUP BY user_id, zip, activity_type"""

SERVED_STATS_SQL = "WITH " + SERVED_STATS + """
SELECT * FROM served"""

LATEST_SESSION_PER_KEY_SQL = "WITH " + VALID_EVENTS + """,
src AS (SELECT * REPLACE (coalesce(activity_group_id, 0) AS activity_group_id) FROM typed),
sessions AS (""" + SESSIONS_WITHOUT_POSITION + """)
SELECT activity_type, zip, user_id, CAST(duration AS INTEGER) AS duration, lat, lon, last_time FROM (
  SELECT *, row_number() OVER (PARTITION BY activity_type, zip, user_id
                               ORDER BY last_time DESC, activity_group_id DESC) AS rk
  FROM sessions) WHERE rk = 1"""

MATCHED_USER_COUNTS_SQL = "WITH " + SERVED_STATS + """
SELECT zip, activity_type, count(DISTINCT user_id) AS users FROM served GROUP BY ALL"""

ACTIVITY_COUNTS_SQL = "WITH " + VALID_EVENTS + """
SELECT activity_type, count(*) AS events, count(DISTINCT user_id) AS users FROM typed GROUP BY 1"""

SAMPLE_USER_ROW_SQL = "WITH " + SERVED_STATS + """
SELECT * FROM directory WHERE user_id = '00000042'"""

FIRST_USER_PAGE_SQL = "WITH " + SERVED_STATS + """
SELECT * FROM directory ORDER BY user_id LIMIT 2000"""

SAMPLE_USER_WALKING_STAT_SQL = "WITH " + SERVED_STATS + """
SELECT s.user_id, s."avg", s."sum", s.activity_type FROM served s
JOIN directory d ON d.user_id = s.user_id AND d.zip = s.zip
WHERE s.user_id = '00000042' AND s.activity_type = 'WALKING'"""

WALKERS_IN_SAMPLE_USER_ZIP_SQL = "WITH " + SERVED_STATS + """
SELECT s.user_id, s.zip, s.activity_type, s.lat, s.lon FROM served s
WHERE s.activity_type = 'WALKING' AND s.zip = (SELECT zip FROM directory WHERE user_id = '00000042')"""

REQUESTER_PROFILES_SQL = "WITH " + SERVED_STATS + """
SELECT r.request_id, d.user_id, d.name, d.zip, d.lat, d.lon
FROM match_requests r JOIN directory d ON d.user_id = r.requester_id"""

REQUESTER_STATS_SQL = "WITH " + SERVED_STATS + """
SELECT r.request_id, s.user_id, s.activity_type, s."sum", s."avg"
FROM match_requests r JOIN directory d ON d.user_id = r.requester_id
JOIN served s ON s.user_id = r.requester_id AND s.zip = d.zip AND s.activity_type = r.activity_type"""

MATCHES = SERVED_STATS + """,
matches AS (
  SELECT r.request_id, r.requester_id, r.activity_type, m.user_id, m.name, m.zip, m.lat, m.lon,
         r.south, r.west, r.north, r.east
  FROM match_requests r JOIN directory rq ON rq.user_id = r.requester_id
  JOIN served s ON s.zip = rq.zip AND s.activity_type = r.activity_type
  JOIN directory m ON m.user_id = s.user_id
)"""

MATCHING_USERS_SQL = "WITH " + MATCHES + """
SELECT request_id, requester_id, activity_type, user_id, name, zip, lat, lon FROM matches"""

MATCHING_OTHER_USERS_SQL = MATCHING_USERS_SQL + """
WHERE user_id <> requester_id"""

SERVED_MATCHES_SQL = "WITH " + MATCHES + """
SELECT request_id, user_id, name, zip, lat, lon FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY user_id) AS rk FROM matches
  WHERE south IS NULL OR west IS NULL OR north IS NULL OR east IS NULL
     OR (lat BETWEEN south AND north AND lon BETWEEN west AND east)
) WHERE rk <= 500"""

USERS_IN_VIEWPORT_SQL = "WITH " + SERVED_STATS + """
SELECT request_id, user_id, lat, lon FROM (
  SELECT r.request_id, d.user_id, d.lat, d.lon,
         row_number() OVER (PARTITION BY r.request_id ORDER BY d.user_id) AS rk
  FROM match_requests r JOIN directory d
    ON d.lat BETWEEN r.south AND r.north AND d.lon BETWEEN r.west AND r.east
) WHERE rk <= 500"""

CARDS = SERVED_STATS + """,
cards AS (
  SELECT d.user_id, d.name,
    CAST(floor(w."avg" / 60) AS BIGINT) AS walking_avg_min, CAST(floor(w."sum" / 60) AS BIGINT) AS walking_total_min,
    CAST(floor(r."avg" / 60) AS BIGINT) AS running_avg_min, CAST(floor(r."sum" / 60) AS BIGINT) AS running_total_min,
    CAST(floor(c."avg" / 60) AS BIGINT) AS cycling_avg_min, CAST(floor(c."sum" / 60) AS BIGINT) AS cycling_total_min
  FROM directory d
  LEFT JOIN served w ON w.user_id = d.user_id AND w.zip = d.zip AND w.activity_type = 'WALKING'
  LEFT JOIN served r ON r.user_id = d.user_id AND r.zip = d.zip AND r.activity_type = 'RUNNING'
  LEFT JOIN served c ON c.user_id = d.user_id AND c.zip = d.zip AND c.activity_type = 'CYCLING'
)"""

USER_STAT_CARDS_SQL = "WITH " + CARDS + """
SELECT * FROM cards"""

REQUEST_STAT_CARDS_SQL = "WITH " + CARDS + """,
matches AS (
  SELECT r.request_id, s.user_id
  FROM match_requests r JOIN directory rq ON rq.user_id = r.requester_id
  JOIN served s ON s.zip = rq.zip AND s.activity_type = r.activity_type
)
SELECT m.request_id, c.* FROM matches m JOIN cards c USING (user_id)"""

LOCATIONS = """
locations AS (
  SELECT zip,
         CASE WHEN regexp_full_match(lat, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(lat AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(lon, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(lon AS DOUBLE) END AS lon,
         city, state, county
  FROM (
    SELECT *, row_number() OVER (PARTITION BY zip ORDER BY lat DESC NULLS LAST, lon DESC NULLS LAST,
                                 city DESC NULLS LAST, state DESC NULLS LAST, county DESC NULLS LAST) AS rk
    FROM zip_codes) WHERE rk = 1
)"""

LOCATIONS_SQL = "WITH " + LOCATIONS + """
SELECT * FROM locations"""

USERS_WITH_LOCATION_SQL = "WITH " + SERVED_STATS + "," + LOCATIONS + """
SELECT d.user_id, d.zip, l.city, l.state, l.county, l.lat AS centre_lat, l.lon AS centre_lon
FROM directory d LEFT JOIN locations l USING (zip)"""

USER_GRID_CELLS_SQL = "WITH " + SERVED_STATS + """
SELECT CAST(floor(lat / 0.5) AS BIGINT) AS cell_y, CAST(floor(lon / 0.5) AS BIGINT) AS cell_x,
       count(*) AS users, avg(lat) AS lat, avg(lon) AS lon
FROM directory GROUP BY 1, 2"""

TIME_GRID_SQL = """
SELECT user_id, day, CAST(epoch(day) AS BIGINT) + 300 * k AS time
FROM (SELECT user_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
      FROM enrollments WHERE first_day <= last_day),
     range(0, 288) t(k)"""

PLANNED_TICKS = """
grid AS (""" + TIME_GRID_SQL + """),
covering AS (
  SELECT g.user_id, g.day, g.time, p.activity_type, p.start_time,
         row_number() OVER (PARTITION BY g.user_id, g.time
           ORDER BY CASE p.activity_type WHEN 'WALKING' THEN 3 WHEN 'CYCLING' THEN 2 WHEN 'RUNNING' THEN 1 ELSE 0 END DESC,
                    p.start_time DESC, p.activity_type DESC) AS rk
  FROM grid g JOIN planned_intervals p
    ON p.user_id = g.user_id AND p.day = g.day AND g.time BETWEEN p.start_time AND p.end_time
),
labelled AS (
  SELECT g.user_id, g.day, g.time,
         CASE WHEN a.wakeup IS NOT NULL AND (g.time < a.wakeup OR g.time > a.sleep) THEN 'SLEEPING'
              ELSE coalesce(c.activity_type, 'IDLE') END AS activity_type,
         coalesce(c.start_time, 0) AS activity_group_id
  FROM grid g
  LEFT JOIN (SELECT * FROM covering WHERE rk = 1) c ON c.user_id = g.user_id AND c.time = g.time
  LEFT JOIN awake_windows a ON a.user_id = g.user_id AND a.day = g.day
)"""

PLANNED_TICK_LABELS_SQL = "WITH " + PLANNED_TICKS + """
SELECT * FROM labelled"""

HISTORY_FROM_PLANS_SQL = "WITH " + PLANNED_TICKS + """,
marked AS (
  SELECT *, CASE WHEN lag(activity_type) OVER (PARTITION BY user_id ORDER BY time) IS DISTINCT FROM activity_type
                 THEN time END AS b FROM labelled
),
runs AS (SELECT *, max(b) OVER (PARTITION BY user_id ORDER BY time ROWS UNBOUNDED PRECEDING) AS run_start FROM marked)
SELECT user_id, time, activity_type,
       CASE WHEN activity_group_id = 0 THEN run_start ELSE activity_group_id END AS activity_group_id
FROM runs"""

STATS_UPSERT_SQL = "WITH " + SERVED_STATS + """
SELECT * FROM served
UNION ALL
SELECT o.activity_type, o.zip, o.user_id, o.lat, o.lon, o."sum", o."avg" FROM stat_snapshot o
WHERE NOT EXISTS (SELECT 1 FROM served s WHERE s.activity_type = o.activity_type AND s.zip = o.zip
                  AND s.user_id = o.user_id)"""

EVENT_FACTS_WITHOUT_ID_SQL = "WITH " + VALID_EVENTS + """
SELECT DISTINCT activity_type, user_id, name, time, lat, lon, zip FROM typed"""

FEED_MESSAGES_ONCE = """
once AS (
  SELECT topic, feed_partition, msg_offset, min(publish_ts) AS publish_ts,
         arg_min(value, (publish_ts, value)) AS value
  FROM feed_messages GROUP BY 1, 2, 3
),
decoded AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM once
),
fields AS (
  SELECT topic, feed_partition, msg_offset, publish_ts, value, j IS NOT NULL AS is_object,
         j ->> '$.user_id' AS user_id, j ->> '$.name' AS name, j ->> '$.time' AS time,
         j ->> '$.activity_group_id' AS activity_group_id, j ->> '$.activity_type' AS activity_type,
         j ->> '$.lat' AS lat, j ->> '$.lon' AS lon, j ->> '$.zip' AS zip, j ->> '$.city' AS city
  FROM decoded
),
checked AS (
  SELECT *, coalesce(is_object AND user_id IS NOT NULL AND name IS NOT NULL AND activity_type IS NOT NULL
         AND zip IS NOT NULL AND regexp_full_match(time, '-?[0-9]+') AND TRY_CAST(time AS BIGINT) IS NOT NULL
         AND (activity_group_id IS NULL OR (regexp_full_match(activity_group_id, '-?[0-9]+')
              AND TRY_CAST(activity_group_id AS BIGINT) IS NOT NULL))
         AND regexp_full_match(lat, '[+-]?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(lon, '[+-]?[0-9]+(\\.[0-9]+)?'),
         false) AS ok
  FROM fields
)"""

TYPED_FEED_EVENTS_SQL = "WITH " + FEED_MESSAGES_ONCE + """
SELECT topic, feed_partition, msg_offset, publish_ts, user_id, name, TRY_CAST(time AS BIGINT) AS time,
       TRY_CAST(activity_group_id AS BIGINT) AS activity_group_id, activity_type,
       TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon, zip, city
FROM checked WHERE ok"""

REJECTED_FEED_MESSAGES_SQL = "WITH " + FEED_MESSAGES_ONCE + """
SELECT topic, feed_partition, msg_offset, publish_ts, value FROM checked WHERE NOT ok"""

DISTINCT_FEED_MESSAGES_SQL = "WITH " + FEED_MESSAGES_ONCE + """
SELECT topic, feed_partition, msg_offset, value FROM once"""

# Valid feed events, one per message identity, with publish time.
LIVE_EVENTS = FEED_MESSAGES_ONCE + """,
live AS (
  SELECT topic, feed_partition, msg_offset, publish_ts, user_id, name, TRY_CAST(time AS BIGINT) AS time,
         TRY_CAST(activity_group_id AS BIGINT) AS activity_group_id, activity_type,
         TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon, zip, city
  FROM checked WHERE ok
)"""

STREAM_ACTIVITY_ROWS_SQL = "WITH " + FEED_MESSAGES_ONCE.replace(
    "SELECT topic, feed_partition, msg_offset, min(publish_ts) AS publish_ts,\n         arg_min(value, (publish_ts, value)) AS value\n  FROM feed_messages GROUP BY 1, 2, 3",
    "SELECT topic, feed_partition, msg_offset, publish_ts, value FROM feed_messages") + """
SELECT topic, feed_partition, msg_offset, user_id, name, TRY_CAST(time AS BIGINT) AS time,
       TRY_CAST(activity_group_id AS BIGINT) AS activity_group_id, activity_type,
       TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon, zip, city
FROM checked WHERE ok"""

LIVE_STATS_SQL = "WITH " + LIVE_EVENTS + """,
sessions AS (
  SELECT user_id, zip, lat, lon, activity_type, coalesce(activity_group_id, 0) AS gid,
         max(time) - min(time) AS duration
  FROM live GROUP BY ALL
)
SELECT user_id, zip, lat, lon, activity_type, CAST(sum(duration) AS DOUBLE) AS "sum", avg(duration) AS "avg"
FROM sessions GROUP BY user_id, zip, lat, lon, activity_type"""

LIVE_LATEST_SESSIONS_SQL = "WITH " + LIVE_EVENTS + """,
src AS (SELECT * REPLACE (coalesce(activity_group_id, 0) AS activity_group_id) FROM live),
sessions AS (""" + SESSIONS_WITHOUT_POSITION + """)
SELECT activity_type, zip, user_id, CAST(duration AS INTEGER) AS duration, lat, lon, last_time FROM (
  SELECT *, row_number() OVER (PARTITION BY activity_type, zip, user_id
                               ORDER BY last_time DESC, activity_group_id DESC) AS rk
  FROM sessions) WHERE rk = 1"""

LIVE_USERS_SQL = "WITH " + LIVE_EVENTS + """
SELECT user_id, name, zip, lat, lon FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY time DESC, name DESC, zip DESC, lat DESC, lon DESC) AS rk
  FROM live) WHERE rk = 1"""

LIVE_SESSION_IDS_SQL = "WITH " + LIVE_EVENTS + """,
arrived AS (
  SELECT *, max(time) OVER (PARTITION BY user_id ORDER BY publish_ts, topic, feed_partition, msg_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
  FROM live
),
flagged AS (SELECT *, coalesce(time < seen_max, false) AS late FROM arrived),
on_time AS (
  SELECT *, CASE WHEN lag(activity_type) OVER (PARTITION BY user_id
                   ORDER BY publish_ts, topic, feed_partition, msg_offset) IS DISTINCT FROM activity_type
                 THEN time END AS b
  FROM flagged WHERE NOT late
),
runs AS (
  SELECT *, last_value(b IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY publish_ts, topic, feed_partition, msg_offset
                                             ROWS UNBOUNDED PRECEDING) AS run_start
  FROM on_time
)
SELECT topic, feed_partition, msg_offset, user_id, time, activity_type,
       CASE WHEN activity_group_id IS NULL OR activity_group_id = 0 THEN run_start ELSE activity_group_id END
         AS activity_group_id, false AS late
FROM runs
UNION ALL
SELECT topic, feed_partition, msg_offset, user_id, time, activity_type, activity_group_id, true AS late
FROM flagged WHERE late"""


# Stats over landed history and the feed as one set of events.
LIVE_SERVED_STATS_SQL = "WITH " + LIVE_EVENTS + "," + SERVED_STATS.replace("WHERE " + VALID_ROW, "WHERE " + VALID_ROW + """
  UNION ALL
  SELECT user_id, name, time, activity_group_id, activity_type, lat, lon, zip, city, NULL FROM live""") + """
SELECT * FROM served"""

ACTIVE_NOW_MATCHES_SQL = "WITH " + LIVE_EVENTS + """,
states AS (
  SELECT r.request_id, r.requester_id, r.requested_at, r.activity_type AS asked, l.user_id, l.time,
         l.activity_type, l.zip, l.name, l.lat, l.lon
  FROM match_requests r JOIN live l ON l.publish_ts <= r.requested_at AND l.time <= epoch(r.requested_at)
  QUALIFY row_number() OVER (PARTITION BY r.request_id, l.user_id ORDER BY l.time DESC, l.activity_type DESC,
                             l.zip DESC, l.name DESC, l.lat DESC, l.lon DESC) = 1
)
SELECT s.request_id, s.user_id, s.name, s.zip, s.lat, s.lon, s.time
FROM states s JOIN states own ON own.request_id = s.request_id AND own.user_id = s.requester_id
WHERE s.zip = own.zip AND s.activity_type = s.asked AND s.time >= epoch(s.requested_at) - 300"""

TRAINING_PARTNERS_SQL = "WITH " + VALID_EVENTS + """,
slots AS (
  SELECT DISTINCT user_id, activity_type, zip, time // 300 - CASE WHEN time % 300 < 0 THEN 1 ELSE 0 END AS slot
  FROM typed WHERE activity_type IN ('WALKING', 'RUNNING', 'CYCLING')
),
pairs AS (
  SELECT a.user_id, a.activity_type, b.user_id AS partner_id, count(DISTINCT a.slot) AS shared_slots
  FROM slots a JOIN slots b USING (activity_type, zip, slot) WHERE a.user_id <> b.user_id GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY user_id, activity_type ORDER BY shared_slots DESC, partner_id) AS position
FROM pairs QUALIFY position <= 10"""

DAILY_AVERAGES_SQL = "WITH " + SERVED_STATS + """
SELECT CAST(floor((last_time - duration) / 86400) * 86400 AS BIGINT) AS day_start, zip, activity_type,
       count(DISTINCT user_id) AS users, count(*) AS sessions, sum(duration) / count(DISTINCT user_id) AS avg_seconds
FROM sessions GROUP BY ALL"""

PUBLISHED_MATCHES_SQL = "WITH " + SERVED_STATS + """
SELECT r.request_id, p.user_id, p.zip, p.activity_type, p.lat, p.lon, p."sum", p."avg"
FROM match_requests r JOIN directory d ON d.user_id = r.requester_id
JOIN stat_snapshot p ON p.zip = d.zip AND p.activity_type = r.activity_type"""

LOCATED_EVENTS_SQL = "WITH " + VALID_EVENTS.replace("zip IS NOT NULL", "true") + "," + LOCATIONS + """,
positions AS (SELECT DISTINCT lat, lon FROM typed),
distances AS (
  SELECT p.lat, p.lon, l.zip, l.city, 2 * 111300.0 * degrees(asin(sqrt(least(1.0,
         pow(sin(radians(p.lat - l.lat) / 2), 2)
         + cos(radians(p.lat)) * cos(radians(l.lat)) * pow(sin(radians(p.lon - l.lon) / 2), 2))))) AS distance_m
  FROM positions p CROSS JOIN locations l WHERE l.lat IS NOT NULL AND l.lon IS NOT NULL
),
nearest AS (SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY distance_m, zip) = 1)
SELECT t.user_id, t.time, t.activity_type, t.lat, t.lon, t.zip AS sent_zip, n.zip, n.city, n.distance_m
FROM typed t LEFT JOIN nearest n ON t.lat = n.lat AND t.lon = n.lon"""
