"""Expected results of the core queries, stated as SQL (DuckDB dialect).

Each constant is an independent statement of a query's result over the
same tables registered as views under their names. JSON is read with
DuckDB's own parser; the last value of a repeated key is taken by zipping
the object's keys with its values. Tests compare the Spark queries with
these statements.
"""

from __future__ import annotations


def _last_text(field: str) -> str:
    """Text of the last value of ``field`` in the zipped key/value list ``kvs``."""
    j = f"list_last(list_filter(kvs, lambda p: p[1] = '{field}'))[2]"
    return (f"CASE json_type({j}) WHEN 'VARCHAR' THEN {j}->>'$' WHEN 'NULL' THEN NULL "
            f"ELSE CAST({j} AS VARCHAR) END")


_KVS = ("CASE WHEN json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT' "
        "THEN list_zip(json_keys(value), json_extract(value, '$.*')) END")

_VALID_TIME = ("CASE WHEN regexp_full_match(unix_time, '[0-9]+') "
               "AND length(ltrim(unix_time, '0')) <= 12 "
               "AND TRY_CAST(unix_time AS BIGINT) <= 253402300799 "
               "THEN TRY_CAST(unix_time AS BIGINT) END")

# Lines with their fields, event time and first reject reason.
LINES_CTE = f"""
kv AS (SELECT source_file, line_no, value, arrived_at, {_KVS} AS kvs FROM raw_lines),
fl AS (SELECT *, kvs IS NOT NULL AS is_object,
              {_last_text('unix_time')} AS unix_time, {_last_text('category_id')} AS category_id,
              {_last_text('ip')} AS ip, {_last_text('type')} AS type FROM kv),
ft AS (SELECT *, {_VALID_TIME} AS event_time FROM fl),
cl AS (SELECT *, CASE WHEN NOT is_object THEN 'malformed_json'
                      WHEN unix_time IS NULL THEN 'missing_time'
                      WHEN event_time IS NULL THEN 'bad_time'
                      WHEN type IS NULL THEN 'missing_type'
                      WHEN type NOT IN ('click', 'view') THEN 'unknown_type'
                      WHEN ip IS NULL THEN 'missing_ip'
                      WHEN category_id IS NULL THEN 'missing_category' END AS reject_reason FROM ft)
"""

DEAD_LETTERS_SQL = f"""
WITH {LINES_CTE}
SELECT source_file, line_no, reject_reason, value AS raw FROM cl WHERE reject_reason IS NOT NULL
"""

ROUTED_LINES_SQL = f"""
WITH {LINES_CTE}
SELECT source_file, line_no,
       CASE WHEN reject_reason IS NULL THEN (CASE type WHEN 'click' THEN 'clicks' ELSE 'views' END)
            ELSE 'nonvalid' END AS topic,
       CASE WHEN reject_reason IS NULL THEN ip END AS ip,
       CASE WHEN reject_reason IS NULL THEN event_time END AS event_time,
       reject_reason,
       CASE WHEN reject_reason IS NOT NULL THEN value END AS raw
FROM cl
"""

PARSED_LINES_SQL = f"""
WITH {LINES_CTE}
SELECT source_file, line_no, is_object, unix_time, category_id, ip, type, value AS raw FROM cl
"""

TYPE_ROUTES_SQL = f"""
WITH {LINES_CTE}
SELECT source_file, line_no,
       CASE WHEN type = 'view' THEN 'views' WHEN type = 'click' THEN 'clicks' ELSE 'nonvalid' END AS topic
FROM cl
"""

TIME_HEADERS_SQL = f"""
WITH {LINES_CTE}
SELECT source_file, line_no, unix_time AS timestamp, event_time,
       CASE WHEN unix_time IS NULL THEN 'missing' WHEN event_time IS NULL THEN 'bad' ELSE 'ok' END
         AS time_status
FROM cl WHERE is_object
"""

FILE_QUALITY_SQL = f"""
WITH {LINES_CTE}
SELECT source_file, count(*) AS n_lines,
       count(*) FILTER (WHERE reject_reason IS NULL AND type = 'click') AS n_clicks,
       count(*) FILTER (WHERE reject_reason IS NULL AND type = 'view') AS n_views,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS n_nonvalid,
       count(*) FILTER (WHERE reject_reason = 'malformed_json') AS malformed_json,
       count(*) FILTER (WHERE reject_reason = 'missing_time') AS missing_time,
       count(*) FILTER (WHERE reject_reason = 'bad_time') AS bad_time,
       count(*) FILTER (WHERE reject_reason = 'missing_type') AS missing_type,
       count(*) FILTER (WHERE reject_reason = 'unknown_type') AS unknown_type,
       count(*) FILTER (WHERE reject_reason = 'missing_ip') AS missing_ip,
       count(*) FILTER (WHERE reject_reason = 'missing_category') AS missing_category
FROM cl GROUP BY source_file
"""

REJECTS_BY_HOUR_SQL = f"""
WITH {LINES_CTE}
SELECT CAST(floor(epoch(arrived_at) / 3600) * 3600 AS BIGINT) AS hour, reject_reason,
       count(*) AS n_lines, count(DISTINCT value) AS n_distinct_raw
FROM cl WHERE reject_reason IS NOT NULL GROUP BY ALL
"""

LATENESS_BY_HOUR_SQL = f"""
WITH {LINES_CTE},
ev AS (SELECT CAST(floor(epoch(arrived_at)) AS BIGINT) AS arrival, event_time FROM cl
       WHERE reject_reason IS NULL)
SELECT CAST(floor(arrival / 3600) * 3600 AS BIGINT) AS hour, count(*) AS n_events,
       count(*) FILTER (WHERE arrival - event_time > 10) AS n_over_10s,
       count(*) FILTER (WHERE arrival - event_time > 600) AS n_over_600s,
       count(*) FILTER (WHERE arrival - event_time < 0) AS n_early,
       max(arrival - event_time) AS max_lateness
FROM ev GROUP BY 1
"""

# Valid topic records as events, with the event-time or arrival-time clock.
_RECORD_CATEGORY = _last_text("category_id")


def _topic_events_cte(clock: str = "event") -> str:
    header = ("TRY(decode(list_last(list_filter(headers, lambda h: h.key = 'timestamp')).value))")
    time_text = f"{header}"
    if clock == "event":
        t = (f"CASE WHEN regexp_full_match({time_text}, '[0-9]+') "
             f"AND length(ltrim({time_text}, '0')) <= 12 "
             f"AND TRY_CAST({time_text} AS BIGINT) <= 253402300799 "
             f"THEN TRY_CAST({time_text} AS BIGINT) END")
    else:
        t = "CAST(floor(epoch_us(\"timestamp\") / 1000000) AS BIGINT)"
    return f"""
rk AS (SELECT topic, "partition", "offset", key, headers, "timestamp", {_KVS} AS kvs FROM topic_records),
re AS (SELECT key AS ip, topic, "partition", "offset", {_RECORD_CATEGORY} AS category_id, {t} AS t FROM rk),
ev AS (SELECT * FROM re WHERE ip IS NOT NULL AND category_id IS NOT NULL AND t IS NOT NULL)
"""


def _profiles_sql(window_s: int, slide_s: int, max_events: int, max_categories: int,
                  max_ctr: float, zero_views: float, clock: str = "event", events_cte: str | None = None) -> str:
    n = -(-window_s // slide_s)
    cte = events_cte if events_cte is not None else _topic_events_cte(clock)
    return f"""
WITH {cte},
wx AS (SELECT ev.*, CAST(floor(t / {slide_s}) * {slide_s} - i * {slide_s} AS BIGINT) AS window_start
       FROM ev, range({n}) r(i)),
wp AS (SELECT ip, window_start, window_start + {window_s} AS window_end,
              count(*) FILTER (WHERE topic = 'clicks') AS clicks,
              count(*) FILTER (WHERE topic = 'views') AS views,
              count(DISTINCT category_id) AS n_categories,
              string_agg(DISTINCT category_id, ',' ORDER BY category_id) AS categories
       FROM wx WHERE window_start > t - {window_s} GROUP BY ip, window_start),
sc AS (SELECT ip, window_start, window_end, CAST(clicks AS BIGINT) AS clicks, CAST(views AS BIGINT) AS views,
              CAST(clicks + views AS BIGINT) AS n_events, CAST(n_categories AS BIGINT) AS n_categories,
              CAST(clicks AS DOUBLE) / CASE WHEN views > 0 THEN CAST(views AS DOUBLE)
                                            ELSE CAST({zero_views} AS DOUBLE) END AS ctr,
              categories FROM wp),
pr AS (SELECT *, CASE WHEN n_events > {max_events} THEN 'rate'
                      WHEN n_categories > {max_categories} THEN 'categories'
                      WHEN ctr > CAST({max_ctr} AS DOUBLE) THEN 'ratio' END AS first_rule FROM sc)
"""


_FLAGSHIP_COLS = "ip, window_start, window_end, clicks, views, n_events, n_categories, ctr, first_rule"

BOT_WINDOWS_SQL = _profiles_sql(6, 1, 1000, 5, 3.0, 0.5) + f"SELECT {_FLAGSHIP_COLS} FROM pr WHERE first_rule IS NOT NULL"
ALL_VERDICTS_SQL = _profiles_sql(6, 1, 1000, 5, 3.0, 0.5) + f"SELECT {_FLAGSHIP_COLS}, first_rule IS NOT NULL AS is_bot FROM pr"
WINDOW_CATEGORY_SETS_SQL = _profiles_sql(6, 1, 1000, 5, 3.0, 0.5) + "SELECT ip, window_end, categories FROM pr"
WINDOW_COUNTS_SQL = _profiles_sql(6, 1, 1000, 5, 3.0, 0.5) + "SELECT ip, window_start, window_end, clicks, views FROM pr"
WINDOW_RATIOS_SQL = _profiles_sql(6, 1, 1000, 5, 3.0, 0.5) + "SELECT ip, ctr, window_end FROM pr"
STRICT_MINUTE_PROFILES_SQL = (_profiles_sql(60, 10, 300, 4, 2.0, 0.5)
                              + f"SELECT {_FLAGSHIP_COLS}, categories FROM pr")
ARRIVAL_PROFILES_SQL = _profiles_sql(6, 1, 1000, 5, 3.0, 0.5, clock="arrival") + f"SELECT {_FLAGSHIP_COLS} FROM pr"
LONG_WINDOW_BOTS_SQL = (_profiles_sql(600, 1, 1000, 5, 3.0, 0.5)
                        + f"SELECT {_FLAGSHIP_COLS} FROM pr WHERE first_rule IS NOT NULL")

FLAGGED_LINE_WINDOWS_SQL = _profiles_sql(
    6, 1, 1000, 5, 3.0, 0.5,
    events_cte=LINES_CTE + """,
ev AS (SELECT ip, CASE type WHEN 'click' THEN 'clicks' ELSE 'views' END AS topic, category_id,
              event_time AS t FROM cl WHERE reject_reason IS NULL)""",
) + f"SELECT {_FLAGSHIP_COLS} FROM pr WHERE first_rule IS NOT NULL"

# Each log file is a batch of its own; its watermark is the greatest event time of all earlier files less five seconds.
_JUDGED_LINES_CTE = LINES_CTE + """,
near AS (SELECT source_file, line_no, ip, type, category_id, event_time, event_time - event_time % 10 + 10 AS end_s
         FROM cl WHERE reject_reason IS NULL AND event_time <= floor(epoch_us(arrived_at) / 1000000) + 3600),
files AS (SELECT source_file, max(arrived_at) AS arrived_at FROM raw_lines GROUP BY source_file),
tops AS (SELECT source_file, max(event_time) AS top FROM near GROUP BY source_file),
marks AS (SELECT source_file, max(top) OVER (ORDER BY arrived_at, source_file
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5 AS watermark
          FROM files LEFT JOIN tops USING (source_file)),
judged AS (SELECT * FROM near JOIN marks USING (source_file))"""

LATE_LINES_SQL = f"""
WITH {_JUDGED_LINES_CTE}
SELECT source_file, line_no, ip, event_time, end_s AS window_end, watermark FROM judged WHERE end_s <= watermark
"""

TUMBLING_PROFILES_SQL = _profiles_sql(
    10, 10, 1000, 5, 3.0, 0.5,
    events_cte=_JUDGED_LINES_CTE + """,
ev AS (SELECT ip, CASE type WHEN 'click' THEN 'clicks' ELSE 'views' END AS topic, category_id,
              event_time AS t FROM judged WHERE watermark IS NULL OR end_s > watermark)""",
) + f"SELECT {_FLAGSHIP_COLS} FROM pr"

# Valid lines counted at their arrival, with the thresholds of the profile "strict_1min".
SUBMITTED_WINDOWS_SQL = _profiles_sql(
    60, 10, 300, 4, 2.0, 0.5,
    events_cte=LINES_CTE + """,
ev AS (SELECT ip, CASE type WHEN 'click' THEN 'clicks' ELSE 'views' END AS topic, category_id,
              CAST(floor(epoch_us(arrived_at) / 1000000) AS BIGINT) AS t FROM cl WHERE reject_reason IS NULL)""",
) + "SELECT ip, window_end, ctr, first_rule IS NOT NULL AS is_bot FROM pr"

DAY_SCALE_EVENTS_SQL = _profiles_sql(
    518400, 86400, 8, 5, 3.0, 0.5,
    events_cte="""
ev AS (SELECT '172.10.' || CAST(user_id // 255 AS VARCHAR) || '.' || CAST(user_id % 255 AS VARCHAR) AS ip,
              CASE event_type WHEN 'click' THEN 'clicks' ELSE 'views' END AS topic,
              CAST(1000 + CAST(json_extract(props, '$.k') AS BIGINT) % 10 AS VARCHAR) AS category_id,
              CAST(epoch_us(ts) // 1000000 AS BIGINT) AS t
       FROM events WHERE event_type IN ('click', 'view'))""",
) + f"SELECT {_FLAGSHIP_COLS} FROM pr WHERE first_rule IS NOT NULL"

# Result tables read at 2026-03-02 02:00:00 UTC with a 600 s time-to-live.
_WRITES = """
wr AS (SELECT write_id, namespace, table_name, ip, ctr, CAST(epoch(window_end) AS BIGINT) AS window_end,
              written_at FROM result_writes)
"""

LIVE_BOTS_SQL = f"""
WITH {_WRITES}
SELECT namespace, ip, max(window_end) AS last_window_end, max(window_end) + 600 AS expires_at
FROM wr WHERE table_name = 'bots' AND ip IS NOT NULL
  AND window_end <= 1772416800 AND 1772416800 < window_end + 600
GROUP BY namespace, ip
"""

LIVE_RATIOS_SQL = f"""
WITH {_WRITES},
lv AS (SELECT * FROM wr WHERE table_name = 'ctr' AND ip IS NOT NULL
       AND window_end <= 1772416800 AND 1772416800 < window_end + 600)
SELECT namespace, ip, arg_max(struct_pack(c := ctr), (window_end, written_at, write_id)).c AS ctr,
       max(window_end) AS window_end, max(window_end) + 600 AS expires_at
FROM lv GROUP BY namespace, ip
"""

LATEST_RATIOS_SQL = f"""
WITH {_WRITES}
SELECT namespace, ip, arg_max(struct_pack(c := ctr), (window_end, written_at, write_id)).c AS ctr, max(window_end) AS window_end
FROM wr WHERE table_name = 'ctr' AND ip IS NOT NULL GROUP BY namespace, ip
"""

BOT_TABLE_SQL = f"""
WITH {_WRITES}
SELECT namespace, ip, max(window_end) AS last_window_end, count(*) AS n_writes
FROM wr WHERE table_name = 'bots' AND ip IS NOT NULL GROUP BY namespace, ip
"""

LIVE_WRITES_SQL = f"""
WITH {_WRITES}
SELECT write_id, namespace, table_name, ip, ctr, window_end FROM wr
WHERE window_end <= 1772416800 AND 1772416800 < window_end + 600
"""

BOT_LIST_CHANGES_SQL = f"""
WITH {_WRITES},
f AS (SELECT namespace, ip,
             bool_or(window_end <= 1772413200 AND 1772413200 < window_end + 600) AS at1,
             bool_or(window_end <= 1772416800 AND 1772416800 < window_end + 600) AS at2
      FROM wr WHERE table_name = 'bots' AND ip IS NOT NULL GROUP BY ALL)
SELECT namespace, ip, CASE WHEN at2 THEN 'added' ELSE 'removed' END AS change FROM f WHERE at1 <> at2
"""

ID_TO_IP_SQL = """
SELECT event_id, '172.10.' || CAST(user_id // 255 AS VARCHAR) || '.' || CAST(user_id % 255 AS VARCHAR) AS ip
FROM events
"""

EPOCH_SECONDS_SQL = "SELECT event_id, CAST(epoch_us(ts) // 1000000 AS BIGINT) AS unix_time FROM events"

# Flagged windows under every settings profile of the profiles table.
FLAGGED_PER_PROFILE_SQL = f"""
WITH {_topic_events_cte()},
wx AS (SELECT ev.*, p.profile, p.window_s, p.max_events, p.max_categories, p.max_ctr, p.zero_views,
              CAST(floor(t / p.slide_s) * p.slide_s - r.i * p.slide_s AS BIGINT) AS window_start
       FROM ev JOIN rule_profiles p ON true JOIN range(3600) r(i) ON r.i < CAST(ceil(p.window_s / p.slide_s) AS BIGINT)),
wp AS (SELECT profile, ip, window_start, any_value(window_s) AS window_s, any_value(max_events) AS max_events,
              any_value(max_categories) AS max_categories, any_value(max_ctr) AS max_ctr,
              any_value(zero_views) AS zero_views,
              count(*) FILTER (WHERE topic = 'clicks') AS clicks, count(*) FILTER (WHERE topic = 'views') AS views,
              count(DISTINCT category_id) AS n_categories
       FROM wx WHERE window_start > t - window_s GROUP BY profile, ip, window_start),
sc AS (SELECT *, clicks + views AS n_events,
              CAST(clicks AS DOUBLE) / CASE WHEN views > 0 THEN CAST(views AS DOUBLE) ELSE zero_views END AS ctr
       FROM wp),
pr AS (SELECT *, CASE WHEN n_events > max_events THEN 'rate' WHEN n_categories > max_categories THEN 'categories'
                      WHEN ctr > max_ctr THEN 'ratio' END AS first_rule FROM sc)
SELECT ip, window_start, window_start + window_s AS window_end, CAST(clicks AS BIGINT) AS clicks,
       CAST(views AS BIGINT) AS views, CAST(n_events AS BIGINT) AS n_events,
       CAST(n_categories AS BIGINT) AS n_categories, ctr, first_rule, profile
FROM pr WHERE first_rule IS NOT NULL
"""

STORE_WRITE_LAG_SQL = """
WITH w AS (SELECT namespace, table_name, ip, ctr, CAST(epoch(window_end) AS BIGINT) AS window_end,
                  (epoch_us(written_at) - epoch_us(window_end)) / 1000000.0 AS lag_s FROM result_writes),
c AS (SELECT namespace, table_name, window_end - window_end % 3600 AS hour, count(*) AS n
      FROM w GROUP BY namespace, table_name, hour, ip, window_end, ctr)
SELECT w.namespace, w.table_name, w.window_end - w.window_end % 3600 AS hour, count(*) AS n_writes,
       count(*) FILTER (WHERE lag_s > 30) AS n_late, max(lag_s) AS max_lag_s, avg(lag_s) AS mean_lag_s,
       any_value(r.copies) AS n_replay_copies
FROM w JOIN (SELECT namespace, table_name, hour, sum(n) - count(*) AS copies FROM c GROUP BY ALL) r
  ON r.namespace = w.namespace AND r.table_name = w.table_name AND r.hour = w.window_end - w.window_end % 3600
GROUP BY ALL
"""

# Projections of the default-settings window profiles.
_DEFAULT = _profiles_sql(6, 1, 1000, 5, 3.0, 0.5)
WINDOW_TOTALS_SQL = _DEFAULT + "SELECT ip, window_end, n_events FROM pr"
WINDOW_CATEGORY_COUNTS_SQL = _DEFAULT + "SELECT ip, window_end, n_categories FROM pr"
WINDOW_EFFECTIVE_VIEWS_SQL = (_DEFAULT + "SELECT ip, window_end, views, "
                              "CASE WHEN views > 0 THEN CAST(views AS DOUBLE) ELSE 0.5 END AS effective_views FROM pr")
WINDOW_CLICK_RATIOS_SQL = _DEFAULT + "SELECT ip, window_end, clicks, views, ctr FROM pr"
RATE_RULE_SQL = _DEFAULT + "SELECT ip, window_end, n_events, n_events > 1000 AS rate_hit FROM pr"
CATEGORY_RULE_SQL = _DEFAULT + "SELECT ip, window_end, n_categories, n_categories > 5 AS category_hit FROM pr"
RATIO_RULE_SQL = _DEFAULT + "SELECT ip, window_end, ctr, ctr > 3.0 AS ratio_hit FROM pr"
BOT_ROWS_SQL = _DEFAULT + "SELECT ip, window_end FROM pr WHERE first_rule IS NOT NULL AND ip IS NOT NULL"

CLICKS_WITH_VIEWS_SQL = f"""
WITH {_topic_events_cte()}
SELECT c."partition", c."offset", c.ip, c.category_id, c.t AS click_time,
       (SELECT max(v.t) FROM ev v WHERE v.topic = 'views' AND v.ip = c.ip AND v.category_id = c.category_id
                                    AND v.t BETWEEN c.t - 600 AND c.t) AS view_time
FROM ev c WHERE c.topic = 'clicks'
"""

BLOCKED_EVENTS_SQL = f"""
WITH {_topic_events_cte()},
bw AS (SELECT ip, epoch_us(written_at) AS us, written_at FROM result_writes
       WHERE namespace = 'dstream' AND table_name = 'bots' AND ip IS NOT NULL),
bl AS (SELECT e.topic, e."partition", e."offset", e.ip, e.t AS event_time,
              (SELECT max(us) FROM bw WHERE bw.ip = e.ip AND us <= e.t * 1000000
                                        AND e.t * 1000000 < us + 600000000) AS us FROM ev e)
SELECT topic, "partition", "offset", ip, event_time, us IS NOT NULL AS blocked FROM bl
"""

COMPACTED_WRITES_SQL = """
WITH last_of_window AS (
  SELECT *, row_number() OVER (PARTITION BY namespace, table_name, ip, window_end
                               ORDER BY written_at DESC, write_id DESC) AS nth
  FROM result_writes WHERE ip IS NOT NULL AND table_name IN ('ctr', 'bots')),
aged AS (SELECT *, epoch_us(window_end) <= 1772416800000000 AS is_old FROM last_of_window WHERE nth = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY namespace, table_name, ip, is_old
                                        ORDER BY window_end DESC) AS age FROM aged)
SELECT write_id, namespace, table_name, ip, ctr, batch_id FROM ranked
WHERE NOT is_old OR (age = 1 AND epoch_us(window_end) + 600000000 > 1772416800000000)
"""

REPLAYED_LINES_SQL = f"""
WITH {LINES_CTE},
fixed AS (SELECT *, coalesce(event_time, CAST(floor(epoch_us(arrived_at) / 1000000) AS BIGINT)) AS fixed_time,
                 CASE WHEN regexp_full_match(type, ' *[cC][lL][iI][cC][kK] *') THEN 'clicks'
                      WHEN regexp_full_match(type, ' *[vV][iI][eE][wW] *') THEN 'views' END AS fixed_topic
          FROM cl WHERE reject_reason IS NOT NULL),
judged AS (SELECT *, CASE WHEN NOT is_object THEN 'malformed_json'
                          WHEN type IS NULL THEN 'missing_type'
                          WHEN fixed_topic IS NULL THEN 'unknown_type'
                          WHEN ip IS NULL THEN 'missing_ip'
                          WHEN category_id IS NULL THEN 'missing_category' END AS remaining FROM fixed)
SELECT source_file, line_no, reject_reason AS first_reason, remaining AS reject_reason,
       CASE WHEN remaining IS NULL THEN fixed_topic ELSE 'nonvalid' END AS topic,
       CASE WHEN remaining IS NULL THEN ip END AS ip,
       CASE WHEN remaining IS NULL THEN fixed_time END AS event_time
FROM judged
"""

# Windows of six seconds, first counted a second after their end, then with late lines and repaired dead letters.
CORRECTED_WINDOWS_SQL = REPLAYED_LINES_SQL.rsplit("SELECT", 1)[0] + """,
every AS (SELECT ip, type = 'click' AS is_click, category_id, event_time AS t, epoch_us(arrived_at) AS arrived FROM cl
          WHERE reject_reason IS NULL
          UNION ALL SELECT ip, fixed_topic = 'clicks', category_id, fixed_time, NULL FROM judged WHERE remaining IS NULL),
placed AS (SELECT *, t - i AS window_start, coalesce(arrived < (t - i + 7) * 1000000, false) AS in_time FROM every, range(6) r(i)),
counted AS (SELECT ip, window_start, count(*) AS n, count(*) FILTER (WHERE is_click) AS c, count(DISTINCT category_id) AS k,
                   count(*) FILTER (WHERE in_time) AS old_n, count(*) FILTER (WHERE is_click AND in_time) AS old_c,
                   count(DISTINCT category_id) FILTER (WHERE in_time) AS old_k FROM placed GROUP BY ALL),
ratios AS (SELECT *, c / CASE WHEN n > c THEN CAST(n - c AS DOUBLE) ELSE 0.5 END AS ctr,
                  old_c / CASE WHEN old_n > old_c THEN CAST(old_n - old_c AS DOUBLE) ELSE 0.5 END AS old_ctr FROM counted)
SELECT ip, CAST(window_start AS BIGINT) AS window_start, CAST(window_start + 6 AS BIGINT) AS window_end, old_n AS old_n_events,
       n AS n_events, ctr,
       CASE WHEN old_n > 1000 THEN 'rate' WHEN old_k > 5 THEN 'categories' WHEN old_ctr > 3 THEN 'ratio' END AS old_first_rule,
       CASE WHEN n > 1000 THEN 'rate' WHEN k > 5 THEN 'categories' WHEN ctr > 3 THEN 'ratio' END AS first_rule
FROM ratios WHERE n > old_n
"""

IP_ACTIVITY_SQL = _DEFAULT + """
SELECT ip, count(*) AS n_events, count(*) FILTER (WHERE topic = 'clicks') AS clicks,
       count(*) FILTER (WHERE topic = 'views') AS views, count(DISTINCT category_id) AS n_categories,
       min(t) AS first_seen, max(t) AS last_seen,
       (SELECT max(n_events) FROM pr WHERE pr.ip = ev.ip) AS peak_window_events
FROM ev GROUP BY ip
"""

CATEGORY_RATES_SQL = _DEFAULT + """,
fl AS (SELECT ip, window_start, window_end FROM pr WHERE first_rule IS NOT NULL),
marked AS (SELECT ev.*, EXISTS (SELECT 1 FROM fl WHERE fl.ip = ev.ip AND t >= window_start AND t < window_end) AS flagged
           FROM ev)
SELECT category_id, CAST(t - t % 3600 AS BIGINT) AS hour, count(*) FILTER (WHERE topic = 'clicks') AS clicks,
       count(*) FILTER (WHERE topic = 'views') AS views, count(DISTINCT ip) AS n_ips,
       count(*) FILTER (WHERE topic = 'clicks' AND NOT flagged) AS clean_clicks,
       count(*) FILTER (WHERE topic = 'views' AND NOT flagged) AS clean_views
FROM marked GROUP BY 1, 2
"""

TABLE_HISTORY_SQL = """
WITH last_at_once AS (
  SELECT namespace, table_name, ip, CASE table_name WHEN 'ctr' THEN ctr END AS ctr, epoch_us(written_at) AS us
  FROM result_writes WHERE table_name IN ('ctr', 'bots') AND ip IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY namespace, table_name, ip, written_at ORDER BY write_id DESC) = 1),
marked AS (SELECT *, lead(us) OVER w AS next_us,
                  coalesce(lag(us) OVER w + 600000000 >= us AND lag(ctr) OVER w IS NOT DISTINCT FROM ctr, false) AS goes_on
           FROM last_at_once WINDOW w AS (PARTITION BY namespace, table_name, ip ORDER BY us)),
numbered AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END)
                         OVER (PARTITION BY namespace, table_name, ip ORDER BY us) AS nth FROM marked)
SELECT namespace, table_name, ip, first(ctr) AS ctr, make_timestamp(min(us)) AS valid_from,
       make_timestamp(max(least(us + 600000000, coalesce(next_us, us + 600000000)))) AS valid_to
FROM numbered GROUP BY namespace, table_name, ip, nth
"""

VISITS_SQL = f"""
WITH {_topic_events_cte()},
marked AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY ip ORDER BY t) < 600 THEN 0 ELSE 1 END AS begins FROM ev),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY ip ORDER BY t RANGE UNBOUNDED PRECEDING) AS nth FROM marked)
SELECT ip, min(t) AS visit_start, max(t) AS visit_end, count(*) FILTER (WHERE topic = 'clicks') AS clicks,
       count(*) FILTER (WHERE topic = 'views') AS views, count(DISTINCT category_id) AS n_categories
FROM numbered GROUP BY ip, nth
"""

TAGGED_LINES_SQL = "SELECT source_file, line_no, value, source_file AS file_path, 'adlog' AS source FROM raw_lines"

LINE_KEYS_SQL = f"WITH {LINES_CTE} SELECT source_file, line_no, ip AS key FROM cl WHERE is_object"

LINE_TYPES_SQL = f"WITH {LINES_CTE} SELECT source_file, line_no, coalesce(type, 'none') AS type FROM cl WHERE is_object"

WRITTEN_TOPICS_SQL = f"""
WITH {LINES_CTE}
SELECT source_file, line_no, CASE type WHEN 'click' THEN 'clicks' ELSE 'views' END AS topic, ip AS key,
       CAST(event_time AS VARCHAR) AS time_header FROM cl WHERE reject_reason IS NULL
"""

MERGED_TOPICS_SQL = """
SELECT topic, "partition", "offset", key, value FROM topic_records WHERE topic IN ('clicks', 'views')
"""

DECODED_RECORDS_SQL = f"""
WITH {_topic_events_cte()} SELECT topic, "partition", "offset", ip AS key, t AS event_time FROM re
"""

INDICATORS_SQL = """
SELECT topic, "partition", "offset", key AS ip, CAST(topic = 'clicks' AS BIGINT) AS click,
       CAST(topic = 'views' AS BIGINT) AS view FROM topic_records WHERE key IS NOT NULL
"""

REPEATED_RECORDS_SQL = """
SELECT topic, key, value, count(*) AS n_copies FROM topic_records GROUP BY topic, key, value, headers HAVING count(*) > 1
"""

RECORD_DEFECTS_SQL = f"""
WITH {_topic_events_cte()},
contents AS (SELECT topic, "partition", count(*) AS n
             FROM (SELECT DISTINCT topic, "partition", key, value, headers FROM topic_records) GROUP BY ALL),
counts AS (SELECT topic, "partition", count(*) AS n_records, count(*) FILTER (WHERE ip IS NULL) AS null_key,
                  count(*) FILTER (WHERE category_id IS NULL) AS no_category,
                  count(*) FILTER (WHERE ip IS NULL OR category_id IS NULL OR t IS NULL) AS n_skipped
           FROM re GROUP BY ALL)
SELECT counts.*, n_records - n AS n_repeats FROM counts JOIN contents USING (topic, "partition")
"""

TOP_FLAGGED_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, ip) AS rank, ip, count(*) AS n_flagged,
       min(window_end) AS first_window_end, max(window_end) AS last_window_end
FROM ({BOT_WINDOWS_SQL}) GROUP BY ip ORDER BY rank LIMIT 100
"""

RULE_HITS_SQL = f"""
WITH hits AS (SELECT ip, first_rule, [n_events > 1000, n_categories > 5, ctr > 3] AS holds FROM ({ALL_VERDICTS_SQL})),
named AS (SELECT ip, first_rule, unnest(['rate', 'categories', 'ratio']) AS rule, unnest(holds) AS held,
                 len(list_filter(holds, lambda h: h)) AS n_held FROM hits)
SELECT rule, count(*) FILTER (WHERE held) AS n_windows, count(*) FILTER (WHERE held AND n_held = 1) AS n_only,
       count(*) FILTER (WHERE first_rule = rule) AS n_first, count(DISTINCT ip) FILTER (WHERE held) AS n_ips
FROM named GROUP BY rule
"""

LIVE_BY_WRITE_TIME_SQL = """
SELECT namespace, ip, make_timestamp(max(epoch_us(written_at))) AS last_written_at,
       make_timestamp(max(epoch_us(written_at)) + 600000000) AS expires_at
FROM result_writes WHERE table_name = 'bots' AND ip IS NOT NULL AND epoch_us(written_at) <= 1772416800000000
  AND epoch_us(written_at) + 600000000 > 1772416800000000 GROUP BY namespace, ip
"""

FIRST_FLAG_DELAY_SQL = f"""
WITH {_topic_events_cte()},
seen AS (SELECT ip, min(t) AS first_seen FROM ev GROUP BY ip),
flagged AS (SELECT ip, min(window_end) AS first_flagged_window_end, count(*) AS n_flagged FROM ({BOT_WINDOWS_SQL}) GROUP BY ip)
SELECT ip, first_seen, first_flagged_window_end, first_flagged_window_end - first_seen AS delay_s, n_flagged
FROM flagged JOIN seen USING (ip)
"""
