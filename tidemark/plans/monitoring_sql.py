r"""Plain SQL statements of the monitoring queries, used as independent checks.

They follow the definitions literally (every step, every sample in its
window) instead of the partitioned plans, and run on DuckDB over the raw
tables.  ``LABELLED_SAMPLES_CTE`` builds the labelled samples: the raw label
pairs minus any job/instance, plus instance (the target) and job, sorted by
label name.
"""

LABELLED_SAMPLES_CTE = r"""
labelled AS (
  SELECT s.metric,
         array_to_string(list_transform(list_sort(list_transform(list_concat(
             list_filter(regexp_extract_all(s.labels, '[a-zA-Z_][a-zA-Z0-9_]*="(?:[^"\\]|\\.)*"'),
                         lambda p: NOT (p LIKE 'job=%' OR p LIKE 'instance=%')),
             ['instance="' || replace(replace(replace(s.target, '\', '\\'), '"', '\"'), chr(10), '\n') || '"',
              'job="' || replace(replace(replace(t.job, '\', '\\'), '"', '\"'), chr(10), '\n') || '"']),
             lambda p: {'k': split_part(p, '=', 1), 'p': p})), lambda x: x.p), ',') AS labels,
         epoch_us(s.ts) AS tu, s.value
  FROM scrape_samples s JOIN scrape_targets t ON t.target = s.target),
samples AS (SELECT DISTINCT ON (metric, labels, tu) metric, labels, tu, value FROM labelled)
"""


def counter_rate_sql(metric: str, range_seconds: int, source: str = "samples") -> str:
    """Rates of one counter at every 15 s step from the metric's first to last sample."""
    r = range_seconds * 1_000_000
    return rf"""
bounds_{metric} AS (SELECT min(tu) AS lo, max(tu) AS hi FROM {source} WHERE metric = '{metric}'),
steps_{metric} AS (SELECT unnest(range(CAST(ceil(lo / 15e6) AS BIGINT) * 15000000, hi + 1, 15000000)) AS t FROM bounds_{metric}),
win_{metric} AS (
  SELECT s.labels, st.t, s.tu, s.value,
         lag(s.value) OVER (PARTITION BY s.labels, st.t ORDER BY s.tu) AS pv
  FROM {source} s JOIN steps_{metric} st ON s.tu > st.t - {r} AND s.tu <= st.t
  WHERE s.metric = '{metric}'),
agg_{metric} AS (
  SELECT labels, t, count(*) AS n,
         sum(CASE WHEN pv IS NULL THEN 0 WHEN value >= pv THEN value - pv ELSE value END) AS inc,
         min(tu) AS ft, max(tu) AS lt, arg_min(value, tu) AS fv
  FROM win_{metric} GROUP BY labels, t HAVING count(*) >= 2),
ext_{metric} AS (
  SELECT *, (lt - ft) / 1e6 AS span, (lt - ft) / 1e6 / (n - 1) AS gap,
         (ft - (t - {r})) / 1e6 AS head0, (t - lt) / 1e6 AS tail0 FROM agg_{metric}),
cut_{metric} AS (
  SELECT *, CASE WHEN head0 >= gap * 1.1 THEN gap / 2 ELSE head0 END AS head1,
            CASE WHEN tail0 >= gap * 1.1 THEN gap / 2 ELSE tail0 END AS tail FROM ext_{metric}),
rate_{metric} AS (
  SELECT labels, t,
         inc * (span + CASE WHEN inc > 0 AND fv >= 0 THEN least(head1, span * fv / inc) ELSE head1 END + tail)
             / span / {range_seconds} AS value
  FROM cut_{metric})
"""


def sample_at_steps_sql(metric: str, lookback_seconds: int = 300, source: str = "samples") -> str:
    """Latest sample of each series of one gauge in (t - lookback, t] at every 15 s step."""
    r = lookback_seconds * 1_000_000
    return rf"""
bounds_{metric} AS (SELECT min(tu) AS lo, max(tu) AS hi FROM {source} WHERE metric = '{metric}'),
steps_{metric} AS (SELECT unnest(range(CAST(ceil(lo / 15e6) AS BIGINT) * 15000000, hi + 1, 15000000)) AS t FROM bounds_{metric}),
asof_{metric} AS (
  SELECT s.labels, st.t, arg_max(s.value, s.tu) AS value
  FROM {source} s JOIN steps_{metric} st ON s.tu > st.t - {r} AND s.tu <= st.t
  WHERE s.metric = '{metric}' GROUP BY s.labels, st.t)
"""


INGEST_SAMPLES_SQL = rf"""
WITH {LABELLED_SAMPLES_CTE}
SELECT metric, labels, make_timestamp(tu) AS ts, value FROM samples
"""

COUNTER_RATE_SQL = rf"""
WITH {LABELLED_SAMPLES_CTE}, {counter_rate_sql('node_cpu_seconds_total', 60)}
SELECT labels, make_timestamp(t) AS step, value FROM rate_node_cpu_seconds_total
"""

SAMPLE_AT_STEPS_SQL = rf"""
WITH {LABELLED_SAMPLES_CTE}, {sample_at_steps_sql('pg_stat_database_numbackends')}
SELECT labels, make_timestamp(t) AS step, value FROM asof_pg_stat_database_numbackends
"""

COMBINE_SERIES_SQL = rf"""
WITH {LABELLED_SAMPLES_CTE}, {sample_at_steps_sql('node_memory_MemTotal_bytes')}, {sample_at_steps_sql('node_memory_MemAvailable_bytes')}
SELECT a.labels, make_timestamp(a.t) AS step, a.value - b.value AS value
FROM asof_node_memory_MemTotal_bytes a JOIN asof_node_memory_MemAvailable_bytes b ON a.labels = b.labels AND a.t = b.t
"""

AGGREGATE_SERIES_SQL = rf"""
WITH {LABELLED_SAMPLES_CTE}, {sample_at_steps_sql('pg_stat_database_numbackends')}
SELECT '' AS labels, make_timestamp(t) AS step, sum(value) AS value FROM asof_pg_stat_database_numbackends GROUP BY t
"""

TOPK_SERIES_SQL = rf"""
WITH {LABELLED_SAMPLES_CTE}, {sample_at_steps_sql('pg_stat_database_numbackends')},
ranked AS (SELECT labels, t, value, row_number() OVER (PARTITION BY t ORDER BY value DESC, labels) AS rank
           FROM asof_pg_stat_database_numbackends WHERE NOT isnan(value))
SELECT labels, make_timestamp(t) AS step, value, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10
"""

CPU_USAGE_PCT_SQL = rf"""
WITH {LABELLED_SAMPLES_CTE}, {counter_rate_sql('node_cpu_seconds_total', 60)}
SELECT regexp_extract(labels, 'instance="((?:[^"\\]|\\.)*)"', 1) AS instance, make_timestamp(t) AS step,
       (1 - avg(value)) * 100 AS value
FROM rate_node_cpu_seconds_total WHERE labels LIKE '%mode="idle"%'
GROUP BY 1, t
"""

MEMORY_USAGE_PCT_SQL = rf"""
WITH {LABELLED_SAMPLES_CTE}, {sample_at_steps_sql('node_memory_MemTotal_bytes')}, {sample_at_steps_sql('node_memory_MemAvailable_bytes')}
SELECT regexp_extract(a.labels, 'job="((?:[^"\\]|\\.)*)"', 1) AS job,
       regexp_extract(a.labels, 'instance="((?:[^"\\]|\\.)*)"', 1) AS instance,
       make_timestamp(a.t) AS step,
       CASE WHEN a.value = 0 THEN NULL ELSE (a.value - b.value) / a.value * 100 END AS value
FROM asof_node_memory_MemTotal_bytes a JOIN asof_node_memory_MemAvailable_bytes b ON a.labels = b.labels AND a.t = b.t
"""

ACTIVE_CONNECTIONS_SQL = rf"""
WITH {LABELLED_SAMPLES_CTE}, {sample_at_steps_sql('pg_stat_database_numbackends')}
SELECT make_timestamp(t) AS step, sum(value) AS value FROM asof_pg_stat_database_numbackends GROUP BY t
"""

CACHE_HIT_RATIO_SQL = rf"""
WITH {LABELLED_SAMPLES_CTE}, {counter_rate_sql('pg_stat_database_blks_hit', 300)}, {counter_rate_sql('pg_stat_database_blks_read', 300)},
h AS (SELECT t, sum(value) AS v FROM rate_pg_stat_database_blks_hit GROUP BY t),
r AS (SELECT t, sum(value) AS v FROM rate_pg_stat_database_blks_read GROUP BY t)
SELECT make_timestamp(h.t) AS step, CASE WHEN h.v + r.v = 0 THEN NULL ELSE h.v / (h.v + r.v) END AS value
FROM h JOIN r ON h.t = r.t
"""

TRANSACTIONS_PER_SEC_SQL = rf"""
WITH {LABELLED_SAMPLES_CTE}, {counter_rate_sql('pg_stat_database_xact_commit', 60)}, {counter_rate_sql('pg_stat_database_xact_rollback', 60)}
SELECT make_timestamp(c.t) AS step, sum(c.value + r.value) AS value
FROM rate_pg_stat_database_xact_commit c JOIN rate_pg_stat_database_xact_rollback r ON c.labels = r.labels AND c.t = r.t
GROUP BY c.t
"""

DISK_IO_BYTES_PER_SEC_SQL = rf"""
WITH {LABELLED_SAMPLES_CTE}, {counter_rate_sql('node_disk_read_bytes_total', 60)}, {counter_rate_sql('node_disk_written_bytes_total', 60)}
SELECT regexp_extract(a.labels, 'job="((?:[^"\\]|\\.)*)"', 1) AS job,
       regexp_extract(a.labels, 'instance="((?:[^"\\]|\\.)*)"', 1) AS instance,
       regexp_extract(a.labels, 'device="((?:[^"\\]|\\.)*)"', 1) AS device,
       make_timestamp(a.t) AS step, a.value + b.value AS value
FROM rate_node_disk_read_bytes_total a JOIN rate_node_disk_written_bytes_total b ON a.labels = b.labels AND a.t = b.t
"""

# Statement series: one sample per snapshot and counter, labelled by statement.
STATEMENT_SERIES_CTE = r"""
snaps AS (SELECT DISTINCT ON (ts, target, queryid, dbid) * FROM statement_snapshots),
stmt AS (
  SELECT 'pg_stat_statements_' || k AS metric,
         'dbid="' || CAST(dbid AS VARCHAR) || '",instance="' || replace(replace(replace(target, '\', '\\'), '"', '\"'), chr(10), '\n')
         || '",job="postgres",query_text="' || replace(replace(replace(query, '\', '\\'), '"', '\"'), chr(10), '\n')
         || '",queryid="' || CAST(queryid AS VARCHAR) || '"' AS labels,
         query, epoch_us(ts) AS tu, v AS value
  FROM snaps
  CROSS JOIN LATERAL (VALUES ('calls', CAST(calls AS DOUBLE)), ('total_time', total_time), ('rows', CAST(rows AS DOUBLE)),
                             ('shared_blks_hit', CAST(shared_blks_hit AS DOUBLE)),
                             ('shared_blks_read', CAST(shared_blks_read AS DOUBLE))) AS c(k, v))
"""

STATEMENT_METRICS_SQL = rf"""
WITH {STATEMENT_SERIES_CTE}
SELECT metric, labels, make_timestamptz(tu) AS ts, value FROM stmt
"""

AVG_QUERY_TIME_MS_SQL = rf"""
WITH {STATEMENT_SERIES_CTE}, {counter_rate_sql('pg_stat_statements_total_time', 300, 'stmt')}, {counter_rate_sql('pg_stat_statements_calls', 300, 'stmt')},
s AS (SELECT t, sum(value) AS v FROM rate_pg_stat_statements_total_time GROUP BY t),
c AS (SELECT t, sum(value) AS v FROM rate_pg_stat_statements_calls GROUP BY t)
SELECT make_timestamp(s.t) AS step, CASE WHEN c.v = 0 THEN NULL ELSE s.v / c.v END AS value FROM s JOIN c ON s.t = c.t
"""

TOP_QUERIES_BY_TIME_SQL = rf"""
WITH {STATEMENT_SERIES_CTE}, {counter_rate_sql('pg_stat_statements_total_time', 300, 'stmt')},
per_text AS (
  SELECT regexp_extract(labels, 'query_text="((?:[^"\\]|\\.)*)"', 1) AS qt, t, sum(value) AS value
  FROM rate_pg_stat_statements_total_time GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY t ORDER BY value DESC, qt) AS rank FROM per_text WHERE NOT isnan(value))
SELECT make_timestamp(t) AS step, CAST(rank AS INTEGER) AS rank,
       replace(replace(replace(qt, '\n', chr(10)), '\"', '"'), '\\', '\') AS query_text, value
FROM ranked WHERE rank <= 10
"""

SELECT_SERIES_SQL = rf"""
WITH {LABELLED_SAMPLES_CTE}
SELECT metric, labels, make_timestamp(tu) AS ts, value FROM samples
WHERE metric = 'node_cpu_seconds_total' AND list_contains(regexp_extract_all(labels, '[a-zA-Z_][a-zA-Z0-9_]*="(?:[^"\\]|\\.)*"'), 'mode="idle"')
"""

SERIES_CARDINALITY_SQL = rf"""
WITH {LABELLED_SAMPLES_CTE}
SELECT metric, CAST(count(DISTINCT labels) AS BIGINT) AS series, CAST(count(*) AS BIGINT) AS samples,
       make_timestamp(min(tu)) AS first_ts, make_timestamp(max(tu)) AS last_ts
FROM samples GROUP BY metric
"""

LOAD_SAMPLES_TABLE_SQL = rf"""
WITH {LABELLED_SAMPLES_CTE}
SELECT metric, CAST(make_timestamp(tu) AS DATE) AS day, CAST(count(*) AS BIGINT) AS samples FROM samples GROUP BY 1, 2
"""

COUNTER_RESETS_SQL = rf"""
WITH {LABELLED_SAMPLES_CTE},
d AS (
  SELECT metric, labels, tu, value, lag(value) OVER (PARTITION BY metric, labels ORDER BY tu) AS before
  FROM (SELECT metric, labels, tu, value FROM samples
        WHERE ends_with(metric, '_total') OR metric IN ('pg_stat_database_blks_hit', 'pg_stat_database_blks_read',
                                                 'pg_stat_database_xact_commit', 'pg_stat_database_xact_rollback')
        UNION ALL SELECT metric, labels, epoch_us(ts), value FROM ({STATEMENT_METRICS_SQL})))
SELECT metric, labels, make_timestamp(tu) AS ts, before, value AS after FROM d WHERE value < before
"""
