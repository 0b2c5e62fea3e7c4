-- One row per operator with its six load figures from the subtasks' latest values (DuckDB).
WITH latest AS (
    SELECT job_id, operator_id, description, subtask, metric, value AS raw
    FROM metric_samples
    QUALIFY row_number() OVER (PARTITION BY job_id, operator_id, description, subtask, metric
                               ORDER BY sample_ts DESC) = 1
),
valued AS (
    SELECT *, CASE WHEN regexp_full_match(trim(raw), '[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
                   THEN CASE WHEN lower(regexp_replace(trim(raw), '^[+-]', '')) = 'nan' THEN 'nan'::DOUBLE
                             ELSE TRY_CAST(trim(raw) AS DOUBLE) END END AS v
    FROM latest
)
SELECT job_id, operator_id, description,
       sum(v) FILTER (WHERE metric = 'numRecordsInPerSecond') AS records_in_per_s,
       sum(v) FILTER (WHERE metric = 'numRecordsOutPerSecond') AS records_out_per_s,
       avg(v) FILTER (WHERE metric = 'busyTimeMsPerSecond') AS busy_ms_per_s,
       avg(v) FILTER (WHERE metric = 'idleTimeMsPerSecond') AS idle_ms_per_s,
       avg(v) FILTER (WHERE metric = 'mailboxLatencyMs_mean') AS mailbox_latency_ms,
       avg(v) FILTER (WHERE metric = 'backPressuredTimeMsPerSecond') AS backpressured_ms_per_s
FROM valued
GROUP BY ALL
