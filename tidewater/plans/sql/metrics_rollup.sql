-- Sum, mean and maximum of each operator metric over its subtasks' latest values (DuckDB).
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
SELECT job_id, operator_id, description, metric, count(v) AS n_subtasks,
       sum(v) AS value_sum, avg(v) AS value_avg, max(v) AS value_max
FROM valued
GROUP BY ALL
