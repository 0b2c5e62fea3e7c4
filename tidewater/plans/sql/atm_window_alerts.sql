-- Accounts with three or more withdrawals above 1000 in one 30-second window (DuckDB).
WITH messages AS (
    SELECT DISTINCT ON (msg_seq) msg_seq, value FROM atm_feed
),
fields AS (
    SELECT msg_seq, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM messages
),
trimmed AS (
    SELECT msg_seq, len(f) AS n,
           list_transform(f, lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS t
    FROM fields
),
typed AS (
    SELECT n, t[2] AS account_id,
           CASE WHEN regexp_full_match(t[3], '[+-]?[0-9]+') THEN TRY_CAST(t[3] AS BIGINT) END AS ts_ms,
           CASE
               WHEN NOT regexp_full_match(t[4], '[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)') THEN NULL
               WHEN t[4] IN ('NaN', '+NaN', '-NaN') THEN 'nan'::DOUBLE
               WHEN t[4] IN ('Infinity', '+Infinity') THEN 'inf'::DOUBLE
               WHEN t[4] = '-Infinity' THEN '-inf'::DOUBLE
               ELSE TRY_CAST(t[4] AS DOUBLE)
           END AS amount
    FROM trimmed
),
above AS (
    SELECT account_id, ts_ms - ((ts_ms % 30000) + 30000) % 30000 AS window_start_ms, amount
    FROM typed
    WHERE n >= 6 AND ts_ms IS NOT NULL AND amount > 1000 AND NOT isnan(amount)
),
windows AS (
    SELECT account_id, window_start_ms, count(*) AS alert_count,
           CASE WHEN bool_or(isinf(amount)) THEN 'inf'::DOUBLE
                ELSE sum(TRY_CAST(amount::VARCHAR AS DECIMAL(38, 18)))::DOUBLE END AS total
    FROM above
    GROUP BY account_id, window_start_ms
    HAVING count(*) >= 3
)
SELECT account_id,
       epoch_ms(window_start_ms) AS window_start,
       epoch_ms(window_start_ms + 30000) AS window_end,
       alert_count, total,
       '[ALERT] Account: ' || account_id || ' | Count: ' || alert_count || ', Total: ' ||
           CASE WHEN isinf(total) THEN 'Infinity' ELSE total::VARCHAR END AS message
FROM windows
