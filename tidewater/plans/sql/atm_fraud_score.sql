-- Large ATM transactions with the built-in fraud score, rounded half-even to four places (DuckDB).
WITH messages AS (
    SELECT DISTINCT ON (msg_seq) msg_seq, arrival_ts, value FROM atm_feed
),
fields AS (
    SELECT msg_seq, arrival_ts, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM messages
),
trimmed AS (
    SELECT msg_seq, arrival_ts, len(f) AS n,
           list_transform(f, lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS t
    FROM fields
),
typed AS (
    SELECT msg_seq, arrival_ts, n,
           t[1] AS transaction_id, t[2] AS account_id, t[5] AS location, t[6] AS atm_id,
           CASE WHEN regexp_full_match(t[3], '[+-]?[0-9]+') THEN TRY_CAST(t[3] AS BIGINT) END AS ts_ms,
           CASE
               WHEN NOT regexp_full_match(t[4], '[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)') THEN NULL
               WHEN t[4] IN ('NaN', '+NaN', '-NaN') THEN 'nan'::DOUBLE
               WHEN t[4] IN ('Infinity', '+Infinity') THEN 'inf'::DOUBLE
               WHEN t[4] = '-Infinity' THEN '-inf'::DOUBLE
               ELSE TRY_CAST(t[4] AS DOUBLE)
           END AS amount
    FROM trimmed
)
SELECT msg_seq, arrival_ts, transaction_id, account_id, ts_ms, amount, location, atm_id,
       printf('%.4f', least(greatest((amount - 1000) / 4000, 0.0), 1.0))::DOUBLE AS fraud_score
FROM typed
WHERE n >= 6 AND ts_ms IS NOT NULL AND amount IS NOT NULL AND amount >= 1000 AND NOT isnan(amount)
