-- Daily and running net per account.
, d AS (
    SELECT account_id, transaction_date, CAST(count(*) AS BIGINT) AS rows, coalesce(sum(_money), 0) AS day_net
    FROM silver_txn WHERE _is_resolvable AND transaction_date IS NOT NULL GROUP BY account_id, transaction_date
)
SELECT account_id, transaction_date, rows, CAST(day_net AS DOUBLE) AS day_net,
       CAST(sum(day_net) OVER (PARTITION BY account_id ORDER BY transaction_date) AS DOUBLE) AS running_net
FROM d
