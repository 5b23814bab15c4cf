-- Lifetime activity per account.
SELECT account_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       CAST(count(DISTINCT transaction_date) AS BIGINT) AS active_days, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(_money) AS DOUBLE) AS net_signed,
       CAST(count(*) FILTER (WHERE transaction_type = 'PURCHASE') AS BIGINT) AS purchases
FROM silver_txn WHERE _is_resolvable GROUP BY account_id
