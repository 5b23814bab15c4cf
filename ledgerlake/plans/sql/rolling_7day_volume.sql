-- Trailing seven-day volume per date with rows.
, d AS (
    SELECT transaction_date, count(*) AS n, coalesce(sum(_money), 0) AS net
    FROM silver_txn WHERE _is_resolvable AND transaction_date IS NOT NULL GROUP BY transaction_date
)
SELECT a.transaction_date, CAST(sum(b.n) AS BIGINT) AS rows_7d, CAST(sum(b.net) AS DOUBLE) AS net_7d,
       CAST(count(*) AS INTEGER) AS days_with_rows
FROM d a JOIN d b ON b.transaction_date BETWEEN a.transaction_date - INTERVAL 6 DAY AND a.transaction_date
GROUP BY a.transaction_date
