-- Deliveries contributing to each transaction date.
, r AS (SELECT transaction_date, date FROM silver_txn WHERE _is_resolvable AND transaction_date IS NOT NULL),
  f AS (SELECT transaction_date, min(date) AS first_delivery_date FROM r GROUP BY transaction_date)
SELECT r.transaction_date, f.first_delivery_date, max(r.date) AS last_delivery_date,
       CAST(count(DISTINCT r.date) AS BIGINT) AS deliveries, CAST(count(DISTINCT r.date) - 1 AS BIGINT) AS restatements,
       CAST(count(*) FILTER (WHERE r.date > f.first_delivery_date) AS BIGINT) AS rows_after_first
FROM r JOIN f ON r.transaction_date = f.transaction_date
GROUP BY r.transaction_date, f.first_delivery_date
