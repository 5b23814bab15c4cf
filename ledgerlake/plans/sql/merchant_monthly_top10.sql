-- Top ten merchants by purchase spend per month.
, p AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
           upper(regexp_replace(regexp_replace(merchant_name, '\s+', ' ', 'g'), '^ | $', '', 'g')) AS merchant, _money
    FROM silver_txn WHERE _is_resolvable AND transaction_date IS NOT NULL AND transaction_type = 'PURCHASE'
), s AS (
    SELECT month, merchant, -coalesce(sum(_money), 0) AS spend, CAST(count(*) AS BIGINT) AS purchases
    FROM p WHERE merchant IS NOT NULL AND merchant <> '' GROUP BY month, merchant
), r AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY spend DESC, merchant ASC) AS rank FROM s
)
SELECT month, CAST(rank AS INTEGER) AS rank, merchant, CAST(spend AS DOUBLE) AS spend, purchases FROM r WHERE rank <= 10
