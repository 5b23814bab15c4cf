-- Monthly statement per account with balances at the month's bounds.
, m AS (
    SELECT account_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
        CAST(count(*) FILTER (WHERE transaction_type = 'PURCHASE') AS BIGINT) AS purchases,
        CAST(CASE WHEN count(*) FILTER (WHERE transaction_type = 'PURCHASE') = 0 THEN 0 ELSE sum(_money) FILTER (WHERE transaction_type = 'PURCHASE') END AS DOUBLE) AS purchase_total,
        CAST(CASE WHEN count(*) FILTER (WHERE transaction_type = 'PAYMENT') = 0 THEN 0 ELSE sum(_money) FILTER (WHERE transaction_type = 'PAYMENT') END AS DOUBLE) AS payment_total,
        CAST(CASE WHEN count(*) FILTER (WHERE transaction_type = 'FEE') = 0 THEN 0 ELSE sum(_money) FILTER (WHERE transaction_type = 'FEE') END AS DOUBLE) AS fee_total,
        CAST(CASE WHEN count(*) FILTER (WHERE transaction_type = 'INTEREST') = 0 THEN 0 ELSE sum(_money) FILTER (WHERE transaction_type = 'INTEREST') END AS DOUBLE) AS interest_total,
        CAST(CASE WHEN count(*) FILTER (WHERE transaction_type IS NULL OR transaction_type NOT IN ('PURCHASE', 'PAYMENT', 'FEE', 'INTEREST')) = 0 THEN 0
             ELSE sum(_money) FILTER (WHERE transaction_type IS NULL OR transaction_type NOT IN ('PURCHASE', 'PAYMENT', 'FEE', 'INTEREST')) END AS DOUBLE) AS other_total,
        CAST(sum(_money) AS DOUBLE) AS net_total
    FROM silver_txn WHERE _is_resolvable AND transaction_date IS NOT NULL GROUP BY 1, 2
)
SELECT m.*,
    (SELECT a.current_balance FROM silver_acc a WHERE a.account_id = m.account_id
        AND a._record_valid_from <= CAST(m.month - INTERVAL 1 DAY AS DATE) ORDER BY a._record_valid_from DESC LIMIT 1) AS opening_balance,
    (SELECT a.current_balance FROM silver_acc a WHERE a.account_id = m.account_id
        AND a._record_valid_from <= last_day(m.month) ORDER BY a._record_valid_from DESC LIMIT 1) AS closing_balance
FROM m
