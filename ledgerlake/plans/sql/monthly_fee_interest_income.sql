-- Monthly fee and interest income.
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       CAST(-coalesce(sum(_money) FILTER (WHERE transaction_type = 'FEE'), 0) AS DOUBLE) AS fee_income,
       CAST(-coalesce(sum(_money) FILTER (WHERE transaction_type = 'INTEREST'), 0) AS DOUBLE) AS interest_income,
       CAST(-coalesce(sum(_money) FILTER (WHERE transaction_type = 'CASH_ADVANCE'), 0) AS DOUBLE) AS cash_advance_volume,
       CAST(count(DISTINCT account_id) FILTER (WHERE transaction_type IN ('FEE', 'INTEREST')) AS BIGINT) AS accounts_charged
FROM silver_txn WHERE _is_resolvable AND transaction_date IS NOT NULL
GROUP BY 1
