-- Totals per billing statement, cycle taken from the version in force on each day.
, r AS (
    SELECT t.*,
        (SELECT a.billing_cycle_end FROM silver_acc a WHERE a.account_id = t.account_id
            AND a._record_valid_from <= t.transaction_date ORDER BY a._record_valid_from DESC LIMIT 1) AS e
    FROM silver_txn t WHERE t._is_resolvable AND t.transaction_date IS NOT NULL
), c AS (
    SELECT *,
        CAST(date_trunc('month', transaction_date) AS DATE) AS m0,
        CAST(date_trunc('month', transaction_date) + INTERVAL 1 MONTH AS DATE) AS m1
    FROM r WHERE e BETWEEN 1 AND 31
), ends AS (
    SELECT *,
        CASE WHEN CAST(m0 + to_days(least(e, day(last_day(m0))) - 1) AS DATE) >= transaction_date
             THEN CAST(m0 + to_days(least(e, day(last_day(m0))) - 1) AS DATE)
             ELSE CAST(m1 + to_days(least(e, day(last_day(m1))) - 1) AS DATE) END AS cycle_end
    FROM c
), starts AS (
    SELECT *, CAST(date_trunc('month', cycle_end) - INTERVAL 1 MONTH AS DATE) AS pm FROM ends
)
SELECT account_id, cycle_end,
       min(CAST(pm + to_days(least(e, day(last_day(pm)))) AS DATE)) AS cycle_start,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(coalesce(sum(_money) FILTER (WHERE transaction_type = 'PURCHASE'), 0) AS DOUBLE) AS purchase_total,
       CAST(coalesce(sum(_money) FILTER (WHERE transaction_type = 'PAYMENT'), 0) AS DOUBLE) AS payment_total,
       CAST(coalesce(sum(_money), 0) AS DOUBLE) AS net_total
FROM starts GROUP BY account_id, cycle_end
