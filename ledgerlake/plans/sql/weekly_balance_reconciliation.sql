-- Weekly balance movement against net signed flow.
, w AS (
    SELECT account_id, CAST(date_trunc('week', transaction_date) AS DATE) AS week_start_date,
           CAST(coalesce(sum(_money), 0) AS DOUBLE) AS net_flow
    FROM silver_txn WHERE _is_resolvable AND transaction_date IS NOT NULL GROUP BY 1, 2
), b AS (
    SELECT w.*,
        (SELECT a.current_balance FROM silver_acc a WHERE a.account_id = w.account_id
            AND a._record_valid_from <= CAST(w.week_start_date + INTERVAL 6 DAY AS DATE) ORDER BY a._record_valid_from DESC LIMIT 1) AS closing_balance,
        (SELECT a.current_balance FROM silver_acc a WHERE a.account_id = w.account_id
            AND a._record_valid_from <= CAST(w.week_start_date - INTERVAL 1 DAY AS DATE) ORDER BY a._record_valid_from DESC LIMIT 1) AS previous_closing
    FROM w
)
SELECT account_id, week_start_date, closing_balance, previous_closing, closing_balance - previous_closing AS balance_change,
       net_flow, closing_balance - previous_closing + net_flow AS gap
FROM b
