-- Longest idle run between active days per account.
, days AS (
    SELECT DISTINCT account_id, transaction_date FROM silver_txn WHERE _is_resolvable AND transaction_date IS NOT NULL
), g AS (
    SELECT account_id, lag(transaction_date) OVER (PARTITION BY account_id ORDER BY transaction_date) AS p, transaction_date AS c FROM days
), ranked AS (
    SELECT account_id, p, c, c - p AS gap,
           row_number() OVER (PARTITION BY account_id ORDER BY c - p DESC, p ASC) AS k
    FROM g WHERE p IS NOT NULL
), counts AS (SELECT account_id, count(*) AS n FROM days GROUP BY account_id)
SELECT r.account_id, CAST(n.n AS BIGINT) AS active_days, CAST(r.gap AS INTEGER) AS longest_gap_days, r.p AS gap_start, r.c AS gap_end
FROM ranked r JOIN counts n ON r.account_id = n.account_id WHERE r.k = 1
