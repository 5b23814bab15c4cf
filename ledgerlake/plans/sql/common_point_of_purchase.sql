-- Customers of each merchant, and those with a chargeback within 30 days of buying there.
, named AS (
    SELECT DISTINCT account_id, transaction_date, transaction_type,
           upper(regexp_replace(regexp_replace(merchant_name, '\s+', ' ', 'g'), '^ | $', '', 'g')) AS merchant
    FROM silver_txn WHERE _is_resolvable AND transaction_date IS NOT NULL
), bought AS (
    SELECT account_id, merchant, EXISTS (
        SELECT 1 FROM named c WHERE c.transaction_type = 'CHARGEBACK' AND c.account_id = p.account_id
        AND c.transaction_date - p.transaction_date BETWEEN 0 AND 30) AS hit
    FROM named p WHERE transaction_type = 'PURCHASE' AND merchant <> ''
), overall AS (
    SELECT count(DISTINCT account_id) FILTER (WHERE hit) / count(DISTINCT account_id) AS rate FROM bought
), rated AS (
    SELECT merchant, count(DISTINCT account_id) AS accounts, count(DISTINCT account_id) FILTER (WHERE hit) AS hit_accounts
    FROM bought GROUP BY merchant
)
SELECT merchant, accounts, hit_accounts, hit_accounts / accounts AS hit_rate, hit_accounts / accounts / nullif(rate, 0) AS lift
FROM rated, overall
