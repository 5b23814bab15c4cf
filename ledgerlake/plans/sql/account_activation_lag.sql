-- Days from opening to first resolvable transaction, accounts opened since 2024-01-01.
, cur AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY _record_valid_from DESC NULLS LAST) AS _k FROM silver_acc
), firsts AS (
    SELECT account_id, min(transaction_date) AS first_transaction_date FROM silver_txn
    WHERE _is_resolvable AND transaction_date IS NOT NULL GROUP BY account_id
)
SELECT c.account_id, c.open_date, f.first_transaction_date,
       CAST(f.first_transaction_date - c.open_date AS INTEGER) AS days_to_first
FROM cur c LEFT JOIN firsts f ON c.account_id = f.account_id
WHERE c._k = 1 AND c.open_date >= DATE '2024-01-01'
