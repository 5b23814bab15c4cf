-- Newest version on or before 2024-02-15.
, e AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY _record_valid_from DESC) AS k
    FROM silver_acc
    WHERE account_id IS NOT NULL AND _record_valid_from IS NOT NULL AND _record_valid_from <= DATE '2024-02-15'
)
SELECT account_id, _record_valid_from AS valid_from, account_status, credit_limit, current_balance FROM e WHERE k = 1
