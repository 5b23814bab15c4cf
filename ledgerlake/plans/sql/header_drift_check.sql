-- Landed headers against each entity's expected columns.
, e AS (
    SELECT file_name, entity, string_split(header, ',') AS h,
        CASE entity
            WHEN 'transactions' THEN ['transaction_id', 'account_id', 'transaction_date', 'amount', 'transaction_code', 'merchant_name', 'channel']
            WHEN 'accounts' THEN ['account_id', 'customer_name', 'account_status', 'credit_limit', 'current_balance', 'open_date', 'billing_cycle_start', 'billing_cycle_end']
            WHEN 'transaction_codes' THEN ['transaction_code', 'description', 'debit_credit_indicator', 'transaction_type', 'affects_balance']
        END AS x
    FROM landing_files
), c AS (
    SELECT file_name, entity, list_filter(x, lambda v: NOT list_contains(h, v)) AS missing_columns,
           list_filter(h, lambda v: NOT list_contains(x, v)) AS extra_columns,
           list_filter(h, lambda v: list_contains(x, v)) <> list_filter(x, lambda v: list_contains(h, v)) AS reordered
    FROM e
)
SELECT *, len(missing_columns) = 0 AND NOT reordered AS ok FROM c
