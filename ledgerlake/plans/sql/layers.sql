-- Deliveries and what is known about them, for every report statement to continue.
-- Numbers, dates and money are read from text once, in one list per table, with the
-- same rule for each field.  Stamps use the fixed report run id and instant.
WITH stamp AS (
    SELECT TIMESTAMP '2024-04-01 00:00:00' AS _ingested_at, 'ledgerlake-report' AS _pipeline_run_id
),
bronze_codes AS (
    SELECT r.record_no AS _source_row_number, coalesce(r.transaction_code, '') AS transaction_code,
           coalesce(r.description, '') AS description, coalesce(r.debit_credit_indicator, '') AS debit_credit_indicator,
           coalesce(r.transaction_type, '') AS transaction_type, coalesce(r.affects_balance, '') AS affects_balance,
           r.delivery_file AS _source_file, stamp.*
    FROM code_records r, stamp
),
bronze_transactions AS (
    SELECT r.record_no AS _source_row_number, r.transaction_id, r.account_id, coalesce(r.transaction_date, '') AS transaction_date,
           coalesce(r.amount, '') AS amount, coalesce(r.transaction_code, '') AS transaction_code,
           coalesce(r.merchant_name, '') AS merchant_name, coalesce(r.channel, '') AS channel,
           r.delivery_file AS _source_file, stamp.*,
           TRY_CAST(regexp_extract(r.delivery_file, '\d{4}-\d{2}-\d{2}') AS DATE) AS date
    FROM txn_records r, stamp
),
-- Money text: digits with at most one point and an exponent; NaN is a value of its own.
typed_transactions AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(transaction_date, '\d{4}(-\d\d-|/\d\d/)\d\d')
             THEN TRY_CAST(translate(transaction_date, '/', '-') AS DATE) END AS transaction_date,
        CASE WHEN regexp_full_match(amount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(amount, E' \t\n\r') AS DOUBLE)
             WHEN regexp_full_match(amount, '\s*[+-]?(?i:nan)\s*') THEN 'nan'::DOUBLE END AS amount)
    FROM bronze_transactions
),
-- Each code entry says which way its transactions count.
code_effects AS (
    SELECT transaction_code, transaction_type, debit_credit_indicator AS _indicator,
           map {'CR': 1, 'DR': -1}[debit_credit_indicator] AS direction
    FROM bronze_codes
),
resolved AS (
    SELECT t.*, transaction_type, _indicator, amount * direction AS _signed_amount, TRUE AS _is_resolvable
    FROM typed_transactions t JOIN code_effects USING (transaction_code)
),
silver_txn AS (
    SELECT *, CASE WHEN isfinite(_signed_amount) THEN TRY_CAST(_signed_amount AS DECIMAL(38, 4)) END AS _money
    FROM (
        FROM resolved
        UNION ALL BY NAME
        SELECT *, FALSE AS _is_resolvable FROM typed_transactions
        WHERE transaction_code NOT IN (SELECT transaction_code FROM code_effects)
    )
),
bronze_accounts AS (
    SELECT r.record_no AS _source_row_number, r.segment, r.account_id, coalesce(r.customer_name, '') AS customer_name,
           coalesce(r.account_status, '') AS account_status, coalesce(r.credit_limit, '') AS credit_limit,
           coalesce(r.current_balance, '') AS current_balance, coalesce(r.open_date, '') AS open_date,
           coalesce(r.billing_cycle_start, '') AS billing_cycle_start, coalesce(r.billing_cycle_end, '') AS billing_cycle_end,
           r.delivery_file AS _source_file, stamp.*
    FROM account_records r, stamp
),
-- An account's version of a day is whatever its day's file said last.
account_versions AS (
    SELECT TRY_CAST(regexp_extract(_source_file, '\d{4}-\d{2}-\d{2}') AS DATE) AS _record_valid_from,
           max_by(a, {'n': _source_row_number, 'f': _source_file}) AS said
    FROM bronze_accounts a
    GROUP BY account_id, _record_valid_from
),
silver_acc AS (
    SELECT said.account_id, said.customer_name, said.account_status, numbers[1]::DOUBLE AS credit_limit, numbers[2]::DOUBLE AS current_balance,
           CASE WHEN regexp_full_match(said.open_date, '\d{4}(-\d\d-|/\d\d/)\d\d')
                THEN TRY_CAST(translate(said.open_date, '/', '-') AS DATE) END AS open_date,
           TRY_CAST(round(TRY_CAST(numbers[3] AS DECIMAL(38, 9))) AS INTEGER) AS billing_cycle_start,
           TRY_CAST(round(TRY_CAST(numbers[4] AS DECIMAL(38, 9))) AS INTEGER) AS billing_cycle_end,
           _record_valid_from, said._source_file, said._ingested_at, said._pipeline_run_id
    FROM (
        SELECT *, [CASE WHEN regexp_full_match(x, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(x, E' \t\n\r') END
                   FOR x IN [said.credit_limit, said.current_balance, said.billing_cycle_start, said.billing_cycle_end]] AS numbers
        FROM account_versions
    )
)
