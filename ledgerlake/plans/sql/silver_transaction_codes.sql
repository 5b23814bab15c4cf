-- The code list with a strict affects_balance flag.
SELECT transaction_code, description, debit_credit_indicator, transaction_type,
       CASE lower(affects_balance) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS affects_balance,
       _source_file, _ingested_at, _pipeline_run_id
FROM bronze_codes
