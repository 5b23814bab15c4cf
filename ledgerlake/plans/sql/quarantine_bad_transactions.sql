-- Records failing typing, signing or resolution, with reasons in fixed order.
, flagged AS (
    SELECT _source_file, _source_row_number, transaction_id, transaction_code,
        bool_or(transaction_date IS NULL) AS bad_date,
        bool_or(amount IS NULL OR isnan(amount)) AS bad_amount,
        bool_or(NOT _is_resolvable) AS unknown_code,
        bool_or(_is_resolvable AND amount IS NOT NULL AND _signed_amount IS NULL) AS no_sign
    FROM silver_txn GROUP BY _source_file, _source_row_number, transaction_id, transaction_code
), raw AS (SELECT DISTINCT _source_file, _source_row_number, transaction_date, amount FROM bronze_transactions)
SELECT f._source_file, f._source_row_number, f.transaction_id, f.transaction_code,
       r.transaction_date AS raw_transaction_date, r.amount AS raw_amount,
       list_filter([CASE WHEN bad_date THEN 'bad_date' END, CASE WHEN bad_amount THEN 'bad_amount' END,
                    CASE WHEN unknown_code THEN 'unknown_code' END, CASE WHEN no_sign THEN 'no_sign' END], lambda x: x IS NOT NULL) AS reasons
FROM flagged f JOIN raw r ON f._source_file = r._source_file AND f._source_row_number = r._source_row_number
WHERE bad_date OR bad_amount OR unknown_code OR no_sign
