-- Bronze against silver rows per delivery date with a transaction file.
, dates AS (
    SELECT DISTINCT TRY_CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS delivery_date
    FROM landing_files WHERE entity = 'transactions'
), mult AS (SELECT transaction_code, count(*) AS entries FROM bronze_codes GROUP BY 1),
  b AS (
    SELECT t.date AS delivery_date, count(*) AS bronze_rows, count(*) FILTER (WHERE m.entries >= 2) AS multiplied_records
    FROM bronze_transactions t LEFT JOIN mult m ON t.transaction_code = m.transaction_code GROUP BY 1
), s AS (SELECT date AS delivery_date, count(*) AS silver_rows FROM silver_txn GROUP BY 1)
SELECT d.delivery_date, CAST(coalesce(b.bronze_rows, 0) AS BIGINT) AS bronze_rows, CAST(coalesce(s.silver_rows, 0) AS BIGINT) AS silver_rows,
       CAST(coalesce(s.silver_rows, 0) - coalesce(b.bronze_rows, 0) AS BIGINT) AS extra_rows,
       CAST(coalesce(b.multiplied_records, 0) AS BIGINT) AS multiplied_records,
       coalesce(s.silver_rows, 0) = coalesce(b.bronze_rows, 0) AS ok
FROM dates d LEFT JOIN b ON d.delivery_date = b.delivery_date LEFT JOIN s ON d.delivery_date = s.delivery_date
