-- Quality scores per delivered transaction file.
, codes AS (SELECT DISTINCT transaction_code FROM code_records),
  f AS (
    SELECT t.delivery_file, t.transaction_id,
        NOT coalesce(regexp_matches(t.transaction_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})$')
            AND TRY_CAST(replace(t.transaction_date, '/', '-') AS DATE) IS NOT NULL, FALSE) AS bad_date,
        NOT coalesce(regexp_matches(t.amount, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
            OR regexp_matches(t.amount, '^\s*[+-]?(?i:nan)\s*$'), FALSE) AS bad_amount,
        c.transaction_code IS NULL AS unknown_code,
        NOT coalesce(t.channel IN ('ONLINE', 'IN_STORE', 'PHONE', 'ATM'), FALSE) AS odd_channel,
        t.merchant_name IS NULL OR t.channel IS NULL AS short
    FROM txn_records t LEFT JOIN codes c ON t.transaction_code = c.transaction_code
), rep AS (
    SELECT *, count(*) OVER (PARTITION BY delivery_file, transaction_id) AS n FROM f
), s AS (
    SELECT delivery_file AS file_name, count(*) AS records,
           count(*) FILTER (WHERE bad_date) AS bad_date, count(*) FILTER (WHERE bad_amount) AS bad_amount,
           count(*) FILTER (WHERE unknown_code) AS unknown_code, count(*) FILTER (WHERE odd_channel) AS odd_channel,
           count(*) FILTER (WHERE short) AS short_records, count(*) FILTER (WHERE n > 1) AS repeated_ids,
           count(*) FILTER (WHERE NOT (bad_date OR bad_amount OR unknown_code OR odd_channel OR short)) AS clean
    FROM rep GROUP BY 1
)
SELECT l.file_name,
       CAST(coalesce(records, 0) AS BIGINT) AS records, CAST(coalesce(bad_date, 0) AS BIGINT) AS bad_date,
       CAST(coalesce(bad_amount, 0) AS BIGINT) AS bad_amount, CAST(coalesce(unknown_code, 0) AS BIGINT) AS unknown_code,
       CAST(coalesce(odd_channel, 0) AS BIGINT) AS odd_channel, CAST(coalesce(short_records, 0) AS BIGINT) AS short_records,
       CAST(coalesce(repeated_ids, 0) AS BIGINT) AS repeated_ids, CAST(coalesce(clean, 0) AS BIGINT) AS clean
FROM landing_files l LEFT JOIN s ON l.file_name = s.file_name WHERE l.entity = 'transactions'
