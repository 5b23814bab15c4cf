-- Codes matching no code-list entry.
, codes AS (SELECT DISTINCT transaction_code FROM code_records),
  u AS (SELECT * FROM txn_records t WHERE NOT EXISTS (SELECT 1 FROM codes c WHERE c.transaction_code = t.transaction_code)),
  g AS (
    SELECT transaction_code, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT account_id) AS BIGINT) AS accounts,
           min(TRY_CAST(regexp_extract(delivery_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)) AS first_delivery_date,
           max(TRY_CAST(regexp_extract(delivery_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)) AS last_delivery_date
    FROM u GROUP BY transaction_code
)
SELECT g.*, c.transaction_code AS near_match FROM g LEFT JOIN codes c ON upper(trim(g.transaction_code)) = c.transaction_code
