-- Accounts with transactions but no account record.
, o AS (SELECT * FROM txn_records t WHERE NOT EXISTS (SELECT 1 FROM account_records a WHERE a.account_id = t.account_id)),
  p AS (
    SELECT *, CASE WHEN regexp_matches(amount, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                   THEN CAST(regexp_extract(amount, '^\s*([^\s]+)\s*$', 1) AS DOUBLE) END AS amt
    FROM o
)
SELECT account_id, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT transaction_id) AS BIGINT) AS transaction_ids,
       min(TRY_CAST(regexp_extract(delivery_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)) AS first_delivery_date,
       max(TRY_CAST(regexp_extract(delivery_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)) AS last_delivery_date,
       sum(amt) AS amount_total
FROM p GROUP BY account_id
