-- Ids delivered in more than one record.
, r AS (
    SELECT *, TRY_CAST(regexp_extract(delivery_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS dd,
           (coalesce(account_id, ''), coalesce(transaction_date, ''), coalesce(amount, ''), coalesce(transaction_code, ''),
            coalesce(merchant_name, ''), coalesce(channel, '')) AS payload
    FROM txn_records
)
SELECT transaction_id, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT payload) AS BIGINT) AS distinct_payloads,
       CAST(count(DISTINCT delivery_file) AS BIGINT) AS files,
       arg_min(delivery_file, (dd, delivery_file)) AS first_file, arg_max(delivery_file, (dd, delivery_file)) AS last_file,
       CASE WHEN count(DISTINCT payload) = 1 THEN 'resent' ELSE 'conflict' END AS kind
FROM r GROUP BY transaction_id HAVING count(*) >= 2
