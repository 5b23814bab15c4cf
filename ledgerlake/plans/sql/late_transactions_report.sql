-- Lag of transaction dates behind delivery dates, bucketed.
, r AS (
    SELECT TRY_CAST(regexp_extract(delivery_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS delivery_date,
           CASE WHEN regexp_matches(transaction_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})$')
                THEN TRY_CAST(replace(transaction_date, '/', '-') AS DATE) END AS td
    FROM txn_records
), l AS (SELECT delivery_date, delivery_date - td AS lag FROM r)
SELECT delivery_date,
       CASE WHEN lag IS NULL THEN 'unparsable' WHEN lag < 0 THEN 'future' WHEN lag = 0 THEN '0' WHEN lag = 1 THEN '1'
            WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30' ELSE '31+' END AS lag_bucket,
       CAST(count(*) AS BIGINT) AS records
FROM l GROUP BY 1, 2
