-- Merchant spellings differing only in case or white space.
, n AS (
    SELECT merchant_name, upper(regexp_replace(regexp_replace(merchant_name, '\s+', ' ', 'g'), '^ | $', '', 'g')) AS normalized_name
    FROM txn_records WHERE merchant_name IS NOT NULL
)
SELECT normalized_name, list_sort(list_distinct(list(merchant_name))) AS variants, CAST(count(*) AS BIGINT) AS records
FROM n WHERE normalized_name <> '' GROUP BY normalized_name HAVING count(DISTINCT merchant_name) >= 2
