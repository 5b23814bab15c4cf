-- Limits and balances per normalized holder name over current versions.
, cur AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY _record_valid_from DESC NULLS LAST) AS _k FROM silver_acc
), named AS (
    SELECT *, upper(regexp_replace(regexp_replace(customer_name, '\s+', ' ', 'g'), '^ | $', '', 'g')) AS nm FROM cur WHERE _k = 1
)
SELECT nm AS customer_name, CAST(count(*) AS BIGINT) AS accounts, sum(credit_limit) AS total_limit,
       sum(current_balance) AS total_balance, list_sort(list_distinct(list(upper(trim(account_status))))) AS statuses
FROM named WHERE nm IS NOT NULL AND nm <> '' GROUP BY nm
