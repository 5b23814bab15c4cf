-- Codes defined more than once.
SELECT transaction_code, CAST(count(*) AS BIGINT) AS entries,
       list_sort(list_distinct(list(debit_credit_indicator))) AS indicators,
       list_sort(list_distinct(list(transaction_type))) AS types,
       count(DISTINCT debit_credit_indicator) > 1 OR count(DISTINCT transaction_type) > 1 AS conflicting
FROM bronze_codes GROUP BY transaction_code HAVING count(*) >= 2
