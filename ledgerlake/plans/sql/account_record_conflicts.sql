-- Accounts listed more than once in one account file.
SELECT delivery_file, account_id, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT (coalesce(customer_name, ''), coalesce(account_status, ''), coalesce(credit_limit, ''),
             coalesce(current_balance, ''), coalesce(open_date, ''), coalesce(billing_cycle_start, ''),
             coalesce(billing_cycle_end, ''))) AS BIGINT) AS distinct_versions,
       max(record_no) AS winning_record_no,
       count(DISTINCT (coalesce(customer_name, ''), coalesce(account_status, ''), coalesce(credit_limit, ''),
             coalesce(current_balance, ''), coalesce(open_date, ''), coalesce(billing_cycle_start, ''),
             coalesce(billing_cycle_end, ''))) > 1 AS conflict
FROM account_records GROUP BY delivery_file, account_id HAVING count(*) >= 2
