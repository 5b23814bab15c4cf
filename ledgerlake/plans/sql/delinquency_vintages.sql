-- State of every account at the end of every month, by the month it was opened in.
, months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(_record_valid_from)), max(_record_valid_from), INTERVAL 1 MONTH)) AS DATE) AS observed_month
    FROM silver_acc
), states AS (
    SELECT account_id, observed_month, max_by({'opened': open_date, 'status': account_status}, _record_valid_from) AS v
    FROM silver_acc JOIN months ON _record_valid_from <= last_day(observed_month) GROUP BY account_id, observed_month
), counted AS (
    SELECT CAST(date_trunc('month', v.opened) AS DATE) AS open_month, observed_month,
           count(*) AS accounts, count(*) FILTER (WHERE upper(trim(v.status)) = 'DELINQUENT') AS delinquent
    FROM states WHERE v.opened <= last_day(observed_month) GROUP BY ALL
)
SELECT open_month, observed_month, CAST(date_diff('month', open_month, observed_month) AS INTEGER) AS months_on_book,
       accounts, delinquent, delinquent / accounts AS delinquent_share
FROM counted
