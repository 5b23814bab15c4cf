-- Balance of every account on every day, averaged by month.
, days AS (
    SELECT CAST(unnest(generate_series(min(_record_valid_from), last_day(max(_record_valid_from)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM silver_acc
), held AS (
    SELECT account_id, day, max_by({'balance': current_balance}, _record_valid_from).balance AS balance
    FROM silver_acc JOIN days ON _record_valid_from <= day GROUP BY account_id, day
)
SELECT account_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS days, count(balance) AS known_days,
       avg(balance) AS average_balance
FROM held GROUP BY ALL
