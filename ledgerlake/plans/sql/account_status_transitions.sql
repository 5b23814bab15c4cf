-- Status moves between consecutive versions, status cleaned of case and outer spaces.
, st AS (
    SELECT account_id, _record_valid_from,
           CASE WHEN coalesce(upper(trim(account_status)), '') = '' THEN 'UNKNOWN' ELSE upper(trim(account_status)) END AS s
    FROM silver_acc
), steps AS (
    SELECT account_id, lag(s) OVER (PARTITION BY account_id ORDER BY _record_valid_from) AS from_status, s AS to_status FROM st
)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions, CAST(count(DISTINCT account_id) AS BIGINT) AS accounts
FROM steps WHERE from_status IS NOT NULL AND from_status <> to_status
GROUP BY from_status, to_status
