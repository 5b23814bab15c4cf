-- Missing or header-only transaction files per feed and calendar day.
, files AS (
    SELECT file_name, regexp_extract(file_name, '_([0-9]{3})\.[A-Za-z0-9]+$', 1) AS feed,
           TRY_CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS delivery_date
    FROM landing_files WHERE entity = 'transactions'
), cal AS (
    SELECT f.feed, CAST(d AS DATE) AS delivery_date
    FROM (SELECT DISTINCT feed FROM files) f, generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) g(d)
), n AS (SELECT delivery_file, count(*) AS n FROM txn_records GROUP BY 1),
  per_day AS (
    SELECT feed, delivery_date, max(coalesce(n.n, 0)) AS recs FROM files LEFT JOIN n ON files.file_name = n.delivery_file GROUP BY 1, 2
)
SELECT c.feed, c.delivery_date, CASE WHEN p.recs IS NULL THEN 'missing' ELSE 'empty' END AS issue
FROM cal c LEFT JOIN per_day p ON c.feed = p.feed AND c.delivery_date = p.delivery_date
WHERE p.recs IS NULL OR p.recs = 0
