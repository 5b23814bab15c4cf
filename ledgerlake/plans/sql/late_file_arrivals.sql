-- Dated files overtaken by later-dated files of the same entity and feed.
, f AS (
    SELECT file_name, entity, TRY_CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS delivery_date,
           arrived_at, regexp_extract(file_name, '_([0-9]{3})\.[A-Za-z0-9]+$', 1) AS feed
    FROM landing_files WHERE entity IN ('transactions', 'accounts')
)
SELECT a.file_name, a.entity, a.delivery_date, a.arrived_at, CAST(count(*) AS BIGINT) AS overtaken_by
FROM f a JOIN f b ON a.entity = b.entity AND a.feed = b.feed AND b.delivery_date > a.delivery_date AND b.arrived_at < a.arrived_at
GROUP BY a.file_name, a.entity, a.delivery_date, a.arrived_at
