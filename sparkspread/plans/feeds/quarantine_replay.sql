WITH payloads AS (SELECT * EXCLUDE (document) FROM {{judged_payloads}})
SELECT failed.payload_id, failed.feed, failed.series_id, failed.fetched_at, good.payload_id AS replaced_by,
       CASE WHEN good.payload_id IS NOT NULL THEN 'replaced'
            WHEN failed.fetched_at < TIMESTAMPTZ '2025-10-27 00:00:00+00' THEN 'expired' ELSE 'open' END AS state
FROM (SELECT * FROM payloads WHERE failure IS NOT NULL) AS failed
LEFT JOIN (SELECT * FROM payloads WHERE failure IS NULL) AS good
    ON good.feed = failed.feed AND good.series_id = failed.series_id
    AND good.fetched_at BETWEEN failed.fetched_at AND failed.fetched_at + INTERVAL 336 HOUR
QUALIFY row_number() OVER (PARTITION BY failed.payload_id ORDER BY good.fetched_at, good.payload_id) = 1
