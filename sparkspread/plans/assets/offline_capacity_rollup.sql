WITH plants AS (
    SELECT * REPLACE (coalesce(region, 'Unknown') AS region, coalesce(country, 'Unknown') AS country)
    FROM {{weekly_refineries}}
)
SELECT snapshot_date, level, region, country, count(*) AS refineries, count(*) FILTER (is_disrupted) AS disrupted,
       coalesce(sum(capacity_bpd), 0) AS capacity_bpd, coalesce(sum(loss), 0) AS estimated_offline_bpd,
       100 * coalesce(sum(loss), 0) / nullif(sum(capacity_bpd), 0) AS offline_pct
FROM (
    SELECT 'country' AS level, * FROM plants
    UNION ALL SELECT 'region', * REPLACE ('All' AS country) FROM plants
    UNION ALL SELECT 'total', * REPLACE ('All' AS region, 'All' AS country) FROM plants
)
GROUP BY snapshot_date, level, region, country
