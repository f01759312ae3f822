SELECT place AS country, count(pipeline_id) AS pipes, count(refinery_id) AS refineries,
       coalesce(sum(capacity_bpd) FILTER (asset_type = 'Pipeline'), 0) AS pipe_capacity_bpd,
       coalesce(sum(loss) FILTER (asset_type = 'Pipeline'), 0) AS pipe_offline_bpd,
       coalesce(sum(loss) FILTER (asset_type = 'Refinery'), 0) AS refinery_offline_bpd
FROM (
    SELECT *, unnest(list_distinct(coalesce(countries_crossed, [country]))) AS place
    FROM {{weekly_assets}}
    WHERE is_current
)
WHERE place <> ''
GROUP BY place
