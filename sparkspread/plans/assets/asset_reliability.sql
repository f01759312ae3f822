WITH weeks AS (
    SELECT asset_type, asset_id, count(*) AS snapshots, avg((NOT is_disrupted)::INT) AS availability
    FROM {{weekly_assets}}
    GROUP BY ALL
),
spells AS (
    SELECT asset_type, asset_id, count(*) AS outages, avg(restored_on - start_date) AS mean_days_to_restore,
           max(start_date) AS last_outage_on
    FROM {{outage_episodes}}
    GROUP BY ALL
)
SELECT weeks.*, coalesce(outages, 0) AS outages, mean_days_to_restore, last_outage_on
FROM weeks LEFT JOIN spells USING (asset_type, asset_id)
