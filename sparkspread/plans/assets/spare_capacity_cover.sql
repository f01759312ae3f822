WITH spare AS (
    SELECT energy_type, count(spare_capacity_mbd) AS reporting_codes, sum(spare_capacity_mbd) * 1e6 AS spare_bpd
    FROM {{newest_balances}} JOIN energy_commodities ON code = commodity_code
    GROUP BY energy_type
),
pipes_by_then AS (FROM pipe_snapshots WHERE snapshot_date <= '2025-10-31'),
refineries_by_then AS (FROM refinery_snapshots WHERE snapshot_date <= '2025-10-31'),
lost AS (
    WITH pipe_snapshots AS (FROM pipes_by_then), refinery_snapshots AS (FROM refineries_by_then)
    SELECT commodity AS energy_type, count(*) AS disrupted_assets,
           coalesce(sum(estimated_offline_bpd), 0) AS offline_bpd
    FROM {{infrastructure_disruption}}
    WHERE is_disrupted AND commodity IS NOT NULL
    GROUP BY commodity
)
SELECT energy_type, disrupted_assets, offline_bpd, coalesce(reporting_codes, 0) AS reporting_codes, spare_bpd,
       CASE WHEN offline_bpd > 0 THEN spare_bpd / offline_bpd END AS cover_ratio
FROM lost LEFT JOIN spare USING (energy_type)
