SELECT snapshot_date, 'Crude Oil' AS commodity,
       count(pipeline_id) FILTER (assets.commodity = 'Crude Oil' AND is_disrupted) AS disrupted_pipelines,
       count(pipeline_id) FILTER (assets.commodity = 'Crude Oil' AND status = 'Operational') AS operational_pipelines,
       sum(capacity_bpd - throughput_bpd) FILTER (is_disrupted) AS total_refinery_offline_bpd,
       count(refinery_id) FILTER (status = 'Operating') AS operating_refineries
FROM {{weekly_assets}} AS assets
GROUP BY snapshot_date
