SELECT asset_type, asset_id, name AS asset_name, if(is_pipe, commodity, 'Crude Oil') AS commodity,
       origin, destination, capacity_bpd, if(is_pipe, current_flow_bpd, throughput_bpd) AS current_flow_bpd,
       if(is_pipe, round((current_flow_bpd / nullif(capacity_bpd, 0) * 100)::DECIMAL(38, 9), 1)::DOUBLE,
          utilization_pct) AS utilization_pct,
       status, is_disrupted, loss AS estimated_offline_bpd, region, country, crude_type, length_miles,
       capacity_bpd - throughput_bpd AS capacity_offline_bpd
FROM (SELECT *, asset_type = 'Pipeline' AS is_pipe FROM {{weekly_assets}})
WHERE is_current
ORDER BY is_disrupted DESC, estimated_offline_bpd DESC NULLS LAST, asset_type, asset_id
