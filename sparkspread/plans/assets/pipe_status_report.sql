SELECT pipeline_id, name, commodity, origin, destination, capacity_bpd, current_flow_bpd,
       round((current_flow_bpd / nullif(capacity_bpd, 0) * 100)::DECIMAL(38, 9), 1)::DOUBLE AS utilization_pct,
       status, is_disrupted, length_miles, TIMESTAMPTZ '2025-11-10 03:00:00+00' AS computed_at
FROM {{weekly_pipes}}
WHERE is_current AND commodity = 'Crude Oil'
ORDER BY is_disrupted DESC, utilization_pct DESC NULLS LAST, pipeline_id
