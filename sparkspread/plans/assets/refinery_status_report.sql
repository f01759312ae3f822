SELECT refinery_id, name, region, country, capacity_bpd, utilization_pct, implied AS throughput_bpd,
       capacity_bpd - implied AS offline_bpd, status, crude_type, loss AS estimated_offline_bpd,
       TIMESTAMPTZ '2025-11-10 03:00:00+00' AS computed_at
FROM (
    SELECT *, round((capacity_bpd * utilization_pct / 100)::DECIMAL(38, 9))::DOUBLE AS implied
    FROM {{weekly_refineries}}
)
WHERE is_current
ORDER BY estimated_offline_bpd DESC NULLS LAST, refinery_id
