-- Each refinery in each week as last corrected, with non-finite numbers as null.
SELECT *, coalesce(status IN ('Shutdown', 'Maintenance'), false) AS is_disrupted,
       CASE status WHEN 'Shutdown' THEN capacity_bpd WHEN 'Maintenance' THEN capacity_bpd / 2 ELSE 0 END AS loss,
       snapshot_date = max(snapshot_date) OVER (PARTITION BY refinery_id) AS is_current
FROM (
    SELECT * REPLACE (if(isfinite(capacity_bpd), capacity_bpd, NULL) AS capacity_bpd,
                      if(isfinite(utilization_pct), utilization_pct, NULL) AS utilization_pct,
                      if(isfinite(throughput_bpd), throughput_bpd, NULL) AS throughput_bpd)
    FROM refinery_snapshots
    QUALIFY row_number() OVER (PARTITION BY refinery_id, snapshot_date ORDER BY report_id DESC) = 1
)
