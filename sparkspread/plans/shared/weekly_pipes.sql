-- Each pipe in each week as last corrected, with non-finite numbers as null.
SELECT *, coalesce(status IN ('Shutdown', 'Reduced Flow', 'Force Majeure'), false) AS is_disrupted,
       CASE WHEN status IN ('Shutdown', 'Force Majeure') THEN capacity_bpd
            WHEN status = 'Reduced Flow' THEN capacity_bpd - current_flow_bpd ELSE 0 END AS loss,
       snapshot_date = max(snapshot_date) OVER (PARTITION BY pipeline_id) AS is_current
FROM (
    SELECT * REPLACE (if(isfinite(capacity_bpd), capacity_bpd, NULL) AS capacity_bpd,
                      if(isfinite(current_flow_bpd), current_flow_bpd, NULL) AS current_flow_bpd,
                      if(isfinite(length_miles), length_miles, NULL) AS length_miles)
    FROM pipe_snapshots
    QUALIFY row_number() OVER (PARTITION BY pipeline_id, snapshot_date ORDER BY report_id DESC) = 1
)
