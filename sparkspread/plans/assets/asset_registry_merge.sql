SELECT asset_type, asset_id, name, status, capacity_bpd,
       min(snapshot_date) OVER (PARTITION BY asset_type, asset_id) AS first_seen, snapshot_date AS last_seen,
       snapshot_date = max(snapshot_date) OVER (PARTITION BY asset_type) AS is_listed
FROM {{weekly_assets}}
QUALIFY is_current
