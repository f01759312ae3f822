SELECT asset_type, asset_id, snapshot_date, if(is_disrupted, 'disrupted', 'restored') AS alert, status,
       lag(status) OVER history AS previous_status
FROM {{weekly_assets}}
WINDOW history AS (PARTITION BY asset_type, asset_id ORDER BY snapshot_date)
QUALIFY is_disrupted <> lag(is_disrupted, 1, false) OVER history
