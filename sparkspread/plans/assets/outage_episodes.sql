SELECT asset_type, asset_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date, count(*) AS snapshots,
       restored_on, max(loss) AS peak_offline_bpd
FROM (
    SELECT *, min(if(is_disrupted, NULL, snapshot_date)) OVER (
        PARTITION BY asset_type, asset_id ORDER BY snapshot_date DESC) AS restored_on
    FROM {{weekly_assets}}
)
WHERE is_disrupted
GROUP BY asset_type, asset_id, restored_on
