-- Pipes and refineries together, one row per asset and week.
SELECT 'Pipeline' AS asset_type, pipeline_id AS asset_id, * FROM {{weekly_pipes}}
UNION ALL BY NAME
SELECT 'Refinery' AS asset_type, refinery_id AS asset_id, * FROM {{weekly_refineries}}
