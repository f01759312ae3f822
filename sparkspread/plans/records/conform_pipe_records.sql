WITH fitted AS (
    SELECT record_id,
           coalesce(document ->> 'pipeline_id', '') AS pipeline_id,
           coalesce(document ->> 'name', '') AS name,
           coalesce(document ->> 'commodity', '') AS commodity,
           coalesce(document ->> 'origin', '') AS origin,
           coalesce(document ->> 'destination', '') AS destination,
           coalesce(document ->> 'status', 'Operational') AS status,
           coalesce(try_cast(document ->> 'capacity_bpd' AS DOUBLE), 0) AS capacity_bpd,
           coalesce(try_cast(document ->> 'current_flow_bpd' AS DOUBLE), 0) AS current_flow_bpd,
           coalesce(try_cast(document ->> 'length_miles' AS DOUBLE), 0) AS length_miles,
           json_extract_string(document, '$.countries_crossed[*]') AS countries_crossed
    FROM {{judged_records}}
    WHERE kind = 'pipe' AND reason IS NULL
)
SELECT record_id, coalesce(nullif(pipeline_id, ''), trim('PIPE_' || replace(name, ' ', '_'), '_')) AS pipeline_id,
       name, commodity, origin, destination, capacity_bpd, current_flow_bpd,
       if(capacity_bpd > 0, round((current_flow_bpd / capacity_bpd * 100)::DECIMAL(38, 9), 1), 0)::DOUBLE
           AS utilization_pct,
       status, length_miles, countries_crossed, status IN ('Shutdown', 'Reduced Flow', 'Force Majeure') AS is_disrupted
FROM fitted
