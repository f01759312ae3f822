WITH fitted AS (
    SELECT record_id,
           coalesce(document ->> 'refinery_id', '') AS refinery_id,
           coalesce(document ->> 'name', '') AS name,
           coalesce(document ->> 'region', '') AS region,
           coalesce(document ->> 'country', '') AS country,
           coalesce(try_cast(document ->> 'capacity_bpd' AS DOUBLE), 0) AS capacity_bpd,
           coalesce(try_cast(document ->> 'utilization_pct' AS DOUBLE), 0) AS utilization_pct,
           coalesce(document ->> 'status', 'Operating') AS status,
           coalesce(document ->> 'crude_type', '') AS crude_type
    FROM {{judged_records}}
    WHERE kind = 'refinery' AND reason IS NULL
)
SELECT * REPLACE (
           coalesce(nullif(refinery_id, ''), trim(concat_ws('_', 'REF', replace(name, ' ', '_'), region), '_'))
           AS refinery_id),
       capacity_bpd * (utilization_pct / 100) AS throughput_bpd, capacity_bpd - throughput_bpd AS offline_bpd
FROM fitted
