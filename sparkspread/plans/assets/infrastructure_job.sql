WITH pipes AS (SELECT * FROM {{weekly_pipes}} WHERE is_current),
plants AS (SELECT * FROM {{weekly_refineries}} WHERE is_current)
SELECT wanted AS commodity, TIMESTAMPTZ '2025-11-10 03:00:00+00' AS computed_at,
       (SELECT count(*) FROM pipes WHERE is_disrupted AND wanted IN ('All', pipes.commodity)) AS disrupted_pipelines,
       (SELECT count(*) FROM pipes
        WHERE status = 'Operational' AND wanted IN ('All', pipes.commodity)) AS operational_pipelines,
       (SELECT sum(capacity_bpd - throughput_bpd) FROM plants WHERE is_disrupted) AS total_refinery_offline_bpd,
       (SELECT count(*) FROM plants WHERE status = 'Operating') AS operating_refineries
FROM (VALUES ('Crude Oil'), ('All')) AS runs (wanted)
