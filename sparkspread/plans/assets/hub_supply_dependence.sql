SELECT commodity, destination AS hub, count(*) AS inbound_pipes, sum(capacity_bpd) AS inbound_capacity_bpd,
       coalesce(sum(loss), 0) AS offline_bpd, max(capacity_bpd) / sum(capacity_bpd) AS largest_pipe_share
FROM {{weekly_pipes}}
WHERE is_current AND commodity <> '' AND origin <> '' AND destination NOT IN ('', origin) AND capacity_bpd > 0
GROUP BY commodity, destination
