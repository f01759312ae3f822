SELECT feed, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS payloads, count(failure) AS failed_payloads, count(failure) / count(*) AS failure_share,
       max(fetched_at) FILTER (failure IS NULL) AS last_good_at
FROM {{judged_payloads}}
GROUP BY 1, 2
