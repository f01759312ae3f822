SELECT date_trunc('month', day)::DATE AS month_start, signal_rating, count(*) AS signals, count(outcome) AS evaluated,
       avg(outcome) AS mean_return_pct, avg((exit > entry)::INT) AS up_share
FROM {{request_outcomes}}
GROUP BY ALL
