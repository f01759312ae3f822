WITH asked AS (
    SELECT DISTINCT run_id, unnest(coalesce(commodity_codes, ['WTI', 'BRENT', 'HH'])) AS code,
           (requested_at AT TIME ZONE 'UTC')::DATE AS day
    FROM run_requests
),
measured AS (
    SELECT run_id, code, arg_max(price_value, price_date) AS latest,
           arg_min(price_value, price_date) FILTER (price_date >= day - 35) AS base,
           stddev_samp(price_value) FILTER (price_date >= day - 25) AS deviation
    FROM asked
    JOIN {{tracked_commodities}} USING (code)
    LEFT JOIN {{daily_prices}} ON commodity_code = code AND price_date <= day
    GROUP BY run_id, code
)
SELECT run_id, code AS commodity_code, latest AS latest_price,
       if(latest > 0 AND base > 0, round(((latest - base) / base * 100)::DECIMAL(38, 9), 2), 0)::DOUBLE
           AS return_30d_pct,
       round((coalesce(deviation, 0) * sqrt(252) * 100)::DECIMAL(38, 9), 2)::DOUBLE AS annualized_volatility_pct
FROM measured
