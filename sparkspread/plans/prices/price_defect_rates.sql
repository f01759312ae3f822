SELECT source, month_start, reason, count(*) AS records, count(*) / any_value(delivered) AS share
FROM (
    SELECT source, date_trunc('month', ingested_at AT TIME ZONE 'UTC')::DATE AS month_start,
           CASE WHEN price_date IS NULL THEN 'missing_date' WHEN price_value IS NULL THEN 'missing_price'
                WHEN NOT isfinite(price_value) THEN 'not_finite' END AS reason,
           count(*) OVER (PARTITION BY source, month_start) AS delivered
    FROM price_series
)
WHERE reason IS NOT NULL
GROUP BY source, month_start, reason
