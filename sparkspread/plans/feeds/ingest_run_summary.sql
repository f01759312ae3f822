WITH element_counts AS (
    SELECT payload_id, count(*) AS elements, count(*) FILTER (price_date IS NOT NULL AND value IS NOT NULL) AS usable
    FROM {{payload_elements}}
    GROUP BY payload_id
)
SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS run_date, code AS commodity_code,
       count(*) AS payloads, count(failure) AS failed_payloads,
       coalesce(sum(usable), 0)::BIGINT AS records_fetched,
       coalesce(sum(elements - usable), 0)::BIGINT AS records_rejected,
       CASE WHEN failed_payloads = payloads THEN 'error'
            WHEN failed_payloads > 0 OR records_rejected > 0 THEN 'partial' ELSE 'completed' END AS status
FROM {{judged_payloads}}
JOIN {{tracked_commodities}} ON eia_series_id = series_id
LEFT JOIN element_counts USING (payload_id)
WHERE feed = 'eia_spot'
GROUP BY 1, 2
