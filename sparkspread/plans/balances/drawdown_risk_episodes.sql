SELECT commodity_code, min(date) AS start_date, max(date) AS end_date, count(*) AS weeks,
       count(*) FILTER (cover < 20) AS critical_weeks, min(cover) AS min_cover_days, recovered_on
FROM (
    SELECT commodity_code, date, inventory_mmbl / consumption_mbd AS cover,
           min(if(cover >= 30, date, NULL)) OVER (PARTITION BY commodity_code ORDER BY date DESC) AS recovered_on
    FROM {{balance_table_load}}
    WHERE consumption_mbd > 0 AND inventory_mmbl IS NOT NULL
)
WHERE cover < 30
GROUP BY commodity_code, recovered_on
