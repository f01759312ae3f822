-- Each commodity's newest balance of the four weeks up to the report date.
FROM {{balance_table_load}}
WHERE date BETWEEN '2025-10-03' AND '2025-10-31'
QUALIFY date = max(date) OVER (PARTITION BY commodity_code)
