WITH catalog AS {{commodity_catalog_merge}},
fetched AS (WITH energy_commodities AS (FROM catalog) SELECT * EXCLUDE (run_date) FROM {{spot_price_ingest}}),
records AS (FROM price_series UNION ALL BY NAME FROM fetched),
statistics AS (WITH energy_commodities AS (FROM catalog), price_series AS (FROM records) FROM {{price_stats_job}}),
priced AS (
    WITH price_series AS (FROM records)
    SELECT commodity_code, count(*) AS price_days,
           arg_max(price_value, price_date) FILTER (price_date <= '2025-10-31') AS newest_price
    FROM {{price_table_load}}
    GROUP BY commodity_code
),
balanced AS (SELECT commodity_code, count(*) AS balance_weeks FROM {{balance_table_load}} GROUP BY commodity_code),
risks AS (SELECT commodity_code, arg_max(drawdown_risk, date) AS risk FROM {{supply_demand_job}} GROUP BY ALL)
SELECT commodity_code, code IS NOT NULL AS in_catalog,
       if(in_catalog, coalesce(newest_price, listed_price), NULL) AS current_price,
       coalesce(price_days, 0) AS price_days, coalesce(balance_weeks, 0) AS balance_weeks,
       avg_price_30d, risk AS drawdown_risk
FROM (SELECT code, code AS commodity_code, current_price AS listed_price FROM catalog)
FULL JOIN priced USING (commodity_code)
FULL JOIN balanced USING (commodity_code)
LEFT JOIN statistics USING (commodity_code)
LEFT JOIN risks USING (commodity_code)
