WITH fitted AS (
    SELECT record_id,
           coalesce(document ->> 'balance_id', '') AS balance_id,
           coalesce(document ->> 'commodity_code', '') AS commodity_code,
           coalesce(document ->> 'period', '') AS period,
           coalesce(document ->> 'date', '') AS date,
           coalesce(try_cast(document ->> 'production_mbd' AS DOUBLE), 0) AS production_mbd,
           coalesce(try_cast(document ->> 'consumption_mbd' AS DOUBLE), 0) AS consumption_mbd,
           coalesce(try_cast(document ->> 'imports_mbd' AS DOUBLE), 0) AS imports_mbd,
           coalesce(try_cast(document ->> 'exports_mbd' AS DOUBLE), 0) AS exports_mbd,
           coalesce(try_cast(document ->> 'inventory_mmbl' AS DOUBLE), 0) AS inventory_mmbl,
           coalesce(try_cast(document ->> 'inventory_change_mmbl' AS DOUBLE), 0) AS inventory_change_mmbl,
           coalesce(try_cast(document ->> 'spare_capacity_mbd' AS DOUBLE), 0) AS spare_capacity_mbd,
           coalesce(try_cast(document ->> 'utilization_pct' AS DOUBLE), 0) AS utilization_pct
    FROM {{judged_records}}
    WHERE kind = 'balance' AND reason IS NULL
)
SELECT * EXCLUDE (cover) REPLACE (
           coalesce(nullif(balance_id, ''), trim(concat_ws('_', 'SD', commodity_code, period, date), '_'))
           AS balance_id),
       round((production_mbd - consumption_mbd + imports_mbd - exports_mbd)::DECIMAL(38, 9), 2)::DOUBLE
           AS implied_balance_mbd,
       round(cover::DECIMAL(38, 9), 1)::DOUBLE AS inventory_coverage_days,
       CASE WHEN cover < 20 THEN 'Critical' WHEN cover < 30 THEN 'Low'
            WHEN cover < 50 THEN 'Adequate' ELSE 'Comfortable' END AS drawdown_risk
FROM (SELECT *, if(consumption_mbd > 0, inventory_mmbl / consumption_mbd, 0) AS cover FROM fitted)
