-- Every scoring request once, with the points that each of its inputs earns.
WITH inputs AS (
    SELECT DISTINCT *,
           coalesce(nullif(utilization_pct, 'NaN'), 100) AS load, coalesce(nullif(inventory_days, 'NaN'), 40) AS cover,
           coalesce(nullif(return_30d, 'NaN'), 0) AS move, coalesce(nullif(volatility, 'NaN'), 30) AS swing,
           coalesce(nullif(geopolitical_risk, 'NaN'), 50) AS risk,
           coalesce(nullif(opec_compliance, 'NaN'), 80) AS compliance
    FROM market_inputs
)
SELECT *,
       CASE WHEN load > 95 THEN 30 WHEN load > 90 THEN 20 WHEN load > 85 THEN 10 WHEN load < 75 THEN -15 ELSE 0 END
           AS load_points,
       CASE WHEN cover < 25 THEN 20 WHEN cover < 35 THEN 10 WHEN cover > 60 THEN -10 ELSE 0 END AS cover_points,
       CASE WHEN move > 15 THEN 25 WHEN move > 5 THEN 15 WHEN move > 0 THEN 5
            WHEN move < -15 THEN -25 WHEN move < -5 THEN -15 ELSE 0 END AS move_points,
       CASE WHEN swing < 20 THEN 5 WHEN swing > 50 THEN -10 ELSE 0 END AS swing_points,
       CASE WHEN risk > 75 THEN -25 WHEN risk > 50 THEN -10 ELSE 0 END AS risk_points,
       CASE WHEN compliance > 90 THEN 15 WHEN compliance < 70 THEN -15 ELSE 0 END AS compliance_points,
       if(is_driving_season, 20, 0) AS driving_points,
       if(is_heating_season, 20, 0) AS heating_points,
       if(month IN (9, 10, 11), 5, 0) AS month_points
FROM inputs
