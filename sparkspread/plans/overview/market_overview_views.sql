WITH tight AS (
    SELECT commodity_code
    FROM {{supply_demand_fundamentals}}
    WHERE date <= DATE '2025-10-31'
    GROUP BY commodity_code
    HAVING arg_max(drawdown_risk, date) IN ('Critical', 'Low')
),
assets AS {{infrastructure_disruption}}
SELECT energy_type, count(*) AS priced_codes, count(*) FILTER (daily_return_pct > 0) AS rising_codes,
       count(tight.commodity_code) AS tight_codes,
       (SELECT count(*) FROM assets WHERE commodity = energy_type AND is_disrupted) AS disrupted_assets,
       (SELECT coalesce(sum(assets.estimated_offline_bpd), 0) FROM assets WHERE commodity = energy_type)
           AS estimated_offline_bpd
FROM {{price_dashboard}} LEFT JOIN tight USING (commodity_code)
GROUP BY energy_type
