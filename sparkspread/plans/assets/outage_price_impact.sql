WITH weeks AS (
    SELECT snapshot_date, commodity AS energy_type, count(*) FILTER (is_disrupted) AS disrupted_pipes,
           coalesce(sum(loss), 0) AS offline_bpd
    FROM {{weekly_pipes}}
    WHERE commodity IS NOT NULL
    GROUP BY ALL
),
moves AS (
    SELECT snapshot_date, energy_type, code,
           arg_max(price_value, price_date) FILTER (price_date < snapshot_date) AS before,
           arg_max(price_value, price_date) FILTER (price_date >= snapshot_date) AS after
    FROM weeks JOIN energy_commodities USING (energy_type)
    JOIN {{daily_prices}} ON commodity_code = code AND price_date BETWEEN snapshot_date - 7 AND snapshot_date + 6
    GROUP BY snapshot_date, energy_type, code
    HAVING before > 0 AND after > 0
)
SELECT weeks.*, count(code) AS priced_codes, avg((after - before) / before * 100) AS mean_move_pct
FROM weeks LEFT JOIN moves USING (snapshot_date, energy_type)
GROUP BY ALL
