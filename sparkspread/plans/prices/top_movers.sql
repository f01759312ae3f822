SELECT price_date, energy_type,
       row_number() OVER (
           PARTITION BY price_date, energy_type ORDER BY abs(move) DESC, commodity_code)::INT AS move_rank,
       commodity_code, price_value, move AS daily_return_pct
FROM (
    SELECT price_date, coalesce(energy_type, 'Unknown') AS energy_type, commodity_code, price_value,
           round(change::DECIMAL(38, 9), 2)::DOUBLE AS move
    FROM {{daily_returns}} LEFT JOIN energy_commodities ON code = commodity_code
)
QUALIFY move_rank <= 5
