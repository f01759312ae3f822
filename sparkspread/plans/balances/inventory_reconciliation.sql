SELECT commodity_code, date, inventory_change_mmbl AS stated_change_mmbl,
       round(observed::DECIMAL(38, 9), 2)::DOUBLE AS observed_change_mmbl,
       round((observed - inventory_change_mmbl)::DECIMAL(38, 9), 2)::DOUBLE AS unexplained_mmbl
FROM (
    SELECT own.*,
           if(own.date - earlier.date BETWEEN 6 AND 8, own.inventory_mmbl - earlier.inventory_mmbl, NULL) AS observed
    FROM {{balance_table_load}} AS own
    ASOF LEFT JOIN {{balance_table_load}} AS earlier
        ON own.commodity_code = earlier.commodity_code AND own.date > earlier.date
)
