SELECT * EXCLUDE (run_date)
FROM {{spot_price_ingest}}
QUALIFY row_number() OVER (PARTITION BY commodity_code, price_date ORDER BY ingested_at DESC, price_value DESC) = 1
