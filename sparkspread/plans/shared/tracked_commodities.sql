-- The catalog entries that have a spot-price series.
SELECT code, name, eia_series_id FROM energy_commodities WHERE eia_series_id <> ''
