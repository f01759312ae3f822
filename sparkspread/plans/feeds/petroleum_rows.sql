SELECT payload_id, position, series_id, frequency, period, value FROM {{payload_elements}} WHERE feed = 'eia_petroleum'
