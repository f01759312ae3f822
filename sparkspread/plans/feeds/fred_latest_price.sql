SELECT series_id, payload_id, fetched_at, price AS latest_price
FROM {{quotes}}
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, payload_id DESC) = 1
