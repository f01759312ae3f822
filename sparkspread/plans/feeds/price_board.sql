WITH quotes AS (SELECT *, (fetched_at AT TIME ZONE 'UTC')::DATE AS day FROM {{quotes}}),
days AS (SELECT DISTINCT day AS board_date FROM quotes),
standing AS (
    SELECT board_date, code, price
    FROM quotes JOIN energy_commodities ON fred_series_id = series_id JOIN days ON day <= board_date
    WHERE code IN ('WTI', 'BRENT', 'HH')
    QUALIFY row_number() OVER (PARTITION BY board_date, code ORDER BY fetched_at DESC, payload_id DESC) = 1
)
SELECT board_date, max(price) FILTER (code = 'WTI') AS wti, max(price) FILTER (code = 'BRENT') AS brent,
       max(price) FILTER (code = 'HH') AS ng
FROM days LEFT JOIN standing USING (board_date)
GROUP BY board_date
