-- Every scored request with its return over the next 30 days, where both prices are positive.
WITH requests AS (SELECT *, (requested_at AT TIME ZONE 'UTC')::DATE AS day FROM {{scored_requests}}),
prices AS (
    SELECT request_id, arg_max(price_value, price_date) FILTER (price_date <= day) AS entry,
           arg_max(price_value, price_date) FILTER (price_date >= day + 24) AS exit
    FROM requests JOIN {{daily_prices}} USING (commodity_code)
    WHERE price_date BETWEEN day - 6 AND day + 30
    GROUP BY request_id
    HAVING entry > 0 AND exit > 0
)
SELECT *, (exit - entry) / entry * 100 AS outcome FROM requests LEFT JOIN prices USING (request_id)
