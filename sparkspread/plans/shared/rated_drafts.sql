-- The analyzed drafts with a code and a known rating, each with the rating before it.
SELECT *, lag(rating) OVER (PARTITION BY commodity_code ORDER BY generated_at, draft_id) AS previous_rating
FROM (
    SELECT DISTINCT draft_id, commodity_code, generated_at, coalesce(signal_rating, 'Hold') AS rating
    FROM signal_drafts
    WHERE status = 'analyzed' AND commodity_code IS NOT NULL
)
WHERE rating IN ('Strong Buy', 'Buy', 'Hold', 'Sell', 'Strong Sell')
