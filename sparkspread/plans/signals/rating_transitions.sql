SELECT previous_rating AS from_rating, rating AS to_rating, count(*) AS transitions,
       count(DISTINCT commodity_code) AS code_count,
       count(*) / sum(count(*)) OVER (PARTITION BY previous_rating) AS share
FROM {{rated_drafts}}
WHERE previous_rating IS NOT NULL
GROUP BY previous_rating, rating
