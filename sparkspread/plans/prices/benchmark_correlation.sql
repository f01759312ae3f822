WITH returns AS {{daily_returns}}
SELECT own.commodity_code, count(*) AS pair_count,
       CASE WHEN stddev_pop(own.change) >= 1e-9 AND stddev_pop(wti.change) >= 1e-9
            THEN corr(own.change, wti.change) END AS correlation,
       CASE WHEN stddev_pop(wti.change) >= 1e-9 THEN regr_slope(own.change, wti.change) END AS beta
FROM returns AS own JOIN returns AS wti USING (price_date)
WHERE wti.commodity_code = 'WTI' AND own.commodity_code <> 'WTI'
GROUP BY own.commodity_code
HAVING count(*) >= 20
