WITH stocks AS (SELECT * FROM {{balance_table_load}} WHERE inventory_mmbl IS NOT NULL)
SELECT own.commodity_code, own.date, own.inventory_mmbl, count(peer.date) AS peer_count,
       avg(peer.inventory_mmbl) AS norm_mmbl, min(peer.inventory_mmbl) AS low_mmbl,
       max(peer.inventory_mmbl) AS high_mmbl,
       CASE WHEN own.inventory_mmbl < low_mmbl THEN 'below' WHEN own.inventory_mmbl > high_mmbl THEN 'above'
            WHEN peer_count > 0 THEN 'within' END AS position
FROM stocks AS own
LEFT JOIN stocks AS peer ON peer.commodity_code = own.commodity_code AND week(peer.date) = week(own.date)
    AND isoyear(peer.date) BETWEEN isoyear(own.date) - 5 AND isoyear(own.date) - 1
GROUP BY own.commodity_code, own.date, own.inventory_mmbl
