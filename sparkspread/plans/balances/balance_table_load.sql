SELECT commodity_code, period, date,
       if(isfinite(COLUMNS('.*_(mbd|mmbl|pct)$')), COLUMNS('.*_(mbd|mmbl|pct)$'), NULL) AS '\0',
       reported_at, report_id
FROM supply_demand_balance
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY commodity_code, date ORDER BY reported_at DESC, report_id DESC) = 1
