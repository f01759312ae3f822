WITH counts AS (
    SELECT 'energy_commodities' AS table_name, *
    FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)),
                count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND NOT isfinite(try_cast(COLUMNS(*) AS DOUBLE)), 1, NULL))]
        FROM energy_commodities) ON COLUMNS(*))
    UNION ALL
    SELECT 'price_series' AS table_name, *
    FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)),
                count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND NOT isfinite(try_cast(COLUMNS(*) AS DOUBLE)), 1, NULL))]
        FROM price_series) ON COLUMNS(*))
    UNION ALL
    SELECT 'supply_demand_balance' AS table_name, *
    FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)),
                count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND NOT isfinite(try_cast(COLUMNS(*) AS DOUBLE)), 1, NULL))]
        FROM supply_demand_balance) ON COLUMNS(*))
    UNION ALL
    SELECT 'pipe_snapshots' AS table_name, *
    FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)),
                count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND NOT isfinite(try_cast(COLUMNS(*) AS DOUBLE)), 1, NULL))]
        FROM pipe_snapshots) ON COLUMNS(*))
    UNION ALL
    SELECT 'refinery_snapshots' AS table_name, *
    FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)),
                count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND NOT isfinite(try_cast(COLUMNS(*) AS DOUBLE)), 1, NULL))]
        FROM refinery_snapshots) ON COLUMNS(*))
    UNION ALL
    SELECT 'signal_drafts' AS table_name, *
    FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)),
                count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND NOT isfinite(try_cast(COLUMNS(*) AS DOUBLE)), 1, NULL))]
        FROM signal_drafts) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value[1] AS row_count, value[1] - value[2] AS null_count,
       value[3] AS non_finite_count
FROM counts
