"""DuckDB SQL for the observed (non-estimated) parts of the model outputs."""

from dipstick.plans.shared_sql import ID_COLUMNS, IDS_NOT_NULL, SERIES_CTE

HOURLY_USAGE = f"""
WITH {SERIES_CTE}
SELECT site_id, storage_id, date_trunc('hour', t) AS hour_start, sum(greatest(v_before - v, 0)) AS used
FROM series WHERE t <= t_before + INTERVAL 62 MINUTE GROUP BY ALL
"""

FORECAST_HOURS = f"""
WITH usage AS ({HOURLY_USAGE})
SELECT site_id, storage_id, hour_start, used AS actual
FROM (SELECT *, unnest(range(TIMESTAMP '2025-03-11', TIMESTAMP '2025-03-12', INTERVAL 1 HOUR)) AS hour_start
      FROM (SELECT DISTINCT site_id, storage_id FROM usage WHERE hour_start < '2025-03-11'))
LEFT JOIN usage USING (site_id, storage_id, hour_start)
"""

RISK_OUTCOMES = f"""
WITH {SERIES_CTE}, hours AS (
    SELECT site_id, storage_id, max(v) / 4 AS mark,
           unnest(range(TIMESTAMP '2025-03-11', TIMESTAMP '2025-03-12', INTERVAL 1 HOUR)) AS as_of
    FROM series WHERE t < '2025-03-11' GROUP BY site_id, storage_id)
SELECT site_id, storage_id, as_of, bool_or(v <= mark) FILTER (t > as_of) AS ran_low
FROM hours JOIN series USING (site_id, storage_id)
WHERE t > as_of - INTERVAL 1 HOUR AND t <= as_of + INTERVAL 12 HOUR
GROUP BY site_id, storage_id, as_of, mark HAVING arg_max(v, t) FILTER (t <= as_of) > mark AND max(t) > as_of
"""

TEST_DAY_USAGE = f"""
WITH {SERIES_CTE}
SELECT {ID_COLUMNS}, CAST(t AS DATE) AS test_day, sum(greatest(v_before - v, 0)) AS used
FROM storage_series WHERE storage_type_id <> 102 AND t >= '2025-03-10' AND t < '2025-03-12' GROUP BY ALL
"""

SUGGESTION_TESTS = f"""
WITH {SERIES_CTE}
SELECT {ID_COLUMNS}, CAST(count(used) AS INT) AS test_days, coalesce(sum(used), 0) AS test_usage
FROM (SELECT {ID_COLUMNS} FROM storage_series WHERE storage_type_id <> 102 AND t < '2025-03-10'
      GROUP BY ALL HAVING count(*) >= 2)
LEFT JOIN ({TEST_DAY_USAGE}) USING ({ID_COLUMNS}) GROUP BY ALL
"""

CHART_READINGS = f"""
SELECT site_id, storage_id, product_level, gross_volume + gross_water_volume AS contents
FROM log_inventory
WHERE storage_type_id = 100 AND {IDS_NOT_NULL} AND contents IS NOT NULL
  AND gross_volume > 0 AND gross_volume < 99999 AND product_level > 0 AND product_level < 200
"""

CHART_INCHES = f"""
SELECT site_id, storage_id,
       CAST(unnest(generate_series(CAST(floor(min(product_level)) AS INT), CAST(ceil(max(product_level)) AS INT)))
            AS INT) AS inch,
       count(*) AS readings
FROM ({CHART_READINGS}) GROUP BY site_id, storage_id HAVING count(DISTINCT product_level) >= 20
"""
