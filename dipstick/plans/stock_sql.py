"""DuckDB SQL equivalents of the ``stock`` queries."""

from dipstick.plans.shared_sql import (
    ID_COLUMNS,
    WARNING_LEVELS_CTE,
    LOW_STATUS_CTE,
    NOW,
    SERIES_CTE,
)

DAILY_CLOSING_INVENTORY = f"""
WITH {SERIES_CTE}, past AS (FROM series WHERE t <= {NOW}), days AS (
    SELECT site_id, storage_id,
           CAST(unnest(generate_series(date_trunc('day', min(t)), {NOW}, INTERVAL 1 DAY)) AS DATE) AS stock_date
    FROM past GROUP BY site_id, storage_id)
SELECT site_id, storage_id, stock_date, arg_max(v, t) AS closing_volume, max(t) AS read_at,
       max(t) < stock_date AS carried
FROM days JOIN past USING (site_id, storage_id) WHERE CAST(t AS DATE) <= stock_date
GROUP BY site_id, storage_id, stock_date
"""

DAILY_TANK_USAGE = f"""
WITH {SERIES_CTE}
SELECT site_id, storage_id, CAST(t AS DATE) AS usage_date, count(*) AS readings,
       arg_min(coalesce(v_before, v), t) AS opening_volume, sum(greatest(v - v_before, 0)) AS gained,
       sum(greatest(v_before - v, 0)) AS used, arg_max(v, t) AS closing_volume
FROM series GROUP BY ALL
"""

DELIVERY_DETECTION = f"""
WITH {SERIES_CTE}
SELECT site_id, storage_id, min(t_before) AS start_time, max(t) AS end_time, arg_min(v_before, t) AS start_volume,
       arg_max(v, t) AS end_volume, end_volume - start_volume AS delivered
FROM (SELECT *, count(if(v < v_before, 1, NULL)) OVER (PARTITION BY site_id, storage_id ORDER BY t) AS falls
      FROM series)
WHERE v > v_before GROUP BY site_id, storage_id, falls HAVING delivered >= 200
"""

REORDER_LIST = f"""
WITH {SERIES_CTE}, {WARNING_LEVELS_CTE}
SELECT {ID_COLUMNS}, read_at, gross_volume, warning_level, hourly_usage,
       greatest((gross_volume - warning_level) / hourly_usage, 0) AS hours_left
FROM (SELECT {ID_COLUMNS}, max(t) AS read_at, arg_max(v, t) AS gross_volume,
             sum(greatest(v_before - v, 0)) / ((epoch_us(max(t)) - epoch_us(min(t))) / 3.6e9) AS hourly_usage
      FROM storage_series WHERE t <= {NOW} GROUP BY ALL HAVING count(*) >= 2)
JOIN leveled USING ({ID_COLUMNS}) WHERE hourly_usage > 0 AND hours_left <= 24
"""

LOW_LEVEL_EPISODES = f"""
WITH {LOW_STATUS_CTE}
SELECT {ID_COLUMNS}, min(t) AS start_time, max(t) AS last_low_time, last(t_after ORDER BY t) AS recovered_at,
       count(*) AS polls, min(v) AS min_volume
FROM (SELECT *, lead(t) OVER w AS t_after, count(if(NOT low, 1, NULL)) OVER w AS good_times
      FROM low_times WINDOW w AS (PARTITION BY {ID_COLUMNS} ORDER BY t))
WHERE low GROUP BY {ID_COLUMNS}, good_times
"""

RUNOUT_LOST_SALES = f"""
WITH {SERIES_CTE}, steps AS (
    SELECT *, hour(t) AS hour, t <= t_before + INTERVAL 62 MINUTE AS near, greatest(v_before - v, 0) AS fall,
           (epoch_us(t) - epoch_us(t_before)) / 3.6e9 AS hours,
           count(if(v > 250, 1, NULL)) OVER (PARTITION BY site_id, storage_id ORDER BY t) AS wet_so_far
    FROM series),
rates AS (
    SELECT site_id, storage_id, hour, sum(fall) / sum(hours) AS rate
    FROM steps WHERE near AND v > 250 AND v_before > 250 GROUP BY ALL)
SELECT site_id, storage_id, min(t) AS start_time, max(t) AS end_time,
       coalesce(sum(hours * rate) FILTER (near AND v_before <= 250), 0) AS expected_volume,
       coalesce(sum(fall) FILTER (near AND v_before <= 250), 0) AS sold_volume,
       greatest(expected_volume - sold_volume, 0) AS lost_volume
FROM steps LEFT JOIN rates USING (site_id, storage_id, hour) WHERE v <= 250 GROUP BY site_id, storage_id, wet_so_far
"""
