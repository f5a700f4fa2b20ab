"""DuckDB reference queries for the ``intervals`` jobs."""

from dipstick.plans.shared_sql import (
    ID_COLUMNS,
    IDS_NOT_NULL,
    NOW,
    SERIES_CTE,
    VISIBLE_STORAGES_CTE,
    floor_to_quarter_hour,
)

READINGS_OF_DAY = (
    "SELECT * FROM log_inventory WHERE CAST(last_updated AS DATE) = DATE '2025-03-10'"
)

READINGS_BETWEEN = f"SELECT * FROM log_inventory WHERE last_updated BETWEEN {NOW} - INTERVAL 1 DAY AND {NOW}"

SITE_INTERVAL_READINGS = f"""
SELECT interval_name, interval_start, interval_start + INTERVAL 15 MINUTE AS interval_end, {ID_COLUMNS}, last_updated,
       product_level, gross_volume, ullage, water_level, gross_water_volume, temperature, net_volume
FROM log_inventory
JOIN (VALUES ('previous', TIMESTAMP '2025-03-12 11:45:00'), ('current', TIMESTAMP '2025-03-12 12:00:00'),
             ('next', TIMESTAMP '2025-03-12 12:15:00')) intervals(interval_name, interval_start)
  ON interval_start = {floor_to_quarter_hour("last_updated")}
WHERE site_id = 1
"""

INTERVAL_INVENTORY = f"""
WITH {VISIBLE_STORAGES_CTE}, qualified AS (SELECT *, {floor_to_quarter_hour("last_updated")} AS polled FROM log_inventory JOIN shown USING ({ID_COLUMNS})),
chosen AS (
    SELECT coalesce(max(polled), {floor_to_quarter_hour(NOW)} - INTERVAL 15 MINUTE) FROM qualified WHERE polled = {floor_to_quarter_hour(NOW)})
SELECT (FROM chosen) AS interval_start, {ID_COLUMNS}, tank_name, product_name, combined_name, gross_volume, ullage,
       gross_water_volume, name AS store_name
FROM site_master LEFT JOIN (FROM qualified WHERE polled = (FROM chosen)) USING (site_id)
"""

INTERVAL_ROLLUP = f"""
SELECT {ID_COLUMNS}, {floor_to_quarter_hour("last_updated")} AS interval_start, count(*) AS readings, min(gross_volume) AS min_volume,
       max(gross_volume) AS max_volume, max(last_updated) AS closing_time,
       last(gross_volume ORDER BY last_updated, gross_volume NULLS FIRST) AS closing_volume
FROM log_inventory WHERE {IDS_NOT_NULL} AND storage_type_id <> 102 AND last_updated IS NOT NULL GROUP BY ALL
"""

INTERVAL_GRID_FILL = f"""
WITH {SERIES_CTE}, grid AS (
    SELECT site_id, storage_id,
           unnest(generate_series({floor_to_quarter_hour("min(t)")}, max(t), INTERVAL 15 MINUTE)) AS interval_start
    FROM series GROUP BY site_id, storage_id)
SELECT g.site_id, g.storage_id, interval_start, t AS read_at, v AS gross_volume,
       date_diff('minute', {floor_to_quarter_hour("t")}, interval_start) // 15 AS intervals_back
FROM grid g ASOF JOIN series s
  ON s.site_id = g.site_id AND s.storage_id = g.storage_id AND t < interval_start + INTERVAL 15 MINUTE
"""

DAYLIGHT_SAVING_ADJUST = f"""
WITH zones AS (
    SELECT site_id, time_zone_offset,
           CASE WHEN time_zone_id IN (SELECT name FROM pg_timezone_names()) THEN time_zone_id END AS zone
    FROM site_master)
SELECT {ID_COLUMNS}, last_updated, last_updated + INTERVAL 6 HOUR AS utc_time,
       timezone('America/Chicago', timezone('UTC', utc_time)) AS adjusted_time,
       coalesce(timezone(zone, timezone('UTC', utc_time)), utc_time + to_minutes(time_zone_offset)) AS site_time
FROM log_inventory LEFT JOIN zones USING (site_id)
"""
