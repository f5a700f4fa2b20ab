"""DuckDB reference queries for the ``dashboard`` jobs."""

from dipstick.plans.shared_sql import (
    ACTIVE_ALARMS_CTE,
    ID_COLUMNS,
    IS_LOW,
    WARNING_LEVELS_CTE,
    LOW_STATUS_CTE,
    LATEST_READINGS_CTE,
    natural_rank,
    stale_flags,
)

INVENTORY_DASHBOARD = f"""
WITH {LATEST_READINGS_CTE}, {WARNING_LEVELS_CTE}, {ACTIVE_ALARMS_CTE}, tanks AS (
    SELECT site_id, last_updated,
           struct_pack(site_id, storage_type_id, storage_id, tank_name, product_name,
                       gross_volume := CAST(trunc(gross_volume) AS BIGINT),
                       ullage := CAST(trunc(ullage) AS BIGINT), last_updated := last_updated,
                       tank_low := {IS_LOW}) AS tank
    FROM newest JOIN leveled USING ({ID_COLUMNS}))
SELECT store_name, {natural_rank("store_name")} AS store_rank, coalesce(tanks, []) AS tanks, oldest_update,
       strftime(oldest_update, '%I:%M %p') AS update_time, strftime(oldest_update, '%b %d, ''%y') AS update_date,
       {stale_flags()}, EXISTS (FROM active) AS any_alarms
FROM (SELECT name AS store_name, min(last_updated) AS oldest_update,
             list(tank ORDER BY site_id, tank.storage_type_id, tank.storage_id, tank.gross_volume NULLS FIRST,
                                tank.ullage NULLS FIRST) FILTER (last_updated IS NOT NULL) AS tanks
      FROM site_master LEFT JOIN tanks USING (site_id) GROUP BY name)
"""

CAPACITY_DASHBOARD = f"""
WITH {LATEST_READINGS_CTE}, {WARNING_LEVELS_CTE}
SELECT store_name, {ID_COLUMNS}, tank_name, product_name, gross_water_volume AS water_volume,
       gross_volume + ullage + gross_water_volume AS max_capacity,
       (gross_volume + gross_water_volume) / nullif(max_capacity, 0) AS fill_ratio, last_updated,
       strftime(min(last_updated) OVER (PARTITION BY store_name), '%I:%M %p') AS store_update_time
FROM newest JOIN leveled USING ({ID_COLUMNS})
"""

DASHBOARD_HISTORY_BACKFILL = f"""
WITH {LOW_STATUS_CTE}, hours AS (
    SELECT {ID_COLUMNS}, unnest(generate_series(TIMESTAMP '2025-03-06 01:00:00', TIMESTAMP '2025-03-12 14:00:00',
                                         INTERVAL 1 HOUR)) AS as_of
    FROM leveled)
SELECT h.site_id, as_of, count(*) AS storages, count(*) FILTER (low) AS low_storages, min(t) AS oldest_update,
       min(t) + INTERVAL 17 MINUTE < as_of AS time_expired
FROM hours h ASOF JOIN low_times l
  ON l.site_id = h.site_id AND l.storage_id = h.storage_id AND l.storage_type_id = h.storage_type_id AND t <= as_of
GROUP BY h.site_id, as_of
"""
