"""DuckDB reference queries for each stream's expected output after processing all input."""

from dipstick.plans.inventory_sql import build_snapshot_sql
from dipstick.plans.loading_sql import CURRENT_INVENTORY_UPSERT
from dipstick.plans.shared_sql import (
    ACTIVE_ALARMS_CTE,
    ID_COLUMNS,
    IDS_NOT_NULL,
    LOW_STATUS_CTE,
    NOW,
    REAL_ALARMS_CTE,
    TANK_ALARMS_CTE,
    floor_to_quarter_hour,
    stale_flags,
)
from dipstick.plans.thresholds_sql import EDITED_LEVELS_CTE

STREAM_LATEST_READING = CURRENT_INVENTORY_UPSERT

STREAM_SNAPSHOT_PUBLISH = build_snapshot_sql(f"({CURRENT_INVENTORY_UPSERT})")

STREAM_STALE_STORES = f"""
SELECT *, {stale_flags()}
FROM (SELECT s.name AS store_name, count(last_updated) AS storages, min(last_updated) AS oldest_update
      FROM site_master s
      LEFT JOIN (FROM ({CURRENT_INVENTORY_UPSERT}) JOIN storage_master USING ({ID_COLUMNS})) USING (site_id) GROUP BY ALL)
"""

STREAM_INVENTORY_INGEST = f"SELECT DISTINCT * FROM log_inventory WHERE {IDS_NOT_NULL} AND last_updated IS NOT NULL"

STREAM_INTERVAL_ROLLUP = f"""
WITH used AS (FROM log_inventory WHERE {IDS_NOT_NULL} AND storage_type_id <> 102 AND last_updated <= {NOW})
SELECT site_id, {floor_to_quarter_hour("last_updated")} AS interval_start, interval_start + INTERVAL 15 MINUTE AS interval_end,
       count(*) AS readings, count(*) FILTER (gross_volume IS NULL) AS missing_volumes,
       min(last_updated) AS first_reading, max(last_updated) AS last_reading
FROM used WHERE interval_end + INTERVAL 17 MINUTE <= (SELECT max(last_updated) FROM used) GROUP BY ALL
"""

STREAM_LOW_LEVEL_ALERTS = f"""
WITH {LOW_STATUS_CTE}
SELECT {ID_COLUMNS}, t AS changed_at, CASE WHEN low THEN 'low' ELSE 'recovered' END AS change, warning_level
FROM low_times QUALIFY low <> lag(low, 1, false) OVER (PARTITION BY {ID_COLUMNS} ORDER BY t)
"""

STREAM_ACTIVE_ALARMS = (
    f"WITH {ACTIVE_ALARMS_CTE} SELECT * EXCLUDE (site_id, category_code) FROM active"
)

STREAM_ALARM_CALENDAR = f"""
WITH {ACTIVE_ALARMS_CTE}
SELECT CAST(last_updated AS DATE) AS feed_date, * EXCLUDE (site_id, category_code),
       feed_date = CAST({NOW} AS DATE) AS on_page
FROM ever_active WHERE feed_date <= CAST({NOW} AS DATE)
"""

STREAM_ALARM_BURSTS = f"""
WITH {REAL_ALARMS_CTE}, used AS (FROM alarms WHERE site_id IS NOT NULL AND date_time IS NOT NULL),
marked AS (
    SELECT *, date_time > lag(date_time) OVER (PARTITION BY site_id, code, device ORDER BY date_time)
                          + INTERVAL 15 MINUTE AS after_pause
    FROM used)
SELECT site_id, code, device, min(date_time) AS first_raised, max(date_time) AS last_raised, count(*) AS alarms
FROM (SELECT *, count(if(after_pause, 1, NULL)) OVER (PARTITION BY site_id, code, device ORDER BY date_time) AS pauses
      FROM marked)
GROUP BY site_id, code, device, pauses
HAVING count(*) >= 3 AND last_raised + INTERVAL 32 MINUTE <= (SELECT max(date_time) FROM used)
"""

STREAM_ALARM_READING_JOIN = f"""
WITH {TANK_ALARMS_CTE}
SELECT DISTINCT alarm_id, a.site_id, storage_id, code, a.date_time, r.last_updated AS read_at, gross_volume
FROM tank_alarms a JOIN log_inventory r ON r.site_id = a.site_id AND storage_id = device AND storage_type_id = 100
WHERE r.last_updated BETWEEN a.date_time - INTERVAL 15 MINUTE AND a.date_time + INTERVAL 15 MINUTE
"""

STREAM_LEVEL_EDITS = f"WITH {EDITED_LEVELS_CTE} SELECT {ID_COLUMNS}, warning_level, posted_at, edit_id FROM edited"
