"""DuckDB reference queries for ``alarm_patterns``."""

from dipstick.plans.shared_sql import REAL_ALARMS_CTE, TANK_ALARMS_CTE, seconds

ALARM_READING_CONTEXT = f"""
WITH {TANK_ALARMS_CTE}
SELECT a.alarm_id, a.site_id, a.device, a.code, a.date_time, r.last_updated AS read_at, gross_volume, water_level
FROM tank_alarms a
LEFT JOIN (SELECT * FROM log_inventory WHERE storage_type_id = 100) r
       ON r.site_id = a.site_id AND r.storage_id = a.device AND r.last_updated <= a.date_time
QUALIFY row_number() OVER (
    PARTITION BY a.alarm_id
    ORDER BY r.last_updated DESC, gross_volume DESC NULLS LAST, water_level DESC NULLS LAST) = 1
"""

ALARM_DURATION_STATS = f"""
WITH {REAL_ALARMS_CTE}, timed AS (
    SELECT group_id, code, is_active,
           CASE WHEN is_active = 0 AND last_updated >= date_time
                THEN {seconds("date_time", "last_updated")} END AS took
    FROM alarms LEFT JOIN site_master USING (site_id))
SELECT group_id, code, alarms, active, cleared, times[(cleared + 1) // 2] AS median_seconds,
       times[(95 * cleared + 99) // 100] AS p95_seconds, times[-1] AS max_seconds
FROM (SELECT group_id, code, count(*) AS alarms, count(*) FILTER (is_active = 1) AS active,
             count(took) AS cleared, list(took ORDER BY took) FILTER (took IS NOT NULL) AS times
      FROM timed GROUP BY ALL)
"""

ALARM_INCIDENTS = f"""
WITH {REAL_ALARMS_CTE}, spans AS (SELECT * FROM alarms WHERE site_id IS NOT NULL AND last_updated >= date_time),
overlaps_at_start AS (
    SELECT a.alarm_id, a.site_id, a.code, a.date_time, a.last_updated, count(*) AS open_alarms,
           min(b.date_time) = a.date_time AS opens_incident
    FROM spans a JOIN spans b ON b.site_id = a.site_id AND a.date_time BETWEEN b.date_time AND b.last_updated
    GROUP BY a.alarm_id, a.site_id, a.code, a.date_time, a.last_updated)
SELECT site_id, start_time, max(last_updated) AS end_time, count(*) AS alarms, count(DISTINCT code) AS codes,
       max(open_alarms) AS peak_open
FROM (SELECT *, max(date_time) FILTER (opens_incident) OVER (PARTITION BY site_id ORDER BY date_time) AS start_time
      FROM overlaps_at_start)
GROUP BY ALL
"""

TOP_ALARM_SITES = f"""
WITH {REAL_ALARMS_CTE}
SELECT *, rank() OVER (league ORDER BY alarms DESC) AS site_rank, alarms / sum(alarms) OVER league AS share
FROM (SELECT group_id, CAST(date_time AS DATE) AS alarm_date, site_id, name AS site_name, count(*) AS alarms
      FROM alarms JOIN site_master USING (site_id) WHERE date_time IS NOT NULL GROUP BY ALL)
WINDOW league AS (PARTITION BY group_id, alarm_date)
QUALIFY site_rank <= 3
"""

ALARM_FOLLOW_PAIRS = f"""
WITH {REAL_ALARMS_CTE}, used AS (SELECT * FROM alarms WHERE site_id IS NOT NULL AND date_time IS NOT NULL)
SELECT first_code, next_code, followed, sites, first_alarms, followed / first_alarms AS share
FROM (SELECT a.code AS first_code, b.code AS next_code, count(DISTINCT a.alarm_id) AS followed,
             count(DISTINCT a.site_id) AS sites
      FROM used a JOIN used b ON b.site_id = a.site_id AND b.code <> a.code
       AND b.date_time > a.date_time AND b.date_time <= a.date_time + INTERVAL 15 MINUTE
      GROUP BY ALL)
JOIN (SELECT code AS first_code, count(*) AS first_alarms FROM used GROUP BY ALL) USING (first_code)
"""
