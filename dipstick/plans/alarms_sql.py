"""DuckDB reference queries for ``alarms``."""

from dipstick.plans.shared_sql import ACTIVE_ALARMS_CTE, natural_rank

ACTIVE_ALARMS_REPORT = f"""
WITH {ACTIVE_ALARMS_CTE}
SELECT * EXCLUDE (site_id, category_code), {natural_rank("site_name")} AS site_rank FROM active
"""

SITE_ALARM_SUMMARY = f"""
WITH {ACTIVE_ALARMS_CTE}
SELECT site_id, name AS site_name, count(alarm_id) AS alarms, count(alarm_id) > 0 AS has_alarms,
       count(DISTINCT category_code) AS categories, min(date_time) AS first_raised
FROM site_master LEFT JOIN active USING (site_id) GROUP BY site_id, name
"""
