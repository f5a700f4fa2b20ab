"""DuckDB SQL equivalents of the ``tank_health`` queries."""

from dipstick.plans.shared_sql import IDS_NOT_NULL, SERIES_CTE

OVERNIGHT_LEAK_SCREEN = f"""
WITH {SERIES_CTE}
SELECT site_id, storage_id, count(*) AS quiet_nights, avg(loss) AS loss_rate
FROM (SELECT site_id, storage_id, -regr_slope(v, (epoch_us(t) - epoch_us(date_trunc('day', t))) / 3.6e9) AS loss
      FROM series WHERE hour(t) < 5 GROUP BY site_id, storage_id, CAST(t AS DATE)
      HAVING count(*) >= 8 AND max(v) - min(v) < 25)
GROUP BY ALL HAVING quiet_nights >= 2 AND loss_rate > 0.2
"""

WATER_INGRESS_ALERTS = f"""
SELECT site_id, storage_id, CAST(t AS DATE) AS alert_date, count(*) AS alerts, min(t) AS first_alert,
       max(rise) AS max_rise
FROM (SELECT *, water - min(water) OVER (
                    PARTITION BY site_id, storage_id ORDER BY t RANGE INTERVAL 24 HOUR PRECEDING) AS rise
      FROM (SELECT site_id, storage_id, last_updated AS t, max(water_level) AS water FROM log_inventory
            WHERE storage_type_id = 100 AND {IDS_NOT_NULL} AND t IS NOT NULL GROUP BY ALL))
WHERE rise > 0.45 GROUP BY ALL
"""

STUCK_GAUGE_RUNS = f"""
WITH {SERIES_CTE}
SELECT site_id, storage_id, min(t) AS start_time, max(t) AS end_time, v AS gross_volume, count(*) AS readings
FROM (SELECT *, count(if(v <> v_before, 1, NULL)) OVER (PARTITION BY site_id, storage_id ORDER BY t) AS changes
      FROM series)
GROUP BY site_id, storage_id, changes, v HAVING end_time >= start_time + INTERVAL 12 HOUR
"""
