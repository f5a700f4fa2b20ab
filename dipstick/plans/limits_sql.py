"""DuckDB reference queries for the ``limits`` jobs."""

_LIMIT_COLUMNS = """high_high_product_level_limit, high_product_level_limit, high_water_level_limit,
    low_product_volume_limit, low_low_product_volume_limit"""

_REPORTS_CTE = """raw_reports AS (
    FROM log_limit_status WHERE site_id IS NOT NULL AND tank_id IS NOT NULL AND last_updated IS NOT NULL),
reports AS (SELECT site_id, tank_id, last_updated, max(COLUMNS('_limit$|_status$')) FROM raw_reports GROUP BY ALL)"""

LIMIT_STATUS_EXPORT = "SELECT * FROM log_limit_status"

CURRENT_LIMIT_STATUS = f"""
WITH {_REPORTS_CTE}
SELECT site_id, tank_id, unnest(['hhpll', 'hpll', 'hwll', 'lpvl', 'llpvl']) AS limit_name, last_updated,
       unnest([{_LIMIT_COLUMNS}]) AS limit_value,
       unnest([hhpll_status, hpll_status, hwll_status, lpvl_status, llpvl_status]) AS status
FROM (FROM reports QUALIFY last_updated = max(last_updated) OVER (PARTITION BY site_id, tank_id))
"""

LIMIT_CHANGE_HISTORY = f"""
WITH {_REPORTS_CTE}, numbered AS (
    SELECT *, count(if(changed, 1, NULL)) OVER (PARTITION BY site_id, tank_id ORDER BY last_updated) AS version
    FROM (SELECT *, [{_LIMIT_COLUMNS}] IS DISTINCT FROM
                    lag([{_LIMIT_COLUMNS}]) OVER (PARTITION BY site_id, tank_id ORDER BY last_updated) AS changed
          FROM reports))
SELECT site_id, tank_id, version, min(last_updated) AS valid_from,
       lead(min(last_updated)) OVER (PARTITION BY site_id, tank_id ORDER BY version) AS valid_to,
       count(*) AS reports, {_LIMIT_COLUMNS}
FROM numbered GROUP BY site_id, tank_id, version, {_LIMIT_COLUMNS}
"""

LIMIT_BREACH_DAILY = f"""
WITH {_REPORTS_CTE}
SELECT r.site_id, storage_id, CAST(r.last_updated AS DATE) AS reading_date, count(*) AS readings,
       count(*) FILTER (tank_id IS NULL) AS without_limits,
       count(*) FILTER (gross_volume <= low_product_volume_limit) AS low,
       count(*) FILTER (gross_volume <= low_low_product_volume_limit) AS low_low,
       count(*) FILTER (product_level >= high_product_level_limit) AS high,
       count(*) FILTER (product_level >= high_high_product_level_limit) AS high_high,
       count(*) FILTER (water_level >= high_water_level_limit) AS water
FROM log_inventory r
ASOF LEFT JOIN reports l ON l.site_id = r.site_id AND tank_id = storage_id AND l.last_updated <= r.last_updated
WHERE storage_type_id = 100 AND r.site_id IS NOT NULL AND storage_id IS NOT NULL AND r.last_updated IS NOT NULL
GROUP BY ALL
"""

UNALARMED_LIMIT_STATES = f"""
WITH {_REPORTS_CTE}, expected AS (
    SELECT site_id, tank_id, last_updated AS reported_at, 2001 AS expected_code
    FROM raw_reports WHERE lpvl_status = 1
    UNION SELECT site_id, tank_id, last_updated, 2003 FROM raw_reports WHERE hwll_status = 1)
FROM expected e WHERE NOT EXISTS (
    FROM log_alarms a
    WHERE a.site_id = e.site_id AND device = tank_id AND code = expected_code AND date_time <= reported_at
      AND (is_active = 1 OR last_updated >= reported_at))
"""
