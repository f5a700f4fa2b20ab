"""DuckDB SQL equivalents of the ``tank_setup`` queries."""

from dipstick.plans.shared_sql import (
    ID_COLUMNS,
    LATEST_READINGS_CTE,
    VISIBLE_STORAGES_CTE,
    WHITESPACE_CHARS,
    parse_decimal,
    parse_integer,
)

SETUP_EXPORT_CTE = f"""export AS (
    SELECT line_no, store_no, tank_no, f IS NOT NULL AS valid, {parse_decimal("f[26]")} AS capacity,
           {parse_decimal("f[27]")} AS diameter, {parse_decimal("f[28]")} AS max_product, {parse_decimal("f[29]")} AS high,
           {parse_decimal("f[30]")} AS low, {parse_decimal("f[31]")} AS overfill, {parse_decimal("f[32]")} AS delivery_limit,
           {parse_decimal("f[33]")} AS thermal_coefficient, f[34] AS partner
    FROM (SELECT *, CASE WHEN len(string_split(line, chr(9))) = 36 THEN
                        list_transform(string_split(regexp_replace(line, '[",]', '', 'g'), chr(9)),
                                       lambda field: trim(field, ' ')) END AS f
          FROM setup_export)),
last_lines AS (
    FROM export WHERE valid AND store_no IS NOT NULL AND tank_no IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY store_no, tank_no)),
setups AS (
    SELECT site_id, tank_no AS storage_id, 100 AS storage_type_id, e.*
    FROM last_lines e JOIN site_master ON export_site_id = store_no)"""

_LIMIT_SHEET_CTE = f"""sheet_lines AS (
    SELECT line_no, store_no, row_number() OVER (PARTITION BY store_no ORDER BY line_no) AS tank_no,
           replace(array_to_string(t[2:-4], ' '), '_', ' ') AS product, {parse_decimal("t[-3]")} AS delivery_needed,
           {parse_decimal("t[-2]")} AS low, CASE WHEN t[-1] = '-' THEN 0 ELSE {parse_decimal("t[-1]")} END AS water_level_limit
    FROM (SELECT line_no, regexp_extract_all(line, '[^{WHITESPACE_CHARS}]+') AS t, {parse_integer("t[1]")} AS store_no
          FROM limit_sheet)
    WHERE len(t) >= 5 AND store_no IS NOT NULL),
sheet AS (
    SELECT site_id, tank_no AS storage_id, 100 AS storage_type_id, l.*
    FROM sheet_lines l JOIN site_master ON export_site_id = store_no)"""

SETUP_EXPORT_PARSE = f"""
WITH {SETUP_EXPORT_CTE}
SELECT * EXCLUDE (partner), CASE WHEN length(partner) <= 9 THEN {parse_integer("partner")} END AS partner_tank FROM export
"""

LIMIT_SHEET_PARSE = f"WITH {_LIMIT_SHEET_CTE} FROM sheet_lines"

TANK_SETUP_BUILD = f"""
WITH {SETUP_EXPORT_CTE}, {_LIMIT_SHEET_CTE}
SELECT site_id, storage_type_id, storage_id, t.name AS tank_name, product_name, s.name AS store_name, capacity,
       diameter, max_product, high, setups.low, overfill, delivery_limit, water_level_limit
FROM site_master s LEFT JOIN (FROM storage_master WHERE storage_type_id = 100) t USING (site_id)
LEFT JOIN setups USING ({ID_COLUMNS}) LEFT JOIN sheet USING ({ID_COLUMNS})
"""

INVENTORY_WITH_SETUP_LEVELS = f"""
WITH {SETUP_EXPORT_CTE}, {_LIMIT_SHEET_CTE}, {LATEST_READINGS_CTE}, {VISIBLE_STORAGES_CTE}
SELECT {ID_COLUMNS}, gross_volume, water_level, coalesce(high, 0) AS high, coalesce(setups.low, 0) AS low,
       coalesce(delivery_limit, 0) AS delivery_needed, coalesce(water_level_limit, 3) AS water_level_limit
FROM newest JOIN shown USING ({ID_COLUMNS}) LEFT JOIN setups USING ({ID_COLUMNS}) LEFT JOIN sheet USING ({ID_COLUMNS})
"""

PRODUCT_LEVEL_BANDS = f"""
WITH {SETUP_EXPORT_CTE}, {LATEST_READINGS_CTE}
SELECT site_id, storage_id, gross_volume + gross_water_volume AS contents,
       CASE WHEN coalesce(delivery_limit, 0) < 0.5 THEN coalesce(low, 0) ELSE delivery_limit END AS need,
       need * 1.25 AS red_limit, need * 1.5 AS yellow_limit, yellow_limit + 1 AS optimum,
       CASE WHEN contents IS NULL THEN NULL WHEN contents <= red_limit THEN 'red'
            WHEN contents <= yellow_limit THEN 'yellow' ELSE 'green' END AS band
FROM newest LEFT JOIN setups USING ({ID_COLUMNS}) WHERE storage_type_id = 100
"""

WATER_LEVEL_BANDS = f"""
WITH {_LIMIT_SHEET_CTE}, {LATEST_READINGS_CTE}
SELECT *, water_level_limit * 0.8 AS low_mark, water_level_limit * 0.9 AS high_mark,
       water_level_limit + 1 AS meter_max,
       CASE WHEN water_level IS NULL THEN NULL WHEN water_level <= low_mark THEN 'green'
            WHEN water_level <= high_mark THEN 'yellow' ELSE 'red' END AS band
FROM (SELECT site_id, storage_id, water_level, coalesce(water_level_limit, 3) AS water_level_limit
      FROM newest LEFT JOIN sheet USING ({ID_COLUMNS}) WHERE storage_type_id = 100)
"""

LIMIT_SHEET_CHECK = f"""
WITH {SETUP_EXPORT_CTE}, {_LIMIT_SHEET_CTE}, {VISIBLE_STORAGES_CTE}
SELECT site_id, storage_id, setups.low AS setup_low, sheet.low AS sheet_low, delivery_limit AS setup_delivery,
       delivery_needed AS sheet_delivery,
       CASE WHEN setups.line_no IS NULL OR sheet.line_no IS NULL THEN 'missing'
            WHEN abs(coalesce(setup_low, 0) - coalesce(sheet_low, 0)) > 1
              OR abs(coalesce(setup_delivery, 0) - coalesce(sheet_delivery, 0)) > 1 THEN 'differs'
            ELSE 'ok' END AS verdict,
       coalesce(lower(regexp_replace(product, '[_{WHITESPACE_CHARS}]', '', 'g'))
                = lower(regexp_replace(product_name, '[_{WHITESPACE_CHARS}]', '', 'g')), false) AS product_matches
FROM shown LEFT JOIN setups USING ({ID_COLUMNS}) LEFT JOIN sheet USING ({ID_COLUMNS}) WHERE storage_type_id = 100
"""

NET_VOLUME_CHECK = f"""
WITH {SETUP_EXPORT_CTE}
SELECT site_id, storage_id, thermal_coefficient AS coefficient, count(*) AS readings,
       count(*) FILTER (miss > 1) AS off_readings, max(miss) AS max_error
FROM (SELECT *, abs(net_volume - gross_volume * (1 - thermal_coefficient * (temperature - 60))) AS miss
      FROM log_inventory JOIN setups USING ({ID_COLUMNS}) WHERE gross_volume > 0 AND gross_volume < 99999)
WHERE miss IS NOT NULL GROUP BY ALL
"""
