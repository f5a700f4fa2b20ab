"""DuckDB reference queries for the ``inventory`` jobs."""

from dipstick.plans.shared_sql import (
    ID_COLUMNS,
    IS_LOW,
    WARNING_LEVELS_CTE,
    LATEST_READINGS_CTE,
    VISIBLE_STORAGES_CTE,
    normalize_name,
)


def build_snapshot_sql(readings: str) -> str:
    """Build a query for the snapshot of ``readings``, matching the rows read back from the snapshot file."""
    return f"""
SELECT r.site_id, storage_id, storage_type_id, gross_volume, ullage, gross_water_volume, last_updated,
       nullif(r.name, 'None') AS tank_name, nullif(product_name, 'None') AS product_name,
       nullif(s.name, 'None') AS store_name
FROM (SELECT * FROM {readings} JOIN storage_master USING ({ID_COLUMNS})) r
RIGHT JOIN site_master s ON s.site_id = r.site_id
"""


LATEST_READING = f"WITH {LATEST_READINGS_CTE} SELECT * FROM newest"

LATEST_INVENTORY = f"""
WITH {LATEST_READINGS_CTE}
SELECT r.site_id, storage_id, storage_type_id, gross_volume, ullage, gross_water_volume, water_level,
       last_updated, r.name AS tank_name, product_name, s.name AS store_name
FROM (SELECT * FROM newest JOIN storage_master USING ({ID_COLUMNS})) r
RIGHT JOIN site_master s ON s.site_id = r.site_id
"""

LATEST_INVENTORY_KEEP_UNREAD = f"""
WITH {LATEST_READINGS_CTE}, {VISIBLE_STORAGES_CTE}
SELECT site_id, storage_id, storage_type_id, gross_volume, ullage, gross_water_volume, water_level,
       last_updated, tank_name, product_name, name AS store_name,
       CASE WHEN last_updated IS NOT NULL THEN 'read' WHEN storage_id IS NOT NULL THEN 'unread'
            ELSE 'no_storage' END AS state
FROM site_master LEFT JOIN shown USING (site_id) LEFT JOIN newest USING ({ID_COLUMNS})
"""

TANK_LOW_STATUS = f"""
WITH {LATEST_READINGS_CTE}, {WARNING_LEVELS_CTE}
SELECT {ID_COLUMNS}, store_name, product_name, CAST(trunc(gross_volume) AS BIGINT) AS gross_volume, warning_level,
       level_source, gross_volume IS NULL AS volume_missing, {IS_LOW} AS tank_low
FROM newest JOIN leveled USING ({ID_COLUMNS})
"""

SNAPSHOT_PUBLISH = f"WITH {LATEST_READINGS_CTE} {build_snapshot_sql('newest')}"

DISTINCT_READINGS_LAST_SEEN = f"""
SELECT {ID_COLUMNS}, gross_volume, ullage, gross_water_volume, max(last_updated) AS last_seen
FROM log_inventory WHERE storage_type_id <> 102 GROUP BY ALL
"""

PRODUCT_STOCK_ROLLUP = f"""
WITH {LATEST_READINGS_CTE}, {VISIBLE_STORAGES_CTE}, stock AS (
    SELECT group_id, {normalize_name("product_name")} AS product_name, gross_volume, ullage,
           gross_volume >= 0 AND gross_volume < 99999 AS measured
    FROM newest JOIN shown USING ({ID_COLUMNS}) WHERE storage_type_id = 100
    QUALIFY row_number() OVER (PARTITION BY {ID_COLUMNS} ORDER BY gross_volume DESC NULLS LAST, ullage DESC NULLS LAST) = 1)
SELECT ['group_product', 'group', 'product', 'fleet'][grouping(group_id, product_name) + 1] AS scope,
       group_id, product_name, count(*) AS tanks,
       coalesce(sum(gross_volume) FILTER (measured), 0) AS gross_volume,
       coalesce(sum(ullage) FILTER (measured), 0) AS ullage
FROM stock GROUP BY CUBE (group_id, product_name) HAVING count(*) > 0
"""
