"""DuckDB reference queries for the ``masters`` jobs."""

from dipstick.plans.shared_sql import (
    ID_COLUMNS,
    WARNING_LEVELS_CTE,
    natural_rank,
    normalize_name,
)

TIDY_TANK_NAMES = f"""
SELECT *, concat(tank_name, ' (', product_name, ')') AS label
FROM (SELECT {ID_COLUMNS}, {normalize_name("name")} AS tank_name, {normalize_name("product_name")} AS product_name FROM storage_master)
"""

STORE_TILE_LAYOUT = f"""
SELECT *, (store_rank - 1) // 4 AS tile_row, CAST((store_rank - 1) % 4 AS INT) AS tile_column
FROM (SELECT name AS store_name, count(*) AS sites, {natural_rank("name")} AS store_rank
      FROM site_master GROUP BY name)
"""

WARNING_LEVEL_COVERAGE_AUDIT = f"""
WITH {WARNING_LEVELS_CTE}
SELECT store_name, product_name,
       CASE WHEN store_name IN (SELECT store_name FROM product_levels) THEN 'no_level'
            ELSE 'unknown_store' END AS finding,
       storages, CAST(NULL AS INT) AS warning_level
FROM (SELECT store_name, product_name, count(*) AS storages FROM leveled WHERE level_source = 'default' GROUP BY ALL)
UNION ALL
SELECT store_name, product_name, 'unused_level', 0, warning_level
FROM product_levels ANTI JOIN leveled USING (store_name, product_name)
"""
