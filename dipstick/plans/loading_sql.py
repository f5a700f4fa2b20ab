"""DuckDB reference queries for the ``loading`` jobs."""

from dipstick.plans.shared_sql import ID_COLUMNS, IDS_NOT_NULL, NOW

INVENTORY_LOG_INGEST = f"""
SELECT CAST(last_updated AS DATE) AS reading_date,
       CASE WHEN NOT ({IDS_NOT_NULL}) THEN 'missing_key' WHEN last_updated IS NULL THEN 'missing_time'
            WHEN last_updated > {NOW} THEN 'future' WHEN copy_no > 1 THEN 'repeat' ELSE 'loaded' END AS outcome,
       count(*) AS row_count
FROM (SELECT *, row_number() OVER (PARTITION BY whole_row) AS copy_no FROM log_inventory whole_row) GROUP BY ALL
"""

CURRENT_INVENTORY_UPSERT = f"""
SELECT {ID_COLUMNS}, last_updated, gross_volume, ullage, gross_water_volume, water_level
FROM log_inventory WHERE {IDS_NOT_NULL} AND storage_type_id <> 102 AND last_updated IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY {ID_COLUMNS}
    ORDER BY last_updated DESC, gross_volume DESC NULLS LAST, ullage DESC NULLS LAST,
             gross_water_volume DESC NULLS LAST, water_level DESC NULLS LAST) = 1
"""
