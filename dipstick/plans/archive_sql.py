"""DuckDB reference query for ``archive``."""

from dipstick.plans.shared_sql import ID_COLUMNS, IDS_NOT_NULL

INVENTORY_LOG_ARCHIVE = f"""
SELECT CASE WHEN last_updated < DATE '2025-03-11' AND NOT is_newest THEN 'archive' ELSE 'live' END AS tier,
       site_id, CAST(last_updated AS DATE) AS reading_date, count(*) AS row_count,
       min(last_updated) AS first_reading, max(last_updated) AS last_reading
FROM (SELECT *, {IDS_NOT_NULL} AND last_updated = max(last_updated) OVER (PARTITION BY {ID_COLUMNS}) AS is_newest
      FROM log_inventory)
GROUP BY ALL
"""
