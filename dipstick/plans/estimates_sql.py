"""DuckDB reference queries for the exact values that the ``estimates`` jobs approximate."""

from dipstick.plans.shared_sql import ID_COLUMNS, IDS_NOT_NULL

SORTED_FILLS = """
SELECT group_id, CAST(last_updated AS DATE) AS reading_date,
       list_sort(list((gross_volume + gross_water_volume) / (gross_volume + ullage + gross_water_volume))) AS fills
FROM log_inventory JOIN site_master USING (site_id)
WHERE storage_type_id = 100 AND last_updated IS NOT NULL AND gross_volume + ullage + gross_water_volume > 0
GROUP BY ALL
"""

EXACT_REPORTING_STORAGES = f"""
SELECT period, period_start, count(*) AS readings, count(DISTINCT ({ID_COLUMNS})) AS storages
FROM (SELECT {ID_COLUMNS}, unnest(['hour', 'day', 'all']) AS period,
             unnest([date_trunc('hour', last_updated), date_trunc('day', last_updated), NULL]) AS period_start
      FROM log_inventory WHERE {IDS_NOT_NULL} AND storage_type_id <> 102 AND last_updated IS NOT NULL)
GROUP BY ALL
"""

EXACT_CHATTY_STORAGES = f"""
SELECT {ID_COLUMNS}, count(*) AS estimated_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM log_inventory WHERE {IDS_NOT_NULL} GROUP BY {ID_COLUMNS} QUALIFY estimated_rows * 100 >= total_rows
"""
