"""DuckDB reference queries for ``audits``."""

from dipstick.plans.shared_sql import ID_COLUMNS, IDS_NOT_NULL, NOW
from dipstick.sources.schemas import TABLE_SCHEMAS

DATA_DICTIONARY = f"""
SELECT table_name, ordinal_position AS column_position, column_name,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(data_type) END AS data_type,
       (SELECT string_agg(column_name, ', ' ORDER BY ordinal_position)
        FROM information_schema.columns WHERE table_name = c.table_name) AS column_list
FROM information_schema.columns c WHERE table_name IN {tuple(TABLE_SCHEMAS)}
"""

READING_QUALITY_PROFILE = f"""
WITH distinct_rows AS (SELECT site_id, count(*) AS n FROM (SELECT DISTINCT * FROM log_inventory) GROUP BY ALL),
conflicts AS (
    SELECT site_id FROM log_inventory WHERE {IDS_NOT_NULL} AND last_updated IS NOT NULL
    GROUP BY {ID_COLUMNS}, last_updated HAVING count(DISTINCT gross_volume) > 1)
SELECT site_id, count(*) AS row_count,
       count(*) - (SELECT n FROM distinct_rows d WHERE d.site_id IS NOT DISTINCT FROM l.site_id) AS repeats,
       count(*) FILTER (NOT ({IDS_NOT_NULL})) AS missing_key, count(*) FILTER (last_updated IS NULL) AS missing_time,
       count(*) FILTER (last_updated > {NOW}) AS future, count(*) FILTER (gross_volume IS NULL) AS missing_volume,
       count(*) FILTER (gross_volume <= 0 OR gross_volume >= 99999) AS fault_volume,
       (SELECT count(*) FROM conflicts c WHERE c.site_id = l.site_id) AS conflicts
FROM log_inventory l GROUP BY site_id
"""

ORPHAN_KEY_AUDIT = f"""
SELECT 'reading_without_storage' AS finding, {ID_COLUMNS}, count(*) AS row_count
FROM log_inventory ANTI JOIN storage_master USING ({ID_COLUMNS}) WHERE {IDS_NOT_NULL} GROUP BY ALL
UNION ALL SELECT 'storage_without_reading', {ID_COLUMNS}, 1
FROM storage_master ANTI JOIN (FROM log_inventory WHERE last_updated IS NOT NULL) USING ({ID_COLUMNS})
UNION ALL SELECT 'storage_without_site', {ID_COLUMNS}, 1 FROM storage_master ANTI JOIN site_master USING (site_id)
UNION ALL SELECT 'site_without_storage', site_id, NULL, NULL, 1
FROM site_master ANTI JOIN storage_master USING (site_id)
UNION ALL SELECT 'alarm_without_site', site_id, NULL, NULL, count(*)
FROM log_alarms ANTI JOIN site_master USING (site_id) WHERE site_id IS NOT NULL GROUP BY site_id
UNION ALL SELECT 'alarm_without_code', site_id, NULL, NULL, count(*)
FROM log_alarms ANTI JOIN (FROM const_alarm WHERE list_name = 'codes') USING (code)
WHERE site_id IS NOT NULL GROUP BY site_id
"""
