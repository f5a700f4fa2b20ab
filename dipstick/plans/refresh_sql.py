"""DuckDB reference query for the ``refresh`` job."""

from dipstick.plans.alarms_sql import ACTIVE_ALARMS_REPORT
from dipstick.plans.dashboard_sql import INVENTORY_DASHBOARD
from dipstick.plans.inventory_sql import SNAPSHOT_PUBLISH
from dipstick.plans.tank_setup_sql import TANK_SETUP_BUILD
from dipstick.plans.thresholds_sql import WARNING_LEVEL_FILE_BUILD

SCHEDULED_REFRESH = f"""
SELECT 1 AS step_no, 'snapshot_publish' AS job, count(*) AS row_count FROM ({SNAPSHOT_PUBLISH})
UNION ALL SELECT 2, 'warning_level_file_build', count(*) FROM ({WARNING_LEVEL_FILE_BUILD})
UNION ALL SELECT 3, 'tank_setup_build', count(*) FROM ({TANK_SETUP_BUILD})
UNION ALL SELECT 4, 'active_alarms_report', count(*) FROM ({ACTIVE_ALARMS_REPORT})
UNION ALL SELECT 5, 'inventory_dashboard', count(*) FROM ({INVENTORY_DASHBOARD})
"""
