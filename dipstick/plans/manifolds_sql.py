"""DuckDB reference queries for the ``manifolds`` jobs."""

from dipstick.plans.shared_sql import SERIES_CTE, parse_integer
from dipstick.plans.tank_setup_sql import SETUP_EXPORT_CTE

_TANK_GROUPS_CTE = f"""RECURSIVE {SETUP_EXPORT_CTE},
stated AS (
    SELECT a.store_no, a.tank_no AS one, b.tank_no AS other
    FROM last_lines a JOIN last_lines b ON b.store_no = a.store_no AND b.tank_no = {parse_integer("a.partner")}),
links AS (FROM stated UNION ALL SELECT store_no, other, one FROM stated),
reach AS (
    SELECT store_no, tank_no, tank_no AS reached FROM last_lines
    UNION SELECT r.store_no, tank_no, other FROM reach r JOIN links l ON l.store_no = r.store_no AND one = reached),
tank_groups AS (SELECT store_no, tank_no, min(reached) AS first_tank, count(*) AS group_size FROM reach GROUP BY ALL)"""

MANIFOLD_GROUPS = f"WITH {_TANK_GROUPS_CTE} FROM tank_groups"

MANIFOLD_BALANCE_CHECK = f"""
WITH {_TANK_GROUPS_CTE}, {SERIES_CTE}, polls AS (
    SELECT m.site_id, m.storage_id, m.t, m.v, own.group_size, count(tank.v) = own.group_size AS complete,
           sum(tank.v) AS tank_volume
    FROM storage_series m JOIN site_master s ON s.site_id = m.site_id
    JOIN tank_groups own ON own.store_no = s.export_site_id AND own.tank_no = m.storage_id
    JOIN tank_groups member ON member.store_no = own.store_no AND member.first_tank = own.first_tank
    LEFT JOIN series tank ON tank.site_id = m.site_id AND tank.storage_id = member.tank_no AND tank.t = m.t
    WHERE m.storage_type_id = 101 AND own.group_size >= 2
    GROUP BY m.site_id, m.storage_id, m.t, m.v, own.group_size)
SELECT site_id, storage_id, CAST(t AS DATE) AS reading_date, group_size AS members,
       count(*) FILTER (complete) AS compared, count(*) FILTER (NOT complete) AS incomplete,
       count(*) FILTER (complete AND abs(v - tank_volume) > v * 0.01) AS off_balance
FROM polls GROUP BY ALL
"""
