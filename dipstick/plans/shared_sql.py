"""DuckDB SQL fragments shared by the reference queries in the ``*_sql`` modules.

Each query defines a job's expected output for its default parameters and favors clarity over
scalability. Input tables are read through views with the same names.
"""

NOW = "TIMESTAMP '2025-03-12 14:10:00'"
ID_COLUMNS = "site_id, storage_id, storage_type_id"
IDS_NOT_NULL = (
    "site_id IS NOT NULL AND storage_id IS NOT NULL AND storage_type_id IS NOT NULL"
)
IS_LOW = "coalesce(trunc(gross_volume) <= warning_level, true)"
WHITESPACE_CHARS = r" \t\n\x0b\f\r"


def normalize_name(name: str) -> str:
    """Return SQL that normalizes a name's whitespace and capitalization for display."""
    word_expr = "CASE WHEN length(w) > 2 THEN upper(w[1]) || lower(w[2:]) ELSE w END"
    words = f"list_transform(regexp_extract_all({name}, '[^{WHITESPACE_CHARS}]+'), lambda w: {word_expr})"
    return f"CASE WHEN {name} IS NOT NULL THEN coalesce(array_to_string({words}, ' '), '') END"


def natural_rank(name: str) -> str:
    """Return SQL for a name's dense rank in natural sort order. Supports numbers of up to 200 digits."""
    token_expr = "CASE WHEN regexp_matches(r, '^[0-9]') THEN '0' || lpad(r, 200, '0') ELSE '1' || r END"
    sort_key = f"list_transform(regexp_extract_all({name}, '[0-9]+|[^0-9]+'), lambda r: {token_expr})"
    return f"dense_rank() OVER (ORDER BY {sort_key} NULLS FIRST, {name})"


def parse_integer(text: str, data_type: str = "BIGINT") -> str:
    """Return SQL that casts a string of digits to ``data_type``, yielding null on invalid input or overflow."""
    return f"CASE WHEN regexp_full_match({text}, '[0-9]+') THEN try_cast({text} AS {data_type}) END"


def parse_decimal(text: str) -> str:
    """Return SQL that casts a plain decimal string to a double, yielding null on any other input."""
    return rf"CASE WHEN regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?') THEN try_cast({text} AS DOUBLE) END"


def floor_to_quarter_hour(timestamp: str) -> str:
    """Return SQL that rounds a timestamp down to the start of its 15-minute bucket."""
    return f"time_bucket(INTERVAL 15 MINUTE, {timestamp})"


def seconds(start: str, end: str) -> str:
    """Return SQL for the seconds elapsed from ``start`` to ``end``, rounded down."""
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 1e6) AS BIGINT)"


def stale_flags(now: str = NOW) -> str:
    """Return SQL for the ``date_expired`` and ``time_expired`` staleness flags of ``oldest_update``."""
    return f"""coalesce(CAST(oldest_update AS DATE) <> CAST({now} AS DATE), true) AS date_expired,
       coalesce(oldest_update + INTERVAL 17 MINUTE < {now}, true) AS time_expired"""


def join_warning_levels(storages: str) -> str:
    """Return a query that normalizes storage names and joins each storage to its warning level."""
    return f"""
    SELECT s.*, CASE WHEN p.warning_level IS NULL THEN 'default'
                     WHEN p.manifold_rule AND regexp_matches(s.tank_name, '[12]') THEN 'override'
                     ELSE 'product' END AS level_source,
           CASE WHEN level_source = 'product' THEN p.warning_level ELSE 0 END AS warning_level
    FROM (SELECT * REPLACE ({normalize_name("tank_name")} AS tank_name, {normalize_name("product_name")} AS product_name)
          FROM {storages}) s
    LEFT JOIN product_levels p ON p.store_name = s.store_name AND p.product_name = s.product_name"""


VISIBLE_STORAGES_CTE = f"""shown AS (
    SELECT {ID_COLUMNS}, t.name AS tank_name, product_name, combined_name, s.name AS store_name,
           export_site_id, group_id
    FROM storage_master t JOIN site_master s USING (site_id) WHERE storage_type_id <> 102)"""

WARNING_LEVELS_CTE = (
    f"{VISIBLE_STORAGES_CTE}, leveled AS ({join_warning_levels('shown')})"
)

LATEST_READINGS_CTE = """newest AS (
    SELECT * FROM log_inventory l
    WHERE storage_type_id <> 102 AND last_updated = (
        SELECT max(last_updated) FROM log_inventory m
        WHERE m.site_id = l.site_id AND m.storage_id = l.storage_id AND m.storage_type_id = l.storage_type_id))"""

SERIES_CTE = f"""storage_series AS (
    SELECT *, lag(t) OVER w AS t_before, lag(v) OVER w AS v_before
    FROM (SELECT {ID_COLUMNS}, last_updated AS t, max(gross_volume) AS v FROM log_inventory
          WHERE {IDS_NOT_NULL} AND last_updated IS NOT NULL AND gross_volume > 0 AND gross_volume < 99999
          GROUP BY ALL)
    WINDOW w AS (PARTITION BY {ID_COLUMNS} ORDER BY t)),
series AS (SELECT * EXCLUDE (storage_type_id) FROM storage_series WHERE storage_type_id = 100)"""

LOW_STATUS_CTE = f"""{WARNING_LEVELS_CTE}, low_times AS (
    SELECT {ID_COLUMNS}, last_updated AS t, warning_level, bool_or({IS_LOW}) AS low, min(gross_volume) AS v
    FROM log_inventory JOIN leveled USING ({ID_COLUMNS}) WHERE last_updated IS NOT NULL GROUP BY ALL)"""

REAL_ALARMS_CTE = "alarms AS (SELECT DISTINCT * FROM log_alarms WHERE code <> 7112)"

TANK_ALARMS_CTE = """tank_alarms AS (
    SELECT DISTINCT * FROM log_alarms
    WHERE code IN (SELECT code FROM const_alarm WHERE list_name = 'codes' AND device = 1))"""

ACTIVE_ALARMS_CTE = f"""ever_active AS (
    SELECT DISTINCT a.alarm_id, s.name AS site_name, category.name AS category,
           concat(kind.name, ' ', a.device) AS device, a.device_name, code.name AS description,
           status.name AS status, a.date_time, a.last_updated, a.site_id, code.category AS category_code
    FROM log_alarms a
    JOIN const_alarm code ON code.list_name = 'codes' AND code.code = a.code
    JOIN const_alarm category ON category.list_name = 'categories' AND category.code = code.category
    JOIN const_alarm kind ON kind.list_name = 'devices' AND kind.code = code.device
    JOIN const_alarm status ON status.list_name = 'statuses' AND status.code = a.status
    JOIN site_master s ON s.site_id = a.site_id
    WHERE a.is_active = 1 AND a.code <> 7112),
active AS (FROM ever_active WHERE CAST(last_updated AS DATE) = CAST({NOW} AS DATE))"""
