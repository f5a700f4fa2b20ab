"""DuckDB SQL equivalents of the ``thresholds`` queries."""

from dipstick.plans.shared_sql import (
    ID_COLUMNS,
    IDS_NOT_NULL,
    WARNING_LEVELS_CTE,
    VISIBLE_STORAGES_CTE,
    WHITESPACE_CHARS,
    parse_integer,
    join_warning_levels,
    natural_rank,
)

_THRESHOLD_FILE_CTE = f"""on_file AS (
    SELECT * FROM (
        SELECT line_no, f[1] AS store_name, {parse_integer("f[2]")} AS site_id, {parse_integer("f[3]")} AS storage_id,
               {parse_integer("f[4]", "INT")} AS storage_type_id, f[5] AS tank_name, f[6] AS product_name,
               {parse_integer("f[7]", "INT")} AS file_level
        FROM (SELECT line_no, string_split(regexp_replace(line, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g'), '|') AS f
              FROM level_file)
        WHERE len(f) = 7)
    WHERE {IDS_NOT_NULL} AND file_level IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY {ID_COLUMNS}))"""

_EDITS_CTE = f"""{_THRESHOLD_FILE_CTE}, edits AS (
    SELECT DISTINCT {ID_COLUMNS}, edit_id, posted_at, try_cast(field_value AS INT) AS new_level
    FROM (SELECT *, string_split(field_name, '_') AS f FROM level_edits
          WHERE regexp_full_match(field_name, 'id(_[0-9]+){{2,3}}')
            AND regexp_full_match(field_value, ' *[0-9]{{1,9}} *'))
    JOIN on_file ON site_id = try_cast(f[2] AS BIGINT) AND storage_id = try_cast(f[3] AS BIGINT)
                AND (len(f) = 3 OR storage_type_id = try_cast(f[4] AS INT)))"""

EDITED_LEVELS_CTE = f"""{_EDITS_CTE}, edited AS (
    SELECT *, coalesce(new_level, file_level) AS warning_level FROM on_file LEFT JOIN edits USING ({ID_COLUMNS})
    QUALIFY row_number() OVER (PARTITION BY {ID_COLUMNS} ORDER BY posted_at DESC, edit_id DESC) = 1)"""

WARNING_LEVEL_FILE_BUILD = f"""
WITH {VISIBLE_STORAGES_CTE}, snapshot AS (
    SELECT nullif(store_name, 'None') AS store_name, {ID_COLUMNS}, nullif(tank_name, 'None') AS tank_name,
           nullif(product_name, 'None') AS product_name
    FROM shown SEMI JOIN (FROM log_inventory WHERE last_updated IS NOT NULL) USING ({ID_COLUMNS}))
SELECT * EXCLUDE (level_source) FROM ({join_warning_levels("snapshot")})
"""

WARNING_LEVEL_EDITOR = f"""
WITH {_THRESHOLD_FILE_CTE}
SELECT store_name, {natural_rank("store_name")} AS store_rank,
       list(struct_pack({ID_COLUMNS}, label := tank_name || ' (' || product_name || ')', warning_level := file_level)
            ORDER BY line_no) AS tanks
FROM on_file GROUP BY store_name
"""

WARNING_LEVEL_EDIT_MERGE = f"""
WITH {EDITED_LEVELS_CTE}
SELECT store_name, {ID_COLUMNS}, tank_name, product_name, file_level AS old_level, warning_level, edit_id FROM edited
"""

WARNING_LEVEL_SYNC = f"""
WITH {_THRESHOLD_FILE_CTE}, {WARNING_LEVELS_CTE}
SELECT {ID_COLUMNS}, 'kept' AS action, file_level AS warning_level FROM on_file SEMI JOIN leveled USING ({ID_COLUMNS})
UNION ALL SELECT {ID_COLUMNS}, 'deleted', NULL FROM on_file ANTI JOIN leveled USING ({ID_COLUMNS})
UNION ALL SELECT {ID_COLUMNS}, 'inserted', warning_level FROM leveled ANTI JOIN on_file USING ({ID_COLUMNS})
"""

WARNING_LEVEL_DRIFT = f"""
WITH {_THRESHOLD_FILE_CTE}, {WARNING_LEVELS_CTE}
SELECT {ID_COLUMNS}, l.store_name, l.product_name, file_level, warning_level AS agreed_level, level_source
FROM leveled l JOIN on_file USING ({ID_COLUMNS}) WHERE file_level <> warning_level
"""

WARNING_LEVEL_HISTORY = f"""
WITH {_EDITS_CTE}, settings AS (
    SELECT {ID_COLUMNS}, NULL AS valid_from, NULL AS edit_id, file_level AS warning_level FROM on_file
    UNION ALL SELECT {ID_COLUMNS}, posted_at, max(edit_id), arg_max(new_level, edit_id) FROM edits GROUP BY ALL)
SELECT {ID_COLUMNS}, row_number() OVER w AS version, warning_level, valid_from, lead(valid_from) OVER w AS valid_to, edit_id
FROM (FROM settings QUALIFY warning_level IS DISTINCT FROM
      lag(warning_level) OVER (PARTITION BY {ID_COLUMNS} ORDER BY valid_from NULLS FIRST))
WINDOW w AS (PARTITION BY {ID_COLUMNS} ORDER BY valid_from NULLS FIRST)
"""
