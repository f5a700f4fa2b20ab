"""DuckDB reference queries for the ``documents`` jobs."""

from dipstick.plans.shared_sql import (
    ID_COLUMNS,
    IDS_NOT_NULL,
    IS_LOW,
    parse_decimal,
    parse_integer,
    join_warning_levels,
    stale_flags,
)

_SPANS = r"regexp_extract_all(coalesce(html, ''), '<span>([^\n]*?)</span>', 1)"
_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_SNAPSHOTS_CTE = "snapshots AS (SELECT * FROM published_docs WHERE regexp_full_match(title, 'Tank Snapshot [0-9]+'))"

_DOCUMENT_ROWS_CTE = f"""spans AS (
    SELECT doc_id, CAST(generate_subscripts(found, 1) AS INT) AS span_no, string_split(unnest(found), '|') AS f
    FROM (SELECT doc_id, {_SPANS} AS found FROM published_docs)),
valid_rows AS (
    SELECT * EXCLUDE (f) FROM (
        SELECT *, {parse_integer("f[1]")} AS site_id, {parse_integer("f[2]")} AS storage_id,
               {parse_integer("f[3]", "INT")} AS storage_type_id, {parse_decimal("f[4]")} AS gross_volume,
               {parse_decimal("f[5]")} AS ullage, {parse_decimal("f[6]")} AS gross_water_volume,
               CASE WHEN regexp_full_match(f[7], '{_TIMESTAMP_PATTERN}') AND f[7] >= '0001'
                    THEN try_cast(f[7] AS TIMESTAMP) END AS last_updated,
               nullif(f[8], 'None') AS tank_name, nullif(f[9], 'None') AS product_name,
               nullif(f[10], 'None') AS store_name
        FROM spans WHERE len(f) = 10)
    WHERE (site_id IS NOT NULL OR f[1] = 'None') AND (storage_id IS NOT NULL OR f[2] = 'None')
      AND (storage_type_id IS NOT NULL OR f[3] = 'None') AND (gross_volume IS NOT NULL OR f[4] = 'None')
      AND (ullage IS NOT NULL OR f[5] = 'None') AND (gross_water_volume IS NOT NULL OR f[6] = 'None')
      AND (last_updated IS NOT NULL OR f[7] = 'None'))"""

DOCUMENT_ROWS_EXTRACT = f"""
WITH {_DOCUMENT_ROWS_CTE}
SELECT s.doc_id, s.span_no, v.doc_id IS NOT NULL AS valid, v.* EXCLUDE (doc_id, span_no)
FROM spans s LEFT JOIN valid_rows v ON v.doc_id = s.doc_id AND v.span_no = s.span_no
"""

DOCUMENT_PICK_BY_TITLE = f"""
SELECT title, count(*) OVER (PARTITION BY title) AS documents, doc_id, published_at,
       len({_SPANS}) AS row_count, {_SPANS}[1:5] AS first_rows
FROM published_docs WHERE title IS NOT NULL
QUALIFY doc_id = max(doc_id) OVER (PARTITION BY title)
"""

DOCUMENT_DASHBOARD = f"""
WITH {_DOCUMENT_ROWS_CTE}, {_SNAPSHOTS_CTE}, tanks AS ({join_warning_levels("valid_rows")})
SELECT * EXCLUDE (published_at), {stale_flags("published_at")}
FROM (SELECT title, store_name, doc_id, published_at, count(*) FILTER ({IDS_NOT_NULL}) AS tanks,
             count(*) FILTER ({IDS_NOT_NULL} AND {IS_LOW}) AS low_tanks,
             min(last_updated) FILTER ({IDS_NOT_NULL}) AS oldest_update
      FROM snapshots JOIN tanks USING (doc_id)
      WHERE doc_id IN (SELECT max(doc_id) FROM snapshots GROUP BY title) GROUP BY ALL)
"""

SNAPSHOT_CHANGES = f"""
WITH {_DOCUMENT_ROWS_CTE}, {_SNAPSHOTS_CTE},
pairs AS (SELECT a.doc_id, max(b.doc_id) AS previous_doc_id
          FROM snapshots a JOIN snapshots b ON b.title = a.title AND b.doc_id < a.doc_id GROUP BY ALL),
counted AS (SELECT * RENAME (doc_id AS listed_in) FROM valid_rows WHERE {IDS_NOT_NULL}
            QUALIFY span_no = max(span_no) OVER (PARTITION BY doc_id, {ID_COLUMNS}))
SELECT doc_id, previous_doc_id, {ID_COLUMNS},
       CASE WHEN o.span_no IS NULL THEN 'added' WHEN n.span_no IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.gross_volume AS old_volume, n.gross_volume AS new_volume
FROM (FROM pairs JOIN counted ON listed_in = previous_doc_id) o
FULL JOIN (FROM pairs JOIN counted ON listed_in = doc_id) n USING (doc_id, previous_doc_id, {ID_COLUMNS})
WHERE o.span_no IS NULL OR n.span_no IS NULL OR o.gross_volume IS DISTINCT FROM n.gross_volume
   OR o.last_updated IS DISTINCT FROM n.last_updated
"""
