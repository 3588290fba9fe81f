"""Reference SQL (DuckDB dialect) for the jobs whose results need no stemming.

Each constant states, over views named like the input tables
(``catalog_owners`` ... ``documents``), what one job returns with its default
arguments.  The tests run them in DuckDB and compare with the Spark jobs.
"""

# Unicode White_Space characters, as a regex class usable by Java and RE2.
WHITE_SPACE_CLASS = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CLEAN_CATALOG_CTE = """
WITH o AS (SELECT DISTINCT * FROM catalog_owners),
s AS (SELECT DISTINCT * FROM catalog_schemas),
t AS (SELECT DISTINCT * FROM catalog_tables),
c AS (SELECT DISTINCT * FROM catalog_columns),
violations AS (
  SELECT 'owners' AS relation, 'duplicate_id' AS rule, id FROM o GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'schemas', 'duplicate_id', id FROM s GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'tables', 'duplicate_id', id FROM t GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'columns', 'duplicate_id', id FROM c GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'owners', 'duplicate_email', id FROM (SELECT DISTINCT id, email FROM o) x
    WHERE email IN (SELECT email FROM (SELECT DISTINCT id, email FROM o) y GROUP BY email HAVING count(DISTINCT id) > 1)
  UNION ALL SELECT 'owners', 'null_name', id FROM o WHERE name IS NULL
  UNION ALL SELECT 'schemas', 'null_name', id FROM s WHERE name IS NULL
  UNION ALL SELECT 'tables', 'null_name', id FROM t WHERE name IS NULL
  UNION ALL SELECT 'columns', 'null_name', id FROM c WHERE name IS NULL
  UNION ALL SELECT 'owners', 'name_too_long', id FROM o WHERE length(name) > 255
  UNION ALL SELECT 'schemas', 'name_too_long', id FROM s WHERE length(name) > 255
  UNION ALL SELECT 'tables', 'name_too_long', id FROM t WHERE length(name) > 255
  UNION ALL SELECT 'columns', 'name_too_long', id FROM c WHERE length(name) > 255
  UNION ALL SELECT 'tables', 'orphan_schema', id FROM t
    WHERE NOT EXISTS (SELECT 1 FROM catalog_schemas z WHERE z.id = t.schema_id)
  UNION ALL SELECT 'tables', 'orphan_owner', id FROM t
    WHERE owner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog_owners z WHERE z.id = t.owner_id)
  UNION ALL SELECT 'columns', 'orphan_table', id FROM c
    WHERE NOT EXISTS (SELECT 1 FROM catalog_tables z WHERE z.id = c.table_id)
),
ok_o AS (SELECT * FROM o WHERE id NOT IN (SELECT id FROM violations WHERE relation = 'owners')),
ok_s AS (SELECT * FROM s WHERE id NOT IN (SELECT id FROM violations WHERE relation = 'schemas')),
ok_t AS (SELECT * FROM t WHERE id NOT IN (SELECT id FROM violations WHERE relation = 'tables')
           AND schema_id IN (SELECT id FROM ok_s)
           AND (owner_id IS NULL OR owner_id IN (SELECT id FROM ok_o))),
ok_c AS (SELECT * FROM c WHERE id NOT IN (SELECT id FROM violations WHERE relation = 'columns')
           AND table_id IN (SELECT id FROM ok_t)),
clean_entities AS (
  SELECT 'schema' AS entity_type, id AS entity_id, name, description, CAST(NULL AS BIGINT) AS parent_id,
         CAST(NULL AS BIGINT) AS owner_id FROM ok_s
  UNION ALL SELECT 'table', id, name, description, schema_id, owner_id FROM ok_t
  UNION ALL SELECT 'column', id, name, description, table_id, NULL FROM ok_c
)
"""

CATALOG_VALIDATE = CLEAN_CATALOG_CTE + "SELECT DISTINCT relation, rule, id FROM violations"

CATALOG_LOAD = CLEAN_CATALOG_CTE + """
SELECT 'owners' AS relation, (SELECT count(*) FROM catalog_owners) AS rows_read, (SELECT count(*) FROM ok_o) AS rows_kept,
       (SELECT count(*) FROM o) - (SELECT count(*) FROM ok_o) AS rows_quarantined
UNION ALL SELECT 'schemas', (SELECT count(*) FROM catalog_schemas), (SELECT count(*) FROM ok_s),
       (SELECT count(*) FROM s) - (SELECT count(*) FROM ok_s)
UNION ALL SELECT 'tables', (SELECT count(*) FROM catalog_tables), (SELECT count(*) FROM ok_t),
       (SELECT count(*) FROM t) - (SELECT count(*) FROM ok_t)
UNION ALL SELECT 'columns', (SELECT count(*) FROM catalog_columns), (SELECT count(*) FROM ok_c),
       (SELECT count(*) FROM c) - (SELECT count(*) FROM ok_c)
"""

LIST_OWNERS = CLEAN_CATALOG_CTE + """
SELECT id, name, email, CAST(row_number() OVER (ORDER BY name, id) AS INTEGER) AS position FROM ok_o
"""

LIST_SCHEMAS = CLEAN_CATALOG_CTE + """
SELECT id, name, description, CAST(row_number() OVER (ORDER BY name, id) AS INTEGER) AS position FROM ok_s
"""

LIST_SCHEMAS_BY_OWNER = CLEAN_CATALOG_CTE + """
SELECT id, name, description, CAST(row_number() OVER (ORDER BY name, id) AS INTEGER) AS position FROM ok_s
WHERE id IN (SELECT schema_id FROM ok_t WHERE owner_id = 1)
"""

OWNER_SCHEMA_PAIRS = CLEAN_CATALOG_CTE + """
SELECT p.owner_id, p.schema_id, s.name AS schema_name, p.tables,
       CAST(row_number() OVER (PARTITION BY p.owner_id ORDER BY s.name, p.schema_id) AS INTEGER) AS position
FROM (SELECT owner_id, schema_id, count(*) AS tables FROM ok_t WHERE owner_id IS NOT NULL GROUP BY owner_id, schema_id) p
JOIN ok_s s ON s.id = p.schema_id
"""

SCOPE_FILTER = CLEAN_CATALOG_CTE + "SELECT id AS table_id, owner_id, schema_id FROM ok_t WHERE owner_id = 1"

TABLE_CONTEXT = CLEAN_CATALOG_CTE + """
SELECT t.id AS table_id, t.name AS table_name, s.id AS schema_id, s.name AS schema_name, o.id AS owner_id,
       o.name AS owner_name
FROM ok_t t JOIN ok_s s ON s.id = t.schema_id LEFT JOIN ok_o o ON o.id = t.owner_id
"""

COLUMN_CONTEXT = CLEAN_CATALOG_CTE + """
SELECT c.id AS column_id, c.name AS column_name, t.id AS table_id, t.name AS table_name, s.id AS schema_id,
       s.name AS schema_name, o.id AS owner_id, o.name AS owner_name
FROM ok_c c JOIN ok_t t ON t.id = c.table_id JOIN ok_s s ON s.id = t.schema_id LEFT JOIN ok_o o ON o.id = t.owner_id
"""

NAME_MATCH_TIER = CLEAN_CATALOG_CTE + """
SELECT entity_type, entity_id,
       CASE WHEN lower(name) = 'customer' THEN 'exact'
            WHEN lower(name) LIKE 'customer%' THEN 'prefix'
            WHEN lower(name) LIKE '%customer%' THEN 'contains'
            ELSE 'other' END AS tier
FROM clean_entities
"""

_TRIGRAMS_CTE = CLEAN_CATALOG_CTE + r""",
words AS (SELECT entity_type, entity_id, unnest(regexp_extract_all(lower(name), '[\p{L}\p{N}]+')) AS w
          FROM clean_entities),
grams AS (SELECT DISTINCT entity_type, entity_id, substr('  ' || w || ' ', i, 3) AS trigram
          FROM words, range(1, length(w) + 2) r(i)),
sizes AS (SELECT entity_type, entity_id, count(*) AS n FROM grams GROUP BY entity_type, entity_id)
"""

TRIGRAM_INDEX = _TRIGRAMS_CTE + """
SELECT g.trigram, g.entity_type, g.entity_id, CAST(n.n AS INTEGER) AS n_trigrams
FROM grams g JOIN sizes n USING (entity_type, entity_id)
"""

TRIGRAM_SIMILARITY = _TRIGRAMS_CTE + r""",
text_words AS (SELECT unnest(regexp_extract_all(lower('custmer'), '[\p{L}\p{N}]+')) AS w),
text_grams AS (SELECT DISTINCT substr('  ' || w || ' ', i, 3) AS trigram FROM text_words, range(1, length(w) + 2) r(i)),
shared AS (SELECT entity_type, entity_id, count(*) AS k FROM grams JOIN text_grams USING (trigram)
           GROUP BY entity_type, entity_id),
scored AS (SELECT entity_type, entity_id,
                  round(k / (n + (SELECT count(*) FROM text_grams) - k), 6) AS similarity
           FROM shared JOIN sizes USING (entity_type, entity_id))
SELECT entity_type, entity_id, similarity FROM scored WHERE similarity >= 0.3
"""

_SIMPLE_TOKENS_CTE = r"""
WITH toks AS (
  SELECT doc_id, lower(tok) AS token, CAST(pos AS INTEGER) AS pos
  FROM (SELECT doc_id, unnest(l) AS tok, generate_subscripts(l, 1) AS pos
        FROM (SELECT doc_id, regexp_extract_all(text, '[\p{L}\p{N}]+') AS l FROM documents))
)
"""

TEXT_ANALYZE_SIMPLE = _SIMPLE_TOKENS_CTE + "SELECT doc_id, token, pos FROM toks"

DOCUMENTS_INDEX = _SIMPLE_TOKENS_CTE + """
SELECT token, doc_id, list_sort(list(pos)) AS positions, CAST(count(*) AS INTEGER) AS tf
FROM toks GROUP BY token, doc_id
"""

# Cover density of the two-word query 'thon erin': for each occurrence e of either word, b(e) is the
# later of the two words' last occurrences at or before e; the first e of each b ends a cover.
DOCUMENTS_SEARCH = _SIMPLE_TOKENS_CTE + """,
occ AS (SELECT doc_id, token, pos, row_number() OVER (PARTITION BY doc_id ORDER BY pos) - 1 AS i
        FROM toks WHERE token IN ('thon', 'erin')),
lasts AS (SELECT doc_id, i, pos,
                 max(CASE WHEN token = 'thon' THEN i END) OVER w AS l1,
                 max(CASE WHEN token = 'erin' THEN i END) OVER w AS l2
          FROM occ WINDOW w AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
ends AS (SELECT doc_id, least(l1, l2) AS b, min(i) AS e FROM lasts WHERE l1 IS NOT NULL AND l2 IS NOT NULL
         GROUP BY doc_id, least(l1, l2)),
scored AS (SELECT x.doc_id, 0.1 / (1 + (pe.pos - pb.pos) - (x.e - x.b)) AS s
           FROM ends x JOIN occ pb ON pb.doc_id = x.doc_id AND pb.i = x.b
                       JOIN occ pe ON pe.doc_id = x.doc_id AND pe.i = x.e),
ranked AS (SELECT doc_id, round(sum(s), 6) AS r FROM scored GROUP BY doc_id)
SELECT doc_id, r, CAST(row_number() OVER (ORDER BY r DESC, doc_id) AS INTEGER) AS position,
       (SELECT count(*) FROM ranked) AS total_count
FROM ranked ORDER BY r DESC, doc_id LIMIT 100
"""

SEARCH_REQUEST_VALIDATE = """
WITH d AS (SELECT DISTINCT * FROM search_requests)
SELECT request_id,
       reason IS NULL AS valid, reason, q, owner_id, schema_id, include_parent_tables, page, page_size
FROM (
  SELECT request_id, q, owner_id, schema_id, coalesce(include_parent_tables, true) AS include_parent_tables,
         CAST(coalesce(page, 1) AS INTEGER) AS page, CAST(coalesce(page_size, 20) AS INTEGER) AS page_size,
         CASE WHEN q IS NULL THEN 'missing_q'
              WHEN length(q) = 0 THEN 'empty_q'
              WHEN coalesce(page, 1) < 1 THEN 'bad_page'
              WHEN coalesce(page_size, 20) < 1 OR coalesce(page_size, 20) > 100 THEN 'bad_page_size' END AS reason
  FROM d)
"""

POPULAR_QUERIES = (
    """
WITH d AS (SELECT DISTINCT * FROM search_requests),
v AS (SELECT request_id, q FROM d WHERE q IS NOT NULL AND length(q) > 0 AND coalesce(page, 1) >= 1
        AND coalesce(page_size, 20) BETWEEN 1 AND 100),
n AS (SELECT request_id, lower(regexp_replace(regexp_replace(q, '^"""
    + WHITE_SPACE_CLASS
    + "+|"
    + WHITE_SPACE_CLASS
    + """+$', '', 'g'), '"""
    + WHITE_SPACE_CLASS
    + """+', ' ', 'g')) AS query_norm FROM v),
c AS (SELECT query_norm, count(DISTINCT request_id) AS requests FROM n GROUP BY query_norm)
SELECT query_norm, requests, CAST(row_number() OVER (ORDER BY requests DESC, query_norm) AS INTEGER) AS position
FROM c ORDER BY requests DESC, query_norm LIMIT 100
"""
)

_VALID_CHANGES_CTE = """
WITH d AS (SELECT * FROM catalog_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY version) = 1),
checked AS (
  SELECT *,
    CASE WHEN entity_type IS NULL OR entity_type NOT IN ('schema', 'table', 'column') THEN 'bad_type'
         WHEN op IS NULL OR op NOT IN ('insert', 'update') THEN 'bad_op'
         WHEN (entity_type = 'schema' AND schema_id IS NULL) OR (entity_type = 'table' AND table_id IS NULL)
              OR (entity_type = 'column' AND column_id IS NULL) THEN 'missing_key'
         WHEN (entity_type = 'table' AND schema_id IS NULL) OR (entity_type = 'column' AND table_id IS NULL)
              THEN 'missing_parent'
         WHEN name IS NULL THEN 'null_name'
         WHEN length(name) > 255 THEN 'name_too_long' END AS reason
  FROM d),
valid AS (
  SELECT change_id, version, entity_type, op, name, description, changed_at, received_at,
         CASE entity_type WHEN 'schema' THEN schema_id WHEN 'table' THEN table_id ELSE column_id END AS entity_id,
         CASE entity_type WHEN 'table' THEN schema_id WHEN 'column' THEN table_id END AS parent_id,
         CASE WHEN entity_type = 'table' THEN owner_id END AS owner_id,
         schema_id AS raw_schema_id, table_id AS raw_table_id
  FROM checked WHERE reason IS NULL),
latest AS (
  SELECT entity_type, entity_id, version, op, changed_at, name, description, parent_id, owner_id, n_changes
  FROM (SELECT *, count(*) OVER (PARTITION BY entity_type, entity_id) AS n_changes FROM valid)
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id ORDER BY version DESC, change_id DESC) = 1)
"""

CHANGE_FEED_QUARANTINE = _VALID_CHANGES_CTE + "SELECT change_id, reason FROM checked WHERE reason IS NOT NULL"

CHANGE_FEED_LATEST = _VALID_CHANGES_CTE + """
SELECT entity_type, entity_id, version, op, changed_at, name, description, parent_id, owner_id, n_changes FROM latest
"""

LATE_CHANGES = _VALID_CHANGES_CTE + """,
w AS (SELECT *, max(version) OVER (PARTITION BY entity_type, entity_id ORDER BY received_at, change_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS superseding_version
      FROM valid)
SELECT change_id, entity_type, entity_id, version, superseding_version,
       CAST(floor(date_diff('microsecond', changed_at, received_at) / 1000000.0) AS BIGINT) AS delay_seconds
FROM w WHERE superseding_version > version
"""

_APPLIED_CTE = (
    _VALID_CHANGES_CTE
    + ",\n"
    + CLEAN_CATALOG_CTE.replace("WITH o AS", "o AS", 1)
    + """,
merged AS (
  SELECT coalesce(e.entity_type, l.entity_type) AS entity_type, coalesce(e.entity_id, l.entity_id) AS entity_id,
         CASE WHEN l.entity_id IS NOT NULL THEN l.name ELSE e.name END AS name,
         CASE WHEN l.entity_id IS NOT NULL THEN l.description ELSE e.description END AS description,
         CASE WHEN l.entity_id IS NOT NULL THEN l.parent_id ELSE e.parent_id END AS parent_id,
         CASE WHEN l.entity_id IS NOT NULL THEN l.owner_id ELSE e.owner_id END AS owner_id,
         l.version AS version
  FROM clean_entities e FULL OUTER JOIN latest l ON e.entity_type = l.entity_type AND e.entity_id = l.entity_id),
named AS (SELECT * FROM merged WHERE name IS NOT NULL AND length(name) <= 255),
a_s AS (SELECT * FROM named WHERE entity_type = 'schema'),
a_t AS (SELECT * FROM named WHERE entity_type = 'table' AND parent_id IN (SELECT entity_id FROM a_s)
          AND (owner_id IS NULL OR owner_id IN (SELECT id FROM ok_o))),
a_c AS (SELECT * FROM named WHERE entity_type = 'column' AND parent_id IN (SELECT entity_id FROM a_t)),
after_entities AS (SELECT * FROM a_s UNION ALL SELECT * FROM a_t UNION ALL SELECT * FROM a_c)
"""
)

CATALOG_APPLY_CHANGES = _APPLIED_CTE + """
SELECT entity_type, entity_id, name, description, parent_id, owner_id, version FROM after_entities
"""

CATALOG_DIFF = _APPLIED_CTE + """
SELECT coalesce(b.entity_type, a.entity_type) AS entity_type, coalesce(b.entity_id, a.entity_id) AS entity_id,
       CASE WHEN b.entity_id IS NULL THEN 'added' WHEN a.entity_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN b.entity_id IS NULL OR a.entity_id IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_filter([CASE WHEN b.name IS DISTINCT FROM a.name THEN 'name' END,
                              CASE WHEN b.description IS DISTINCT FROM a.description THEN 'description' END,
                              CASE WHEN b.parent_id IS DISTINCT FROM a.parent_id THEN 'parent_id' END,
                              CASE WHEN b.owner_id IS DISTINCT FROM a.owner_id THEN 'owner_id' END], lambda x: x IS NOT NULL)
       END AS changed_fields
FROM clean_entities b FULL OUTER JOIN after_entities a ON a.entity_type = b.entity_type AND a.entity_id = b.entity_id
WHERE b.entity_id IS NULL OR a.entity_id IS NULL
   OR b.name IS DISTINCT FROM a.name OR b.description IS DISTINCT FROM a.description
   OR b.parent_id IS DISTINCT FROM a.parent_id OR b.owner_id IS DISTINCT FROM a.owner_id
"""

CATALOG_APPEND = (
    _VALID_CHANGES_CTE
    + ",\n"
    + CLEAN_CATALOG_CTE.replace("WITH o AS", "o AS", 1)
    + """,
ins AS (SELECT * FROM valid WHERE op = 'insert'),
numbered AS (
  SELECT ins.*, row_number() OVER (PARTITION BY entity_type ORDER BY version, change_id)
         + CASE entity_type WHEN 'schema' THEN (SELECT coalesce(max(id), 0) FROM ok_s)
                            WHEN 'table' THEN (SELECT coalesce(max(id), 0) FROM ok_t)
                            ELSE (SELECT coalesce(max(id), 0) FROM ok_c) END AS new_id
  FROM ins),
schema_map AS (SELECT entity_id AS old_id, arg_max(new_id, (version, change_id)) AS mapped FROM numbered
               WHERE entity_type = 'schema' GROUP BY entity_id),
table_map AS (SELECT entity_id AS old_id, arg_max(new_id, (version, change_id)) AS mapped FROM numbered
              WHERE entity_type = 'table' GROUP BY entity_id)
SELECT n.entity_type, n.new_id AS id, n.change_id, n.name, n.description,
       CASE n.entity_type WHEN 'table' THEN coalesce(sm.mapped, n.parent_id)
                          WHEN 'column' THEN coalesce(tm.mapped, n.parent_id) END AS parent_id,
       n.owner_id, n.changed_at AS created_at
FROM numbered n
LEFT JOIN schema_map sm ON n.entity_type = 'table' AND sm.old_id = n.parent_id
LEFT JOIN table_map tm ON n.entity_type = 'column' AND tm.old_id = n.parent_id
"""
)

_HISTORY_CTE = _VALID_CHANGES_CTE + ",\n" + CLEAN_CATALOG_CTE.replace("WITH o AS", "o AS", 1)

CATALOG_HISTORY = _HISTORY_CTE + """,
made AS (SELECT 'schema' AS entity_type, id AS entity_id, created_at FROM ok_s UNION ALL SELECT 'table', id, created_at FROM ok_t
         UNION ALL SELECT 'column', id, created_at FROM ok_c),
rows AS (SELECT entity_type, entity_id, NULL AS version, NULL AS change_id, created_at AS valid_from, name, description, parent_id, owner_id
         FROM clean_entities JOIN made USING (entity_type, entity_id)
         UNION ALL SELECT entity_type, entity_id, version, change_id, changed_at, name, description, parent_id, owner_id FROM valid),
compared AS (SELECT *, row(name, description, parent_id, owner_id) AS now,
             lag(row(name, description, parent_id, owner_id)) OVER w AS before, row_number() OVER w AS k
             FROM rows WINDOW w AS (PARTITION BY entity_type, entity_id ORDER BY version NULLS FIRST, change_id)),
states AS (SELECT * FROM compared WHERE k = 1 OR now IS DISTINCT FROM before)
SELECT entity_type, entity_id, CAST(row_number() OVER w AS INTEGER) AS state, version, valid_from, lead(valid_from) OVER w AS valid_to,
       name, description, parent_id, owner_id
FROM states WINDOW w AS (PARTITION BY entity_type, entity_id ORDER BY version NULLS FIRST, change_id)
"""

OWNER_ACTIVITY = _HISTORY_CTE + """,
owned AS (
  SELECT entity_type, entity_id, changed_at, owner_id FROM valid WHERE entity_type = 'table'
  UNION ALL
  SELECT 'column', c.entity_id, c.changed_at, CASE WHEN t.found THEN t.owner_id ELSE k.owner_id END
  FROM valid c
  LEFT JOIN (SELECT x.change_id, true AS found, arg_max(row(y.owner_id), row(y.version, y.change_id))[1] AS owner_id
             FROM valid x JOIN valid y ON x.entity_type = 'column' AND y.entity_type = 'table'
              AND y.entity_id = x.parent_id AND y.changed_at <= x.changed_at GROUP BY x.change_id) t ON t.change_id = c.change_id
  LEFT JOIN ok_t k ON k.id = c.parent_id
  WHERE c.entity_type = 'column')
SELECT w.owner_id, CAST(w.changed_at AS DATE) AS day, o.name AS owner_name,
       count(DISTINCT entity_id) FILTER (entity_type = 'table') AS tables_changed,
       count(DISTINCT entity_id) FILTER (entity_type = 'column') AS columns_changed, count(*) AS changes
FROM owned w JOIN ok_o o ON o.id = w.owner_id GROUP BY ALL
"""
