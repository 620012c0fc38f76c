"""DuckDB SQL stating what the graph and export jobs return.

Each constant is a complete query over the archive's tables registered as
views under their names (``mail_export``, ``edge_file``).  Tests run them in
DuckDB and compare with the Spark jobs of ``graph_jobs``.  Shared steps are
common table expressions built once below.
"""

# The export numbered in stored order, its addressed rows and its edges.
_EXPORT_CTES = r"""
m AS (SELECT row_number() OVER () - 1 AS msg_id, sent_date, from_list, to_list, message
      FROM mail_export),
a AS (SELECT * FROM m
      WHERE from_list IS NOT NULL AND from_list <> '' AND to_list IS NOT NULL AND to_list <> ''),
rcp AS (SELECT msg_id, split_part(from_list, ',', 1) AS sender,
             unnest(list_distinct(string_split(to_list, ','))) AS recipient
      FROM a),
e AS (SELECT msg_id, lower(sender) AS src, lower(recipient) AS dst FROM rcp
      WHERE regexp_matches(sender, '[^\s\x0b\x1c-\x1f]')
        AND regexp_matches(recipient, '[^\s\x0b\x1c-\x1f]'))
"""

NUMBERED_EXPORT_SQL = "WITH" + _EXPORT_CTES + "SELECT * FROM m"

MESSAGE_CONTENT_SQL = ("WITH" + _EXPORT_CTES +
                       "SELECT msg_id, message FROM m WHERE message IS NOT NULL AND message <> ''")

ADDRESSED_MESSAGES_SQL = "WITH" + _EXPORT_CTES + "SELECT msg_id, from_list, to_list FROM a"

FIRST_SENDER_SQL = ("WITH" + _EXPORT_CTES +
                    "SELECT msg_id, split_part(from_list, ',', 1) AS sender FROM a")

EXPLODED_RECIPIENTS_SQL = ("WITH" + _EXPORT_CTES +
                           "SELECT DISTINCT msg_id, unnest(string_split(to_list, ',')) AS recipient"
                           " FROM a")

EXPORT_EDGES_SQL = "WITH" + _EXPORT_CTES + "SELECT msg_id, src, dst FROM e"

NODES_SQL = ("WITH" + _EXPORT_CTES + """,
n AS (SELECT src AS email FROM e UNION SELECT dst FROM e)
SELECT row_number() OVER (ORDER BY email COLLATE "C") - 1 AS node_id, email FROM n""")

DISTINCT_EDGES_SQL = "WITH" + _EXPORT_CTES + "SELECT DISTINCT src, dst FROM e"

_LINKS_CTES = """,
d AS (SELECT DISTINCT src, dst FROM e),
l AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS out_degree FROM d)
"""

SENDER_ADJACENCY_SQL = "WITH" + _EXPORT_CTES + _LINKS_CTES + "SELECT src, dst, out_degree FROM l"

INITIAL_RANKS_SQL = ("WITH" + _EXPORT_CTES +
                     "SELECT DISTINCT src AS email, 1.0::DOUBLE AS pagerank FROM e")

RANK_CONTRIBUTIONS_SQL = ("WITH" + _EXPORT_CTES + _LINKS_CTES +
                          "SELECT src, dst, 1.0 / out_degree AS contrib FROM l")

ONE_ROUND_RANKS_SQL = ("WITH" + _EXPORT_CTES + _LINKS_CTES +
                       "SELECT dst AS email, 0.15 + 0.85 * sum(1.0 / out_degree) AS pagerank"
                       " FROM l GROUP BY dst")


def _pagerank_sql(edges_cte: str, rounds: int = 20) -> str:
    return f"""WITH RECURSIVE {edges_cte},
d AS (SELECT DISTINCT src, dst FROM e),
l AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS out_degree FROM d),
r(i, email, pagerank) AS (
  SELECT 0, src, 1.0::DOUBLE FROM (SELECT DISTINCT src FROM d)
  UNION ALL
  SELECT r.i + 1, l.dst, 0.15 + 0.85 * sum(r.pagerank / l.out_degree)
  FROM r JOIN l ON l.src = r.email WHERE r.i < {rounds} GROUP BY r.i, l.dst)
"""


_EDGE_FILE_CTE = "e AS (SELECT from_addr AS src, to_addr AS dst FROM edge_file)"

EDGE_FILE_PAGERANK_SQL = (_pagerank_sql(_EDGE_FILE_CTE) +
                          "SELECT email, pagerank FROM r WHERE i = 20")

_TOP_ORDER = 'round(pagerank, 9) DESC, email COLLATE "C"'

TOP_CENTRAL_SQL = (_pagerank_sql(_EXPORT_CTES.strip()) +
                   f"""SELECT CAST(row_number() OVER (ORDER BY {_TOP_ORDER}) AS INTEGER) AS position,
       email, pagerank
FROM r WHERE i = 20 ORDER BY {_TOP_ORDER} LIMIT 100""")

WEIGHTED_EDGES_SQL = ("WITH" + _EXPORT_CTES + """,
n AS (SELECT row_number() OVER (ORDER BY email COLLATE "C") - 1 AS node_id, email
      FROM (SELECT src AS email FROM e UNION SELECT dst FROM e)),
c AS (SELECT src, dst, count(*) AS messages FROM e GROUP BY src, dst)
SELECT s.node_id AS src_id, t.node_id AS dst_id, c.src, c.dst, c.messages
FROM c JOIN n s ON s.email = c.src JOIN n t ON t.email = c.dst""")

ADDRESS_DEGREES_SQL = ("WITH" + _EXPORT_CTES + """,
d AS (SELECT DISTINCT src, dst FROM e),
n AS (SELECT src AS email FROM e UNION SELECT dst FROM e)
SELECT n.email,
       (SELECT count(*) FROM d WHERE d.dst = n.email) AS in_degree,
       (SELECT count(*) FROM d WHERE d.src = n.email) AS out_degree
FROM n""")

RECIPROCAL_PAIRS_SQL = ("WITH" + _EXPORT_CTES + """,
c AS (SELECT src, dst, count(*) AS k FROM e WHERE src <> dst GROUP BY src, dst)
SELECT x.src AS addr_a, x.dst AS addr_b, x.k AS a_to_b, y.k AS b_to_a
FROM c x JOIN c y ON x.src = y.dst AND x.dst = y.src
WHERE x.src COLLATE "C" < x.dst COLLATE "C\"""")

_SENDER_COUNTS_CTES = """,
s AS (SELECT lower(split_part(from_list, ',', 1)) AS sender FROM a
      WHERE regexp_matches(split_part(from_list, ',', 1), '[^\\s\\x0b\\x1c-\\x1f]')),
sm AS (SELECT sender, count(*) AS messages FROM s GROUP BY sender),
rc AS (SELECT src, count(DISTINCT dst) AS recipients FROM e GROUP BY src),
smc AS (SELECT sm.sender, sm.messages, coalesce(rc.recipients, 0) AS recipients
        FROM sm LEFT JOIN rc ON rc.src = sm.sender)
"""

SENDER_MESSAGE_COUNTS_SQL = ("WITH" + _EXPORT_CTES + _SENDER_COUNTS_CTES +
                             "SELECT sender, messages, recipients FROM smc")

CENTRAL_PROFILE_SQL = (_pagerank_sql(_EXPORT_CTES.strip() + _SENDER_COUNTS_CTES.rstrip()) +
                       f""",
top AS (SELECT CAST(row_number() OVER (ORDER BY {_TOP_ORDER}) AS INTEGER) AS position,
               email, pagerank
        FROM r WHERE i = 20 ORDER BY {_TOP_ORDER} LIMIT 100)
SELECT top.position, top.email, top.pagerank,
       coalesce(smc.messages, 0) AS messages,
       (SELECT count(*) FROM d WHERE d.dst = top.email) AS in_degree,
       (SELECT count(*) FROM d WHERE d.src = top.email) AS out_degree
FROM top LEFT JOIN smc ON smc.sender = top.email""")

CASE_VARIANTS_SQL = r"""
WITH items AS (
  SELECT unnest(string_split(from_list, ',')) AS item FROM mail_export WHERE from_list IS NOT NULL
  UNION ALL
  SELECT unnest(string_split(to_list, ',')) AS item FROM mail_export WHERE to_list IS NOT NULL),
g AS (SELECT lower(item) AS address,
             list_sort(list_distinct(list(item))) AS spellings,
             count(*) AS occurrences
      FROM items WHERE regexp_matches(item, '[^\s\x0b\x1c-\x1f]') GROUP BY lower(item))
SELECT address, spellings, occurrences FROM g WHERE len(spellings) >= 2"""

DUPLICATE_MESSAGES_SQL = ("WITH" + _EXPORT_CTES + """
SELECT min(msg_id) AS first_msg_id, sent_date, from_list, to_list, message, count(*) AS copies
FROM m GROUP BY sent_date, from_list, to_list, message HAVING count(*) >= 2""")

COLUMN_PROFILE_SQL = """
SELECT 'sent_date' AS "column", 'string' AS dtype, count(sent_date) AS non_null,
       count(*) AS n_rows FROM mail_export
UNION ALL SELECT 'from_list', 'string', count(from_list), count(*) FROM mail_export
UNION ALL SELECT 'to_list', 'string', count(to_list), count(*) FROM mail_export
UNION ALL SELECT 'message', 'string', count(message), count(*) FROM mail_export"""

PREVIEW_ROWS_SQL = "WITH" + _EXPORT_CTES + "SELECT * FROM m ORDER BY msg_id LIMIT 10"

# The Date text of each export row read as an instant (null when unreadable):
# weekday and trailing comment removed, then RFC 2822 day-month-year with a
# zone, or ISO and long US forms read as UTC.  ``sender`` is the lower-cased
# first From address, null when blank.
_DATED_EXPORT_CTES = r"""
norm AS (
  SELECT from_list,
         regexp_replace(regexp_replace(regexp_replace(trim(sent_date), '\s*\([^)]*\)\s*$', ''),
                                       '^[A-Za-z]+,\s*', ''), '\s+', ' ', 'g') AS s
  FROM mail_export),
dated AS (
  SELECT CASE WHEN regexp_matches(lower(split_part(from_list, ',', 1)), '[^\s\x0b\x1c-\x1f]')
              THEN lower(split_part(from_list, ',', 1)) END AS sender,
         timezone('UTC', coalesce(
           try_strptime(s, '%d %b %Y %H:%M:%S %z'), try_strptime(s, '%d %b %Y %H:%M %z'),
           try_strptime(s || ' +0000', '%Y-%m-%d %H:%M:%S %z'),
           try_strptime(s || ' +0000', '%Y-%m-%dT%H:%M:%S %z'),
           try_strptime(s || ' +0000', '%B %d, %Y %I:%M %p %z'),
           try_strptime(s || ' +0000', '%B %d, %Y %I:%M:%S %p %z'))) AS sent
  FROM norm)"""

MONTHLY_VOLUME_SQL = "WITH" + _DATED_EXPORT_CTES + """
SELECT strftime(sent, '%Y-%m') AS month, count(*) AS messages, count(DISTINCT sender) AS senders
FROM dated GROUP BY 1"""

SENDER_ACTIVITY_SQL = "WITH" + _DATED_EXPORT_CTES + """
SELECT sender, count(*) AS messages, count(sent) AS dated_messages,
       min(sent) AS first_sent, max(sent) AS last_sent
FROM dated WHERE sender IS NOT NULL GROUP BY sender"""
