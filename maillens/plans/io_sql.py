"""DuckDB SQL stating what the export file jobs read back.

Views: ``mail_export``, ``edge_file`` and ``raw_mail``.  An empty field
reads back as null, hence the ``nullif`` calls.
"""

from maillens.plans.graph_sql import _EXPORT_CTES, _pagerank_sql, _EDGE_FILE_CTE, _TOP_ORDER

MESSAGES_FILE_SQL = """
SELECT nullif(sent_date, '') AS "Date", nullif(from_list, '') AS "From",
       nullif(to_list, '') AS "To", nullif(message, '') AS "Message"
FROM mail_export"""

CONTENT_FILE_SQL = ("WITH" + _EXPORT_CTES +
                    "SELECT msg_id AS \"index\", message FROM m"
                    " WHERE message IS NOT NULL AND message <> ''")

NUMBERED_EDGES_SQL = ("WITH" + _EXPORT_CTES + """
SELECT row_number() OVER (ORDER BY msg_id, src COLLATE "C", dst COLLATE "C") - 1 AS edge_index,
       src, dst
FROM e""")

TOP_RANKS_FILE_SQL = (_pagerank_sql(_EDGE_FILE_CTE) +
                      f"""SELECT CAST(row_number() OVER (ORDER BY {_TOP_ORDER}) AS INTEGER) AS line,
       email, pagerank
FROM r WHERE i = 20 ORDER BY {_TOP_ORDER} LIMIT 100""")
