"""DuckDB SQL stating what the token and TF-IDF jobs return.

Views: ``mail_export``, ``noun_lexicon``, ``noun_exceptions`` and
``documents``.  The stop list and suffix rules are the ones the Spark jobs
use, written into the SQL as literals.
"""

from maillens.functions.text import BODY_BLANKED
from maillens.operators.topics import NOUN_SUFFIX_RULES, STOP_WORDS

_STOP_LIST = "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"
_RULES = ", ".join(f"('{s}', '{r}')" for s, r in NOUN_SUFFIX_RULES)

_CORPUS_CTES = f"""
m AS (SELECT row_number() OVER () - 1 AS msg_id, message FROM mail_export),
c AS (SELECT msg_id, message FROM m WHERE message IS NOT NULL AND message <> ''),
tok AS (SELECT msg_id,
               list_filter(list_transform(string_split(message, ' '),
                                          lambda x: lower(regexp_replace(x, '[^A-Za-z]', '', 'g'))),
                           lambda x: length(x) >= 3) AS words
        FROM c),
kept AS (SELECT msg_id, list_filter(words, lambda x: NOT list_contains({_STOP_LIST}, x)) AS words
         FROM tok),
lt AS (SELECT msg_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM kept),
dw AS (SELECT DISTINCT word FROM lt),
rules(suffix, repl) AS (VALUES {_RULES}),
cand AS (
  SELECT word, word AS cand FROM dw
  UNION ALL
  SELECT dw.word, x.lemma FROM dw JOIN noun_exceptions x ON x.form = dw.word
  UNION ALL
  SELECT dw.word, left(dw.word, length(dw.word) - length(rules.suffix)) || rules.repl
  FROM dw JOIN rules ON suffix(dw.word, rules.suffix)
  WHERE dw.word NOT IN (SELECT form FROM noun_exceptions)),
best AS (SELECT word, cand FROM (
           SELECT word, cand,
                  row_number() OVER (PARTITION BY word ORDER BY length(cand), cand COLLATE "C") AS rn
           FROM cand WHERE cand IN (SELECT lemma FROM noun_lexicon))
         WHERE rn = 1),
ll AS (SELECT lt.msg_id, lt.pos, coalesce(best.cand, lt.word) AS word
       FROM lt LEFT JOIN best ON best.word = lt.word),
vocab AS (SELECT CAST(row_number() OVER (ORDER BY term_count DESC, term COLLATE "C") - 1 AS INTEGER)
                   AS term_id, term, term_count
          FROM (SELECT word AS term, count(*) AS term_count FROM ll GROUP BY word)
          ORDER BY term_count DESC, term COLLATE "C" LIMIT 1000),
tc AS (SELECT ll.msg_id, vocab.term_id, count(*) AS tf
       FROM ll JOIN vocab ON vocab.term = ll.word GROUP BY ll.msg_id, vocab.term_id),
idf AS (SELECT vocab.term_id, vocab.term, count(tc.msg_id) AS doc_freq,
               ln(((SELECT count(*) FROM c) + 1.0) / (count(tc.msg_id) + 1.0)) AS idf
        FROM vocab LEFT JOIN tc ON tc.term_id = vocab.term_id
        GROUP BY vocab.term_id, vocab.term)
"""

TOKENS_SQL = "WITH" + _CORPUS_CTES + "SELECT msg_id, words FROM tok"

STOP_FILTERED_SQL = "WITH" + _CORPUS_CTES + "SELECT msg_id, words FROM kept"

LEMMATIZED_SQL = ("WITH" + _CORPUS_CTES + """
SELECT kept.msg_id,
       coalesce((SELECT list(ll.word ORDER BY ll.pos) FROM ll WHERE ll.msg_id = kept.msg_id),
                []::VARCHAR[]) AS words
FROM kept""")

VOCABULARY_SQL = "WITH" + _CORPUS_CTES + "SELECT term_id, term, term_count FROM vocab"

TERM_COUNTS_SQL = "WITH" + _CORPUS_CTES + "SELECT msg_id, term_id, tf FROM tc"

TERM_IDF_SQL = "WITH" + _CORPUS_CTES + "SELECT term_id, term, doc_freq, idf FROM idf"

TFIDF_SQL = ("WITH" + _CORPUS_CTES +
             "SELECT tc.msg_id, tc.term_id, tc.tf * idf.idf AS tfidf"
             " FROM tc JOIN idf ON idf.term_id = tc.term_id")

TOP_TERMS_PER_SENDER_SQL = ("WITH" + _CORPUS_CTES + r""",
s AS (SELECT msg_id, lower(split_part(from_list, ',', 1)) AS sender
      FROM (SELECT row_number() OVER () - 1 AS msg_id, from_list, to_list FROM mail_export)
      WHERE from_list IS NOT NULL AND from_list <> '' AND to_list IS NOT NULL AND to_list <> ''
        AND regexp_matches(split_part(from_list, ',', 1), '[^\s\x0b\x1c-\x1f]')),
st AS (SELECT s.sender, ll.word AS term, count(*) AS term_count
       FROM ll JOIN s ON s.msg_id = ll.msg_id GROUP BY s.sender, ll.word),
ranked AS (SELECT sender, term, term_count,
                  CAST(row_number() OVER (PARTITION BY sender
                                          ORDER BY term_count DESC, term COLLATE "C") AS INTEGER)
                    AS rank
           FROM st)
SELECT sender, rank, term, term_count FROM ranked WHERE rank <= 5""")

_BLANKED_SQL = BODY_BLANKED.replace("'", "''")

CLEAN_BODY_SQL = f"""
SELECT doc_id,
       regexp_replace(translate(text, '{_BLANKED_SQL}', '{" " * len(BODY_BLANKED)}'),
                      ' {{1,4}}', ' ', 'g') AS text
FROM documents"""
