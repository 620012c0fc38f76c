"""Topic modelling: tokens, stop words, lemmas, vocabulary, TF-IDF and LDA.

Tokens stay in per-message arrays from splitting through lemmas, so none of
those steps shuffles: the lemma of a token is looked up in place among the
forms that differ from their lemma.  These are found from the lexicon, a fixed
reference table that is read after a size check.  A lexicon too large for
that falls back to a join with the table of changed forms, whose
size is bounded by the lexicon, not the corpus.  Counting explodes the
arrays and aggregates with map-side combining.  Vectors for LDA are built by
Spark ML (``CountVectorizerModel`` over a vocabulary chosen by aggregation,
then ``IDF``), entirely in the JVM; ``topic_model`` fits topics to them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, IDF, IDFModel
from pyspark.ml.functions import vector_to_array
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maillens.functions.text import drop_stopwords, replace_words, tokenize
from maillens.operators import topic_model
from maillens.operators.topic_model import TopicModel
from maillens.session import ensure_checkpoint_dir

# Stop words: 122 English function words and 39 markup and web words, the
# entries of the archive tool's list that a token of three or more letters
# can equal.  'alt', 'com' and 'edu' are deliberately absent.
ENGLISH_STOP_WORDS = """
about above after again against all and any are arent because been before being below between both
but can cant come could couldnt did didn does doesnt doing dont down during each few finally for
from further had hadnt has hasnt have havent having her here hers herself him himself his how into
isnt its itself just might more most must myself nor not now off once only other our ours ourselves
out over own said same she should shouldnt some such than that thats the their theirs them
themselves then there these they this those through too under until very was wasnt were werent what
when where which while who whom why will with wont would you your yours yourself yourselves
""".split()

MARKUP_STOP_WORDS = """
align arial background bgcolor block blockquote body cellpadding cellspacing center color del
display div font gov head height helvetica href html http img jsp nbsp net png sans serif span src
strong style tdtable tdtr text valign width www
""".split()

STOP_WORDS = tuple(ENGLISH_STOP_WORDS + MARKUP_STOP_WORDS)

# Noun suffix rules (inflected ending -> lemma ending), applied once.
NOUN_SUFFIX_RULES = (
    ("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
    ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y"),
)

MAX_BROADCAST_LEMMAS = 5_000_000
# Largest lexicon (and exception list) whose changed forms are sent to every task.
MAX_INLINE_LEXICON = 500_000


def stop_words(extra: Iterable[str] = ()) -> tuple[str, ...]:
    """The stop list, optionally extended."""
    return tuple(dict.fromkeys([*STOP_WORDS, *extra]))


def tokenize_messages(content: DataFrame, min_len: int = 3) -> DataFrame:
    """``(msg_id, words)``: letter-only lower-case tokens of each message."""
    return content.select("msg_id", tokenize("message", min_len).alias("words"))


def remove_stop_words(tokens: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    return tokens.select("msg_id", drop_stopwords("words", stop_words(extra)).alias("words"))


def long_tokens(tokens: DataFrame) -> DataFrame:
    """``(msg_id, pos, word)``, one row per token, order kept in ``pos``."""
    return tokens.select("msg_id", F.posexplode("words").alias("pos", "word"))


def _rule_candidates(w: Column) -> list[Column]:
    return [F.when(w.endswith(suffix),
                   F.concat(F.substring(w, F.lit(1), F.length(w) - len(suffix)), F.lit(repl)))
            for suffix, repl in NOUN_SUFFIX_RULES]


@dataclass(frozen=True)
class LemmaTables:
    """The lexicon and exception list, small enough to be sent to every task."""

    lemmas: tuple[str, ...]
    exceptions: dict

    @classmethod
    def load(cls, lexicon: DataFrame, exceptions: DataFrame,
             limit: int = MAX_INLINE_LEXICON) -> "LemmaTables | None":
        """Collect both tables when each has at most ``limit`` rows, else None."""
        if lexicon.limit(limit + 1).count() > limit or exceptions.limit(limit + 1).count() > limit:
            return None
        lemmas = tuple(sorted({r["lemma"] for r in lexicon.select("lemma").collect()
                               if r["lemma"] is not None}))
        exc: dict = {}
        for r in exceptions.select("form", "lemma").collect():
            if r["form"] is not None and r["lemma"] is not None:
                exc.setdefault(r["form"], set()).add(r["lemma"])
        return cls(lemmas, {k: tuple(sorted(v)) for k, v in exc.items()})

    def changed_forms(self) -> dict[str, str]:
        """Every word whose lemma differs from it, with that lemma.

        Derived from the lexicon side: a rule (ending -> lemma ending) maps a
        lemma ending in the lemma ending back to the one form that yields it.
        At most one form per lemma and rule, plus the exceptions.
        """
        lex = set(self.lemmas)
        cands: dict[str, set] = {}
        for lemma in self.lemmas:
            for suffix, repl in NOUN_SUFFIX_RULES:
                if lemma.endswith(repl):
                    form = lemma[:len(lemma) - len(repl)] + suffix
                    if form not in self.exceptions:
                        cands.setdefault(form, set()).add(lemma)
        for form, lemmas in self.exceptions.items():
            cands[form] = {x for x in lemmas if x in lex}
        out = {}
        for form, found in cands.items():
            if form in lex:
                found = found | {form}
            if found:
                best = min(found, key=lambda x: (len(x), x))
                if best != form:
                    out[form] = best
        return out


def lemmatize_words(words: str, tables: LemmaTables) -> Column:
    """Each token of an array column replaced by its lemma; order and repeats kept.

    A token competes with its exception lemmas or, if it has none, with the
    results of the suffix rules; of those in the lexicon the shortest wins, ties
    by code point.  Most tokens are their own lemma, so only the others are listed.
    """
    return replace_words(words, tables.changed_forms())


def lemma_changes(words: DataFrame, lexicon: DataFrame, exceptions: DataFrame) -> DataFrame:
    """``(word, lemma)`` for the distinct words whose lemma differs from them.

    The join form of ``lemmatize_word``, for lexicons too large to send to every task.
    The result is bounded by the lexicon (at most one form per lemma and
    rule, plus the exceptions), not by the corpus.
    """
    distinct = words.select(F.col("word")).distinct()
    forms = exceptions.select(F.col("form").alias("word"), F.col("lemma").alias("cand"))
    with_exc = distinct.join(forms, "word")
    by_rule = (distinct.join(forms.select("word").distinct(), "word", "left_anti")
               .select("word", F.explode(F.array(*_rule_candidates(F.col("word")))).alias("cand"))
               .where(F.col("cand").isNotNull()))
    cands = (with_exc.unionByName(by_rule)
             .unionByName(distinct.select("word", F.col("word").alias("cand"))))
    known = cands.join(lexicon.select(F.col("lemma").alias("cand")).distinct(), "cand", "left_semi")
    best = known.groupBy("word").agg(
        F.min(F.struct(F.length("cand").alias("n"), F.col("cand").alias("c")))["c"].alias("lemma"))
    return best.where(F.col("lemma") != F.col("word"))


def _checked_broadcast(df: DataFrame, limit: int) -> DataFrame:
    """Broadcast ``df`` when it has at most ``limit`` rows (counted), else not."""
    df = df.persist()
    return F.broadcast(df) if df.count() <= limit else df


def lemmatize_long(tokens_long: DataFrame, lexicon: DataFrame, exceptions: DataFrame,
                   max_broadcast: int = MAX_BROADCAST_LEMMAS) -> DataFrame:
    """Replace each ``word`` of long-form tokens by its lemma (unknown words stay)."""
    changes = _checked_broadcast(lemma_changes(tokens_long, lexicon, exceptions), max_broadcast)
    return (tokens_long.join(changes, "word", "left")
            .select("msg_id", "pos", F.coalesce("lemma", "word").alias("word")))


def regroup(tokens_long: DataFrame, ids: DataFrame) -> DataFrame:
    """Long-form tokens back to ``(msg_id, words)`` in position order.

    ``ids`` lists every message, so messages without tokens get [].
    """
    grouped = tokens_long.groupBy("msg_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("_pw"))
    return (ids.select("msg_id").join(grouped, "msg_id", "left")
            .select("msg_id", F.coalesce(F.transform("_pw", lambda x: x["word"]),
                                         F.array().cast("array<string>")).alias("words")))


def lemmatize(tokens: DataFrame, lexicon: DataFrame, exceptions: DataFrame) -> DataFrame:
    """``(msg_id, words)`` with each token replaced by its lemma, same order.

    Per row, with no shuffle, when the lexicon can be sent to every task; otherwise
    tokens are exploded, joined to the table of changed forms and regrouped.
    """
    tables = LemmaTables.load(lexicon, exceptions)
    if tables is not None:
        return tokens.select("msg_id", lemmatize_words("words", tables).alias("words"))
    lemmas = lemmatize_long(long_tokens(tokens), lexicon, exceptions)
    return regroup(lemmas, tokens)


def vocabulary(tokens_long: DataFrame, size: int = 1000) -> DataFrame:
    """``(term_id, term, term_count)``: the ``size`` most frequent terms.

    Ordered by total occurrences descending, then term by code point; the
    term id is the position in that order.  A top-k over per-term counts.
    """
    counts = tokens_long.groupBy(F.col("word").alias("term")).agg(
        F.count(F.lit(1)).alias("term_count"))
    order = [F.desc("term_count"), F.asc("term")]
    top = counts.orderBy(*order).limit(size)
    return top.select((F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_id"),
                      "term", "term_count")


def term_counts(lemmatized: DataFrame, terms: Sequence[str]) -> DataFrame:
    """``(msg_id, term_id, tf)`` for vocabulary terms present in a message.

    A message's tokens stand in one row, so they are counted there.
    """
    if not terms:
        return lemmatized.select("msg_id", F.lit(0).alias("term_id"), F.lit(0).cast("long").alias("tf")).limit(0)
    counter = CountVectorizerModel.from_vocabulary(list(terms), inputCol="words", outputCol="counts")
    counts = counter.transform(lemmatized).select("msg_id", F.posexplode(vector_to_array("counts")).alias("term_id", "tf"))
    return counts.where("tf > 0").select("msg_id", "term_id", F.col("tf").cast("long").alias("tf"))


def term_idf(counts: DataFrame, vocab: DataFrame, n_docs: int) -> DataFrame:
    """``(term_id, term, doc_freq, idf)`` with ``idf = ln((m + 1) / (df + 1))``."""
    dfreq = counts.groupBy("term_id").agg(F.count(F.lit(1)).alias("doc_freq"))
    return (vocab.select("term_id", "term").join(dfreq, "term_id", "left")
            .select("term_id", "term",
                    F.coalesce("doc_freq", F.lit(0)).cast("long").alias("doc_freq"))
            .withColumn("idf", F.log((F.lit(n_docs) + 1.0) / (F.col("doc_freq") + 1.0))))


def tfidf(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """``(msg_id, term_id, tfidf)``: raw count times IDF, no normalisation."""
    weights = F.broadcast(idf.select("term_id", "idf"))
    return counts.join(weights, "term_id").select(
        "msg_id", "term_id", (F.col("tf") * F.col("idf")).alias("tfidf"))


def vocabulary_terms(vocab: DataFrame) -> list[str]:
    """Vocabulary terms in id order (at most the vocabulary size, on the driver)."""
    return [r["term"] for r in vocab.orderBy("term_id").collect()]


def feature_vectors(lemmatized: DataFrame, terms: Sequence[str],
                    idf_model: IDFModel | None = None) -> tuple[DataFrame, IDFModel]:
    """Sparse TF-IDF vectors ``(msg_id, features)`` over a fixed vocabulary.

    Counting is ``CountVectorizerModel`` and weighting is Spark ML's ``IDF``
    (the same ``ln((m + 1) / (df + 1))``), fitted here unless a frozen model
    is passed in.  A fit reads the counts before they are weighted, so they
    are persisted then and no message is counted twice.
    """
    if not terms:
        raise ValueError("the vocabulary is empty: no message has a usable token")
    counter = CountVectorizerModel.from_vocabulary(list(terms), inputCol="words",
                                                   outputCol="tf")
    counted = counter.transform(lemmatized).select("msg_id", "tf")
    if idf_model is None:
        counted = counted.persist()
        idf_model = IDF(inputCol="tf", outputCol="features").fit(counted)
    return idf_model.transform(counted).select("msg_id", "features"), idf_model


def describe_topics(weights: DataFrame, n_terms: int = 10) -> DataFrame:
    """Each topic's ``n_terms`` heaviest term ids and weights (ties: smaller id)."""
    ranked = weights.withColumn("_r", F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("weight"), F.asc("term_id"))))
    top = ranked.where(F.col("_r") <= n_terms).groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct("_r", "term_id", "weight"))).alias("_t"))
    return top.select("topic",
                      F.transform("_t", lambda x: x["term_id"]).alias("term_indices"),
                      F.transform("_t", lambda x: x["weight"]).alias("term_weights"))


def label_topics(topics: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add ``topic_desc``: the vocabulary term of each id, same order and repeats."""
    terms = F.broadcast(vocab.select(F.col("term_id").alias("_id"), "term"))
    exploded = topics.select("topic", F.posexplode("term_indices").alias("_pos", "_id"))
    words = (exploded.join(terms, "_id", "left")
             .groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("_pos", "term"))).alias("_w")))
    return topics.join(words, "topic", "left").select(
        *topics.columns,
        F.coalesce(F.transform("_w", lambda x: x["term"]),
                   F.array().cast("array<string>")).alias("topic_desc"))


def messages_in_common(lemmatized: DataFrame, terms: Sequence[str]) -> np.ndarray:
    """In how many messages each pair of terms stands; a term with itself gives its own messages.

    The matrix is as wide as the vocabulary, whatever the number of messages:
    each partition sums up its own, and these sums are merged.
    """
    counter = CountVectorizerModel.from_vocabulary(list(terms), inputCol="words", outputCol="held").setBinary(True)
    held = MLUtils.convertVectorColumnsFromML(counter.transform(lemmatized).select("held"), "held")
    return RowMatrix(held).computeGramianMatrix().toArray()


def coherence(terms: Sequence[int], common: np.ndarray, n_docs: int) -> float | None:
    """How much more often a topic's terms share a message than chance would have it, from -1 to 1.

    This is the mean normalised pointwise mutual information of all pairs.
    Pairs that never meet give -1, pairs found in every message 1.  A single
    term has no coherence.
    """
    def of_pair(x: int, y: int) -> float:
        both = common[x, y]
        if both in (0, n_docs):
            return 1.0 if both else -1.0
        return math.log(n_docs * both / (common[x, x] * common[y, y])) / math.log(n_docs / both)

    found = [of_pair(x, y) for x, y in combinations(terms, 2)]
    return sum(found) / len(found) if found else None


def topic_mixture(model: TopicModel, features: DataFrame, keep: Sequence[str] = ("msg_id",)) -> DataFrame:
    """``keep``, ``topic`` and ``share`` from the model's topic proportions.

    Nothing speaks for one topic over another in a message without any
    vocabulary term, so each gets an equal share.
    """
    return topic_model.mixture(model, features, keep)


def search(lemmatized: DataFrame, phrases: dict[str, list[str]], n_docs: int, k: int = 20) -> DataFrame:
    """``(phrase, position, msg_id, score)``: the ``k`` best messages of each phrase.

    ``phrases`` maps each phrase to its terms.  A message matches if it holds
    all of them; its score is the sum of term count times IDF, rounded to nine
    decimals.  Equal scores are ordered by id.  Messages are read once for all
    phrases, and only the counts of searched terms are kept.
    """
    ensure_checkpoint_dir(lemmatized.sparkSession)
    terms = sorted({term for needed in phrases.values() for term in needed})
    phrases = {phrase: needed for phrase, needed in phrases.items() if needed}
    if not phrases:
        return lemmatized.sparkSession.createDataFrame([], "phrase string, position int, msg_id long, score double")
    hits = lemmatized.select("msg_id", F.filter("words", lambda w: w.isin(terms)).alias("words")).where("size(words) > 0")
    counts = hits.select("msg_id", *[(F.size("words") - F.size(F.array_remove("words", term))).alias(f"tf{i}")
                                     for i, term in enumerate(terms)]).checkpoint()
    doc_freq = counts.agg(*[F.count(F.when(F.col(f"tf{i}") > 0, 1)) for i in range(len(terms))]).first()
    idf = {term: math.log((n_docs + 1) / (doc_freq[i] + 1)) for i, term in enumerate(terms)}

    def score(phrase: str) -> Column:
        places = [terms.index(term) for term in phrases[phrase]]
        total = sum((F.col(f"tf{i}") * idf[terms[i]] for i in places), F.lit(0.0))
        return F.when(F.least(*[F.col(f"tf{i}") for i in places], F.lit(1)) > 0, F.struct(
            F.lit(phrase).alias("phrase"), F.round(total, 9).alias("score")))

    found = counts.select("msg_id", F.explode(F.array(*[score(phrase) for phrase in phrases])).alias("hit")).where(
        "hit is not null").select("msg_id", "hit.*")
    best = top_k_per_group(found, "phrase", [F.desc("score"), F.asc("msg_id")], k, spread_by="msg_id")
    return best.select("phrase", F.col("rank").alias("position"), "msg_id", "score")


def top_k_per_group(df: DataFrame, group: str, order: Sequence, k: int,
                    buckets: int = 64, spread_by: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with a ``rank`` column.

    Two steps keep a hot group from landing in one task: rows are first
    ranked within ``(group, hash bucket of spread_by)`` and cut to ``k``,
    then at most ``k * buckets`` candidates per group are ranked again.
    """
    spread = F.pmod(F.xxhash64(spread_by), F.lit(buckets)) if spread_by else F.lit(0)
    first = (df.withColumn("_b", spread)
             .withColumn("_r", F.row_number().over(Window.partitionBy(group, "_b").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_r", "_b"))
    return (first.withColumn("rank", F.row_number().over(
        Window.partitionBy(group).orderBy(*order)).cast("int"))
        .where(F.col("rank") <= k))
