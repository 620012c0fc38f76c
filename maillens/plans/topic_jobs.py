"""Topic jobs over the parsed export: tokens to LDA topics and their uses.

The corpus is the export's message column (rows with non-empty text, ids
in stored order).  ``TopicCorpus`` holds the shared steps so that a job
builds each one once and persists what later steps reuse.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from statistics import fmean

from pyspark.ml.feature import IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maillens.functions.dates import header_instant, utc_day, utc_month
from maillens.operators import bursts, graph, rows, topic_model, topics as tp
from maillens.operators.topic_model import TopicModel
from maillens.plans.graph_jobs import numbered_export
from maillens.sources import tables


def content_of(messages: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """``(msg_id, message)`` rows with non-empty text, spread over all cores.

    ``source`` is the table scan the messages were numbered from; its
    partition count decides whether the rows need spreading.
    """
    return rows.spread(messages.where(F.col("message").isNotNull() & (F.col("message") != ""))
                       .select("msg_id", "message"), "msg_id", source=source)


@dataclass
class TopicCorpus:
    """Shared steps from message texts to TF-IDF vectors."""

    content: DataFrame
    lexicon: DataFrame
    exceptions: DataFrame
    vocab_size: int = 1000
    _cache: dict = field(default_factory=dict)

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def tokens(self) -> DataFrame:
        return self._memo("tokens", lambda: tp.tokenize_messages(self.content))

    @property
    def kept(self) -> DataFrame:
        return self._memo("kept", lambda: tp.remove_stop_words(self.tokens))

    @property
    def lemmatized(self) -> DataFrame:
        return self._memo("lemmatized", lambda: tp.lemmatize(
            self.kept, self.lexicon, self.exceptions).persist())

    @property
    def lemmas_long(self) -> DataFrame:
        return self._memo("lemmas_long", lambda: tp.long_tokens(self.lemmatized))

    @property
    def vocab(self) -> DataFrame:
        return self._memo("vocab", lambda: tp.vocabulary(self.lemmas_long, self.vocab_size)
                          .persist())

    @property
    def terms(self) -> list[str]:
        return self._memo("terms", lambda: tp.vocabulary_terms(self.vocab))

    @property
    def counts(self) -> DataFrame:
        return self._memo("counts", lambda: tp.term_counts(self.lemmatized, self.terms))

    @property
    def n_docs(self) -> int:
        # One lemmatised row per message with text: counting the persisted
        # rows fills the cache instead of reading the export again.
        return self._memo("n_docs", lambda: self.lemmatized.count())

    @property
    def idf(self) -> DataFrame:
        return self._memo("idf", lambda: tp.term_idf(self.counts, self.vocab, self.n_docs))

    @property
    def tfidf(self) -> DataFrame:
        return self._memo("tfidf", lambda: tp.tfidf(self.counts, self.idf))

    @property
    def features(self) -> DataFrame:
        return self._memo("vectors", lambda: tp.feature_vectors(self.lemmatized, self.terms))[0]

    @property
    def idf_model(self) -> IDFModel:
        return self._memo("vectors", lambda: tp.feature_vectors(self.lemmatized, self.terms))[1]

    def model(self, k: int = 20, max_iter: int = 20, seed: int = 123) -> TopicModel:
        return self._memo(("lda", k, max_iter, seed),
                          lambda: topic_model.fit(self.features, len(self.terms), k=k, max_iter=max_iter, seed=seed))

    def topic_weights(self, k: int = 20) -> DataFrame:
        return self.model(k).weights(self.content.sparkSession)

    def report(self, k: int = 20, n_terms: int = 10) -> DataFrame:
        described = tp.describe_topics(self.topic_weights(k), n_terms)
        return tp.label_topics(described, self.vocab)

    def mixture(self, k: int = 20) -> DataFrame:
        return tp.topic_mixture(self.model(k), self.features)


def corpus_of(spark: SparkSession, data_dir: str, msgs: DataFrame,
              vocab_size: int = 1000) -> TopicCorpus:
    """The topic corpus of numbered export rows and the archive's lexicon."""
    content = content_of(msgs, source=tables.mail_export(spark, data_dir))
    return TopicCorpus(content, tables.noun_lexicon(spark, data_dir),
                       tables.noun_exceptions(spark, data_dir), vocab_size)


def export_corpus(spark: SparkSession, data_dir: str, vocab_size: int = 1000) -> TopicCorpus:
    return corpus_of(spark, data_dir, numbered_export(spark, data_dir), vocab_size)


def tokenize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_corpus(spark, data_dir).tokens


def drop_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_corpus(spark, data_dir).kept


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_corpus(spark, data_dir).lemmatized


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_corpus(spark, data_dir).vocab


def message_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_corpus(spark, data_dir).counts


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_corpus(spark, data_dir).idf


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_corpus(spark, data_dir).tfidf


def fit_lda_topics(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return export_corpus(spark, data_dir).topic_weights(k)


def describe_topics(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return tp.describe_topics(export_corpus(spark, data_dir).topic_weights(k), 10)


def lda_topic_report(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return topic_report(export_corpus(spark, data_dir), k)


def topic_report(corpus: TopicCorpus, k: int = 20, show: bool = True) -> DataFrame:
    """Fit ``k`` topics and report each topic's ten heaviest words.

    Rejects a topic count below 2 and an empty vocabulary.  The report has
    ``k`` rows, so it is persisted and shown once.
    """
    if k < 2:
        raise ValueError("the topic count must exceed 1")
    report = corpus.report(k).persist()
    if show:
        report.orderBy("topic").show(k, truncate=False)
    return report


TOPIC_COUNTS = (5, 10, 20, 40)


def topic_count_choice(spark: SparkSession, data_dir: str, counts: Sequence[int] = TOPIC_COUNTS) -> DataFrame:
    """The terms of each topic and how well they belong together, for several topic counts.

    ``best`` marks the count whose topics are the most coherent on average, the
    smallest one if several are.
    """
    corpus = export_corpus(spark, data_dir)
    common = tp.messages_in_common(corpus.lemmatized, corpus.terms)
    found = [(k, row["topic"], [corpus.terms[i] for i in row["term_indices"]],
              tp.coherence(row["term_indices"], common, corpus.n_docs))
             for k in counts for row in tp.describe_topics(corpus.topic_weights(k)).collect()]
    means = {k: fmean(c or 0.0 for n, _, _, c in found if n == k) for k in counts}
    best = min(counts, key=lambda k: (-means[k], k))
    return spark.createDataFrame([(*row, row[0] == best) for row in found],
                                 "k int, topic int, terms array<string>, coherence double, best boolean")


def message_topic_mixture(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return export_corpus(spark, data_dir).mixture(k)


def sender_topic_profile(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Each sender's dominant topic: the largest mean share over its messages."""
    msgs = numbered_export(spark, data_dir)
    corpus = corpus_of(spark, data_dir, msgs)
    senders = graph.message_senders(msgs)
    shares = tp.topic_mixture(corpus.model(k), corpus.features.join(senders, "msg_id"), ("sender",))
    means = shares.groupBy("sender", "topic").agg(F.avg("share").alias("mean_share"),
                                                  F.count(F.lit(1)).alias("messages"))
    best = means.groupBy("sender").agg(
        F.max(F.struct("mean_share", (-F.col("topic")).alias("neg_topic"), "messages")).alias("b"))
    return best.select("sender", F.col("b.messages").alias("messages"),
                       (-F.col("b.neg_topic")).cast("int").alias("top_topic"),
                       F.col("b.mean_share").alias("mean_share"))


def topic_trends_by_month(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Each topic's mean share of the messages of every UTC calendar month.

    Messages without a readable date take part in the fit but in no month.
    """
    msgs = numbered_export(spark, data_dir)
    corpus = corpus_of(spark, data_dir, msgs)
    months = msgs.select("msg_id", utc_month(
        header_instant("sent_date"), spark.conf.get("spark.sql.session.timeZone")).alias("month")).where("month is not null")
    shares = tp.topic_mixture(corpus.model(k), corpus.features.join(months, "msg_id"), ("month",))
    return shares.groupBy("month", "topic").agg(F.count("*").alias("messages"), F.avg("share").alias("mean_share"))


def term_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which a vocabulary term suddenly fills the mail of dated messages."""
    msgs = numbered_export(spark, data_dir)
    corpus = corpus_of(spark, data_dir, msgs)
    days = msgs.select("msg_id", utc_day(header_instant("sent_date"), spark.conf.get("spark.sql.session.timeZone")).alias("day"))
    return bursts.term_bursts(corpus.lemmatized, days.where("day is not null"), corpus.terms)


SEARCH_PHRASES = ("court subpoena", "Budget audits", "hotel flight itinerary", "wedding photos")


def search_messages(spark: SparkSession, data_dir: str, phrases: Sequence[str] = SEARCH_PHRASES,
                    k: int = 20) -> DataFrame:
    """The ``k`` messages that match each search phrase best.

    Phrases go through the same cleaning and lemmas as messages, so case, word
    order and repeated words do not matter.
    """
    corpus = export_corpus(spark, data_dir)
    asked = spark.createDataFrame(list(enumerate(phrases)), "msg_id long, message string")
    terms = TopicCorpus(asked, corpus.lexicon, corpus.exceptions).lemmatized.collect()
    return tp.search(corpus.lemmatized, {phrases[r["msg_id"]]: sorted(set(r["words"])) for r in terms}, corpus.n_docs, k)


def top_terms_per_sender(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each sender's ``k`` most used tokens after cleaning and lemmas."""
    msgs = numbered_export(spark, data_dir)
    corpus = corpus_of(spark, data_dir, msgs)
    senders = graph.message_senders(msgs)
    # Whole messages meet their senders, so that the join moves no row per word.
    words = corpus.lemmatized.join(senders, "msg_id").select("sender", F.explode("words").alias("term"))
    counts = words.groupBy("sender", "term").agg(F.count(F.lit(1)).alias("term_count"))
    top = tp.top_k_per_group(counts, "sender", [F.desc("term_count"), F.asc("term")], k,
                             spread_by="term")
    return top.select("sender", "rank", "term", "term_count")
