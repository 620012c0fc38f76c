"""Tokens, lemmas, TF-IDF and LDA: worked cases, oracles and planted themes."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from compare import assert_same, duck
from pyspark.sql import functions as F

from maillens.operators import topics as tp
from maillens.plans import topic_jobs as J
from maillens.plans import topic_sql as S
from maillens.plans.graph_jobs import sender_keys


def lex(spark, lemmas, exceptions):
    return (spark.createDataFrame([(x,) for x in lemmas], "lemma string"),
            spark.createDataFrame(exceptions, "form string, lemma string"))


def test_lemma_worked_case(spark):
    lexicon, exc = lex(spark, ["city", "box", "font", "mouse"], [("mice", "mouse")])
    tokens = spark.createDataFrame([(0, ["cities", "boxes", "fonts", "mice", "zzzs"])],
                                   "msg_id long, words array<string>")
    got = tp.lemmatize(tokens, lexicon, exc).first()["words"]
    assert got == ["city", "box", "font", "mouse", "zzzs"]


def test_lemma_inline_and_join_agree(spark, small_dir):
    corpus = J.export_corpus(spark, small_dir)
    inline = {r["msg_id"]: r["words"] for r in corpus.lemmatized.collect()}
    joined = tp.regroup(tp.lemmatize_long(tp.long_tokens(corpus.kept), corpus.lexicon,
                                          corpus.exceptions), corpus.kept)
    assert inline == {r["msg_id"]: r["words"] for r in joined.collect()}


def test_lemma_ties_and_exceptions(spark):
    lexicon, exc = lex(spark, ["axis", "axe", "news", "new", "glass", "glas"],
                       [("axes", "axis"), ("axes", "axe")])
    tokens = spark.createDataFrame([(0, ["axes", "news", "glasses", "axe"])],
                                   "msg_id long, words array<string>")
    got = tp.lemmatize(tokens, lexicon, exc).first()["words"]
    # axes: exception lemmas only; 'axe' is shorter.  news: 'new' is shorter than itself.
    assert got == ["axe", "new", "glass", "axe"]


def test_tfidf_worked_case(spark):
    content = spark.createDataFrame([(0, "tax tax vote"), (1, "tax poll"), (2, "")],
                                    "msg_id long, message string")
    lexicon, exc = lex(spark, [], [("zzz", "z")])
    corpus = J.TopicCorpus(content, lexicon, exc)
    idf = {r["term"]: round(r["idf"], 6) for r in corpus.idf.collect()}
    assert idf == {"tax": 0.287682, "poll": 0.693147, "vote": 0.693147}
    assert [r["term"] for r in corpus.vocab.orderBy("term_id").collect()] == ["tax", "poll", "vote"]
    w = {(r["msg_id"], r["term_id"]): round(r["tfidf"], 6) for r in corpus.tfidf.collect()}
    assert w[(0, 0)] == 0.575364
    vec = {r["msg_id"]: r["features"] for r in corpus.features.collect()}
    assert round(vec[0][0], 6) == 0.575364 and vec[2].numNonzeros() == 0


def test_each_message_is_counted_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(words):
        read.add(1)
        return words

    words = spark.createDataFrame([(i, ["tax", "vote"][:i]) for i in range(3)], "msg_id long, words array<string>")
    features, _ = tp.feature_vectors(words.select("msg_id", F.udf(counted, "array<string>")("words").alias("words")), ["tax", "vote"])
    assert len(features.collect()) == len(features.collect()) == read.value == 3


def test_empty_vocabulary_is_rejected(spark):
    content = spark.createDataFrame([(0, "a b")], "msg_id long, message string")
    lexicon, exc = lex(spark, ["x"], [("y", "x")])
    with pytest.raises(ValueError):
        J.TopicCorpus(content, lexicon, exc).features
    with pytest.raises(ValueError):
        J.topic_report(J.TopicCorpus(content, lexicon, exc), k=1)


def test_lda_separates_planted_themes(spark):
    rng = random.Random(7)
    money = ["budget", "invoice", "payment", "ledger", "audit", "refund"]
    sport = ["match", "goal", "league", "coach", "stadium", "referee"]
    rows = []
    for i in range(80):
        words = money if i % 2 == 0 else sport
        rows.append((i, " ".join(rng.choice(words) for _ in range(60))))
    content = spark.createDataFrame(rows, "msg_id long, message string")
    lexicon, exc = lex(spark, ["budget"], [("zzz", "z")])
    corpus = J.TopicCorpus(content, lexicon, exc)
    report = J.topic_report(corpus, k=2, show=False).collect()
    assert len(report) == 2
    for r in report:
        top = set(r["topic_desc"][:3])
        assert top <= set(money) or top <= set(sport)
        w = r["term_weights"]
        assert all(x > 0 for x in w) and w == sorted(w, reverse=True)
    weights = corpus.topic_weights(2)
    sums = weights.groupBy("topic").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-6 for r in sums)
    shares = corpus.mixture(2).groupBy("msg_id").agg(F.sum("share").alias("s"), F.min("share").alias("m"))
    assert all(abs(r["s"] - 1) < 1e-6 and r["m"] > 0 for r in shares.collect())


ORACLES = [
    ("tokenize_messages", S.TOKENS_SQL),
    ("drop_stop_words", S.STOP_FILTERED_SQL),
    ("lemmatize_tokens", S.LEMMATIZED_SQL),
    ("build_vocabulary", S.VOCABULARY_SQL),
    ("message_term_counts", S.TERM_COUNTS_SQL),
    ("term_idf", S.TERM_IDF_SQL),
    ("tfidf_weights", S.TFIDF_SQL),
    ("top_terms_per_sender", S.TOP_TERMS_PER_SENDER_SQL),
]


@pytest.mark.parametrize("name, sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_topic_jobs_match_sql(spark, small_dir, name, sql):
    assert_same(getattr(J, name)(spark, small_dir), duck(small_dir), sql)


def test_clean_body_matches_sql(spark, small_dir):
    from maillens.plans import raw_jobs
    assert_same(raw_jobs.clean_body(spark, small_dir), duck(small_dir), S.CLEAN_BODY_SQL)


def test_tfidf_on_odd_rows(spark, odd_dir):
    assert_same(J.tfidf_weights(spark, odd_dir), duck(odd_dir), S.TFIDF_SQL)


def test_report_laws(spark, small_dir):
    report = J.lda_topic_report(spark, small_dir, k=3).collect()
    vocab = {r["term_id"]: r["term"] for r in J.build_vocabulary(spark, small_dir).collect()}
    assert len(report) == 3
    for r in report:
        assert len(set(r["term_indices"])) == len(r["term_indices"])
        assert [vocab[i] for i in r["term_indices"]] == r["topic_desc"]
        assert not set(r["topic_desc"]) & set(tp.STOP_WORDS)
        assert all(0 < w <= 1 for w in r["term_weights"])


def test_messages_without_terms_get_equal_shares(spark):
    content = spark.createDataFrame(
        [(0, "ledger invoice ledger"), (1, "river forest river"), (2, ""), (3, "the and of")], "msg_id long, message string")
    lexicon = spark.createDataFrame([("ledger",)], "lemma string")
    corpus = J.TopicCorpus(content, lexicon, spark.createDataFrame([], "form string, lemma string"))
    shares = {}
    for row in tp.topic_mixture(corpus.model(2), corpus.features).collect():
        shares.setdefault(row.msg_id, []).append(row.share)
    assert shares[2] == shares[3] == [0.5, 0.5]
    assert all(sum(s) == pytest.approx(1) and min(s) > 0 for s in shares.values())


def test_search_matches_plain_python(spark, small_dir):
    corpus = J.export_corpus(spark, small_dir)
    docs = {r["msg_id"]: r["words"] for r in corpus.lemmatized.collect()}
    phrases = {"Audits budget, BUDGET": ["audit", "budget"], "nothing xyzzyx": ["nothing", "xyzzyx"], "photo": ["photo"]}
    want = set()
    for phrase, terms in phrases.items():
        idf = {t: math.log((len(docs) + 1) / (sum(t in w for w in docs.values()) + 1)) for t in terms}
        found = [(-round(sum(w.count(t) * idf[t] for t in terms), 9), i) for i, w in docs.items() if set(terms) <= set(w)]
        want |= {(phrase, n + 1, i, round(-s, 6)) for n, (s, i) in enumerate(sorted(found)[:20])}
    got = J.search_messages(spark, small_dir, list(phrases)).collect()
    assert {(r["phrase"], r["position"], r["msg_id"], round(r["score"], 6)) for r in got} == want
    assert want


def test_topic_trends(spark, small_dir):
    rows = J.topic_trends_by_month(spark, small_dir).collect()
    months = {r["month"] for r in rows}
    for month in months:
        of_month = [r for r in rows if r["month"] == month]
        assert sorted(r["topic"] for r in of_month) == list(range(20))
        assert len({r["messages"] for r in of_month}) == 1
        assert abs(sum(r["mean_share"] for r in of_month) - 1) < 1e-6
    assert None not in months and months


def test_topic_counts_are_compared_by_coherence(spark, small_dir):
    corpus = J.export_corpus(spark, small_dir)
    docs = [set(r["words"]) for r in corpus.lemmatized.collect()]
    rows = J.topic_count_choice(spark, small_dir, counts=(2, 4)).collect()
    assert sorted((r["k"], r["topic"]) for r in rows) == [(2, 0), (2, 1), *((4, t) for t in range(4))]
    means = {}
    for r in rows:
        assert len(set(r["terms"])) == 10 and set(r["terms"]) <= set(corpus.terms)
        pairs = []
        for x, y in itertools.combinations(r["terms"], 2):
            n_x, n_y, both = (sum(w <= words for words in docs) for w in ({x}, {y}, {x, y}))
            pairs.append(-1 if not both else 1 if both == len(docs) else
                         math.log(len(docs) * both / (n_x * n_y)) / math.log(len(docs) / both))
        assert r["coherence"] == pytest.approx(sum(pairs) / 45)
        means.setdefault(r["k"], []).append(r["coherence"])
    best = max(means, key=lambda k: sum(means[k]) / len(means[k]))
    assert all(r["best"] == (r["k"] == best) for r in rows)


def test_dominant_topics_of_senders(spark, small_dir):
    corpus, senders = J.export_corpus(spark, small_dir), {}
    of = {r["msg_id"]: r["sender"] for r in sender_keys(spark, small_dir).collect()}
    for r in corpus.mixture(3).collect():
        if r["msg_id"] in of:
            senders.setdefault(of[r["msg_id"]], {}).setdefault(r["topic"], []).append(r["share"])
    rows = J.sender_topic_profile(spark, small_dir, k=3).collect()
    assert {r["sender"] for r in rows} == set(senders)
    for r in rows:
        shares = senders[r["sender"]]
        assert r["messages"] == len(shares[0]) == len(shares[r["top_topic"]])
        means = {topic: sum(found) / len(found) for topic, found in shares.items()}
        assert r["mean_share"] == pytest.approx(max(means.values()), abs=1e-3)
        assert means[r["top_topic"]] == pytest.approx(max(means.values()), abs=1e-3)
