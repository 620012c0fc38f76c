"""Benchmark passages, licence notices, languages and quality on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from maillens.llm import decontaminate, language_id, license_scan, ngram_quality
from tests.llm.conftest import SCHEMA, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def normal(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 200])
def test_benchmark_hits_match_a_plain_search(spark, odd_docs, texts_by_id, automaton_bytes):
    items = [(1, texts_by_id[5][:200].upper()), (2, "two, WORDS!"), (3, None), (4, "..."), (2, texts_by_id[6]), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = [(i, w[k:k + 10]) for i, t in items for w in [normal(t)] for k in range(max(1, len(w) - 9) if w else 0)]
    want = {}
    for doc, text in texts_by_id.items():
        words = normal(text) if len(text or "") < 50_000 else None
        if words is not None:
            at = [(i, k, len(w)) for i, w in windows for k in range(len(words) - len(w) + 1) if words[k:k + len(w)] == w]
            want[doc] = (len(words), sorted({p for _, k, n in at for p in range(k, k + n)}), sorted({str(i) for i, _, _ in at} - {"None"}))
    rows = decontaminate.benchmark_hits(odd_docs, benchmark, automaton_bytes=automaton_bytes).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id: (r.n_words, r.hit_words, r.hit_items) for r in rows if r.doc_id in want} == want
    assert want[24][2] == ["2"] and want[23] == (1, [0], [])


def test_licence_phrases_and_changed_notices(spark):
    notice = license_scan.NOTICES[0][1]
    changed = notice.replace("charge", "any charge")
    texts = {0: "It is Under the MIT-License. CC BY NC cc by nc", 1: changed, 2: " ".join(notice.split()[:8]), 3: None, 4: "mit license", 5: "é " * 50}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r.doc_id, r.label, r.is_phrase, r.start) for r in license_scan.license_notices(docs).withColumnRenamed("id", "doc_id").collect()}
    assert {f for f in found if f[2]} == {(0, "mit", True, 2), (0, "cc-by-nc", True, 6), (0, "cc-by-nc", True, 9)}
    assert {f[:2] for f in found if not f[2]} == {(1, "mit")}


def test_licences_of_like_wording_are_told_apart(spark):
    work, gnu = "Intro. This work is licensed under a Creative Commons {} License. Noted.", license_scan.NOTICES[3][1]
    texts = {
        work.format("Attribution 4.0 International"): "cc-by", work.format("Attribution 3.0 Unported"): "cc-by",
        work.format("Attribution-NonCommercial 4.0 International"): "cc-by-nc",
        work.format("Attribution-ShareAlike 4.0 International"): "cc-by-sa",
        work.format("Attribution-Share Alike 3.0 Unported"): "cc-by-sa",
        work.format("Attribution-NoDerivatives 4.0 International"): "cc-by-nd",
        work.format("Attribution-NonCommercial-ShareAlike 3.0 Unported"): "cc-by-nc-sa",
        work.format("Attribution-NonCommercial-NoDerivs 3.0 Unported"): "cc-by-nc-nd",
        gnu: "gpl", gnu.replace("GNU", "GNU Lesser"): "lgpl",
        license_scan.NOTICES[1][1]: "apache-2", license_scan.NOTICES[1][1].replace("2.0", "1.1"): None,
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for row in license_scan.license_notices(docs).where("not is_phrase").collect():
        found.setdefault(row.id, []).append(row.label)
    assert found == {k: [label] for k, label in enumerate(texts.values()) if label}


def test_phrases_are_longest_matches():
    model = language_id.train([("aa", "abcabd"), ("bb", "xyz")])
    bits = language_id.phrase_counts(model, pa.array(["abcabdabc", "ABD xyz", ""]))
    # Against "abcabd": abcabd|abc; against "xyz": no letter is known, so each is a phrase.
    assert bits[0].tolist() == [2 * model.phrase_bits[0], 10 * model.phrase_bits[1]]
    assert bits[2].tolist() == [0, 0]


def test_header_that_all_texts_share_teaches_no_language(spark):
    rng = random.Random(12)
    header = sentence(rng, 150, "fi go hu je")
    syllables = {"aa": "ba de ki lo", "bb": "mu na po ra"}
    rows = [(i, header + sentence(rng, 400, syllables[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    model = language_id.learn(spark.createDataFrame(rows, "id long, text string, lang string"))
    new = spark.createDataFrame([(lang, sentence(rng, 30, s)) for lang, s in syllables.items()], "lang string, text string")
    assert all(r.lang == r.lang_pred and r.score > 0.2 for r in language_id.predict(new, model).collect())


def test_held_out_languages_are_recognised(spark):
    rng = random.Random(3)
    sounds = {"aa": "ba de ki lo mu", "bb": "sch ung er ein ich", "cc": "oux eau tre ment ais"}
    rows = [(i, sentence(rng, 60, sounds[lang]), lang, None, None) for i, lang in enumerate(list(sounds) * 20)]
    docs = spark.createDataFrame([*rows, (90, None, "aa", None, None), (91, "123 !", "aa", None, None)], SCHEMA)
    model = language_id.learn(docs.where("doc_id < 30").selectExpr("doc_id id", "text", "lang"))
    for row in language_id.predict(docs, model).collect():
        assert row.lang_pred == ("und" if row.doc_id >= 90 else row.lang) and 0 <= row.score <= 1
    assert {r.lang_pred for r in language_id.predict(docs, None).collect()} == {"und"}


def test_kneser_ney_probabilities_sum_to_one():
    codes, _ = ngram_quality._grams(pa.array(["the cat sat on the mat. " * 20]))
    contexts = np.append(np.unique(codes >> 8), [int.from_bytes(b"e zq"), int.from_bytes(b"\xff\xff\xff\xff")])
    grams = (contexts[:, None] << 8 | np.arange(256)).ravel()
    counts = np.array([(codes == gram).sum() for gram in grams])
    chance = ngram_quality.kneser_ney(grams, counts, np.full(len(grams), 1 / 256))
    assert abs(chance.reshape(-1, 256).sum(axis=1) - 1).max() < 1e-9 and chance.min() > 0


def test_characters_of_one_kind_are_told_apart(spark):
    rng = random.Random(7)
    rows = [(i, sentence(rng, 60), "aa", None, None) for i in range(60)]
    # Made up for the test: texts in Cyrillic letters, and the same ones with each letter replaced by another.
    cyrillic = {ord(c): chr(0x430 + k) for k, c in enumerate("abcdefghijklmnopqrstuvwxyz")}
    turned = {0x430 + k: chr(0x430 + (k ^ 8)) for k in range(32)}
    rows = [(i, text.translate(cyrillic), *rest) for i, text, *rest in rows]
    rows += [(100 + i, text.translate(turned), *rest) for i, text, *rest in rows[:10]]
    docs = spark.createDataFrame(rows, SCHEMA)
    judged = ngram_quality.judge_quality(docs, docs.where("doc_id < 50").select("doc_id")).collect()
    assert {r.doc_id for r in judged if not r.keep} >= set(range(100, 110))


def test_blocks_and_parts_of_the_table_do_not_change_the_perplexity(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(i, sentence(rng, 50), ("aa", "bb", None)[i % 3], None, None) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)

    def found():
        return {r.doc_id: (round(r.perplexity, 4), round(r.peak, 4)) for r in ngram_quality.with_perplexity(docs, docs.where("doc_id < 40")).collect()}

    whole = found()
    monkeypatch.setattr(ngram_quality, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(ngram_quality, "BLOCKS_PER_SHARD", 2)
    assert found() == whole and len(whole) == 60


def test_noise_is_judged_worse_than_prose(spark, no_docs):
    rng = random.Random(5)
    good = [(i, sentence(rng, 80) + ".", "aa", None, None) for i in range(40)]
    bad = [(100 + i, sentence(rng, 40).upper().replace(" ", "$$ #"), "aa", None, None) for i in range(5)]
    odd = [(200, None, "aa", None, None), (201, "", None, None, None), (202, "words", None, None, None)]
    docs = spark.createDataFrame(good + bad + odd, SCHEMA)
    rows = ngram_quality.judge_quality(docs, docs.where("doc_id < 30").select("doc_id")).collect()
    assert {r.doc_id for r in rows if not r.keep} == {100, 101, 102, 103, 104}
    assert all(r.keep for r in ngram_quality.judge_quality(docs, no_docs).collect())


def test_a_bad_stretch_in_a_long_text_counts(spark):
    rng = random.Random(11)
    rows = [(i, sentence(rng, rng.randint(30, 300)), "aa", None, None) for i in range(120)]
    # Stand-ins for insults, made up for the test.
    rows += [(200 + i, f"{sentence(rng, 900)} zwyx qoff vrrk zwyx jeck qoff {sentence(rng, 900)}", "aa", None, None) for i in range(5)]
    docs = spark.createDataFrame(rows, SCHEMA)
    judged = ngram_quality.judge_quality(docs, docs.where("doc_id < 100").select("doc_id")).collect()
    assert not any(r.keep for r in judged if r.doc_id >= 200)
    assert sum(r.keep for r in judged if r.doc_id < 200) >= 108
