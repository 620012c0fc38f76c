"""Every column that the queries over a stored corpus return, against plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import pytest

from maillens.llm import decontaminate, language_id, license_scan, minhash, mixing, simhash, substring_dedup
from tests.llm.test_duplicates import simhash_of, words_of
from tests.llm.test_screening import normal

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, odd_docs, tmp_path_factory):
    """A stored corpus of odd rows and licence notices, its texts by id and its benchmark items."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    notes = ["Under the MIT-License, or under the MIT license. CC BY NC", "Apache license, version 2.0", "cc by-nc cc by"]
    more = spark.createDataFrame([(100 + i, text, "aa", "s3", len(text)) for i, text in enumerate(notes)], odd_docs.schema)
    docs = odd_docs.dropDuplicates(["doc_id"]).union(more)
    docs.write.parquet(f"{folder}/documents.parquet")
    rows = {r.doc_id: r for r in docs.collect()}
    items = [("b2", rows[5].text[:200].upper()), ("b10", "two, WORDS!"), ("b3", None), ("b1", rows[6].text), ("b4", "one")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows, items


def by_id(rows, *columns: str) -> dict:
    found = {r.doc_id: tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def test_mixed_documents(spark, corpus):
    folder, docs, _ = corpus
    sizes = {i: len(words_of(d.text)) for i, d in docs.items()}
    of_source = defaultdict(int)
    for i, d in docs.items():
        of_source[d.source] += sizes[i]
    weights = dict(zip(["s1", "s2", "s3", None], [5, 2, 1, 5], strict=True))
    targets, open_sources = {}, set(weights)
    while open_sources:
        left = sum(sizes.values()) - sum(targets.values())
        shares = {s: left * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if shares[s] > 3 * of_source[s]}
        targets |= {s: 3 * of_source[s] for s in full} if full else shares
        open_sources -= full or open_sources
    rows = mixing.mixed_documents(spark, folder).collect()
    assert by_id(rows, "size", "source_size") == {i: (sizes[i], of_source[d.source]) for i, d in docs.items()}
    assert all(r.target == pytest.approx(targets[docs[r.doc_id].source]) and 0 <= r.taken <= 3 * r.size for r in rows)
    assert by_id(rows, "taken") == by_id(mixing.mixed_documents(spark, folder).collect(), "taken")


def test_predicted_languages(spark, corpus):
    folder, docs, _ = corpus
    rows = language_id.predicted_languages(spark, folder).collect()
    assert by_id(rows, "held_out") == {i: (zlib.crc32(str(i).encode()) % 5 == 0,) for i in docs}
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in docs[r.doc_id].text or "")) for r in rows)
    assert {r.lang_pred for r in rows} <= {"aa", "bb", "und"} and all(0 <= r.score <= 1 for r in rows)


def test_documents_without_repeated_passages(spark, corpus):
    folder, docs, _ = corpus
    seen, want = set(), {}
    for i, d in sorted(docs.items()):
        words = words_of(d.text)
        keep = [True] * len(words)
        for s in range(len(words) - 19):
            window = tuple(words[s:s + 20])
            if window in seen:
                keep[s:s + 20] = [False] * 20
            seen.add(window)
        want[i] = (len(words), keep.count(False), digest(" ".join(w for w, k in zip(words, keep, strict=True) if k)))
    assert by_id(substring_dedup.deduplicated_documents(spark, folder).collect(), "n_words", "n_removed", "kept_sha256") == want


def test_licensed_documents(spark, corpus):
    folder, docs, _ = corpus
    want = {}
    for i, d in docs.items():
        words = normal(d.text)
        at = [(k, label) for phrase, label in PHRASES.items() for p in [phrase.split()]
              for k in range(len(words) - len(p) + 1) if words[k:k + len(p)] == p]
        places = [k for k, _ in at]
        want[i] = (len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in at})))
    rows = license_scan.licensed_documents(spark, folder).collect()
    assert by_id(rows, "n_words", "n_base", "first_word", "last_word", "base_labels") == want
    assert want[100][1:] == (3, 0, 9, "cc-by-nc,mit")
    for r in rows:
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_fingerprinted_documents(spark, corpus):
    folder, docs, _ = corpus
    ids = sorted(docs)
    rows = {r.doc_id: r for r in minhash.fingerprinted_documents(spark, folder).collect()}
    prints = defaultdict(set)
    for i, following in zip(ids, ids[1:] + ids[:1], strict=True):
        text, cut = docs[i].text or "", len(docs[i].text or "") // 4
        edited = text[:len(text) - cut] + (docs[following].text or "")[:cut]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), digest(edited))
        prints[text].add(rows[i].fingerprint)
        prints[edited].add(rows[i].edited_fingerprint)
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
        if rows[i].fingerprint == rows[following].fingerprint:
            assert rows[i].near_next == 1
    assert len(rows) == len(ids) and all(len(found) == 1 for found in prints.values())


def test_near_duplicate_documents(spark, corpus):
    folder, docs, _ = corpus
    prints = {i: simhash_of(d.text) for i, d in docs.items()}
    group = {i: i for i in prints}
    for _ in range(4):
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    want = {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert by_id(simhash.near_duplicate_documents(spark, folder).collect(), "fingerprint", "component_id") == want


def test_contaminated_documents(spark, corpus):
    folder, docs, items = corpus
    windows = defaultdict(set)
    for item, text in items:
        words = normal(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k:k + 10])].add(item)
    want = {}
    for i, d in docs.items():
        words, hit, found = normal(d.text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if of := windows.get(tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    found |= of
        want[i] = (len(words), len(hit), len(found), digest(",".join(sorted(found))), bool(hit))
    rows = decontaminate.contaminated_documents(spark, folder).collect()
    assert by_id(rows, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want
