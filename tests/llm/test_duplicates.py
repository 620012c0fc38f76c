"""Near-duplicate groups, passage removal and fingerprints against plain Python."""

from __future__ import annotations

import re

import xxhash

from maillens.llm import minhash, simhash, substring_dedup
from maillens.operators import components


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash_of(text):
    words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(odd_docs, texts_by_id):
    prints = {i: simhash_of(t) for i, t in texts_by_id.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    rows = simhash.near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id: (r.simhash % (1 << 64), r.component_id) for r in rows} == {i: (prints[i], group[i]) for i in prints}


def test_fingerprints_two_bits_apart_are_linked(spark):
    values = [0, 3, 15, 1 << 62, 7 << 20]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "simhash long"))
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    assert roots == {0: 0, 3: 0, 15: 0, 1 << 62: 0}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(5, 5), (None, 7)]
    roots = {r.node: r.root for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(61)}, **{100 + i: 100 for i in range(40)}}


def test_removed_passages_match_all_windows(odd_docs, texts_by_id):
    seen, want = set(), {}
    for i, text in sorted(texts_by_id.items()):
        words = words_of(text)
        keep = [True] * len(words)
        for s in range(len(words) - 19):
            window = tuple(words[s:s + 20])
            if window in seen:
                keep[s:s + 20] = [False] * 20
            seen.add(window)
        want[i] = (len(words), keep.count(False), [w for w, k in zip(words, keep, strict=True) if k])
    rows = substring_dedup.remove_repeated_passages(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id: (r.n_words, r.n_removed, words_of(r.text)) for r in rows} == want
    assert all(r.text == texts_by_id[r.doc_id] for r in rows if not r.n_removed)
    assert sum(n for _, n, _ in want.values()) > 100


def test_minhash_likeness_is_near_the_share_of_common_shingles(odd_docs, texts_by_id):
    prints = {r.doc_id: r.fingerprint for r in minhash.fingerprints(odd_docs, ["doc_id"]).collect()}
    assert prints[3] == prints[12] == prints[13] and prints[19] == prints[20] == prints[21]
    spark = odd_docs.sparkSession
    pairs = [(a, b) for a in prints for b in prints if a < b]
    table = spark.createDataFrame([(a, b, prints[a], prints[b]) for a, b in pairs], "a long, b long, x string, y string")
    for row in table.select("a", "b", minhash.likeness("x", "y").alias("near")).collect():
        one, other = ({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}
                      for w in (words_of(texts_by_id[row.a]), words_of(texts_by_id[row.b])))
        assert abs(row.near - len(one & other) / len(one | other)) < 0.2


def test_next_ids_lead_around(spark):
    ids = [5, -3, 900_000_000_000, 17, 18]
    rows = minhash.next_ids(spark.createDataFrame([(i, 1) for i in ids], "id long, size int")).collect()
    assert {r.id: r.next_id for r in rows} == {-3: 5, 5: 17, 17: 18, 18: 900_000_000_000, 900_000_000_000: -3}


def test_empty_tables(no_docs):
    assert simhash.near_duplicate_groups(no_docs).count() == 0
    assert substring_dedup.remove_repeated_passages(no_docs).count() == 0
    assert minhash.fingerprints(no_docs, ["doc_id"]).count() == 0
