"""Exact copies, similar documents and near-duplicate vectors against plain versions over small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from originlens.llm import chunk_dedup, ngram_join, vector_dedup
from originlens.llm.components import connected_components

DOCS = "doc_id long, text string, keep_id string, size int"


def made_docs() -> list[tuple]:
    """Copies, near copies, a shared passage, short, empty, null and long texts; two columns have clashing names."""
    random.seed(5)
    word = lambda: "".join(random.choices("abcdefgh", k=4))
    base = [word() for _ in range(300)]
    passage = " ".join(word() for _ in range(60))
    texts: list[str | None] = [" ".join(base), "  ".join(base), " ".join(base).upper(), None, "", " ", "\t\n", "one two", "One  two", "one"]
    for k in range(40):  # near copies, some of which are similar only through others
        changed = list(base)
        for i in random.sample(range(300), k // 4):
            changed[i] = word()
        texts.append(" ".join(changed))
    texts += [f"{' '.join(word() for _ in range(120))} {passage}" for _ in range(30)]
    texts += [" ".join(word() for _ in range(20_000)), "x" * 50_000, "same " * 3000, "same " * 3001]
    return [(3 * i + 1, text, "clash", i) for i, text in enumerate(texts)]


def linked(ids: list[int], pairs: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest id that each id can reach."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("identifier_bytes", [8, 1])
def test_exact_duplicates_match_grouping_by_text(spark, identifier_bytes):
    rows = made_docs()
    # With identifiers of one byte many chunks share one and have to be told apart.
    found = chunk_dedup.exact_duplicates(spark.createDataFrame(rows, DOCS), identifier_bytes=identifier_bytes).collect()
    groups: dict[str, list[int]] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(doc_id)
    expected = {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    assert {tuple(r) for r in found} == expected and len(found) == len(rows)


def test_chunks_are_the_text_and_move_with_an_insertion():
    data = hashlib.shake_256(b"made up").hexdigest(60_000).encode()
    parts = chunk_dedup.chunks(data)
    assert b"".join(parts) == data and max(map(len, parts)) <= chunk_dedup.LONGEST
    assert len(set(chunk_dedup.chunks(b"inserted" + data)) & set(parts)) > len(parts) * 0.8


@pytest.mark.parametrize("block", [2048, 7])
def test_similar_documents_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    monkeypatch.setattr(ngram_join, "AREA_SHINGLES", block * 300)
    rows = made_docs()
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    pairs = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    least = linked(list(sets), pairs)
    found = ngram_join.similar_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert {tuple(r) for r in found} == {(i, len(s), least[i]) for i, s in sets.items()}


def test_frequent_shingles_have_a_bounded_list_and_change_no_result(spark, monkeypatch):
    rows = [(i, text) for i, text, *_ in made_docs()]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = {tuple(r) for r in ngram_join.similar_documents(docs).collect()}
    texts = docs.select(docs.doc_id.alias("id"), "text")
    assert len(ngram_join._frequent(texts, 5)[0]) > 300
    for limit, heavy in ((1, 10_000), (100, 2)):
        monkeypatch.setattr(ngram_join, "HEAVY", heavy)
        monkeypatch.setattr(ngram_join, "FREQUENT", limit)
        assert len(ngram_join._frequent(texts, 5)[0]) <= 2 * limit + 20
        assert {tuple(r) for r in ngram_join.similar_documents(docs).collect()} == expected


def test_repeated_documents_form_no_common_group(spark):
    # Made-up rows: each text is delivered twice, far apart, and is like no other.
    keys = [(7 * i, -1, int(i + 1) << 30, i, None) for i in range(50)] * 2
    found = ngram_join._neighbours(spark.createDataFrame(keys, "key long, part int, holders long, id long, more array<long>"))
    assert found.select("holders").distinct().count() == 50


def test_an_id_with_several_texts_is_judged_by_one_of_them(spark):
    one, two = (" ".join(f"{name}{i}" for i in range(40)) for name in "ab")
    rows = [(1, one), (5, one), (5, two), (5, two), (9, two + " end"), (9, None)]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 36, 1), (5, 36, 1), (5, 36, 5), (5, 36, 5), (9, 0, 9), (9, 37, 5)]


@pytest.mark.parametrize("block", [1024, 16])
def test_linked_vectors_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    made = np.random.default_rng(2)
    centres = made.standard_normal((4, 8))
    good = [(centres[i % 4] + 0.05 * made.standard_normal(8)).tolist() for i in range(150)]
    good += [good[0]] * 4 + [[2 * x for x in good[1]]]
    odd = [None, [], [0.0] * 8, [None, *[1.0] * 7], [float("nan"), *[1.0] * 7], [float("inf"), *[1.0] * 7], [1.0]]
    rows = [(i + 5, v, 0) for i, v in enumerate(good + odd)]
    found = {r.vec_id: tuple(r)[1:] for r in vector_dedup.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int")).collect()}
    unit = np.array(good) / np.linalg.norm(good, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    pairs = [(i + 5, j + 5) for i, j in np.argwhere(near) if i < j]
    least = linked([i for i, *_ in rows], pairs)
    links = dict.fromkeys(least, 0) | {i + 5: int(n) - 1 for i, n in enumerate(near.sum(axis=1))}
    assert {i: r[1:] for i, r in found.items()} == {i: (c, i == c) for i, c in least.items()}
    assert all(found[i][0] <= n for i, n in links.items())
    assert sum(r[0] for r in found.values()) >= 0.98 * sum(links.values())


def test_hashes_grow_with_the_table_and_keep_their_recall():
    for rows in (0, 1, 10**5, 10**7, 10**9, 10**12):
        bits, tables = vector_dedup.hash_sizes(rows, 0.95, 0.99)
        same_side = 1 - np.arccos(0.95) / np.pi
        assert 1 - (1 - same_side**bits) ** tables >= 0.99
        assert rows <= 2**bits * vector_dedup.BUCKET or bits == vector_dedup.MOST_BITS
    assert vector_dedup.hash_sizes(100, 1.0, 0.99)[1] == 1


def test_an_id_with_several_vectors_is_judged_by_one_of_them(spark):
    one, two = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [(1, one), (5, one), (5, two), (5, two), (9, [0.0, 1.0, 0.01]), (9, None)]
    found = vector_dedup.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    components = sorted((r.vec_id, r.component_id) for r in found)
    assert components == [(1, 1), (5, 1), (5, 5), (5, 5), (9, 5), (9, 9)]


def test_components_of_a_long_chain_and_of_no_links(spark):
    chain = [(i + 1, i) for i in range(60)] + [(100, 101), (7, 7)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_stages_keep_rows_without_id_and_one_of_repeated_rows(spark):
    same, alone, other = "said  twice", "said without an id", "another text"
    rows = [(1, same), (1, same), (2, "said twice"), (None, same), (None, alone), (None, alone), (3, other), (3, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = [(1, same), (3, None), (3, other), (None, alone)]
    distinct = corpus_pipeline.distinct_documents(spark, docs, "")
    assert sorted(map(tuple, distinct.collect()), key=str) == sorted(expected, key=str)
    dissimilar = corpus_pipeline.dissimilar_documents(spark, distinct, "")
    assert sorted(map(tuple, dissimilar.collect()), key=str) == sorted(expected, key=str)


def test_empty_tables_give_empty_results(spark):
    docs, vectors = spark.createDataFrame([], DOCS), spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert chunk_dedup.exact_duplicates(docs).count() == 0
    assert ngram_join.similar_documents(docs).count() == 0
    assert vector_dedup.linked_vectors(vectors).count() == 0
