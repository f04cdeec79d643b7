"""Rules for identifiers against plain patterns, and what trusted words before them add.

All names, numbers and addresses here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from originlens.llm import queries
from originlens.llm.personal_data import KINDS, base_spans, find_personal_data, joined_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _accepted(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _plain(text):
    return [
        (k, m.start(), m.end())
        for k, kind in enumerate(KINDS)
        for m in re.finditer(PLAIN[kind], text)
        if _accepted(kind, m[0])
    ]


def test_base_spans_equal_plain_patterns():
    rng = random.Random(2)
    parts = ["a", "B9", "@", "@", ".", ".", "-", "+", " ", "\n", "0", "4111 1111-1111 1111", "+1 (415) 555-0100", "é", "%", "(", ")"]
    parts += ["10.0.0.255", "256.1.1.1", "x.y@z.org", "4", "1", "7", "00", "+49", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert base_spans(text) == _plain(text), text


@pytest.mark.parametrize("unit", ["a", "1", "1.", " @a.b", "a@", "+1 ", "1 ", "(", "a.b@c.d ", "1:"])
def test_long_texts_take_time_in_proportion(spark, unit):
    df = spark.createDataFrame([(1, unit * 300_000)], "doc_id long, text string")
    assert find_personal_data(df).count() == 1


def _spans(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = find_personal_data(df)
    return {r[0]: r[1:] for r in found.select("doc_id", joined_spans(F.col("base")), joined_spans(F.col("found"))).collect()}


def test_trusted_words_find_other_forms(spark):
    rows = [(i, f"Ring me, phone: +1 415 555 01{i:02d} or so, then we talk at 4155550{i:03d}") for i in range(20)]
    rows += [(100, "My phone: (415) 555-7788."), (101, "Order 4155557788 came."), (102, "phone: unknown"), (103, None)]
    rows += [(104, "we talk at 20240110 again"), (105, "")]
    spans = _spans(spark, rows)
    assert spans[100] == ("", "phone:10:24")
    assert all(spans[i] == ("", "") for i in (101, 102, 103, 104, 105))
    assert all(spans[i] == ("phone:16:31", "") for i in range(20))


def test_common_words_are_no_pattern(spark):
    rows = [(i, f"the +1 415 555 01{i:02d} " + "the cat " * 5) for i in range(20)] + [(50, "the 4155557788")]
    assert _spans(spark, rows)[50] == ("", "")


def test_empty_table_missing_and_repeated_ids(spark):
    assert _spans(spark, []) == {}
    df = spark.createDataFrame([(None, "a@b.cd"), (1, "a@b.cd"), (1, "a@b.cd")], "doc_id long, text string")
    assert [len(r["base"]) for r in find_personal_data(df).collect()] == [1, 1, 1]


def test_stored_documents(spark, data_root):
    base_dir = f"{data_root}/sf0.001"
    rows = {r["doc_id"]: r for r in queries.personal_data_spans(spark, base_dir).collect()}
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text").collect()
    assert len(rows) == len(docs)
    for doc_id, text in docs:
        spans = sorted(_plain(text or ""), key=lambda s: (s[1], s[0]))
        joined = ",".join(f"{KINDS[k]}:{start}:{end}" for k, start, end in spans)
        assert rows[doc_id]["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert [rows[doc_id][f"n_{kind}"] for kind in KINDS] == [sum(s[0] == k for s in spans) for k in range(len(KINDS))]
