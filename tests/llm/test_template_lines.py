"""Recurring lines: nothing is lost for good, and little is missed against comparing all pairs.

All texts are made up for the test.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from originlens.llm import template_lines
from originlens.llm.template_lines import EQUAL, drop_recurring_lines

WORDS = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "en", "ir", "ost", "um")]


def _equal_share(a: str, b: str) -> float:
    a, b = (re.sub("[0-9]+", "0", line.strip()).split(" ") for line in (a, b))
    return sum(x == y for x, y in zip(a, b)) / len(a) if len(a) == len(b) else 0.0


def _dropped(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    left = {r["doc_id"]: r["text"].split("\n") for r in drop_recurring_lines(df).collect()}
    kept = [line for lines in left.values() for line in lines]
    dropped = defaultdict(list)
    for i, text in enumerate(texts):
        rest = list(left[i])
        for line in text.split("\n"):
            if line in rest:
                rest.remove(line)
            else:
                dropped[i].append(line)
        assert not rest or rest == [""]
    for line in {line for lines in dropped.values() for line in lines}:
        assert any(_equal_share(line, other) >= EQUAL for other in kept), line
    return dropped


def _changed(line: str, places, word="other") -> str:
    tokens = line.split(" ")
    for i in places:
        tokens[i] = f"{word}{chr(97 + i)}"
    return " ".join(tokens)


def test_a_line_stays_when_its_model_goes(spark):
    a = " ".join(WORDS[:20])
    b = _changed(a, range(5))
    c = _changed(b, range(5, 10))
    dropped = _dropped(spark, [a] * 5 + [b] + [c] * 5)
    assert sum(lines == [c] for lines in dropped.values()) == 4
    assert sum(lines == [a] for lines in dropped.values()) == 4


def test_lines_that_share_leaves_hide_no_template(spark):
    rng = random.Random(3)
    base = [rng.choice(WORDS) for _ in range(16)]
    texts = []
    for i in range(8):
        texts.append(" ".join([*base[:7], f"name{'abcdefgh'[i]}", *base[8:]]))
    # An earlier document with lines that equal the template in half of its tokens each.
    decoys = [" ".join(t if rng.random() < 0.5 else rng.choice(WORDS) for t in base) for _ in range(300)]
    dropped = _dropped(spark, ["\n".join(decoys), *texts])
    assert sum(len(lines) for i, lines in dropped.items() if i) >= 7


def test_recall_against_all_pairs(spark):
    rng = random.Random(8)
    templates = [[rng.choice(WORDS) for _ in range(rng.randrange(8, 30))] for _ in range(30)]
    texts, variants = [], 0
    for _ in range(150):
        lines = [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(8, 30))) for _ in range(4)]
        for template in rng.sample(templates, 2):
            places = rng.sample(range(len(template)), len(template) // 8)
            lines.append(_changed(" ".join(template), places, rng.choice(WORDS)))
            variants += 1
        texts.append("\n".join(lines))
    dropped = _dropped(spark, texts)
    found = sum(len(lines) for lines in dropped.values())
    assert 0.95 * (variants - len(templates)) <= found <= variants


def test_repeated_ids_with_different_texts(spark):
    shared = "this line stands in every one of the documents here"
    rows = [(i, f"{shared}\nown words of {WORDS[i]}") for i in range(6)]
    rows += [(3, f"first\nsecond\n{shared}"), (3, f"first\nsecond\n{shared}"), (None, shared)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    texts = sorted((r["doc_id"] or -1, r["text"]) for r in drop_recurring_lines(df).collect())
    want = [(-1, rows[0][1]), *[(i, rows[i][1].split("\n")[1]) for i in range(1, 6)], (-1, shared)]
    assert texts == sorted([*want, (3, "first\nsecond"), (3, "first\nsecond")])


def test_few_dropped_lines_are_sent_and_many_shuffled(spark, monkeypatch):
    texts = [f"this line stands in every one of the documents here\nown words of {WORDS[i]}" for i in range(6)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sent = drop_recurring_lines(df)
    assert "ShuffledHashJoin" not in sent._jdf.queryExecution().toString()
    monkeypatch.setattr(template_lines, "SENT_ROWS", 0)
    shuffled = drop_recurring_lines(df)
    assert "ShuffledHashJoin" in shuffled._jdf.queryExecution().toString()
    assert sorted(map(tuple, sent.collect())) == sorted(map(tuple, shuffled.collect()))


def test_the_code_of_leaves_is_short_enough_to_be_compiled(spark):
    lines = spark.range(4).select(F.array(F.col("id").cast("tinyint"), F.lit(1).cast("tinyint")).alias("marks"))
    plan = lines.select(F.explode(template_lines._leaves()))._jdf.queryExecution().executedPlan()
    debug = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$")
    code = getattr(debug, "MODULE$").codegenString(plan)
    # The JVM only interprets methods of more than 8,000 bytes.
    assert max(map(int, re.findall("maxMethodCodeSize:([0-9]+)", code)), default=0) < 8000
