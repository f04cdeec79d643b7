"""Personal data in texts: identifiers of a fixed form, and others that stand where those usually stand.

Identifiers that a plain rule recognises are the seeds. The words before them
become patterns. A pattern is trusted by how often these words are followed by
an identifier, an identifier by the patterns before it; both are scored in
turns over the graph that links them. What looks like an identifier after a
trusted pattern is personal data too, although no rule knows its form: numbers
without country code, mistyped card numbers, IPv6 or non-English addresses.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from originlens.llm.batches import slices
from originlens.llm.components import SPREAD, saved

KINDS = ["email", "ip", "card", "phone"]
EMAIL, IP, CARD, PHONE = range(4)

# Patterns need this many different seeds, and this share of identifiers among what follows their words.
MIN_SEEDS = 3
TRUSTED = 0.5
ROUNDS = 3
# Patterns up to this number are sent to every task when their words are counted.
BROADCAST_PATTERNS = 500_000
# Characters of the longest word that can be part of a pattern.
WORD = 40

SPACE = " \t-\r"
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Possessive repeats keep the time for one text in proportion to its length.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9(](?:[ ().-]{0,2}[0-9])++")
_IPV6 = re.compile(r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![0-9A-Za-z:])")
_ADDRESS = re.compile(r"(?<=\s)[^\s@<>]{1,64}+@[^\s@<>]{2,255}+(?![@<>])")
_MARKS = ".,;:!?\"'()[]"

Span = tuple[int, int, int]  # kind, start, end


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``base`` spans that the rules find and ``found`` ones that patterns add.

    A span has ``start``, ``kind`` (index into ``KINDS``) and ``end``, in code
    points, end exclusive. Spans added overlap none of the rules' spans. A null
    text counts as empty; rows are independent of each other's ids, which may
    be null or repeat.
    """
    span = "struct<start:int,kind:int,end:int>"
    seen = f"array<struct<span:{span},seed:boolean,value:long,patterns:array<string>>>"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    rows = saved(texts.mapInArrow(_scanned, f"id {kind}, base array<{span}>, seen {seen}"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())

    trusted = _trusted_patterns(rows.select(F.explode("seen").alias("s")).select("s.*"), texts)
    open_ = rows.select("row", F.explode("seen").alias("s")).filter("not s.seed")
    open_ = open_.select("row", "s.span", F.col("s.span.kind").alias("kind"), F.explode("s.patterns").alias("pattern"))
    hits = _attached(open_, trusted, ["pattern", "kind"], "row")
    # A number may look like two kinds; the more trusted pattern decides.
    best = hits.groupBy("row", "span.start", "span.end").agg(F.max_by("span", F.struct("trust", -F.col("kind"))).alias("span"))
    found = best.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("found"))
    with_open = F.exists("seen", lambda s: ~s["seed"])
    none = F.array().cast(f"array<{span}>")
    joined = rows.filter(with_open).join(found, "row", "left").withColumn("found", F.coalesce("found", none))
    plain = rows.filter(~with_open).withColumn("found", none)
    columns = [F.col("id").alias(id_col), "base", "found"]
    return plain.select(columns).unionByName(joined.select(columns))


def _attached(rows: DataFrame, groups: DataFrame, keys: list[str], spread: str) -> DataFrame:
    """``rows`` with the columns of their group; one group's rows are spread over several tasks by a column."""
    groups = groups.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    rows = rows.withColumn("_share", F.pmod(F.xxhash64(spread), F.lit(SPREAD)).cast("int"))
    return rows.join(groups, [*keys, "_share"]).drop("_share")


def _trusted_patterns(seen: DataFrame, texts: DataFrame) -> DataFrame:
    """``(pattern, kind, trust)`` of the patterns that mostly stand before identifiers of one kind."""
    edges = seen.select(F.col("span.kind").alias("kind"), "value", "seed", F.explode("patterns").alias("pattern"))
    edges = edges.groupBy("pattern", "kind", "value").agg(F.count(F.lit(1)).alias("times"), F.max("seed").alias("seed"))
    edges = saved(edges)
    groups = edges.groupBy("pattern", "kind").agg(F.count_if("seed").alias("seeds"), F.sum("times").alias("before"))
    groups = saved(groups.filter(F.col("seeds") >= MIN_SEEDS).drop("seeds"))
    said = _occurrences(texts, groups.select("pattern").distinct())
    groups = groups.join(said, "pattern").filter(F.col("before") >= TRUSTED * F.col("times_said")).drop("before")
    links = saved(_attached(edges, groups, ["pattern", "kind"], "value"))
    links = links.withColumn("score", F.col("seed").cast("double"))
    trust = F.least(F.sum(F.col("times") * F.col("score")) / F.max("times_said"), F.lit(1.0)).alias("trust")
    for _ in range(0 if links.isEmpty() else ROUNDS):
        patterns = saved(links.groupBy("pattern", "kind").agg(trust))
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9)))))
        scores = _attached(links.drop("score"), patterns, ["pattern", "kind"], "value")
        scores = scores.groupBy("kind", "value").agg((1 - doubt).alias("score"))
        links = _attached(links.drop("score"), scores, ["kind", "value"], "pattern")
        links = saved(links.withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.col("score"))))
    return saved(links.groupBy("pattern", "kind").agg(trust).filter(F.col("trust") >= TRUSTED))


def _occurrences(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often the words of each pattern occur, whatever follows them."""
    if patterns.count() <= BROADCAST_PATTERNS:
        patterns = F.broadcast(patterns)
    words = F.split(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), rf"[{SPACE}]+")
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    said = texts.select(words.alias("words")).select(F.explode(F.concat("words", pairs)).alias("pattern"))
    return said.join(patterns, "pattern").groupBy("pattern").agg(F.count(F.lit(1)).alias("times_said"))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start, then kind, separated by commas."""
    names = F.array(*map(F.lit, KINDS))
    parts = lambda s: [F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string")]
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", *parts(s))), ",")


def _luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    numbers = [int(d) for d in reversed(digits)]
    return sum(n if i % 2 == 0 else n * 2 - 9 * (n > 4) for i, n in enumerate(numbers)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[Span]:
    """Addresses, IP addresses, card and phone numbers of a fixed form."""
    out, free = [], 0
    for match in _DOMAIN.finditer(text):
        before = text[free : match.start()]
        length = len(before) - len(before.rstrip(_LOCAL))
        if length:
            out.append((EMAIL, match.start() - length, match.end()))
        free = match.end() if length else match.start() + 1
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in match.groups()):
            out.append((IP, *match.span()))
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _digits(match[0])) <= 19 and _luhn(digits):
            out.append((CARD, *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            out.append((PHONE, *match.span()))
    return out


def _lookalikes(text: str) -> Iterator[Span]:
    """What could be an identifier, given the right words before it."""
    for match in _NUMBER.finditer(text):
        digits = len(_digits(match[0]))
        if 7 <= digits <= 15:
            yield PHONE, *match.span()
        if 12 <= digits <= 19:
            yield CARD, *match.span()
    for match in _IPV6.finditer(text):
        yield IP, *match.span()
    if "@" in text:
        for match in _ADDRESS.finditer(text):
            inner = match[0].strip(_MARKS)
            if not inner.startswith("@") and not inner.endswith("@"):
                start = match.start() + match[0].index(inner)
                yield EMAIL, start, start + len(inner)


def _patterns(text: str, start: int) -> list[str]:
    """The word before the one in which an identifier starts, and the last two, in lower case."""
    words = re.split(rf"[{SPACE}]+", text[max(0, start - 3 * WORD) : start])[:-1]
    if start > 3 * WORD:
        words = words[1:]  # may be cut
    words = [w.translate(_LOWER) for w in words[-2:]]
    return [" ".join(words[i:]) for i in range(len(words)) if all(0 < len(w) <= WORD for w in words[i:])]


_LOWER = {c: c + 32 for c in range(0x41, 0x5B)}


def _seen(text: str, base: list[Span]) -> list[dict]:
    """Identifiers and lookalikes with the words before them."""
    starts, ends = sorted(s for _, s, _ in base), sorted(e for _, _, e in base)
    spans = [(span, True) for span in base]
    # A span overlaps none if all that started before its end have ended by its start.
    spans += [(s, False) for s in _lookalikes(text) if bisect_left(starts, s[2]) == bisect_right(ends, s[1])]
    out = []
    for (kind, start, end), seed in spans:
        if patterns := _patterns(text, start):
            value = text[start:end].lower() if kind in (EMAIL, IP) else _digits(text[start:end])
            number = int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "little", signed=True)
            span = {"start": start, "kind": kind, "end": end}
            out.append({"span": span, "seed": seed, "value": number, "patterns": patterns})
    return out


_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
_SEEN = pa.struct([("span", _SPAN), ("seed", pa.bool_()), ("value", pa.int64()), ("patterns", pa.list_(pa.string()))])


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        bases, seen = [], []
        for text in batch.column("text").to_pylist():
            base = base_spans(text or "")
            bases.append([{"start": start, "kind": kind, "end": end} for kind, start, end in base])
            seen.append(_seen(text or "", base))
        columns = [batch.column("id"), pa.array(bases, pa.list_(_SPAN)), pa.array(seen, pa.list_(_SEEN))]
        yield pa.record_batch(columns, ["id", "base", "seen"])
