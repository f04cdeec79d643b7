"""Lines that recur across documents up to variable fields, in Spark expressions only.

Lines are parsed like log messages, by a tree of fixed depth: first the number
of tokens, then some leading tokens, then the share of tokens that equal those
of a leaf's model line. Numbers are variable in every line, so lines are reduced
to distinct templates first. In longer lines any other token may vary too, so a
template leads to several leaves, each by tokens of other places, and a leaf
has one more model for each value of a further token.

A line is only dropped when the line it was compared with stays.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from originlens.llm.components import SPREAD, saved

MIN_DOCS = 5
# Lines with so many tokens don't recur by chance, so an exact copy in a second document counts.
LONG_FROM = 50
COPY_DOCS = 2
# Lines with fewer tokens recur by chance once a word in them may vary.
VARIABLE_FROM = 8
# Least share of equal tokens in lines of one template.
EQUAL = 0.7
# A line is cut into eight parts, and each leaf takes a token of four of them.
# For any three parts there is a leaf without them, so two lines that differ in
# three places always meet.
PARTS = 8
LEAVES = [parts for parts in combinations(range(PARTS), 4) if parts[0] ^ parts[1] ^ parts[2] ^ parts[3] == 0]
# Leaves, and rules for templates, are sent to all tasks up to this number.
SENT_ROWS = 1_000_000


def parsed_line(line: Column) -> Column:
    """Hashes of the line up to numbers (``template``) and, if it is long, as it stands (``copy``).

    ``marks`` has a byte for each token of a line in which words may vary. A
    blank line has none of them.
    """
    tokens = F.split(F.regexp_replace(F.trim(line), "[0-9]+", "0"), " ")

    def parsed(tokens: Column) -> Column:
        marks = F.transform(tokens, lambda token: (F.pmod(F.hash(token), F.lit(256)) - 128).cast("tinyint"))
        return F.struct(
            F.when(F.trim(line) != "", F.xxhash64(F.size(tokens), tokens)).alias("template"),
            F.when(F.size(tokens) >= LONG_FROM, F.xxhash64(F.trim(line))).alias("copy"),
            F.when(F.size(tokens) >= VARIABLE_FROM, marks).alias("marks"),
        )

    # A list of one, so that the tokens are split once.
    return F.get(F.transform(F.array(tokens), parsed), F.lit(0))


def _mark(leaf: int, part: int) -> Column:
    """The mark of one token in a part of the line; which one differs between leaves."""
    start, end = (F.shiftright(F.size("marks") * p, PARTS.bit_length() - 1) for p in (part, part + 1))
    return F.get("marks", start + F.lit(7919 * leaf + 104729 * part) % (end - start))


def _leaves() -> Column:
    """Hashes of the leaves that a line with ``marks`` leads to."""
    tokens = [[_mark(k, p) for p in parts] for k, parts in enumerate(LEAVES)]
    hashes = F.array(*[F.xxhash64(F.lit(k), F.size("marks"), *some) for k, some in enumerate(tokens)])
    # Transformed as they are: Spark then cuts their code into methods short enough for the JVM to compile.
    return F.transform(hashes, lambda leaf: leaf)


def _sendable(table: DataFrame) -> bool:
    """Whether a saved table is small enough to be sent to all tasks."""
    return table.limit(SENT_ROWS + 1).count() <= SENT_ROWS


def _joined(rows: DataFrame, table: DataFrame, key: str, spread: str, shares: int = SPREAD) -> DataFrame:
    """``rows`` with what ``table`` says about their ``key``.

    A table of bounded size is sent to all tasks. A larger one is repeated, so
    that several tasks can share the rows of one key, dealt by another column.
    """
    table = saved(table)
    if _sendable(table):
        return rows.join(F.broadcast(table), key)
    table = table.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    rows = rows.withColumn("share", F.pmod(F.xxhash64(spread), F.lit(shares)).cast("int"))
    return rows.join(table, [key, "share"]).drop("share")


def _held(marked: DataFrame, *fields: str) -> DataFrame:
    """Per hash in the first field: how many documents hold it (``docs``), the smallest id (``first``), the other fields."""
    field, *more = fields
    lines = F.transform("lines", lambda line: F.struct(*[line[c].alias(c) for c in fields]))
    held = marked.select("doc_id", F.inline(F.array_distinct(lines))).filter(F.col(field).isNotNull())
    return held.groupBy(field).agg(
        F.count(F.lit(1)).alias("docs"), F.min("doc_id").alias("first"), *[F.first(c).alias(c) for c in more]
    )


def _similar_templates(templates: DataFrame, min_docs: int) -> DataFrame:
    """Pairs of a ``template`` and a ``model`` that equals it in most tokens, found in leaves of enough documents.

    The model is held by more documents, or by as many and an earlier one, so
    pairs never go round in a circle.
    """
    led = templates.filter("marks is not null").select("*", F.explode(_leaves()).alias("leaf"))
    held = led.groupBy("leaf").agg(F.sum("docs").alias("held"), F.count(F.lit(1)).alias("n"))
    full = held.filter((F.col("held") >= min_docs) & (F.col("n") > 1)).select("leaf")
    met = saved(_joined(led, full, "leaf", "template"))
    # The leaf itself, and the leaf with one more token from each part.
    deeper = [F.xxhash64("leaf", F.lit(part), _mark(len(LEAVES), part)) for part in range(PARTS)]
    met = met.withColumn("leaf", F.explode(F.array("leaf", *deeper)))
    rank = F.struct((-F.col("docs")).alias("rank"), "first", "template", "marks")
    models = met.groupBy("leaf").agg(F.min(rank).alias("model"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    pairs = _joined(met, models.select("leaf", "model"), "leaf", "template", shares=4).filter("template <> model.template")
    equal = F.size(F.filter(F.zip_with("marks", "model.marks", lambda a, b: a == b), lambda same: same))
    alike = pairs.filter((F.size("marks") == F.size("model.marks")) & (equal >= EQUAL * F.size("marks")))
    return saved(alike.select("template", F.col("model.template").alias("model"), F.col("model.first").alias("keep")).distinct())


def _recurring(pairs: DataFrame, marked: DataFrame, min_docs: int) -> DataFrame:
    """The pairs whose model, with all that is similar to it, lies in at least ``min_docs`` documents."""
    members = pairs.select("template", "model").union(pairs.select("model", "model")).distinct()
    groups = members.groupBy("template").agg(F.collect_set("model").alias("models"))
    lines = marked.select("doc_id", F.explode(F.array_distinct("lines.template")).alias("template"))
    held = _joined(lines, groups, "template", "doc_id").select("doc_id", F.explode("models").alias("model"))
    counts = held.distinct().groupBy("model").count().filter(F.col("count") >= min_docs)
    return saved(pairs.join(counts.select("model"), "model").select("template", "model", "keep"))


def _replaced(pairs: DataFrame) -> DataFrame:
    """``(template, keep)`` of the templates whose lines go, because a similar model stays in document ``keep``.

    A model that goes itself can replace nothing. So those that have no model
    of their own stay, what is similar to them goes, and the pairs left over
    are looked at again.
    """
    gone = None
    while not pairs.isEmpty():
        open_ = pairs.select(F.col("template").alias("model")).distinct()
        now = saved(pairs.join(open_, "model", "left_anti").groupBy("template").agg(F.min("keep").alias("keep")))
        gone = now if gone is None else gone.union(now)
        pairs = pairs.join(now, "template", "left_anti")
        pairs = saved(pairs.join(now.select(F.col("template").alias("model")), "model", "left_anti"))
    return pairs.select("template", "keep") if gone is None else gone


def _dropped(marked: DataFrame, field: str, rules: DataFrame) -> DataFrame:
    """``(row, line)`` of the lines whose hash has a rule, in all documents but the one that keeps it."""
    places = F.posexplode(f"lines.{field}").alias("line", field)
    lines = marked.select("doc_id", "row", places).filter(F.col(field).isNotNull())
    return _joined(lines, rules, field, "row").filter("doc_id <> keep").select("row", "line")


def drop_recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` without recurring lines, ``n_lines`` and ``n_dropped``.

    A template recurs when at least ``min_docs`` documents hold it, a long line
    that is the same to the letter already when two do. One document, mostly
    that of smallest id, keeps its lines; they go from all others. A null text
    counts as empty, and a text of which no line is left becomes empty. Rows
    that repeat an id and its text lose the same lines; rows without an id lose
    none.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    lines = F.split("text", "\n")
    marked = saved(texts.select("doc_id", "row", F.transform(lines, parsed_line).alias("lines")).filter("doc_id is not null"))
    templates = saved(_held(marked, "template", "marks"))
    pairs = _recurring(_similar_templates(templates, min_docs), marked, min_docs)
    gone = _replaced(pairs)
    exact = templates.filter(F.col("docs") >= min_docs).select("template", F.col("first").alias("keep"))
    exact = exact.union(pairs.select("model", "keep")).distinct()
    copies = _held(marked, "copy").filter(F.col("docs") >= min(COPY_DOCS, min_docs)).select("copy", F.col("first").alias("keep"))
    rules = exact.join(gone.select("template"), "template", "left_anti").union(gone)
    dropped = _dropped(marked, "template", rules).union(_dropped(marked, "copy", copies))
    dropped = saved(dropped.groupBy("row").agg(F.collect_set("line").alias("dropped")))
    # Whole texts are only shuffled when the places of dropped lines are too many to be sent.
    dropped = F.broadcast(dropped) if _sendable(dropped) else dropped.hint("shuffle_hash")
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.array_except(places, F.coalesce("dropped", F.array().cast("array<int>")))
    return (
        texts.join(dropped, "row", "left")
        .withColumn("lines", lines)
        .withColumn("kept", kept)
        .select(
            "doc_id",
            F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n").alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        )
    )
