"""Quality of texts by ordinal regression on graded ratings.

All grades share one set of weights for hashed features of the text; ordered
thresholds cut the resulting score into grades. The model gives the expected
grade and the probability of reaching a grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from originlens.llm.batches import slices, text_bytes
from originlens.llm.hashing import Words

# Rated documents of each grade that are used for training, at most.
SAMPLE = 1000
BUCKETS = 1 << 18
TAILS = (2, 3)  # last bytes of a word that are features of their own
REPEATED = BUCKETS  # the word before is the same


def word_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word, and the first word of each text (with the end)."""
    words = Words(data, bounds)
    whole = words.hashes()
    parts = [whole] + [words.hashes(starts=np.maximum(words.ends - tail, words.starts)) for tail in TAILS]
    features = [((part + np.uint64(k)) % np.uint64(BUCKETS)).astype(np.int64) for k, part in enumerate(parts)]
    again = np.zeros(len(whole), bool)
    again[1:] = whole[1:] == whole[:-1]
    again[words.of_text[:-1][words.of_text[:-1] < len(again)]] = False
    features.append(np.where(again, REPEATED, REPEATED + 1))
    return np.stack(features, axis=1), words.of_text


class OrdinalRegression:
    """Cumulative-link model: P(grade > k) = sigmoid(score - thresholds[k]).

    The score is the mean over a text's words of their features' weights.
    """

    def __init__(self, grades: list[int]):
        self.grades = sorted(grades)
        self.weights = np.zeros(BUCKETS + 2, np.float32)
        self.thresholds = np.zeros(max(len(self.grades) - 1, 0))

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        features, of_text = word_features(data, bounds)
        sums = np.concatenate(([0.0], np.cumsum(self.weights[features].sum(axis=1), dtype=float)))
        return (sums[of_text[1:]] - sums[of_text[:-1]]) / np.maximum(np.diff(of_text), 1)

    def above(self, scores: np.ndarray) -> np.ndarray:
        """For each text the probabilities to be above each grade but the last."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds, -50, 50)))

    def expected(self, scores: np.ndarray) -> np.ndarray:
        """Expected grade of each text."""
        return self.grades[0] + self.above(scores) @ np.diff(self.grades) if self.grades else np.zeros(len(scores))

    def at_least(self, scores: np.ndarray, grade: int) -> np.ndarray:
        """Probability of each text to have ``grade`` or a better one."""
        k = int(np.searchsorted(self.grades, grade))
        if k == 0:
            return np.ones(len(scores))
        return self.above(scores)[:, k - 1] if k < len(self.grades) else np.zeros(len(scores))

    def fit(self, texts: list[str], grades: np.ndarray, shares: np.ndarray, steps: int = 150, rate: float = 1.0) -> None:
        """Maximise the likelihood by gradient steps scaled by each weight's past ones.

        ``shares`` has each grade's part of all rated documents; the sample may
        have another.
        """
        features, of_text = word_features(*text_bytes(pa.array(texts, pa.string())))
        counts = np.diff(of_text)
        owner = np.repeat(np.arange(len(texts)), counts)
        cells, times = np.unique((owner[:, None] * (BUCKETS + 2) + features).ravel(), return_counts=True)
        text, feature = cells // (BUCKETS + 2), cells % (BUCKETS + 2)
        value = times / counts[text]
        grade = np.searchsorted(self.grades, grades)
        weight = (shares / np.maximum(np.bincount(grade, minlength=len(shares)) / len(grade), 1e-9))[grade]
        weight /= weight.sum()
        over = np.cumsum(shares[::-1])[::-1][1:].clip(1e-3, 1 - 1e-3)
        self.thresholds = np.log((1 - over) / over)
        gaps = np.log(np.maximum(np.diff(self.thresholds), 1e-2))  # keeps the thresholds in order
        weights = np.zeros(len(self.weights))
        past, past_cuts = np.full(len(weights), 1e-8), np.full(len(self.thresholds), 1e-8)
        for _ in range(steps):
            score = np.bincount(text, weights[feature] * value, minlength=len(texts))
            above = np.concatenate((np.ones((len(texts), 1)), self.above(score), np.zeros((len(texts), 1))), axis=1)
            slope = above * (1 - above)
            rows = np.arange(len(texts))
            chance = np.maximum(above[rows, grade] - above[rows, grade + 1], 1e-12)
            pull = -weight * (slope[rows, grade] - slope[rows, grade + 1]) / chance
            change = np.bincount(feature, pull[text] * value, minlength=len(weights)) + 1e-6 * weights
            past += change**2
            weights -= rate * change / np.sqrt(past)
            cuts = np.zeros(len(self.thresholds) + 2)
            np.add.at(cuts, grade, weight * slope[rows, grade] / chance)
            np.add.at(cuts, grade + 1, -weight * slope[rows, grade + 1] / chance)
            cuts = cuts[1:-1]
            # The first threshold moves all; each gap moves those above it.
            pulls = np.cumsum(cuts[::-1])[::-1] * np.concatenate(([1.0], np.exp(gaps)))
            past_cuts += pulls**2
            moves = 0.1 * rate * pulls / np.sqrt(past_cuts)
            gaps -= moves[1:]
            self.thresholds = self.thresholds[0] - moves[0] + np.concatenate(([0.0], np.cumsum(np.exp(gaps))))
        self.weights = weights.astype(np.float32)


def fit_quality(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> OrdinalRegression:
    """Learn from ``ratings(doc_id, grade)`` and the whole texts of at most ``sample`` documents of each grade.

    Any whole numbers may serve as grades, a few at most. With a single grade
    every text is expected to have it.
    """
    known = ratings.filter("grade is not null and doc_id is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
    counts = {row["grade"]: row["count"] for row in known.groupBy("grade").count().collect()}
    model = OrdinalRegression(list(counts))
    if len(counts) < 2:
        return model
    chosen = None
    for grade in model.grades:
        part = known.filter(F.col("grade") == grade).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = part if chosen is None else chosen.union(part)
    # ``sample`` rows of each grade at most, so the texts need no shuffle.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toPandas()
    shares = np.array([counts[g] for g in model.grades], float)
    if len(rows):
        model.fit(rows["text"].fillna("").tolist(), rows["grade"].to_numpy(), shares / shares.sum())
    return model


def score_quality(docs: DataFrame, model: OrdinalRegression, grade: int) -> DataFrame:
    """One row per document: ``doc_id``, ``expected_grade`` and ``tail_probability`` of reaching ``grade``.

    The whole text counts; a null one as empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = sent.value.scores(*text_bytes(batch.column("text")))
            columns = [pa.array(sent.value.expected(scores)), pa.array(sent.value.at_least(scores, grade))]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "expected_grade", "tail_probability"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, expected_grade double, tail_probability double")


def select_quality(docs: DataFrame, model: OrdinalRegression, grade: int, probability: float = 0.5) -> DataFrame:
    """The documents that reach ``grade`` with at least the given probability, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = sent.value.scores(*text_bytes(batch.column("text")))
            yield batch.filter(pa.array(sent.value.at_least(scores, grade) >= probability))

    return docs.mapInArrow(kept, docs.schema)
