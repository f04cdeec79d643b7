"""Toxicity of texts by a small convolutional network over hashed words.

A word's embedding is the sum of learned rows for the word and for its first
bytes, so inflected forms share what is learned. Filters of several widths run
over the text; the strongest answer of each decides the score. All labelled
documents are dealt into shards, each task trains the same network on a shard, and
the mean of these networks travels with the tasks that score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from originlens.llm.batches import slices, text_bytes
from originlens.llm.hashing import Words

SHARD = 4000  # labelled documents that one task trains on, about
SENT_LABELS = 1_000_000  # labels are sent to all tasks up to this number, so that other texts are not shuffled
LANGUAGE_SAMPLE = 20  # toxic ones of a language that it takes to set a threshold of its own
GRADES = 1000  # steps of the score in which thresholds are set
HEADS = (5, 4)  # leading bytes of a word that have rows of their own
BUCKETS = 1 << 18
SIZE = 8  # numbers of an embedding
WIDTHS = (1, 2, 3)
PAD = max(WIDTHS) - 1
FOLDS = 5


def word_rows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of each word, with a few empty places after each text, and where each text starts.

    Row 0 stands for an empty place.
    """
    words = Words(data, bounds)
    parts = [words.hashes()]
    parts += [words.hashes(ends=np.minimum(words.ends, words.starts + head)) for head in HEADS]
    counts = np.diff(words.of_text)
    starts = words.of_text[:-1] + PAD * np.arange(len(counts))
    rows = np.zeros((len(words.starts) + PAD * len(counts), len(parts)), np.int64)
    at = np.arange(len(words.starts)) + np.repeat(PAD * np.arange(len(counts)), counts)
    for k, part in enumerate(parts):
        rows[at, k] = 1 + (part + np.uint64(k)) % np.uint64(BUCKETS - 1)
    return rows, starts


def associations(rows: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How far each embedding row leans to toxic texts: counts of texts against those expected, in deviations / 3.

    ``texts`` names the text of each word, ``toxic`` has the label of each text.
    """
    pairs = np.unique((texts[:, None] * BUCKETS + rows).ravel())
    row, label = pairs % BUCKETS, toxic[pairs // BUCKETS]
    seen = np.bincount(row, minlength=BUCKETS)
    expected = seen * toxic[np.unique(texts)].mean() if len(texts) else seen
    lean = (np.bincount(row, label, minlength=BUCKETS) - expected) / np.sqrt(expected + 1)
    lean[0] = 0
    return np.clip(lean / 3, -3, 3).astype(np.float32)


class ConvolutionalClassifier:
    """Embeddings, filters and output weights, and the thresholds of languages.

    The first number of an embedding is its row's association with toxic texts;
    the others are learned with the filters.
    """

    def __init__(self, size: int = SIZE, filters: int = 6, seed: int = 7):
        random = np.random.default_rng(seed)
        self.filters = filters
        self.embeddings = (random.standard_normal((BUCKETS, size)) * 0.02).astype(np.float32)
        self.embeddings[0] = 0
        self.taps = [
            (random.standard_normal((width, size, filters)) / np.sqrt(size * width)).astype(np.float32) for width in WIDTHS
        ]
        for taps in self.taps:
            taps[:, 0] = 1 / len(taps)
        self.output = np.full(filters * len(WIDTHS), 0.1, np.float32)
        self.bias = -1.0
        self.random = random
        self.threshold = 0.5
        self.thresholds: dict[str, float] = {}

    def filter_weights(self) -> np.ndarray:
        """All weights but the embeddings, in rows as long as an embedding."""
        flat = np.concatenate([*[taps.ravel() for taps in self.taps], self.output, [self.bias]])
        return np.pad(flat, (0, -len(flat) % SIZE)).reshape(-1, SIZE)

    def set_filter_weights(self, rows: np.ndarray) -> None:
        """Take over what ``filter_weights`` gave."""
        sizes = [taps.size for taps in self.taps] + [self.output.size, 1]
        *taps, self.output, bias, _ = np.split(rows.ravel(), np.cumsum(sizes))
        self.taps = [new.reshape(old.shape) for new, old in zip(taps, self.taps)]
        self.bias = float(bias[0])

    def _words(self, rows: np.ndarray) -> np.ndarray:
        words = self.embeddings[rows[:, 0]]
        for k in range(1, rows.shape[1]):
            words += self.embeddings[rows[:, k]]
        return words

    def _answers(self, words: np.ndarray) -> np.ndarray:
        """What each filter answers at each place."""
        flat = words @ np.concatenate([tap for taps in self.taps for tap in taps], axis=1)
        out, column = [], 0
        for taps in self.taps:
            answer = flat[:, column : column + self.filters].copy()
            for shift in range(1, len(taps)):
                column += self.filters
                answer[:-shift] += flat[shift:, column : column + self.filters]
            column += self.filters
            out.append(answer)
        return np.concatenate(out, axis=1)

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of each text to be toxic."""
        rows, starts = word_rows(data, bounds)
        if not len(starts):
            return np.zeros(0)
        pooled = np.maximum(np.maximum.reduceat(self._answers(self._words(rows)), starts, axis=0), 0)
        return 1 / (1 + np.exp(-(pooled @ self.output + self.bias).astype(float)))

    def fit(self, texts: list[str], toxic: np.ndarray, share: float, steps: int = 600, rate: float = 0.05) -> np.ndarray:
        """Train by stochastic gradients with steps scaled by each weight's past ones.

        ``share`` is the part of toxic documents among all; the sample may have
        more. While training, a text sees the associations that others gave.
        Returns the scores that the texts got that way.
        """
        rows, starts = word_rows(*text_bytes(pa.array(texts, pa.string())))
        lengths = np.diff(np.append(starts, len(rows)))
        owner = np.repeat(np.arange(len(texts)), lengths)
        fold = np.arange(len(texts)) % FOLDS
        lean = np.zeros(len(rows), np.float32)
        for k in range(FOLDS):
            inside = fold[owner] == k
            lean[inside] = associations(rows[~inside], owner[~inside], toxic)[rows[inside]].sum(axis=1)
        past = [np.full(w.shape, 1e-3, np.float32) for w in (*self.taps, self.output)]
        past_rows, past_bias = np.full(BUCKETS, 1e-3, np.float32), 1e-3

        def places_of(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            n = lengths[batch]
            first = np.cumsum(n) - n
            return first, np.arange(n.sum()) + np.repeat(starts[batch] - first, n)

        def seen(places: np.ndarray) -> np.ndarray:
            words = self._words(rows[places])
            words[:, 0] = lean[places]
            return words

        batches = max(1, len(texts) // 32)
        for _ in range(-(-steps // batches)):
            for batch in np.array_split(self.random.permutation(len(texts)), batches):
                first, places = places_of(batch)
                words = seen(places)
                answers = self._answers(words)
                best = np.stack([a + answers[a : a + n].argmax(axis=0) for a, n in zip(first, lengths[batch])])
                pooled = np.maximum(np.take_along_axis(answers, best, axis=0), 0)
                error = 1 / (1 + np.exp(-(pooled @ self.output + self.bias))) - toxic[batch]
                error = (error / len(batch)).astype(np.float32)
                back = error[:, None] * self.output * (pooled > 0)
                changes, touched, moves = [], [], []
                for k, taps in enumerate(self.taps):
                    own = slice(k * self.filters, (k + 1) * self.filters)
                    at = np.minimum(best[:, own, None] + np.arange(len(taps)), len(places) - 1)
                    changes.append(np.einsum("tf,tfsd->sdf", back[:, own], words[at]))
                    into = np.einsum("tf,sdf->tfsd", back[:, own], taps).reshape(-1, words.shape[1])
                    touched.append(rows[places[at.ravel()]].ravel())
                    moves.append(np.repeat(into, rows.shape[1], axis=0))
                changes.append(error @ pooled + 1e-3 * self.output)
                for weight, change, before in zip((*self.taps, self.output), changes, past):
                    before += change**2
                    weight -= rate * change / np.sqrt(before)
                past_bias += error.sum() ** 2
                self.bias -= rate * error.sum() / np.sqrt(past_bias)
                at, where = np.unique(np.concatenate(touched), return_inverse=True)
                step = np.zeros((len(at), words.shape[1]), np.float32)
                np.add.at(step, where, np.concatenate(moves))
                past_rows[at] += (step**2).mean(axis=1)
                self.embeddings[at] -= 0.2 * rate * step / np.sqrt(past_rows[at])[:, None]
                self.embeddings[0] = 0
        given = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
        share = np.clip(share, 1e-3, 1 - 1e-3)
        self.bias += np.log(share / (1 - share)) - np.log(given / (1 - given))
        scores = []
        for batch in np.array_split(np.arange(len(texts)), max(1, len(texts) // 256)):
            first, places = places_of(batch)
            pooled = np.maximum(np.maximum.reduceat(self._answers(seen(places)), first, axis=0), 0)
            scores.append(1 / (1 + np.exp(-(pooled @ self.output + self.bias).astype(float))))
        self.embeddings[:, 0] = associations(rows, owner, toxic)
        return np.concatenate(scores)


def best_threshold(grades: pd.DataFrame) -> float:
    """The score from which on texts are best called toxic (largest F1), midway to the next lower grade.

    ``grades`` has the number of texts and of toxic ones (``texts``, ``toxic``) per ``grade`` of the score.
    """
    counts = grades.groupby("grade")[["texts", "toxic"]].sum().sort_index(ascending=False)
    hits = counts["toxic"].cumsum()
    k = int((2 * hits / (counts["texts"].cumsum() + hits.iloc[-1])).to_numpy().argmax())
    below = counts.index[k + 1] if k + 1 < len(counts) else 0
    return float(counts.index[k] + below) / 2 / GRADES


WEIGHTS = [f"w{i}" for i in range(SIZE)]


def _learn_shard(rows: pd.DataFrame, share: float) -> pd.DataFrame:
    """Train on one shard: the network's changed weights, ``SIZE`` a row, and how its texts scored.

    Rows from 0 on are embeddings, those from ``BUCKETS`` on filters and output
    weights. Rows with a ``lang`` count texts and toxic ones per grade of the score.
    """
    rows = rows.sort_values(["order", "text"])
    model, toxic = ConvolutionalClassifier(), rows["toxic"].to_numpy(int)
    start = model.embeddings.copy()
    scores = model.fit(rows["text"].tolist(), toxic, share)
    changed = np.flatnonzero((model.embeddings[:, 1:] != start[:, 1:]).any(axis=1) | (model.embeddings[:, 0] != 0))
    others = model.filter_weights()
    learned = pd.DataFrame(np.concatenate([model.embeddings[changed], others]), columns=WEIGHTS)
    learned.insert(0, "row", np.concatenate([changed, BUCKETS + np.arange(len(others))]))
    graded = pd.DataFrame({"lang": rows["lang"].to_numpy(), "row": np.round(scores * GRADES).astype(int), "w0": 1, "w1": toxic})
    graded = graded.groupby(["lang", "row"], as_index=False).sum()
    out = pd.concat([learned.assign(lang=None), graded.reindex(columns=["lang", "row", *WEIGHTS], fill_value=0)])
    return out[["lang", "row", *WEIGHTS]]


def fit_toxicity(docs: DataFrame, labels: DataFrame, shard: int = SHARD) -> ConvolutionalClassifier:
    """Learn from ``labels(doc_id, toxic)`` and the whole texts of all documents that have one.

    Texts are the only input. Shards of about ``shard`` documents are learned
    apart from the same start, and each weight becomes its mean over the shards
    that changed it. Thresholds are set for each language that has enough toxic
    documents; others share one. Without examples of both classes every text
    scores alike.
    """
    known = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    total = sum(counts.values())
    share = counts.get(1, 0) / max(total, 1)
    shards = max(1, round(total / shard))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.join(F.broadcast(known) if total <= SENT_LABELS else known, "doc_id").select(
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"), F.xxhash64("doc_id", F.lit(1)).alias("order"), "lang", "text", "toxic"
    )
    model = ConvolutionalClassifier()
    if len(counts) < 2:
        model.output[:] = 0
        model.bias = float(np.log(np.clip(share, 1e-3, 1 - 1e-3) / (1 - np.clip(share, 1e-3, 1 - 1e-3))))
        return model
    schema = ", ".join(["lang string", "row int", *[f"{w} double" for w in WEIGHTS]])
    learned = rows.groupBy("shard").applyInPandas(lambda part: _learn_shard(part, share), schema)
    sums = learned.groupBy("lang", "row").agg(F.count(F.lit(1)).alias("shards"), *[F.sum(w).alias(w) for w in WEIGHTS]).toPandas()
    weights = sums[sums["lang"].isna()].sort_values("row")
    means = (weights[WEIGHTS].to_numpy() / weights[["shards"]].to_numpy()).astype(np.float32)
    places = weights["row"].to_numpy()
    model.embeddings[:, 0] = 0
    model.embeddings[places[places < BUCKETS]] = means[places < BUCKETS]
    if (places >= BUCKETS).any():
        model.set_filter_weights(means[places >= BUCKETS])
    grades = sums[sums["lang"].notna()].rename(columns={"row": "grade", "w0": "texts", "w1": "toxic"})
    if grades["toxic"].sum():
        model.threshold = best_threshold(grades)
    for lang, part in grades.groupby("lang"):
        if LANGUAGE_SAMPLE <= part["toxic"].sum() < part["texts"].sum():
            model.thresholds[lang] = best_threshold(part)
    return model


def toxicity_threshold(model: ConvolutionalClassifier, lang: Column) -> Column:
    """The score from which on a text of the given language is called toxic."""
    found = F.lit(model.threshold)
    for name, threshold in model.thresholds.items():
        found = F.when(lang == name, threshold).otherwise(found)
    return found


def score_toxicity(docs: DataFrame, model: ConvolutionalClassifier) -> DataFrame:
    """One row per document: ``doc_id``, ``lang`` and ``score`` (0 to 1) of its whole text; null counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = sent.value.scores(*text_bytes(batch.column("text")))
            yield pa.record_batch([batch.column("doc_id"), batch.column("lang"), pa.array(scores)], ["doc_id", "lang", "score"])

    return docs.select("doc_id", "lang", "text").mapInArrow(scored, "doc_id long, lang string, score double")


def drop_toxic(docs: DataFrame, model: ConvolutionalClassifier) -> DataFrame:
    """The documents that score below their language's threshold, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = sent.value.scores(*text_bytes(batch.column("text")))
            limits = [sent.value.thresholds.get(lang, sent.value.threshold) for lang in batch.column("lang").to_pylist()]
            yield batch.filter(pa.array(scores < np.array(limits)))

    return docs.mapInArrow(kept, docs.schema)
