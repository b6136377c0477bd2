"""Toxicity scores from a small convolutional text classifier.

Every word is embedded as the sum of two hashed vectors, one for the whole word and one
for its first letters, so that unseen endings of a known stem still carry its meaning.
Filters over one, two and three words slide across the text; the strongest response of
each filter (max pooling) feeds a logistic output.  The network is trained in numpy on
whole texts of a bounded sample of labelled documents, in one task that reads their hashed
words; scoring runs over whole texts in Arrow batches.

A threshold is calibrated for every language on sample rows kept out of training.  The
language is read off the text itself, from the hashed words that each language prefers.
Scores are shifted so that every language's threshold lies at ``THRESHOLD``.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm import corpus
from paceline.llm.words import NON_LETTERS, owners, range_hashes, slices, split_words

#: Score from which a text counts as toxic.
THRESHOLD = 0.3
#: Most labelled documents to learn from, for each of the two labels.
SAMPLE = 3000


@dataclass
class Settings:
    """Shape and training of the network."""

    buckets: int = 1 << 15
    size: int = 16
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    stem_bytes: int = 4
    epochs: int = 8
    batch: int = 32
    batch_words: int = 1 << 17
    rate: float = 0.01
    seed: int = 7


@dataclass
class Features:
    """Bucket of every word and of its stem; text ``i`` owns words ``offsets[i]`` to ``offsets[i+1]``."""

    word: np.ndarray
    stem: np.ndarray
    offsets: np.ndarray

    def take(self, texts: np.ndarray) -> Features:
        """The chosen texts, in the given order."""
        sizes = np.diff(self.offsets)[texts]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(offsets[-1]) + np.repeat(self.offsets[texts] - offsets[:-1], sizes)
        return Features(self.word[at], self.stem[at], offsets)


def features(column: pa.Array, settings: Settings) -> Features:
    """Hash the words of a text column."""
    words = split_words(column, NON_LETTERS)
    stems = range_hashes(words.data, words.starts, np.minimum(words.starts + settings.stem_bytes, words.ends))
    mask = np.uint64(settings.buckets - 1)
    return Features((words.hashes & mask).astype(np.int32), (stems & mask).astype(np.int32), words.offsets)


@dataclass
class ToxicityModel:
    """The trained network, its language profile and thresholds."""

    settings: Settings
    arrays: dict[str, np.ndarray]
    languages: np.ndarray = field(default_factory=lambda: np.zeros((1, 1), np.float32))
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def respond(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Output (a logit), pooled responses, the word at which each filter peaks, and word vectors."""
        s, a = self.settings, self.arrays
        texts, owner = len(x.offsets) - 1, owners(x.offsets)
        vectors = a["word"][x.word] + a["stem"][x.stem]
        left = x.offsets[1:][owner] - np.arange(len(owner))
        full = np.flatnonzero(np.diff(x.offsets))
        pooled = np.zeros((texts, len(s.widths) * s.filters), np.float32)
        peaks = np.zeros(pooled.shape, np.int64)
        for k, width in enumerate(s.widths):
            part = slice(k * s.filters, (k + 1) * s.filters)
            out = np.zeros((len(owner), s.filters), np.float32)
            for j in range(min(width, len(owner))):
                out[: len(owner) - j] += (vectors[j:] @ a[f"filter{width}"][j]) * (left[: len(owner) - j] > j)[:, None]
            if len(full):
                pooled[full, part] = np.maximum.reduceat(out, x.offsets[full], axis=0)
                row, column = np.nonzero(out == pooled[owner, part])
                peaks[owner[row], k * s.filters + column] = row
        pooled = np.maximum(pooled + a["bias"], 0)
        return pooled @ a["out"] + a["out_bias"][0], pooled, peaks, vectors

    def language(self, x: Features) -> np.ndarray:
        """The language whose word profile fits each text best."""
        fit = np.zeros((len(x.offsets) - 1, self.languages.shape[1]))
        full = np.flatnonzero(np.diff(x.offsets))
        if len(full):
            for k in range(fit.shape[1]):
                fit[full, k] = np.add.reduceat(self.languages[:, k][x.word], x.offsets[full], dtype=np.float64)
        return fit.argmax(axis=1)

    def scores(self, column: pa.Array) -> np.ndarray:
        """Calibrated scores from 0 to 1; a text without words scores 0."""
        x = features(column, self.settings)
        logit = self.respond(x)[0] - self.thresholds[self.language(x)]
        score = 1 / (1 + np.exp(-np.clip(logit + np.log(THRESHOLD / (1 - THRESHOLD)), -40, 40)))
        return np.where(np.diff(x.offsets) > 0, score, 0.0)


def train(texts: pa.Array, toxic: np.ndarray, languages: np.ndarray, settings: Settings | None = None) -> ToxicityModel:
    """Fit a model to labelled texts."""
    settings = settings or Settings()
    return learn(features(texts, settings), toxic, languages, settings)


def _batches(order: np.ndarray, sizes: np.ndarray, settings: Settings) -> Iterator[np.ndarray]:
    """Cut ``order`` after ``batch`` texts or about ``batch_words`` words, so that long texts take no more memory."""
    lo = 0
    while lo < len(order):
        part = order[lo : lo + settings.batch]
        part = part[: max(1, int(np.searchsorted(np.cumsum(sizes[part]), settings.batch_words, side="right")))]
        yield part
        lo += len(part)


def learn(x: Features, toxic: np.ndarray, languages: np.ndarray, settings: Settings, clean_weight: float = 4.0) -> ToxicityModel:
    """Fit the network, the language profile and the thresholds.

    Every fifth text is kept for calibration.  ``clean_weight`` is the cost of a false
    alarm rate against that of an equal rate of misses.
    """
    s = settings
    rng = np.random.default_rng(s.seed)
    f32 = lambda *shape, scale=0.1: (rng.standard_normal(shape) * scale).astype(np.float32)
    n_out = len(s.widths) * s.filters
    a = {"word": f32(s.buckets, s.size, scale=0.01), "stem": f32(s.buckets, s.size, scale=0.01), "bias": np.zeros(n_out, np.float32), "out": f32(n_out, scale=0.3), "out_bias": np.zeros(1, np.float32)}
    a |= {f"filter{w}": f32(w, s.size, s.filters, scale=0.3) for w in s.widths}
    model = ToxicityModel(s, a)
    if not len(toxic):
        # Nothing was learned, so nothing is rejected.
        a["out"][:], a["out_bias"][:] = 0, -1
    names, lang = np.unique(languages.astype(str), return_inverse=True)
    counts = np.zeros((s.buckets, max(len(names), 1)))
    if len(x.word):
        np.add.at(counts, (x.word, lang[owners(x.offsets)]), 1)
    model.languages = np.log((counts + 0.1) / (counts + 0.1).sum(axis=0)).astype(np.float32)
    toxic = toxic.astype(np.float32)
    keep = np.arange(len(toxic)) % 5 != 0
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in a.items()}
    step = 0
    for _ in range(s.epochs):
        order = rng.permutation(np.flatnonzero(keep))
        for chosen in _batches(order, np.diff(x.offsets), s):
            step += 1
            for name, gradient in _gradients(model, x.take(chosen), toxic[chosen]).items():
                m, v = moments[name]
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient * gradient - v)
                a[name] -= s.rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    held = np.flatnonzero(~keep)
    parts = [x.take(part) for part in _batches(held, np.diff(x.offsets), s)]
    logit = np.concatenate([np.zeros(0), *(model.respond(part)[0] for part in parts)])
    overall = _threshold(logit, toxic[~keep], 0.0, clean_weight)
    guessed = np.concatenate([np.zeros(0, np.int64), *(model.language(part) for part in parts)])
    model.thresholds = np.array([_threshold(logit[guessed == k], toxic[~keep][guessed == k], overall, clean_weight) for k in range(counts.shape[1])])
    return model


def _gradients(model: ToxicityModel, x: Features, toxic: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss; only words at which a filter peaks receive any."""
    s, a = model.settings, model.arrays
    logit, pooled, peaks, vectors = model.respond(x)
    error = ((1 / (1 + np.exp(-np.clip(logit, -40, 40))) - toxic) / len(toxic)).astype(np.float32)
    out = {k: np.zeros_like(v) for k, v in a.items()}
    out["out"] = pooled.T @ error
    out["out_bias"] = np.array([error.sum()], np.float32)
    back = error[:, None] * a["out"] * (pooled > 0)
    back[np.diff(x.offsets) == 0] = 0
    out["bias"] = back.sum(axis=0)
    for k, width in enumerate(s.widths):
        part = slice(k * s.filters, (k + 1) * s.filters)
        text, column = np.nonzero(back[:, part])
        g, peak = back[:, part][text, column], peaks[:, part][text, column]
        for j in range(width):
            there = peak + j < x.offsets[1:][text]
            at, c, gj = peak[there] + j, column[there], g[there][:, None]
            np.add.at(out[f"filter{width}"][j].T, c, gj * vectors[at])
            for table, bucket in (("word", x.word), ("stem", x.stem)):
                np.add.at(out[table], bucket[at], gj * a[f"filter{width}"][j].T[c])
    return out


def _threshold(logit: np.ndarray, toxic: np.ndarray, default: float, clean_weight: float, least: int = 10) -> float:
    """The logit that best parts toxic from clean texts; ``default`` where either has under ``least`` rows."""
    if min((toxic == 1).sum(), (toxic == 0).sum()) < least:
        return default
    order = np.argsort(logit)
    z, y = logit[order], toxic[order]
    missed = np.concatenate([[0], np.cumsum(y)]) / y.sum()
    alarms = 1 - np.concatenate([[0], np.cumsum(1 - y)]) / (1 - y).sum()
    cost = missed + clean_weight * alarms
    best = np.flatnonzero(cost == cost.min())
    cut = int(best[len(best) // 2])
    return float((z[max(cut - 1, 0)] + z[min(cut, len(z) - 1)]) / 2)


def labelled_sample(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Up to ``sample`` toxic and ``sample`` clean labelled documents outside the held-out fold.

    A document labelled more than once counts as toxic if any label says so.  Rows are
    chosen by a hash of their id, so equal tables give equal samples.  Columns: ``text``,
    ``lang``, ``toxic`` and ``draw``, the order in which to learn from them.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .where(~corpus.held_out("doc_id", 4))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    # At most twice ``sample`` rows of two numbers are broadcast.
    few = F.broadcast(chosen[0].unionByName(chosen[1]).select(F.col("doc_id").alias("_id"), F.col("toxic").alias("_toxic")))
    return (
        documents.where(F.col("text").isNotNull())
        .join(few, F.col("doc_id") == F.col("_id"))
        .select("text", F.coalesce("lang", F.lit("")).alias("lang"), F.col("_toxic").cast("int").alias("toxic"), F.xxhash64("_id", "text").alias("draw"))
    )


def fit(documents: DataFrame, labels: DataFrame, settings: Settings | None = None, sample: int = SAMPLE) -> ToxicityModel:
    """Train on the labelled sample; without labelled rows every text scores alike, below the threshold.

    Words are hashed where the texts lie; one task learns from the hashes, and only the
    model comes back.
    """
    s = settings or Settings()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 2 << 20):
            x = features(part.column(0), s)
            lists = [pa.ListArray.from_arrays(pa.array(x.offsets, pa.int32()), pa.array(values)) for values in (x.word, x.stem)]
            yield pa.RecordBatch.from_arrays([*lists, *part.columns[1:]], ["word", "stem", "lang", "toxic", "draw"])

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema)
        values = [np.concatenate([np.zeros(0, np.int32), *(part.flatten().to_numpy() for part in rows[name].chunks)]) for name in ("word", "stem")]
        sizes = np.concatenate([np.zeros(0, np.int64), *(part.value_lengths().to_numpy() for part in rows["word"].chunks)])
        x = Features(*values, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
        model = learn(x, rows["toxic"].to_numpy(), np.array(rows["lang"].to_pylist(), dtype=object), s)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    schema = pa.schema([("word", pa.list_(pa.int32())), ("stem", pa.list_(pa.int32())), ("lang", pa.string()), ("toxic", pa.int32())])
    rows = labelled_sample(documents, labels, sample).mapInArrow(hashed, "word array<int>, stem array<int>, lang string, toxic int, draw long")
    # An id may repeat in ``documents``, so the bound on rows is applied again.
    rows = rows.orderBy("draw").limit(2 * sample).drop("draw").coalesce(1)
    found = rows.mapInArrow(learned, "model binary").first()
    return pickle.loads(found["model"]) if found else learn(features(pa.array([], pa.string()), s), np.zeros(0), np.zeros(0, object), s)


def score(documents: DataFrame, model: ToxicityModel, text: str = "text", output: str = "score") -> DataFrame:
    """Add the score of every whole text as column ``output``; other columns pass through."""
    kept = [c for c in documents.columns if c != output]
    frame = documents.select(*[F.col(f"`{c}`") for c in kept])
    schema = frame.withColumn(output, F.lit(0.0)).schema
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, 2 << 20):
            scores = shared.value.scores(part.column(kept.index(text)))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], [*kept, output])

    return frame.mapInArrow(run, schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score``, ``predicted`` (1 from ``THRESHOLD`` on).

    One row for each input row, repeated and empty ones included; null text scores 0.
    """
    docs = corpus.documents(spark, tables_dir)
    model = fit(docs, corpus.labels(spark, tables_dir))
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        corpus.held_out("doc_id", 4).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that score below ``THRESHOLD``, with their columns unchanged."""
    model = fit(docs, corpus.labels(spark, tables_dir))
    return score(docs, model, output="_toxicity").where(F.col("_toxicity") < THRESHOLD).select(*docs.columns)
