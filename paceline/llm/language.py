"""Language of a text by multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log probabilities, one row for each hash bucket and one column for
each language.  Tasks receive it once; a text's score for a language is the sum of its
n-grams' entries, taken for a whole Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm import corpus
from paceline.llm.words import range_hashes, slices, text_bytes

#: Distinct texts of each language to learn from, about.
SAMPLE = 1500
#: Hash buckets.
BUCKETS = 1 << 16
#: Characters in the longest n-gram.
LONGEST_GRAM = 3
#: Label of texts without letters.
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """Language names and the log probability of every bucket in each."""

    names: list[str]
    weights: np.ndarray


def _grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the bucket of every n-gram and where each text's begin."""
    data, bounds = text_bytes(column)
    starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first = np.searchsorted(starts, bounds)
    owner_end = np.repeat(first[1:], np.diff(first))
    for n in range(1, LONGEST_GRAM + 1):
        at = np.flatnonzero(np.arange(len(owner_end)) + n <= owner_end)
        hashes = range_hashes(data, starts[at], starts[at + n])
        yield (hashes & np.uint64(BUCKETS - 1)).astype(np.int64), np.searchsorted(at, first)


def _counts(texts: pa.Array, column: np.ndarray, names: int) -> np.ndarray:
    """How often every bucket occurs in the texts of each language; ``column`` is the language of each text."""
    counts = np.zeros(BUCKETS * names, np.int64)
    for buckets, offsets in _grams(texts):
        counts += np.bincount(buckets * names + np.repeat(column, np.diff(offsets)), minlength=counts.size)
    return counts.reshape(BUCKETS, names)


def _model(names: list[str], counts: np.ndarray) -> LanguageModel:
    """Add one half to every count and take logs of the shares."""
    counts = counts + 0.5
    return LanguageModel(names, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def train(texts: pa.Array, languages: list[str]) -> LanguageModel:
    """Learn from texts and their languages."""
    names = sorted(set(languages))
    return _model(names, _counts(texts, np.array([names.index(x) for x in languages], np.int64), len(names)))


def fit(documents: DataFrame, key: str = "doc_id") -> LanguageModel:
    """Learn from about ``SAMPLE`` distinct texts of each language outside the held-out fold.

    A text is drawn if its hash falls under its language's share, so a language that holds
    most rows is never sorted or gathered in one task, and copies of a text count once.
    Tasks count the n-grams of whole texts; only counts by bucket and language come back.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~corpus.held_out(key, 4)).select("text", "lang", F.xxhash64("text").alias("draw"))
    # One row for each language.
    sizes = F.broadcast(known.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts")))
    drawn = F.shiftrightunsigned("draw", 11) * F.lit(2.0**-53) * F.col("texts") < SAMPLE
    rows = known.join(sizes, "lang").where(drawn).select("text", "lang").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for part in slices(batches, "text", 1 << 20):
            languages = part.column(1).dictionary_encode()
            names = languages.dictionary.to_pylist()
            found = _counts(part.column(0), languages.indices.to_numpy().astype(np.int64), len(names))
            for k, name in enumerate(names):
                total[name] = total.get(name, 0) + found[:, k]
        for name, n in total.items():
            bucket = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(bucket), pa.string()), pa.array(bucket), pa.array(n[bucket])], ["lang", "bucket", "n"])

    found = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = found["lang"].combine_chunks().dictionary_encode()
    names = sorted(languages.dictionary.to_pylist())
    counts = np.zeros((BUCKETS, len(names)), np.int64)
    place = np.array([names.index(x) for x in languages.dictionary.to_pylist()], np.int64)
    if found.num_rows:
        counts[found["bucket"].to_numpy(), place[languages.indices.to_numpy()]] = found["n"].to_numpy()
    return _model(names, counts)


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Replace the text column by ``lang_pred`` and ``score``, the probability of that language.

    Texts that are null or hold no letter get ``und`` with score 0, as does every text if
    the model knows no language.  Ties go to the name that sorts first.
    """
    kept = [c for c in documents.columns if c not in (text, "lang_pred", "score")]
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    frame = documents.select(*[F.col(f"`{c}`") for c in kept], F.when(letters, F.col(text)).alias("_text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = frame.drop("_text").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights = shared.value
        for part in slices(batches, "_text", 1 << 20):
            texts = part.column(len(kept))
            total = np.zeros((part.num_rows, max(len(names), 1)))
            for buckets, offsets in _grams(texts) if names else ():
                full = np.flatnonzero(np.diff(offsets))
                if len(full):
                    total[full] += np.add.reduceat(weights[buckets], offsets[full], axis=0, dtype=np.float64)
            share = np.exp(total - total.max(axis=1, keepdims=True))
            best = total.argmax(axis=1)
            known = np.array(texts.is_valid()) & bool(names)
            score = np.where(known, share[np.arange(len(best)), best] / share.sum(axis=1), 0.0)
            label = np.where(known, np.array([*names, UNDETERMINED], object)[np.where(known, best, len(names))], UNDETERMINED)
            yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], pa.array(label, pa.string()), pa.array(score)], [*kept, "lang_pred", "score"])

    return frame.mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document; repeated rows each keep theirs."""
    docs = corpus.documents(spark, tables_dir)
    return identify(docs.select("doc_id", corpus.held_out("doc_id", 4).alias("held_out"), "text"), fit(docs))
