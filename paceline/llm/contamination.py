"""Find benchmark passages in documents, also where the copy was edited.

Seeds are runs of a few words that an item shares with a document.  Around each seed the
document's words are aligned with the item's (Smith-Waterman): the score says how much of the
item survives, whatever words were changed, added or dropped.  Runs of common words bring
many pairs together; those that share too few words to reach the least score are not aligned.

Words are compared as hashes of their letters and digits in lower case (A-Z), so case, punctuation and
markup never hide a copy.  Passages that many documents share are aligned once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm import bitmaps, corpus
from paceline.llm.words import PUNCTUATION, mix, shingles, slices, split_words
from paceline.sources.storage import materialize
from paceline.sources.tables import read_table

#: Words in a seed.
SEED_WORDS = 3
#: Share of an item's best possible alignment score from which a document counts as contaminated.
LEAST_SCORE = 0.5
#: Words between the starts of two passages cut from a document.
STRIDE = 256

_MATCH, _MISMATCH, _GAP = 2, -1, -1


def _content_key(words: np.ndarray) -> int:
    """One 64-bit hash for a sequence of word hashes."""
    place = np.arange(1, len(words) + 1, dtype=np.uint64)
    return int(mix(np.array([mix(words + place * np.uint64(0x9E3779B97F4A7C15)).sum()], np.uint64)).view(np.int64)[0])


def _items(benchmark: DataFrame) -> DataFrame:
    """``item`` (a hash of its words), ``item_id``, ``item_words`` and ``seeds`` of every item with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = split_words(part.column(1), PUNCTUATION)
            grams, owner = shingles(found.hashes, found.offsets, SEED_WORDS)
            bounds = np.searchsorted(owner, np.arange(part.num_rows + 1))
            rows = [i for i in range(part.num_rows) if found.offsets[i] < found.offsets[i + 1]]
            words = [found.hashes[found.offsets[i] : found.offsets[i + 1]] for i in rows]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([_content_key(w) for w in words], pa.int64()),
                    part.column(0).take(pa.array(rows, pa.int64())),
                    pa.array([w.tobytes() for w in words], pa.binary()),
                    pa.array([np.unique(grams[bounds[i] : bounds[i + 1]]).view(np.int64) for i in rows], pa.list_(pa.int64())),
                ],
                ["item", "item_id", "item_words", "seeds"],
            )

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").mapInArrow(run, f"item long, item_id {kind}, item_words binary, seeds array<long>")


def _passages(texts: DataFrame, seeds: np.ndarray, longest: int) -> DataFrame:
    """``key``, ``passage`` (a hash of its words), ``words`` and ``hits`` of passages that may hold a seed.

    A passage reaches beyond its stretch on both sides by more than the longest item, so a
    whole copy lies in the passage that owns any of its seeds.
    """
    shared = texts.sparkSession.sparkContext.broadcast(seeds)
    reach = longest + longest // 4 + SEED_WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = split_words(part.column(1), PUNCTUATION)
            grams, owner = shingles(found.hashes, found.offsets, SEED_WORDS)
            first = np.searchsorted(owner, np.arange(part.num_rows))
            hit = np.flatnonzero(bitmaps.maybe(shared.value, grams))
            text = owner[hit]
            place = hit - first[text]
            starts = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(place // STRIDE, prepend=-1))
            rows, keys, words, hits = [], [], [], []
            for lo, hi in zip(starts.tolist(), [*starts[1:].tolist(), len(hit)]):
                i, at = int(text[lo]), int(place[lo]) // STRIDE * STRIDE
                begin, end = int(found.offsets[i]), int(found.offsets[i + 1])
                held = found.hashes[max(begin, begin + at - reach) : min(end, begin + at + STRIDE + reach)]
                rows.append(i)
                keys.append(_content_key(held))
                words.append(held.tobytes())
                hits.append(np.unique(grams[hit[lo:hi]]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(rows, pa.int64())), pa.array(keys, pa.int64()), pa.array(words, pa.binary()), pa.array(hits, pa.list_(pa.int64()))],
                ["key", "passage", "words", "hits"],
            )

    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(run, f"key {kind}, passage long, words binary, hits array<long>")


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Best local alignment score of each item with its passage, as a share of a perfect copy's.

    All pairs advance together, one item word at a time; gaps within a row follow from a
    running maximum.
    """
    m, n = max(map(len, items)), max(map(len, passages))
    item, passage = np.zeros((len(items), m), np.uint64), np.zeros((len(items), n), np.uint64)
    for i, (x, y) in enumerate(zip(items, passages)):
        item[i, : len(x)], passage[i, : len(y)] = x, y
    lengths = np.array([len(x) for x in items])
    inside = np.arange(n) < np.array([len(y) for y in passages])[:, None]
    ramp = np.arange(n + 1, dtype=np.int32) * -_GAP
    row, best = np.zeros((len(items), n + 1), np.int32), np.zeros(len(items), np.int32)
    for j in range(m):
        same = (passage == item[:, j : j + 1]) & inside & (j < lengths)[:, None]
        new = np.maximum(row + _GAP, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(same, _MATCH, _MISMATCH))
        row = np.maximum.accumulate(new + ramp, axis=1) - ramp
        best = np.maximum(best, row.max(axis=1))
    return best / (_MATCH * np.maximum(lengths, 1))


def _aligned(pairs: DataFrame, least_score: float) -> DataFrame:
    """Score pairs of ``item_words`` and ``words``; only those that reach ``least_score`` are returned."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 128):
                part = batch.slice(lo, 128)
                read = lambda k: [np.frombuffer(x.as_buffer(), np.uint64) for x in part.column(k)]
                # No score exceeds the share of the item's words that the passage holds.
                near = [(i, x, y) for i, (x, y) in enumerate(zip(read(2), read(3))) if np.isin(x, y).sum() / len(x) >= least_score]
                if near:
                    rows, items, passages = zip(*near)
                    scores = align(items, passages)
                    kept = np.flatnonzero(scores >= least_score)
                    at = pa.array(np.array(rows)[kept])
                    yield pa.RecordBatch.from_arrays([part.column(0).take(at), part.column(1).take(at), pa.array(scores[kept])], ["item", "passage", "score"])

    return pairs.select("item", "passage", "item_words", "words").mapInArrow(run, "item long, passage long, score double")


def contaminated(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """One row for each document and benchmark item that it holds: ``key``, ``item_id``, ``score``.

    ``score`` is 1 for an exact copy and falls with every edit; only rows from
    ``least_score`` on are returned.  Null or empty texts and items match nothing.  An item
    of fewer words than a seed matches only a text that consists of it.
    """
    items = materialize(_items(benchmark))
    seeds = items.select("item", F.explode("seeds").alias("seed")).distinct()
    longest = items.agg(F.max(F.length("item_words"))).first()[0] or 0
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = materialize(_passages(texts, bitmaps.build(seeds, "seed"), longest // 8))
    passages = found.select("passage", "words", "hits").dropDuplicates(["passage"])
    hits = found.select("passage", F.explode("hits").alias("seed")).distinct()
    pairs = hits.join(seeds, "seed").select("passage", "item").distinct()
    words = items.select("item", "item_words").dropDuplicates(["item"])
    scores = _aligned(pairs.join(words, "item").join(passages.select("passage", "words"), "passage"), least_score)
    named = found.select("key", "passage").join(materialize(scores), "passage").join(items.select("item", "item_id"), "item")
    return named.groupBy(F.col("key").alias(key), "item_id").agg(F.max("score").alias("score"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the corpus that hold a benchmark item, with the item and the alignment score."""
    return contaminated(corpus.documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    leaks = contaminated(docs, read_table(spark, tables_dir, "benchmark")).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("_leak")), "left_anti")
