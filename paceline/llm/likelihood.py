"""Probability of a text under a subword lattice backed by the corpus' own word counts.

Spelling.  The pieces of an existing tokenizer vocabulary carry weights; a word's spelling
probability is the sum over all ways to cut it into pieces, from a forward recursion in log
space.  Public vocabularies of merge rules list pieces by rank, not by probability, so a
piece starts with what Zipf's law gives its rank.  Its weight is then fitted to how often
the segmentations of the training words use it; the vocabulary itself never changes.

Words.  Counts of all training words discount each seen word a little and hand that mass to
spelling, so every word has a probability: the lattice's, raised where the corpus knows more.

Texts.  Words recur within a text.  The probability of a text therefore updates word by word
as a text's own words pile up (a Polya urn with weight ``URN``); it does not depend on order.

Words of the whole corpus are counted by a shuffle.  Only the most frequent ones, a fixed
number, are handed to all tasks; the others meet their counts in a join.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm import corpus
from paceline.llm.words import distinct_in_text, owners, range_hashes, slices, split_words
from paceline.sources.storage import materialize

#: Most frequent words that every task knows; any number gives the same scores.
HEAD = 1 << 17
#: Count taken from each seen word for spelling.
DISCOUNT = 0.75
#: Weight of the corpus against the words that a text has shown so far.
URN = 1000.0
#: Times that piece weights are fitted to the training words.
ROUNDS = 1
#: The end of a text counts as this word; no real word holds a line break.
END = b"\n"
_MARK = "▁"


class Pieces(NamedTuple):
    """Hashes of pieces in ascending order, their log probabilities, and the bytes in the longest."""

    hashes: np.ndarray
    logs: np.ndarray
    longest: int


def load_pieces(path: str) -> Pieces:
    """Read a sentencepiece vocabulary; letters A-Z are lower-cased, a space marks the start of a word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ranked = sorted((i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))), key=lambda i: (-model.get_score(i), i))
    weights: dict[bytes, float] = {}
    for rank, i in enumerate(ranked):
        piece = model.id_to_piece(i)
        if _MARK not in piece[1:]:
            text = piece.replace(_MARK, " ").encode().lower()
            weights[text] = weights.get(text, 0.0) + 1 / (rank + 2.7)
    # Any single byte can be written, so every word has a spelling.
    for byte in range(256):
        weights[bytes([byte])] = weights.get(bytes([byte]), 0.0) + 1 / (len(ranked) + 2.7)
    pieces = list(weights)
    lengths = np.array([len(p) for p in pieces])
    ends = np.cumsum(lengths)
    hashes = range_hashes(np.frombuffer(b"".join(pieces), np.uint8), ends - lengths, ends)
    order = np.argsort(hashes)
    logs = np.log(np.array([weights[p] for p in pieces]) / sum(weights.values()))
    return Pieces(hashes[order], logs[order], int(lengths.max()))


class _Lattice(NamedTuple):
    """Words of like length and the pieces that fit them.

    ``logs[size, word, end]`` is the weight of the piece of ``size`` bytes that ends there.
    ``hits`` lists these pieces: size, word, end, and place in the vocabulary.
    """

    chosen: np.ndarray
    lengths: np.ndarray
    logs: np.ndarray
    hits: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

    def forward(self) -> np.ndarray:
        """Log of the summed weight of all ways to write each word up to each byte."""
        out = np.full(self.logs.shape[1:], -np.inf)
        out[:, 0] = 0
        for end in range(1, out.shape[1]):
            sizes = np.arange(1, min(len(self.logs) - 1, end) + 1)
            ways = out[:, end - sizes] + self.logs[sizes, :, end].T
            most = np.maximum(ways.max(axis=1), -1e300)
            with np.errstate(divide="ignore"):
                out[:, end] = most + np.log(np.exp(ways - most[:, None]).sum(axis=1))
        return out

    def backward(self) -> np.ndarray:
        """The same from each byte to the word's end."""
        out = np.full(self.logs.shape[1:], -np.inf)
        out[np.arange(len(out)), self.lengths] = 0
        for begin in range(out.shape[1] - 2, -1, -1):
            sizes = np.arange(1, min(len(self.logs) - 1, out.shape[1] - 1 - begin) + 1)
            ways = out[:, begin + sizes] + self.logs[sizes, :, begin + sizes].T
            most = np.maximum(ways.max(axis=1), -1e300)
            with np.errstate(divide="ignore"):
                out[:, begin] = np.maximum(out[:, begin], most + np.log(np.exp(ways - most[:, None]).sum(axis=1)))
        return out


def _lattices(words: list[bytes], pieces: Pieces) -> Iterator[_Lattice]:
    """Lattices of all words, each after a space that marks its start, shortest words first."""
    lengths = np.array([len(w) + 1 for w in words], np.int64)
    order = np.argsort(lengths, kind="stable")
    lo = 0
    while lo < len(order):
        hi = lo + 1
        while hi < len(order) and hi - lo < 4096 and (hi - lo + 1) * lengths[order[hi]] <= 1 << 15:
            hi += 1
        chosen, lo = order[lo:hi], hi
        own = lengths[chosen]
        data = np.frombuffer(b"".join(b" " + words[i] for i in chosen), np.uint8)
        row = np.repeat(np.arange(len(chosen)), own)
        place = np.arange(len(data)) - np.repeat(np.cumsum(own) - own, own)
        left = own[row] - place
        longest = int(own.max())
        logs = np.full((min(pieces.longest, longest) + 1, len(chosen), longest + 1), -np.inf)
        hits = []
        for size in range(1, len(logs)):
            at = np.flatnonzero(left >= size)
            found = range_hashes(data, at, at + size)
            slot = np.minimum(np.searchsorted(pieces.hashes, found), len(pieces.hashes) - 1)
            hit = pieces.hashes[slot] == found
            at, slot = at[hit], slot[hit]
            logs[size, row[at], place[at] + size] = pieces.logs[slot]
            hits.append((np.full(len(at), size), row[at], place[at] + size, slot))
        yield _Lattice(chosen, own, logs, tuple(np.concatenate(x) for x in zip(*hits)))


def spelling_logs(words: list[bytes], pieces: Pieces) -> np.ndarray:
    """Natural log of the summed probability of all segmentations of each word."""
    out = np.zeros(len(words))
    for lattice in _lattices(words, pieces):
        out[lattice.chosen] = lattice.forward()[np.arange(len(lattice.chosen)), lattice.lengths]
    return out


def expected_uses(words: list[bytes], pieces: Pieces) -> np.ndarray:
    """How often each piece is used, on average over all segmentations by their probability."""
    out = np.zeros(len(pieces.hashes))
    for lattice in _lattices(words, pieces):
        forward, backward = lattice.forward(), lattice.backward()
        size, row, end, slot = lattice.hits
        share = np.exp(forward[row, end - size] + lattice.logs[size, row, end] + backward[row, end] - backward[row, 0])
        out += np.bincount(slot, weights=share, minlength=len(out))
    return out


def _weigh(words: DataFrame, pieces: Pieces, prior: float = 1000.0) -> Pieces:
    """Weigh pieces by their expected uses in the distinct training words.

    The weights so far decide between segmentations, and count as ``prior`` uses in all.
    """
    shared = words.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(len(shared.value.hashes))
        for batch in batches:
            uses += expected_uses(batch.column(0).to_pylist(), shared.value)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(uses)), pa.array(uses[uses > 0])], ["piece", "uses"])

    # One row for each piece of the vocabulary at most.
    found = words.where("n > 0").select("bytes").mapInArrow(run, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    uses = prior * np.exp(pieces.logs)
    uses[found["piece"].to_numpy()] += found["uses"].to_numpy()
    return pieces._replace(logs=np.log(uses / uses.sum()))


def _vocabulary(documents: DataFrame, pieces: Pieces, rounds: int) -> DataFrame:
    """``word`` (a hash), training count ``n`` and ``spelling`` log of every word of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = split_words(part.column(0))
            learn = ~np.asarray(part.column(1))
            hashes, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
            n = np.bincount(which, weights=learn[owners(found.offsets)], minlength=len(hashes)).astype(np.int64)
            spans = zip(found.starts[first].tolist(), found.ends[first].tolist())
            text = found.data.tobytes()
            spelled = [text[a:b] for a, b in spans]
            yield pa.RecordBatch.from_arrays(
                [pa.array([*hashes.view(np.int64).tolist(), _END_HASH]), pa.array([*spelled, END], pa.binary()), pa.array([*n.tolist(), int(learn.sum())])], ["word", "bytes", "n"]
            )

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = spelling_logs(batch.column(1).to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(logs)], ["word", "n", "spelling"])

    counted = materialize(documents.select("text", "held_out").mapInArrow(count, "word long, bytes binary, n long").groupBy("word", "bytes").agg(F.sum("n").alias("n")))
    for _ in range(rounds):
        pieces = _weigh(counted, pieces)
    shared = documents.sparkSession.sparkContext.broadcast(pieces)
    return counted.mapInArrow(spell, "word long, n long, spelling double")


_END_HASH = int(range_hashes(np.frombuffer(END, np.uint8), np.array([0]), np.array([1])).view(np.int64)[0])


def _rising_log(start: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Log of ``start * (start + 1) * ... `` over ``steps`` factors."""
    out = np.log(start)
    for i in np.flatnonzero(steps > 1).tolist():
        out[i] = np.log(start[i] + np.arange(steps[i])).sum()
    return out


def likelihoods(documents: DataFrame, pieces: Pieces, key: str = "doc_id", text: str = "text", held_out: Column | None = None, rounds: int = ROUNDS) -> DataFrame:
    """Score every whole text; learn word counts from rows where ``held_out`` is false.

    Returns ``key``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one unigram) and ``score``, both log10.  Null or
    blank texts hold just the end.  Repeated rows each keep a row.
    """
    held = F.lit(False) if held_out is None else held_out
    docs = documents.select(F.col(key).alias("key"), held.alias("held_out"), F.col(text).alias("text"))
    words = materialize(_vocabulary(docs, pieces, rounds))
    total, distinct = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    spread = (DISCOUNT * distinct + 1) / (total + 1)
    chance = F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) / (total + 1) + F.lit(spread) * F.exp("spelling")
    # Log of the urn's weight for a word; very long words would vanish as plain numbers.
    weight = F.when(F.col("n") > 0, F.log(chance)).otherwise(F.log(F.lit(spread)) + F.col("spelling")) + float(np.log(URN))
    weighed = words.select("word", "n", weight.alias("weight"))
    head = weighed.orderBy(F.desc("n"), "word").limit(HEAD).toArrow()
    order = np.argsort(head["word"].to_numpy())
    shared = documents.sparkSession.sparkContext.broadcast([head[c].to_numpy()[order] for c in ("word", "n", "weight")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen, weights = shared.value
        for part in slices(batches, "text"):
            rows = part.num_rows
            found = split_words(part.column(2))
            sizes = np.diff(found.offsets)
            owner = owners(found.offsets)
            values, offsets = distinct_in_text(found.hashes, owner, rows)
            text_of = np.repeat(np.arange(rows), np.diff(offsets))
            repeats = _repeats(found.hashes, found.offsets)
            # The end is one more word of every text.
            values = np.append(values.view(np.int64), np.full(rows, _END_HASH))
            text_of, repeats = np.append(text_of, np.arange(rows)), np.append(repeats, np.ones(rows, np.int64))
            at = np.minimum(np.searchsorted(known, values), len(known) - 1)
            hit = known[at] == values
            t, n, c = text_of[hit], repeats[hit], seen[at[hit]]
            add = lambda x: np.bincount(t, weights=x, minlength=rows)
            base = add(n * np.log10((c + 1) / (total + distinct + 1)))
            score = add(_rising_log(np.exp(weights[at[hit]]), n)) - np.array([np.log(URN + np.arange(s + 1)).sum() for s in sizes.tolist()])
            miss = np.flatnonzero(~hit)
            miss = miss[np.argsort(text_of[miss], kind="stable")]
            cuts = pa.array(np.searchsorted(text_of[miss], np.arange(rows + 1)), pa.int32())
            lists = lambda x: pa.ListArray.from_arrays(cuts, pa.array(x[miss]))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(sizes + 1), pa.array(add(n * (c > 0)).astype(np.int64)), pa.array(base), pa.array(score), lists(values), lists(repeats)],
                ["key", "held_out", "n_tokens", "n_known", "base", "score", "rare", "repeats"],
            )

    kind = docs.schema["key"].dataType.simpleString()
    schema = f"key {kind}, held_out boolean, n_tokens long, n_known long, base double, score double, rare array<long>, repeats array<long>"
    # Row numbers hold because the rows are stored before they are numbered.
    texts = materialize(docs.mapInArrow(run, schema)).withColumn("row", F.monotonically_increasing_id())
    rare = texts.select("row", F.explode(F.arrays_zip("rare", "repeats")).alias("x")).select("row", F.col("x.rare").alias("word"), F.col("x.repeats").alias("times"))
    first = F.exp("weight")
    later = F.when(F.col("times") > 1, F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(F.col("times") - 1, F.lit(1))), F.lit(0.0), lambda s, i: s + F.log(first + i))).otherwise(0.0)
    sums = rare.join(weighed, "word").groupBy("row").agg(
        F.sum(F.col("weight") + later).alias("more_score"),
        F.sum(F.col("times") * F.log10((F.col("n") + 1) / F.lit(float(total + distinct + 1)))).alias("more_base"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
    )
    more = lambda c: F.coalesce(F.col(c), F.lit(0))
    return texts.join(sums, "row", "left").select(
        F.col("key").alias(key),
        "held_out",
        "n_tokens",
        (F.col("n_known") + more("more_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + more("more_base")).alias("base_score"),
        ((F.col("score") + more("more_score")) / float(np.log(10))).alias("score"),
    )


def _repeats(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each distinct word occurs in its text, in the order of ``distinct_in_text``."""
    out = [np.zeros(0, np.int64)]
    for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if hi > lo:
            x = np.sort(hashes[lo:hi])
            out.append(np.diff(np.flatnonzero(np.concatenate([[True], x[1:] != x[:-1], [True]]))))
    return np.concatenate(out)


def document_likelihoods(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Score all documents; a seventh of them is held out of training.

    ``vocabulary`` is a sentencepiece model file, by default the one in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return likelihoods(corpus.documents(spark, tables_dir), load_pieces(path), held_out=corpus.held_out("doc_id", 7))
