"""Runs of words that repeat with a fixed period, such as a phrase that a generator got stuck in.

A run is a stretch of consecutive words that repeats with smallest period ``q`` (words ``q``
apart are equal), holds at least two periods and ``SHORTEST`` words, and cannot be longer.

Shifted by its period, a run matches itself over all but one period.  This overlap has a
guaranteed length, so it holds a gram of words that occurs again exactly one period later:

1. Periods (lags) are taken in bands, each up to twice as long as the one before, with grams
   half as long as the shortest overlap of the band, at every so many words.
2. Each such gram looks up its later occurrences in the same text at a lag of the band.
3. Each pair of occurrences is extended both ways along its diagonal, unless an earlier
   extension at that lag already covers it.
4. Equal stretches found at several lags are one run, of the smallest.

Even a text of one repeated word has few pairs for each word and band, so work grows a
little faster than the length of a text and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.words import Words, distinct_in_text, mix, shingles, slices, split_words

#: Fewest words of a run.
SHORTEST = 12

RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _bands(words: int) -> Iterator[tuple[int, int, int, int]]:
    """First and last lag of each band that fits ``words``, its gram length and the distance of its grams."""
    first, last = 1, SHORTEST // 2 + 1
    while 2 * first <= words:
        # The shortest overlap is that of the lag next to half the shortest run.
        nearest = min(max(first, SHORTEST // 2), last)
        overlap = max(SHORTEST - nearest, nearest)
        gram = (overlap + 1) // 2
        yield first, last, gram, overlap - gram + 1
        first, last = last + 1, 2 * last + 1


class _Text:
    """Word ids of one text and hashes that compare any two stretches of them."""

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        with np.errstate(over="ignore"):
            self.up = np.full(self.n + 1, 0x9E3779B97F4A7C15, np.uint64)
            self.up[0] = 1
            np.cumprod(self.up, out=self.up)
            self.sums = np.zeros(self.n + 1, np.uint64)
            np.cumsum(words * self.up[:-1], out=self.sums[1:])

    def grams(self, size: int) -> np.ndarray:
        """One hash for every ``size`` words in a row."""
        with np.errstate(over="ignore"):
            return mix((self.sums[size:] - self.sums[:-size]) * self.up[::-1][: self.n - size + 1])

    def same(self, start: np.ndarray, lag: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words at ``start`` come again ``lag`` words later."""
        with np.errstate(over="ignore"):
            here = (self.sums[start + size] - self.sums[start]) * self.up[lag]
            return here == self.sums[start + lag + size] - self.sums[start + lag]

    def reach(self, start: np.ndarray, lag: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``start`` on (or before it) match those ``lag`` later, ``most`` at most."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            good = self.same(start - middle if back else start, lag, middle)
            low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
        return low


def find_runs(words: np.ndarray) -> np.ndarray:
    """Runs of one text, given a 64-bit id for each word: rows of start, length and period, by start, then period."""
    text = _Text(words)
    n = text.n
    found = [np.zeros((0, 3), np.int64)]
    for first, last, gram, step in _bands(n):
        hashes = text.grams(gram)
        _, group = np.unique(hashes, return_inverse=True)
        places = np.sort(group * (n + 1) + np.arange(len(group)))
        seeds = np.arange(0, len(group), step)
        own = group[seeds] * (n + 1)
        # Later occurrences of each seed at a lag of the band; those of other grams are out of range.
        lo = np.searchsorted(places, own + np.minimum(seeds + first, n))
        hi = np.searchsorted(places, own + np.minimum(seeds + last, n), side="right")
        count = hi - lo
        start = np.repeat(seeds, count)
        other = places[np.repeat(lo - np.cumsum(count) + count, count) + np.arange(count.sum())] % (n + 1)
        lag = other - start
        # Go along each diagonal from its first pair; a stretch suppresses the pairs that it covers.
        order = np.lexsort((start, lag))
        start, lag = start[order], lag[order]
        covered = np.zeros(last + 1, np.int64)
        while len(start):
            lead = np.concatenate([[True], lag[1:] != lag[:-1]])
            s, q = start[lead], lag[lead]
            begin = s - text.reach(s, q, s, back=True)
            end = s + text.reach(s, q, n - q - s, back=False)
            covered[q] = end
            length = end - begin + q
            good = length >= np.maximum(SHORTEST, 2 * q)
            found.append(np.stack([begin, length, q], axis=1)[good])
            left = ~lead & (start >= covered[lag])
            start, lag = start[left], lag[left]
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch also repeats at multiples of its period.
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeated(runs: np.ndarray, n: int) -> np.ndarray:
    """True for words that a run holds after its first period."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges[:-1]) > 0


def _may_hold_runs(found: Words) -> np.ndarray:
    """True for texts in which some words come again in the same order, as many as the overlap of any run has."""
    grams, owner = shingles(found.hashes, found.offsets, SHORTEST // 2)
    _, distinct = distinct_in_text(grams, owner, len(found.offsets) - 1)
    return np.diff(distinct) < np.bincount(owner, minlength=len(distinct) - 1)


def periodic_runs(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text column by ``n_words``, ``runs`` (start word, length and period) and ``collapsed``.

    Words are told apart exactly, upper and lower case included; white space parts them.
    ``collapsed`` is the text without the words that a run holds after its first period, its
    words joined by one space.  Null texts count as empty and have no runs.  Repeated rows
    each keep theirs; columns named like a new one are replaced.
    """
    added = {"n_words": "bigint", "runs": f"array<{RUN}>", "collapsed": "string"}
    kept = [c for c in documents.columns if c != text and c not in added]
    frame = documents.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    schema = frame.drop("_text").withColumns({name: F.lit(None).cast(kind) for name, kind in added.items()}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            texts = part.column(len(kept))
            found = split_words(texts, lower=False)
            counts, collapsed, runs = np.diff(found.offsets), [], []
            worth = _may_hold_runs(found)
            for i, raw in enumerate(texts.cast(pa.binary())):
                words = raw.as_py().split()
                mine = find_runs(found.hashes[found.offsets[i] : found.offsets[i + 1]]) if worth[i] else np.zeros((0, 3), np.int64)
                if len(mine):
                    words = [w for w, gone in zip(words, _repeated(mine, len(words)).tolist()) if not gone]
                collapsed.append(b" ".join(words))
                runs.append(mine)
            offsets = np.concatenate([[0], np.cumsum([len(r) for r in runs])])
            columns = np.concatenate(runs).T
            items = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [*part.columns[: len(kept)], pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items), pa.array(collapsed, pa.binary()).cast(pa.string())], [*kept, *added]
            )

    return frame.mapInArrow(run, schema)


def run_report(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that of the smallest period.
    ``exponent_milli`` says how many periods the longest run holds, in thousandths.
    """
    longest = F.expr("array_max(transform(runs, r -> named_struct('length', r.length, 'start', -r.start, 'period', -r.period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    rows = found.select(key, "runs", "collapsed", longest.alias("top"))
    length, period = F.col("top.length"), -F.col("top.period")
    return rows.select(
        key,
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("top.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(F.lit(1000) * length / period).cast("bigint").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
