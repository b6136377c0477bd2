"""How the tokens of two vocabularies lie over each other in the same texts.

Both tokenizers cut a text into byte ranges.  Where both cut at the same place, a group
ends; inside a group, tokens that share bytes are linked.  How often a pair of token ids is
linked in the whole corpus says how well one stands for the other, for example to carry
embeddings from one vocabulary over to the other.

1. Each text is tokenized as a whole by both.  Shared cuts before tokens that begin with a
   space are anchors; they part the tokens into windows of about a word.
2. The same windows come again and again, so each is aligned once, and the result is kept by
   its token ids.
3. Spark counts the linked pairs of ids over all texts.
4. Every text looks its links up in these counts: common pairs in a table of bounded size
   that every task gets, all others by a join.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paceline.llm import corpus
from paceline.llm.words import mix, slices
from paceline.sources.storage import run_folder

#: Most id pairs whose counts every task gets.
COMMON = 1 << 19
#: Windows whose alignment a task keeps; at that number it starts anew.
KEPT_WINDOWS = 1 << 18
#: How byte-level vocabularies cut text before merging: contractions, letters, digits, other signs, white space.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE_MARK = "▁"


class Vocabularies(NamedTuple):
    """Contents of the two tokenizer files: a byte-level BPE in JSON and a sentencepiece model."""

    byte_level: bytes
    pieces: bytes


def vocabularies(folder: str | None = None, byte_level: str = "byte_bpe_50k.json", pieces: str = "piece_bpe_32k.model") -> Vocabularies:
    """Read both files from ``folder``, by default that named by the environment variable ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the folder that holds the tokenizer files, or set TOKENIZER_DIR")
    return Vocabularies(*(open(os.path.join(folder, name), "rb").read() for name in (byte_level, pieces)))


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: itself if it prints, else the next one from U+0100 on."""
    plain = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace() and b != 0xAD]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class _Tokenizers:
    """Both tokenizers with the bytes of every token."""

    def __init__(self, files: Vocabularies):
        import sentencepiece
        import tiktoken

        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in json.loads(files.byte_level)["model"]["vocab"].items()}
        # Ids of such vocabularies follow the order of merges, which is all the encoder needs.
        first = tiktoken.Encoding("byte-level", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})
        second = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        self.encode = (lambda texts: [first.encode_ordinary(f" {t}") for t in texts], lambda texts: second.encode(texts, num_threads=1))
        names = [second.id_to_piece(i) for i in range(len(second))]
        own = {i: token for token, i in ranks.items()}
        self.bytes = (
            [own.get(i, b"") for i in range(max(own) + 1)],
            [bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace(_SPACE_MARK, " ").encode() for i, n in enumerate(names)],
        )
        self.sizes = tuple(np.array([len(b) for b in table]) for table in self.bytes)
        self.spaced = np.array([b[:1] == b" " for b in self.bytes[0]])
        first_size, second_size = map(len, self.bytes)
        # Every id as text with what can follow it: a further id, the other side, another group or window.
        self.written = [f"{i}{after}" for size, marks in ((first_size, ",|"), (second_size, ",;\n")) for after in marks for i in range(size)]
        self.windows: dict[tuple[bytes, bytes], str] = {}

    def groups(self, windows: list[tuple[bytes, bytes]], write: Callable[[list[int]], list[str]]) -> list[str]:
        """Groups of each window as text; ``write`` aligns those whose ids have not come before."""
        if len(self.windows) >= KEPT_WINDOWS:
            self.windows = {}
        fresh = [k for k, window in enumerate(windows) if window not in self.windows]
        self.windows.update(zip((windows[k] for k in fresh), write(fresh)))
        return list(map(self.windows.__getitem__, windows))


@functools.lru_cache(maxsize=1)
def _tokenizers(files: Vocabularies) -> _Tokenizers:
    return _Tokenizers(files)


def _sequence_hashes(ids: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """A hash of the ids between each two cuts."""
    with np.errstate(over="ignore"):
        values = mix(ids.astype(np.uint64) + np.uint64(1))
        place = np.arange(len(ids)) - np.repeat(cuts[:-1], np.diff(cuts))
        return np.add.reduceat(mix(values + place.astype(np.uint64)), cuts[:-1])


def _ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its stop."""
    sizes = stops - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _aligned(texts: list[str], tools: _Tokenizers) -> dict[str, list]:
    """Token numbers, groups and links of every text; nothing for those that a vocabulary cannot spell."""
    n = len(texts)
    both = [encode(texts) for encode in tools.encode]
    for i, text in enumerate(texts):
        whole = b" " + text.encode()
        if not text or any(b"".join(map(table.__getitem__, ids[i])) != whole for table, ids in zip(tools.bytes, both)):
            both[0][i], both[1][i] = [], []
    counts = [np.array([len(x) for x in ids], np.int64) for ids in both]
    out = {"n_a": counts[0], "n_b": counts[1], "n_groups": np.zeros(n, np.int64), "n_links": np.zeros(n, np.int64), "groups": [""] * n}
    if not counts[0].any():
        return out | {"pairs": np.zeros(0, np.int64), "times": np.zeros(0, np.int64), "offsets": np.zeros(n + 1, np.int64)}
    # Both give the same bytes for every text left, so their ends can be compared over the whole batch.
    a, b = (np.fromiter(chain.from_iterable(ids), np.int64, int(count.sum())) for ids, count in zip(both, counts))
    a_ends, b_ends = np.cumsum(tools.sizes[0][a]), np.cumsum(tools.sizes[1][b])
    a_owner = np.repeat(np.arange(n), counts[0])
    at = np.searchsorted(b_ends, a_ends)
    shared = b_ends[at] == a_ends
    before_space = np.append(tools.spaced[a[1:]] | (a_owner[1:] != a_owner[:-1]), True)
    anchor = np.flatnonzero(shared & before_space)
    a_cuts, b_cuts = np.append(0, anchor + 1), np.append(0, at[anchor] + 1)
    with np.errstate(over="ignore"):
        windows = mix(_sequence_hashes(a, a_cuts)) + _sequence_hashes(b, b_cuts)
    _, first, number = np.unique(windows, return_index=True, return_inverse=True)
    edges = [x[first] for x in (a_cuts[:-1], a_cuts[1:], b_cuts[:-1], b_cuts[1:])]
    b_shared = np.zeros(len(b), bool)
    b_shared[at[shared]] = True

    def write(chosen: list[int]) -> list[str]:
        """Put the tokens of windows in order, group by group, each with the sign that follows it."""
        a_from, a_to, b_from, b_to = (x[chosen] for x in edges)
        here, there = _ranges(a_from, a_to), _ranges(b_from, b_to)
        a_last, b_last = shared[here].astype(np.int64), b_shared[there].astype(np.int64)
        order = np.argsort(np.concatenate([2 * (np.cumsum(a_last) - a_last), 2 * (np.cumsum(b_last) - b_last) + 1]), kind="stable")
        b_last[np.cumsum(b_to - b_from) - 1] = 2
        size, other = map(len, tools.sizes)
        codes = np.concatenate([a[here] + a_last * size, b[there] + b_last * other + 2 * size])[order]
        return "".join(map(tools.written.__getitem__, codes.tolist())).split("\n")[:-1]

    # Both id sequences of a window, four bytes an id: such keys are quick to compare.
    a_packed, b_packed = (x.astype(np.int32).tobytes() for x in (a, b))
    strings = tools.groups([(a_packed[i:j], b_packed[k:m]) for i, j, k, m in zip(*((4 * x).tolist() for x in edges))], write)
    bounds = np.searchsorted(a_owner[a_cuts[:-1]], np.arange(n + 1)).tolist()
    listed = number.tolist()
    out["groups"] = [";".join(map(strings.__getitem__, listed[lo:hi])) for lo, hi in zip(bounds[:-1], bounds[1:])]
    out["n_groups"] = np.bincount(a_owner[shared], minlength=n)
    # Each stretch between two cuts of any kind lies in one token of either vocabulary: a link.
    ends = np.sort(np.concatenate([a_ends, b_ends[~b_shared]]), kind="stable")
    a_at = np.searchsorted(a_ends, ends)
    owner = a_owner[a_at]
    out["n_links"] = np.bincount(owner, minlength=n)
    size = len(tools.sizes[1])
    span = len(tools.sizes[0]) * size
    pairs, times = np.unique(owner * span + a[a_at] * size + b[np.searchsorted(b_ends, ends)], return_counts=True)
    return out | {"pairs": pairs % span, "times": times, "offsets": np.searchsorted(pairs, np.arange(n + 1) * span)}


def linked_tokens(documents: DataFrame, files: Vocabularies, text: str = "text") -> DataFrame:
    """Replace the text column by its aligned tokens.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` groups and ``n_links`` linked pairs.
    ``groups`` lists the ids of both vocabularies for every group.  ``pairs`` and ``times``
    list the distinct linked pairs, as ``a * size of b + b``, and how often each occurs.

    Texts that are null, empty, or not spelled exactly by both vocabularies have no tokens.
    Repeated rows each keep theirs; columns named like a new one are replaced.
    """
    added = {"n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "n_links": "bigint", "groups": "string", "pairs": "array<bigint>", "times": "array<int>"}
    kept = [c for c in documents.columns if c != text and c not in added]
    frame = documents.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    schema = frame.drop("_text").withColumns({name: F.lit(None).cast(kind) for name, kind in added.items()}).schema
    shared = documents.sparkSession.sparkContext.broadcast(tuple(files))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = _tokenizers(Vocabularies(*shared.value))
        for part in slices(batches, "_text", 1 << 20):
            found = _aligned(part.column(len(kept)).to_pylist(), tools)
            offsets = pa.array(found.pop("offsets"), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(found.pop(name), kind)) for name, kind in (("pairs", pa.int64()), ("times", pa.int32()))]
            yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *map(pa.array, found.values()), *lists], [*kept, *added])

    return frame.mapInArrow(run, schema)


def pair_counts(linked: DataFrame, second_size: int) -> DataFrame:
    """``pair``, how often it is linked in all texts, ``n``, and whether no other pair with its second id is more frequent, ``best``."""
    each = linked.select(F.explode(F.arrays_zip("pairs", "times")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.times").alias("n"))
    # One second id has as many pairs as the first vocabulary has tokens at most.
    most = F.max("n").over(Window.partitionBy(F.col("pair") % second_size))
    return each.withColumn("best", F.col("n") == most)


def _common(counts: DataFrame, most: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The least count of common pairs, and these pairs: ``most`` at most, whatever the corpus."""
    levels = {r.level: r.pairs for r in counts.groupBy(F.floor(F.log2("n")).alias("level")).agg(F.count("*").alias("pairs")).collect()}
    level = max(levels, default=0) + 1
    while level > 0 and most >= levels.get(level - 1, 0):
        level -= 1
        most -= levels.get(level, 0)
    rows = counts.where(F.col("n") >= 2**level).orderBy("pair").toArrow()
    return 2**level, *(rows[c].to_numpy() for c in ("pair", "n", "best"))


def alignment_scores(documents: DataFrame, files: Vocabularies, text: str = "text", common: int = COMMON) -> DataFrame:
    """Aligned tokens of every text with ``n_best`` and ``count_sum``; ``groups`` becomes its digest.

    ``count_sum`` adds up, over all links of a text, how often that pair of ids is linked in
    the corpus.  ``n_best`` counts links whose pair is the most frequent one of its second id,
    ties included.  ``groups_sha256`` is empty for texts without tokens.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "token_alignment")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    linked_tokens(documents, files, text).withColumn("groups_sha256", digest).drop("groups").write.parquet(f"{folder}/linked")
    linked = spark.read.parquet(f"{folder}/linked")
    pair_counts(linked, len(_tokenizers(files).bytes[1])).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    least, *table = _common(counts, common)
    shared = spark.sparkContext.broadcast(table)
    kept = [c for c in linked.columns if c not in ("pairs", "times")]
    numbered = linked.select(*[F.col(f"`{c}`") for c in kept], F.monotonically_increasing_id().alias("_row"), "pairs", "times")
    found = {"_best": "bigint", "_sum": "bigint", "_rare": "array<struct<pair:bigint,times:int>>"}
    schema = numbered.drop("pairs", "times").withColumns({name: F.lit(None).cast(kind) for name, kind in found.items()}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for part in batches:
            column, times = part.column(len(kept) + 1), part.column(len(kept) + 2)
            offsets = column.offsets.to_numpy()
            inner = slice(offsets[0], offsets[-1])
            ids, many = column.values.to_numpy()[inner], times.values.to_numpy()[times.offsets[0].as_py() :][: inner.stop - inner.start]
            at = np.minimum(np.searchsorted(pairs, ids), max(len(pairs) - 1, 0))
            known = pairs[at] == ids if len(pairs) else np.zeros(len(ids), bool)
            total = lambda x: np.diff(np.append(0, np.cumsum(x))[offsets - offsets[0]])
            found = [np.where(known, x[at], 0) if len(pairs) else np.zeros(len(ids), np.int64) for x in (best, n)]
            rare = pa.StructArray.from_arrays([pa.array(ids[~known]), pa.array(many[~known])], ["pair", "times"])
            rare = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(~known))[offsets - offsets[0]], pa.int32()), rare)
            yield pa.RecordBatch.from_arrays([*part.columns[: len(kept) + 1], *(pa.array(total(x * many.astype(np.int64))) for x in found), rare], [*kept, "_row", "_best", "_sum", "_rare"])

    scored = numbered.mapInArrow(run, schema)
    # Texts without rare pairs get a key of their own, which no pair has, so that they do not meet in one task.
    rare = scored.select("*", F.explode_outer("_rare").alias("_x")).withColumn("pair", F.coalesce("_x.pair", -1 - F.col("_row")))
    rare = rare.drop("_rare").join(counts.where(F.col("n") < least), "pair", "left")
    more = lambda value: F.coalesce(F.sum(value * F.col("_x.times")), F.lit(0))
    totals = {"n_best": F.first("_best") + more(F.col("best").cast("int")), "count_sum": F.first("_sum") + more(F.col("n"))}
    columns = [F.first(f"`{c}`").alias(c) for c in kept]
    return rare.groupBy("_row").agg(*columns, *[c.alias(name) for name, c in totals.items()]).drop("_row")


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token alignment of every document, by its id."""
    docs = corpus.documents(spark, tables_dir).select("doc_id", "text")
    return alignment_scores(docs, vocabularies()).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
