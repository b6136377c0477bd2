"""Groups of documents whose word shingles overlap by a given share (Jaccard).

The join is exact and never lists all pairs of a group:

1. Every text becomes its sorted set of hashed shingles.  Equal sets are one node from
   here on, so exact copies cost nothing further.
2. Each node meets the smallest node of every group that shares one of a few minimum hashes;
   the closest is tested.  Confirmed links tie large families of near copies together in
   linear work.
3. A similar pair must share one of its rarest shingles (its prefix).  Shingles whose nodes
   all belong to one family need no more work.  The others form tiles, one for each shingle
   and size band; only nodes of different families meet in a tile.  At first all meet one
   head of the tile, and the closest pair of two families is tested; after that all nodes
   that still belong to different families meet each other, so no link is missed.
4. A hashed bitmap of every node bounds a pair's overlap from above by counting differing
   bits.  Pairs that pass are settled by intersecting their sorted sets.

The order that decides what is rare only has to be the same for all tasks; it puts the
shingles that many texts share last.  Sets and nodes are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm import bitmaps, corpus
from paceline.llm.links import components
from paceline.llm.words import distinct_in_text, mix, shingles, slices, split_words
from paceline.sources.storage import materialize

#: Bits of a hash that travel where whole hashes would only cost room.
_SHORT = (1 << 40) - 1
#: Place in the order of shingles that are not counted: after all others.
_UNCOUNTED = 255
#: Longs in a node's bitmap signature.
LONGS = 16
#: Minimum hashes that bring near copies together early.
MEETINGS = 8
#: Most slots (one bit each) of the table that tells tasks which shingles several texts share; any power of two from 64 gives the same result.
SLOTS = 1 << 28


class _Sets:
    """Shingle sets of a batch of texts: sorted distinct ``values``, cut by ``offsets``."""

    def __init__(self, column: pa.Array, words: int):
        found = split_words(column)
        values, owner = shingles(found.hashes, found.offsets, words)
        self.values, self.offsets = distinct_in_text(values, owner, len(column))
        self.sizes = np.diff(self.offsets)
        self.full = np.flatnonzero(self.sizes)
        self.nodes = np.zeros(len(column), np.int64)
        if len(self.full):
            total = np.add.reduceat(self.values, self.offsets[self.full]) + self.sizes[self.full].astype(np.uint64)
            self.nodes[self.full] = mix(total).view(np.int64)

    def nodes_or_null(self) -> pa.Array:
        return pa.array(self.nodes, pa.int64(), mask=self.sizes == 0)


def _frequency(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Which slots hold a shingle that several texts share, as one flag each in words of 64, and how common each word's shingles are.

    The second array has 0 for a word without shared shingles, then four steps for each
    doubling of its most common one.  Shingles with an even hash are counted, over all
    texts.  They come first in every prefix, which needs only a part of them, so the other
    half need no count.  Slots grow with the number of texts up to ``SLOTS``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            values = _Sets(part.column(0), words).values
            values, counts = np.unique(values[values & np.uint64(1) == 0] & np.uint64(_SHORT), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["shingle", "n"])

    size = min(SLOTS, max(1 << 16, 1 << (256 * texts.count()).bit_length()))
    shared = texts.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 1")
    slot = F.shiftright("shingle", 1).bitwiseAND(F.lit(size - 1))
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    level = F.least(F.floor(4 * F.log2(F.max("n"))) - 3, F.lit(_UNCOUNTED - 1)).cast("short")
    found = shared.groupBy(F.shiftright(slot, 6).cast("int").alias("word")).agg(F.bit_or(flag).alias("flags"), level.alias("level")).toArrow()
    flags, levels = np.zeros(size // 64, np.uint64), np.zeros(size // 64, np.uint8)
    at = found["word"].to_numpy()
    flags[at] = found["flags"].to_numpy().view(np.uint64)
    levels[at] = found["level"].to_numpy()
    return flags, levels


def _sketches(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``key``, set size ``n``, ``node``, bitmap ``bits``, minimum hashes ``meet`` and rarest shingles ``prefix`` of every text.

    Shingles of one text only come first and can link nothing; they are ``skipped``, a number.
    """
    frequency = texts.sparkSession.sparkContext.broadcast(_frequency(texts, words))
    names = ["key", "n", "node", "bits", "meet", "prefix", "skipped"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags, levels = frequency.value
        for part in slices(batches, "text", 4 << 20):
            sets = _Sets(part.column(1), words)
            values, offsets, sizes, full = sets.values, sets.offsets, sets.sizes, sets.full
            rows = part.num_rows
            owner = np.repeat(np.arange(rows), sizes)
            slot = owner * (64 * LONGS) + (values >> np.uint64(54)).astype(np.int64)
            odd = (np.bincount(slot, minlength=rows * 64 * LONGS) & 1).astype(np.uint8)
            bits = np.packbits(odd, bitorder="little").view(np.int64)
            meet = np.zeros((rows, MEETINGS), np.uint64)
            if len(full):
                for k in range(MEETINGS):
                    factor = np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64))
                    meet[full, k] = np.minimum.reduceat(values * factor, offsets[full])
            slots = (values >> np.uint64(1)) & np.uint64(64 * len(flags) - 1)
            word = (slots >> np.uint64(6)).astype(np.int64)
            shared = (flags[word] >> (slots & np.uint64(63))).astype(np.uint8) & np.uint8(1)
            rank = np.where(values & np.uint64(1) == 0, shared * levels[word], np.uint8(_UNCOUNTED))
            lengths = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
            alone = np.concatenate([[0], np.cumsum(rank == 0)])
            skipped = np.minimum(alone[offsets[1:]] - alone[offsets[:-1]], lengths)
            prefix = [np.zeros(0, np.uint64)]
            for lo, hi, first, length in zip(offsets[:-1].tolist(), offsets[1:].tolist(), skipped.tolist(), lengths.tolist()):
                prefix.append(values[lo:hi][np.argsort(rank[lo:hi], kind="stable")[first:length]])
            lists = lambda values, offsets: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(sizes, pa.int64()),
                    sets.nodes_or_null(),
                    lists(bits, np.arange(rows + 1) * LONGS),
                    lists(meet.ravel().view(np.int64), np.arange(rows + 1) * MEETINGS),
                    lists(np.concatenate(prefix).view(np.int64), np.concatenate([[0], np.cumsum(lengths - skipped)])),
                    pa.array(skipped, pa.int64()),
                ],
                names,
            )

    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(run, f"key {kind}, n long, node long, bits array<long>, meet array<long>, prefix array<long>, skipped long")


def _packed(members: np.ndarray) -> bytes:
    """The upper 40 bits of sorted hashes; in sets of this size, chance matches do not sway a comparison."""
    return members.view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def _unpacked(members: pa.BinaryScalar) -> np.ndarray:
    short = np.frombuffer(members.as_buffer(), np.uint8).reshape(-1, 5)
    out = np.zeros((len(short), 8), np.uint8)
    out[:, 3:] = short
    return out.view(np.uint64).ravel()


def _differing(a: str, b: str) -> Column:
    """Bits in which two bitmaps differ: each is at least one shingle that only one set holds."""
    return sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(LONGS)), F.lit(0))


def _closest(pairs: DataFrame, *of: str) -> DataFrame:
    """The pair (``a``, ``b``) with the smallest ``distance`` for each value of the columns ``of``."""
    return pairs.groupBy(*[F.col(c).alias(f"of_{c}") for c in of]).agg(F.min(F.struct("distance", "a", "b")).alias("best")).select("best.a", "best.b")


def _introduced(nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of each node (``a``) and the closest smallest node (``b``) of the groups that share one of its minimum hashes."""
    met = nodes.select("node", F.posexplode("meet").alias("k", "least_hash"))
    centres = met.groupBy("k", "least_hash").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b < most")
    pairs = met.join(centres, ["k", "least_hash"]).where("node <> b").select(F.col("node").alias("a"), "b").distinct()
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("n").alias(f"{name}_n"), F.col("bits").alias(f"{name}_bits"))
    near = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", _differing("a_bits", "b_bits").alias("differing"), (F.col("a_n") + F.col("b_n")).alias("total"))
    near = near.where(f"differing * {100 + percent} <= total * {100 - percent}")
    return _closest(near.withColumn("distance", F.col("differing") / F.col("total")), "a")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes that are truly similar by their whole sets."""
    close = materialize(pairs)
    found = bitmaps.build(close.select(F.explode(F.array("a", "b")).alias("node")), "node")
    if not found.any():
        return close
    wanted = texts.sparkSession.sparkContext.broadcast(found)

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = _Sets(part.column(0), words)
            _, first = np.unique(sets.nodes, return_index=True)
            chosen = [i for i in first.tolist() if sets.sizes[i]]
            chosen = np.array(chosen, np.int64)[bitmaps.maybe(wanted.value, sets.nodes[chosen].view(np.uint64))] if chosen else []
            held = [_packed(sets.values[sets.offsets[i] : sets.offsets[i + 1]]) for i in chosen]
            yield pa.RecordBatch.from_arrays([pa.array(sets.nodes[chosen] if held else [], pa.int64()), pa.array(held, pa.binary())], ["node", "members"])

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            similar = np.zeros(part.num_rows, bool)
            for i, (x, y) in enumerate(zip(part.column(2), part.column(3))):
                x, y = _unpacked(x), _unpacked(y)
                both = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
                similar[i] = 100 * both >= percent * (len(x) + len(y) - both)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], ["a", "b"]).filter(pa.array(similar))

    sets = texts.select("text").mapInArrow(sets_of, "node long, members binary").dropDuplicates(["node"])
    member = lambda name: sets.select(F.col("node").alias(name), F.col("members").alias(f"{name}_members"))
    # The smaller node of a pair may be the centre of a large family, so it joins while rows are narrow.
    both = close.join(member("b"), "b").join(member("a"), "a").select("a", "b", "a_members", "b_members")
    return both.mapInArrow(overlap, "a long, b long")


def _tiles(nodes: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Members of all tiles: ``shingle``, size ``band``, ``node``, its set size ``n`` and the shingle's ``place`` in its prefix.

    ``before`` is the node's previous tile (0: none) and ``bits`` its bitmap.  Shingles that
    occur in one family only are left out: most by a bitmap, the rest by a join while rows are
    narrow, so that bitmaps travel with true members only.
    """
    short = lambda c: F.col(c).bitwiseAND(F.lit(_SHORT))
    known = nodes.where("size(prefix) > 0").join(families, "node", "left").select("prefix", F.coalesce("component", "node").alias("family"))
    known = known.select(short("family").alias("family"), F.explode("prefix").alias("shingle")).select("family", short("shingle").alias("shingle"))
    mixed = materialize(known.groupBy("shingle").agg(F.min("family").alias("least"), F.max("family").alias("most")).where("least < most").select("shingle"))
    shared = nodes.sparkSession.sparkContext.broadcast(bitmaps.build(mixed, "shingle"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            prefix = part.column(2)
            offsets = prefix.offsets.to_numpy()
            row = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            place = np.arange(offsets[0], offsets[-1]) - offsets[:-1][row] + part.column(1).to_numpy()[row]
            values = prefix.values.to_numpy()[offsets[0] : offsets[-1]]
            keep = bitmaps.maybe(shared.value, values.view(np.uint64))
            row, values = row[keep], values[keep]
            before = np.zeros(len(values), np.int64)
            before[1:] = np.where(row[1:] == row[:-1], values[:-1] & _SHORT, 0)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(row)), pa.array(values & _SHORT), pa.array(place[keep]), pa.array(before)], ["node", "shingle", "place", "before"]
            )

    ratio = math.log(100 / percent * 1.0001) if percent < 100 else math.log(2)
    rows = nodes.select("node", "skipped", "prefix").mapInArrow(members, "node long, shingle long, place long, before long")
    rows = rows.join(mixed, "shingle", "left_semi").join(nodes.select("node", "n", "bits"), "node")
    return materialize(rows.withColumn("band", F.floor(F.log("n") / ratio)))


def _meetings(tiles: DataFrame, nodes: DataFrame, families: DataFrame, percent: int, heads: bool) -> DataFrame:
    """Pairs of nodes of different families that meet in a tile and could be similar.

    ``b`` is the smaller node.  With ``heads``, nodes meet only one node of each tile, chosen
    by a hash, and only the closest pair of two families is returned.
    """
    rows = tiles.join(families, "node", "left").select("node", "n", "shingle", "place", "band", "before", "bits", F.coalesce("component", "node").alias("family"))
    ordered = lambda a, b, x, y: [F.greatest(x, y).alias(a), F.least(x, y).alias(b)]
    if heads:
        head = rows.groupBy("shingle", "band").agg(F.min(F.struct(F.xxhash64("family", "shingle"), "node", "family", "bits", "n")).alias("head"))
        meet = rows.join(head, ["shingle", "band"]).where("family <> head.family").select(
            *ordered("a", "b", F.col("node"), F.col("head.node")),
            *ordered("most", "least", F.col("family"), F.col("head.family")),
            _differing("bits", "head.bits").alias("differing"),
            (F.col("n") + F.col("head.n")).alias("total"),
        )
        meet = meet.where(f"differing * {100 + percent} <= total * {100 - percent}")
        return _closest(meet.withColumn("distance", F.col("differing") / F.col("total")), "most", "least")
    mixed = rows.groupBy("shingle").agg(F.min("family").alias("least"), F.max("family").alias("most")).where("least < most").select("shingle")
    # Stored without bitmaps, which each side fetches by node.
    rows = materialize(rows.drop("bits").join(mixed, "shingle")).join(nodes.select("node", "bits"), "node")
    side = lambda name: [F.col(c).alias(f"{name}_{c}") for c in ("node", "n", "place", "family", "before", "bits")]
    left = rows.where(f"place < n - ceil({2 * percent} * n / {100 + percent}) + 1").select("shingle", F.explode(F.array("band", F.col("band") + 1)).alias("band"), *side("x"))
    right = rows.select("shingle", "band", *side("y"))
    # Two nodes with the same previous tile have met there.
    meet = left.join(right, ["shingle", "band"]).where(
        "x_family <> y_family and (x_n < y_n or x_n = y_n and x_node < y_node)"
        f" and 100 * x_n >= {percent} * y_n and {100 + percent} * least(x_n - x_place, y_n - y_place) >= {percent} * (x_n + y_n)"
        " and (x_before <> y_before or x_before = 0)"
    )
    meet = meet.where((100 + percent) * _differing("x_bits", "y_bits") <= (100 - percent) * (F.col("x_n") + F.col("y_n")))
    return meet.select(*ordered("a", "b", "x_node", "y_node")).distinct()


def similar_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of ``words``-word shingles overlap by at least
    ``percent`` of their union; ``component_id`` is the smallest key reachable over links.
    A text of fewer words is one shingle.  Null or blank texts have no shingles and stay
    alone.  Repeated rows each keep a row.
    """
    with corpus.brief_shuffles(documents.sparkSession):
        texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
        sketches = materialize(_sketches(texts, words, percent))
        nodes = materialize(sketches.where("n > 0").drop("key").dropDuplicates(["node"]))
        links = materialize(_confirmed(_introduced(nodes, percent), texts, words, percent))
        groups = components(links, centres=False)
        tiles = _tiles(nodes, groups, percent)
        for heads in (True, False):
            more = materialize(_confirmed(_meetings(tiles, nodes, groups, percent, heads), texts, words, percent))
            if more.take(1):
                groups = components(more, centres=False, known=groups)
    placed = sketches.select("key", "n", "node").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    # Texts without shingles have no group; a spread key keeps them from meeting in one task.
    least = placed.where("n > 0").groupBy("group").agg(F.min("key").alias("least"))
    named = placed.where("n > 0").join(least, "group").select("key", "n", F.col("least").alias("component_id"))
    alone = placed.where("n = 0").select("key", "n", F.col("key").alias("component_id"))
    return named.unionByName(alone).select(F.col("key").alias(key), F.col("n").alias("n_shingles"), "component_id")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy groups of the whole corpus, on five-word shingles at 75 per cent overlap."""
    return similar_groups(corpus.documents(spark, tables_dir))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every near-copy group: that with the smallest id.

    Rows that repeat the kept id keep one row too.  Documents without words stay, as they
    are copies of nothing.
    """
    groups = similar_groups(docs)
    # As a struct, a null id equals itself, and one shuffle of the texts serves join and repeats.
    kept = groups.where("doc_id <=> component_id").select(F.struct("doc_id").alias("_id")).distinct()
    same = docs.withColumn("_id", F.struct("doc_id")).join(kept, "_id", "left_semi")
    return same.dropDuplicates(["_id", "text"]).drop("_id")
