"""Deal rows to shards on a consistent-hash ring with bounded loads.

Every shard owns many points of a ring (virtual nodes); a row belongs to the next point
clockwise from its hash.  A shard takes its own rows until it is full; the rest continue
clockwise to the next shard with room.  Capacities differ by one row at most and add up to
all rows, so shards end up equally full, while most rows stay where plain hashing puts them
and few move when a shard is added.

The ring has a fixed number of cells.  Spark counts the rows of each cell; the walk around
the ring needs only these counts.  It yields, for each cell, which ranks go to which shard.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paceline.llm import corpus

SHARDS = 8
#: Cells of the ring, as a power of two.
CELL_BITS = 14
#: Points of each shard on the ring.
POINTS = 64
#: Rows of a file that are numbered together.
STRETCH_ROWS = 100_000


def walk(counts: np.ndarray, shards: int, points: int = POINTS) -> list[tuple[int, int, int, int, int]]:
    """Segments ``(cell, first rank, end rank, shard, slot of the first)`` that place ``counts`` rows by cell."""
    cells = len(counts)
    ring = sorted({zlib.crc32(f"{shard}/{k}".encode()) * cells >> 32: shard for shard in reversed(range(shards)) for k in range(points)}.items())
    places = np.array([place for place, _ in ring])
    total = int(counts.sum())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    segments, waiting = [], []

    def put(cell: int, first: int, rows: int, shard: int) -> int:
        taken = min(rows, room[shard] - filled[shard])
        if taken:
            segments.append((cell, first, first + taken, shard, filled[shard]))
            filled[shard] += taken
        return taken

    starts = np.searchsorted(places, np.arange(cells)) % len(ring)
    for cell in np.flatnonzero(counts).tolist():
        taken = put(cell, 0, int(counts[cell]), ring[starts[cell]][1])
        if taken < counts[cell]:
            waiting.append((cell, taken))
    for cell, first in waiting:
        at = int(starts[cell])
        while first < counts[cell]:
            at = (at + 1) % len(ring)
            first += put(cell, first, int(counts[cell]) - first, ring[at][1])
            if at == starts[cell] and first < counts[cell]:
                # Shards without a point of their own on a small ring still have room.
                for shard in range(shards):
                    first += put(cell, first, int(counts[cell]) - first, shard)
    return segments


def assign(rows: DataFrame, key: str = "doc_id", shards: int = SHARDS, cell_bits: int = CELL_BITS, unhashed: tuple[str, ...] = ()) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 within the shard); sizes of shards differ by one row at most.

    Place on the ring follows from all columns but nested maps and ``unhashed`` ones, so rows
    that repeat a key spread out.  A null key is a key like any other.  Columns named ``shard`` or ``slot`` are
    replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    rest = [F.col(f"`{f.name}`") for f in rows.schema.fields if f.name in kept and f.name not in (key, *unhashed) and "map<" not in f.dataType.simpleString()]
    keyed = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.xxhash64(key, *rest).alias("hash"))
    keyed = keyed.withColumn("cell", F.shiftrightunsigned("hash", 64 - cell_bits).cast("int"))
    found = keyed.groupBy("cell").agg(F.count("*").alias("n")).toArrow()
    counts = np.zeros(1 << cell_bits, np.int64)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    plan = rows.sparkSession.createDataFrame(walk(counts, shards) or [(0, 0, 0, 0, 0)], "cell int, first long, end long, shard int, base long")
    ranked = keyed.withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy("hash")) - 1)
    # The plan has a row for each cell and a few more, so its size is bounded.
    placed = ranked.join(F.broadcast(plan), "cell").where("rank >= first and rank < end")
    return placed.select(*[F.col("row")[c].alias(c) for c in kept], "shard", (F.col("base") + F.col("rank") - F.col("first")).alias("slot"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and the checksum of its text.

    The law is ``rows``: counts of any two shards differ by one at most.  A null text counts
    as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    docs = corpus.documents(spark, tables_dir).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def shard_rows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with the shard that holds them and their slot in it.

    ``docs`` are read from Parquet files.  The ring chooses the shard; slots follow the order
    in which the documents were written, so every shard keeps the order of the whole stream.
    """
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    row = F.col("_metadata.row_index")
    stretch = F.struct(part.alias("part"), F.col("_metadata.file_name").alias("file"), F.floor(row / STRETCH_ROWS).alias("stretch"))
    placed = assign(docs.select("*", stretch.alias("_stretch"), row.alias("_row")), unhashed=("_stretch", "_row")).drop("slot")
    before = Window.partitionBy("shard").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "_stretch").agg(F.count("*").alias("n"))
    starts = counts.select("shard", "_stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_stretch").orderBy("_row")) - 1
    numbered = placed.withColumn("_within", within).join(starts, ["shard", "_stretch"])
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    return numbered.select(*[F.col(f"`{c}`") for c in kept], "shard", (F.col("_start") + F.col("_within")).alias("slot"))
