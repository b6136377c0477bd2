"""Interleave sources so that each follows its target weight at every point of the stream.

Rows of a source form blocks.  With weight ``w``, a source's ``j``-th block may start no
earlier than slot ``floor((j - 1) / w)`` and must be done by slot ``ceil(j / w)`` (Pfair
windows).  Each slot takes the released block with the earliest deadline.  While no source
has run dry, the blocks of a source therefore never stray from its target by a whole block.

The stream is scheduled in frames, each on its own.  A frame starts with all blocks done that
are due by then, and with some of those that may have started: as many as there were slots
for, the most urgent first, but of the latest released ones never more than their weights
have earned.  So neither the slots before nor those after the border are ever short.

Places come from counts of small hash buckets, so a source with most rows spreads over many
tasks.  When a source runs dry its slots stay empty and the others keep their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paceline.llm import corpus

#: Rows in a block.
BLOCK_ROWS = 16
#: Slots in a frame, unless there are many sources.
FRAME = 1024
#: Parts into which the sum of all weights is divided, about.
PARTS = 1 << 40
#: Blocks up to which the schedule is sent to every task rather than shuffled.
SENT_BLOCKS = 500_000
#: Rows that a hash bucket of one source should hold at most, about.
BUCKET_ROWS = 100_000


def _done(at: str) -> str:
    """SQL for the number of blocks of each of ``sources`` that are done before slot ``at``."""
    earned = f"cast(s.parts as decimal(19, 0)) * cast({at} as decimal(19, 0))"
    return f"""
        transform(
            array(sort_array(transform(sources, (s, i) -> named_struct(
                'age', cast({earned} % total as double) / s.parts, 'rest', cast({earned} % total as long), 'parts', s.parts, 'source', i)))),
            young -> transform(
                array(aggregate(
                    sort_array(transform(young, (y, k) -> named_struct('wait', cast(total - y.rest as double) / y.parts, 'rank', k, 'source', y.source))),
                    named_struct(
                        'room', transform(young, (y, k) -> (aggregate(slice(young, 1, k + 1), 0L, (sum, x) -> sum + x.rest) + total - 1) div total),
                        'taken', cast(array() as array<int>)),
                    (state, next) -> if(
                        array_min(slice(state.room, next.rank + 1, size(young))) > 0,
                        named_struct(
                            'room', transform(state.room, (n, k) -> if(k >= next.rank, n - 1, n)),
                            'taken', array_append(state.taken, next.source)),
                        state),
                    state -> state.taken)),
                taken -> transform(sources, (s, i) -> {earned} div total + if(array_contains(taken, i), 1L, 0L))
            )[0]
        )[0]"""


def _schedule(shares: DataFrame, frame: int, frames: int) -> DataFrame:
    """``name``, ``block``, ``release``, ``deadline`` and ``slot`` of every block."""
    listed = shares.agg(F.sort_array(F.collect_list(F.struct("name", "parts", "blocks"))).alias("sources"), F.sum("parts").alias("total"))
    borders = shares.sparkSession.range(frames).select((F.col("id") * frame).alias("start")).crossJoin(F.broadcast(listed))
    # Times within a frame count from its start, so that they fit into 64 bits.
    work = borders.withColumns({"first": F.expr(_done("start")), "last": F.expr(_done(f"(start + {frame})"))}).withColumn(
        "work",
        F.expr("""
            filter(
                transform(sources, (s, i) -> named_struct(
                    'name', s.name, 'parts', s.parts, 'first', first[i], 'last', least(last[i], s.blocks),
                    'done', cast(s.parts as decimal(19, 0)) * cast(start as decimal(19, 0)) div total,
                    'rest', cast(cast(s.parts as decimal(19, 0)) * cast(start as decimal(19, 0)) % total as long))),
                w -> w.first < w.last)"""),
    )
    release = "(((state.next[i] - work[i].done) * total - work[i].rest) div work[i].parts)"
    deadline = "(((state.next[i] - work[i].done + 1) * total - work[i].rest + work[i].parts - 1) div work[i].parts)"
    waiting = "filter(sequence(0, size(work) - 1), i -> state.next[i] < work[i].last)"
    order = f"""
        aggregate(
            sequence(1L, aggregate(work, 0L, (sum, w) -> sum + w.last - w.first)),
            named_struct('free', 0L, 'next', transform(work, w -> w.first), 'turns', cast(array() as array<struct<source: int, block: bigint, at: bigint>>)),
            (state, turn) -> transform(
                array(greatest(state.free, array_min(transform({waiting}, i -> {release})))),
                at -> transform(
                    array(array_min(transform(filter({waiting}, i -> {release} <= at), i -> struct({deadline} as deadline, i as source))).source),
                    source -> named_struct(
                        'free', at + 1,
                        'next', transform(state.next, (n, i) -> if(i = source, n + 1, n)),
                        'turns', array_append(state.turns, named_struct('source', source, 'block', state.next[source], 'at', at)))
                )[0]
            )[0],
            state -> state.turns
        )"""
    turns = work.where(F.size("work") > 0).select("start", "total", "work", F.explode(F.expr(order)).alias("turn"))
    named = turns.select("start", "total", "turn.block", "turn.at", F.expr("work[turn.source].name").alias("name"), F.expr("work[turn.source].parts").alias("parts"))
    whole = "cast({} as decimal(19, 0)) * cast(total as decimal(19, 0))"
    return named.select(
        "name",
        "block",
        F.expr(f"{whole.format('block')} div parts").alias("release"),
        F.expr(f"({whole.format('(block + 1)')} + parts - 1) div parts").alias("deadline"),
        (F.col("start") + F.col("at")).alias("slot"),
    )


def mix(rows: DataFrame, source: str = "source", weights: dict[str, float] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``block``, ``release``, ``deadline``, ``slot`` and ``place`` (within the block) to every row.

    Reading rows by ``slot``, then ``place``, gives the mixed stream.  ``weights`` holds
    positive target weights by source; a source that it lacks weighs 1.  Without it, a source
    weighs the square root of its rows, which lifts small sources and holds back large ones.
    Null is a source of its own.  Rows of a source are taken in hashed order.  Columns of
    ``rows`` with the names of added ones are replaced.
    """
    added = ["block", "release", "deadline", "slot", "place"]
    kept = [c for c in rows.columns if c not in added]
    hashed = [F.col(f"`{f.name}`") for f in rows.schema.fields if f.name in kept and "map<" not in f.dataType.simpleString()]
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`").cast("string")), F.lit(""))
    keyed = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), name.alias("name"), F.xxhash64(*hashed).alias("hash"))
    total = keyed.groupBy("name").agg(F.count("*").alias("n"))
    if weights is None:
        weight = F.sqrt("n")
    else:
        given = [x for k, v in weights.items() for x in (F.lit(f"={k}"), F.lit(float(v)))]
        weight = F.coalesce(F.create_map(*given)[F.col("name")], F.lit(1.0)) if given else F.lit(1.0)
    part = F.greatest(F.lit(1), F.round(F.col("weight") / F.sum("weight").over(Window.partitionBy()) * PARTS)).cast("long")
    shares = total.withColumn("weight", weight).select("name", "n", part.alias("parts"), F.ceil(F.col("n") / block_rows).alias("blocks"))
    largest, sources, many, slots = shares.agg(F.max("n"), F.count("*"), F.sum("blocks"), F.max(F.col("blocks") / F.col("parts")) * F.sum("parts")).first()
    buckets = max(256, -(-(largest or 0) // BUCKET_ROWS))
    frame = max(FRAME, 4 * sources)
    schedule = _schedule(shares, frame, int(slots // frame) + 2 if sources else 0)
    keyed = keyed.withColumn("bucket", F.pmod("hash", F.lit(buckets)))
    before = Window.partitionBy("name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = keyed.groupBy("name", "bucket").agg(F.count("*").alias("n"))
    starts = counts.select("name", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("name", "bucket").orderBy("hash")
    numbered = keyed.withColumn("number", F.row_number().over(within) - 1).join(starts, ["name", "bucket"])
    number = F.col("start") + F.col("number")
    blocks = numbered.withColumn("block", F.floor(number / block_rows)).withColumn("place", number % block_rows)
    timed = blocks.join(schedule.hint("broadcast" if (many or 0) <= SENT_BLOCKS else "merge"), ["name", "block"])
    return timed.select(*[F.col("row")[c].alias(c) for c in kept], "block", "release", "deadline", "slot", "place")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slot of every document in a stream that mixes the corpus' sources by the square roots of their sizes."""
    return mix(corpus.documents(spark, tables_dir).select("doc_id", "source"))


def in_mixed_order(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, sorted into the mixed stream: files in order hold consecutive slots."""
    return mix(docs).orderBy("slot", "place").select(*docs.columns)
