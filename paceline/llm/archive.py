"""Write web pages to WARC archives and read them back, split by split.

Records of an archive follow each other without an index, and a page may itself hold the
words that open a record.  The reader therefore treats every such place as a candidate only.
Each candidate's header says where its record ends, which is where the next one must begin.
Following these links from the start of the file by pointer jumping reaches the true records
and none of the others.

Spark's text source does the reading and writing: it cuts files into splits by itself, with
the opening words as separator, and works on any file system.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paceline.llm import bitmaps
from paceline.sources.storage import materialize, run_folder
from paceline.sources.tables import read_table

MAGIC = "WARC/1.1\r\n"
_END = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 digest of a binary or text column."""
    digest = F.sha1(payload)
    # Five hexadecimal digits are four digits in base 32.
    digits = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``digest`` and ``refers_to``: of equal payloads, the largest ``page_id`` is the original.

    Payloads under ``least_bytes`` are all originals.  Where rows repeat that id, all of them are.
    Only payloads that occur more than once are joined with their originals; the others stay
    where they are.
    """
    keyed = pages.withColumn("payload", F.coalesce("html", F.lit(""))).drop("html").withColumn("digest", base32_sha1(F.col("payload"))).withColumn("_key", F.xxhash64("digest"))
    original = keyed.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
    shared = materialize(original.where("copies > 1").select("digest", "original"))
    repeated = pages.sparkSession.sparkContext.broadcast(bitmaps.build(shared.select(F.xxhash64("digest").alias("key")), "key"))

    def chosen(joined: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(bitmaps.maybe(repeated.value, batch.column("_key").to_numpy()) == joined))

        return keyed.mapInArrow(run, keyed.schema).drop("_key")

    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    copies = chosen(True).join(shared, "digest", "left").withColumn("refers_to", refers_to).drop("original")
    return copies.unionByName(chosen(False).withColumn("refers_to", F.lit(None).cast(pages.schema["page_id"].dataType)))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one record for each row of ``page_id``, ``url`` and ``html`` to the archives at ``path``.

    Pages whose payload another record holds become revisits without a payload of their own.
    """
    rows = with_originals(pages, least_bytes)
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    # A line break in a URL would end the header.
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    record = F.concat(
        F.lit(MAGIC),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        F.when(F.col("page_id").isNotNull(), field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">")))).otherwise(""),
        field("WARC-Target-URI", uri),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">")))).otherwise(""),
        field("Content-Length", F.octet_length(body)),
        F.lit("\r\n"),
        body,
    )
    rows.select(record.alias("value")).write.option("lineSep", _END).text(path)


def _candidates(spark: SparkSession, path: str, content: bool = False) -> DataFrame:
    """One row for each place that opens a record: ``file``, ``start`` and ``next`` (byte offsets) and header fields.

    Text between two openings is one row of the source, so offsets are running sums of row
    lengths.  ``digest`` and ``bytes`` describe the row's own payload; ``value`` is all of the row.
    """
    read = spark.read.option("lineSep", MAGIC).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row")
    )
    header = F.substring_index("value", _END, 1)
    field = lambda name, pattern: F.nullif(F.regexp_extract(header, rf"(?:^|\r\n){name}: {pattern}(?:\r\n|$)", 1), F.lit(""))
    length = field("Content-Length", r"(\d{1,15})").cast("long")
    head = (F.octet_length(header) + len(_END)).cast("long")
    payload = F.substring(F.col("value").cast("binary"), (head + 1).cast("int"), length.cast("int"))
    rows = read.select(
        "file",
        "split",
        "row",
        *(["value"] if content else []),
        (F.octet_length("value") + len(MAGIC)).cast("long").alias("size"),
        (head + length + len(MAGIC) + len(_END)).alias("claimed"),
        length.alias("length"),
        head.alias("head"),
        field("WARC-Type", "(.*?)").alias("record_type"),
        field("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("long").alias("page_id"),
        field("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", r"sha1:(\w+)").alias("stated_digest"),
        base32_sha1(payload).alias("digest"),
    )
    before = Window.partitionBy("file").orderBy("split", "row").rowsBetween(Window.unboundedPreceding, -1)
    # The file opens with the separator, so the source's first row is empty and ends where the first record's text begins.
    placed = rows.withColumn("start", F.sum("size").over(before) - len(MAGIC)).where("start is not null")
    return placed.withColumn("next", F.col("start") + F.col("claimed")).drop("split", "row", "claimed")


def _reachable(links: DataFrame) -> DataFrame:
    """Mark rows of ``links`` (``file``, ``start``, ``next``) that the file's first record leads to: column ``sound``.

    Rows that simply follow each other form runs, so pointers jump between runs only.  Each
    step doubles the length of the jumps.
    """
    order = Window.partitionBy("file").orderBy("start")
    known = links.withColumn("follows", F.coalesce(F.lag("next").over(order) == F.col("start"), F.lit(False))).withColumn(
        "leaves", ~F.coalesce(F.lead("start").over(order) == F.col("next"), F.lit(False))
    )
    targets = known.where("leaves").select("file", F.col("next").alias("start")).distinct().withColumn("target", F.lit(True))
    runs = known.join(targets, ["file", "start"], "left").withColumn("run", F.when(~F.col("follows") | F.col("target"), F.col("start")))
    runs = materialize(runs.withColumn("run", F.last("run", ignorenulls=True).over(order)).select("file", "start", "next", "run"))
    exits = runs.groupBy("file", "run").agg(F.max_by("next", "start").alias("exit"))
    starts = exits.select("file", F.col("run").alias("exit"), F.col("run").alias("to"))
    jumps = materialize(exits.join(starts, ["file", "exit"]).select("file", "run", "to"))
    reached = exits.where("run = 0").select("file", "run")
    count = reached.count()
    while not jumps.isEmpty():
        reached = materialize(reached.unionByName(reached.join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"))).distinct())
        grown = reached.count()
        if grown == count:
            break
        count = grown
        further = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("end"))
        jumps = materialize(jumps.join(further, ["file", "to"]).select("file", "run", F.col("end").alias("to")))
    return runs.join(reached.withColumn("sound", F.lit(True)), ["file", "run"], "left").select("file", "start", "next", F.coalesce("sound", F.lit(False)).alias("sound"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives at ``path``: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Size and digest come from the payload itself; a revisit takes them from the record that
    it refers to.  Opening words inside a payload belong to that payload.
    """
    found = materialize(_candidates(spark, path))
    links = _reachable(found.select("file", "start", "next"))
    order = Window.partitionBy("file").orderBy("start")
    owned = links.withColumn("owner", F.last(F.when(F.col("sound"), F.col("start")), ignorenulls=True).over(order))
    broken = owned.where(~F.col("sound")).select("file", F.col("owner")).distinct()
    records = found.join(links.where("sound").select("file", "start"), ["file", "start"])
    if not broken.isEmpty():
        # Put together the payloads that hold opening words of their own.
        parts = materialize(owned.join(broken, ["file", "owner"]).select("file", "start", "owner"))
        texts = _candidates(spark, path, content=True).select("file", "start", "value", "head", "length").join(parts, ["file", "start"])
        joined = texts.groupBy("file", "owner").agg(
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "value"))), lambda x: x["value"]), MAGIC).alias("value"),
            F.min_by("head", "start").alias("head"),
            F.min_by("length", "start").alias("length"),
        )
        payload = F.substring(F.col("value").cast("binary"), (F.col("head") + 1).cast("int"), F.col("length").cast("int"))
        mended = joined.select("file", F.col("owner").alias("start"), base32_sha1(payload).alias("mended"))
        records = records.join(mended, ["file", "start"], "left").withColumn("digest", F.coalesce("mended", "digest"))
    kept = records.select("page_id", F.col("length").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to", "stated_digest")
    responses = kept.where("record_type = 'response'")
    originals = responses.groupBy(F.col("payload_digest").alias("stated_digest")).agg(F.first("payload_bytes").alias("original_bytes"))
    revisits = kept.where("record_type = 'revisit'").join(originals, "stated_digest", "left")
    return responses.drop("stated_digest").unionByName(
        revisits.select("page_id", F.col("original_bytes").alias("payload_bytes"), F.col("stated_digest").alias("payload_digest"), "record_type", "refers_to")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every web page under the cluster's shared folder, and list the records read back from there."""
    path = f"{run_folder(spark, 'archive')}/warc"
    write_archives(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"), path)
    return read_archives(spark, path)
