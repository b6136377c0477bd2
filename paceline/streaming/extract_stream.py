"""Build extract snapshots continuously while list pages and details keep landing.

Pages and detail responses arrive as two streams, in any order, repeated or late;
``extract_runs`` is a static table.  Each micro-batch:

1. appends its pages and details to landed tables, bucketed by a hash of the
   extract id so later batches read back only the buckets they touch;
2. re-judges just the extracts the batch touched, using every page and detail that
   has landed for them so far;
3. emits the snapshot lines that became available (an extract judged complete, a
   usable detail inside the window) minus those already emitted, keyed by
   (extract_id, page, pos);
4. emits the rejects that are final: error-page extracts and unusable details.

A complete or error-page verdict never changes once reached (copies of a page are
identical and pages after the stopping page are ignored), and a landed detail never
changes, so nothing emitted is ever withdrawn.  Missing details and incomplete
extracts are not final while the streams run; the batch ``extract_rejects`` job
reports them.  Every write goes to a folder named after the batch id and is
overwritten when Spark replays that batch after a failure, so across stops and
restarts every line is written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paceline.operators.paging import ERROR_PAGE
from paceline.plans import extract
from paceline.sources.schema import ACTIVITY_DETAILS_SCHEMA, LIST_PAGES_SCHEMA
from paceline.sources.storage import materialize

BUCKETS = 64

_LANDED = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("extract_id", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
_EMITTED = T.StructType(
    [
        T.StructField("extract_id", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
_REJECTS = T.StructType(
    [
        T.StructField("extract_id", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def bucket_of(extract_id) -> F.Column:
    """The landed-table bucket of an extract: a stable hash of its id."""
    return F.pmod(F.xxhash64(extract_id), F.lit(BUCKETS)).cast("int")


def response_streams(spark: SparkSession, pages_source: str, details_source: str) -> DataFrame:
    """Both landed response streams as one stream of (kind, extract_id, page, id, body)."""
    pages = spark.readStream.schema(LIST_PAGES_SCHEMA).parquet(pages_source).select(
        F.lit("page").alias("kind"), "extract_id", "page", F.lit(None).cast("bigint").alias("id"), "body"
    )
    details = spark.readStream.schema(ACTIVITY_DETAILS_SCHEMA).parquet(details_source).select(
        F.lit("detail").alias("kind"), "extract_id", F.lit(None).cast("int").alias("page"), "id", "body"
    )
    return pages.unionByName(details)


def _process(batch: DataFrame, batch_id: int, extract_runs: DataFrame, output_dir: str) -> None:
    spark = batch.sparkSession
    landed_dir, emitted_dir, rejects_dir = f"{output_dir}/landed", f"{output_dir}/emitted", f"{output_dir}/rejects"
    rows = batch.withColumn("bucket", bucket_of(F.col("extract_id"))).persist()
    try:
        _process_rows(spark, rows, batch_id, extract_runs, landed_dir, emitted_dir, rejects_dir)
    finally:
        rows.unpersist()


def _write_bucketed(df: DataFrame, path: str, *order: str) -> None:
    """Write one batch's rows into bucket folders, a few files per touched bucket.

    Rows are range-partitioned by bucket, extract and ``order``, so a bucket's rows
    go to few tasks, yet one very large extract is still split over several.
    """
    df.repartitionByRange("bucket", "extract_id", *order).write.mode("overwrite").partitionBy("bucket").parquet(path)


def _process_rows(spark, rows, batch_id, extract_runs, landed_dir, emitted_dir, rejects_dir) -> None:
    _write_bucketed(rows, f"{landed_dir}/batch_id={batch_id}", "kind", "page", "id")
    touched_buckets = [r.bucket for r in rows.select("bucket").distinct().collect()]
    if not touched_buckets:
        for d, schema in ((emitted_dir, _EMITTED), (rejects_dir, _REJECTS)):
            spark.createDataFrame([], schema).drop("batch_id").write.mode("overwrite").partitionBy(
                "bucket"
            ).parquet(f"{d}/batch_id={batch_id}")
        return
    touched = rows.select("extract_id").distinct()
    landed = (
        spark.read.schema(_LANDED).parquet(landed_dir)
        .where(F.col("bucket").isin(touched_buckets) & (F.col("batch_id") <= batch_id))
        .join(touched, "extract_id", "left_semi")
    )
    pages = landed.where(F.col("kind") == "page").select("extract_id", "page", "body")
    details = landed.where(F.col("kind") == "detail").select("extract_id", "id", "body")
    runs = extract_runs.join(touched, "extract_id", "left_semi")

    # Verdicts and pairs of the touched extracts, computed once for both outputs.
    status = materialize(extract.extract_status(runs, pages), "stream_status")
    paired = materialize(extract.paired_occurrences(runs, pages, details, status), "stream_pairs")

    previous = spark.read.schema(_EMITTED).parquet(emitted_dir).where(
        F.col("bucket").isin(touched_buckets) & (F.col("batch_id") < batch_id)
    )
    lines = extract.snapshot_lines_of(paired)
    fresh = lines.join(previous.select("extract_id", "page", "pos"), ["extract_id", "page", "pos"], "left_anti")
    _write_bucketed(
        fresh.withColumn("bucket", bucket_of(F.col("extract_id"))), f"{emitted_dir}/batch_id={batch_id}", "page", "pos"
    )

    final = extract.rejects_of(status, paired).where(F.col("reason").isin(ERROR_PAGE, "bad_detail"))
    seen = spark.read.schema(_REJECTS).parquet(rejects_dir).where(
        F.col("bucket").isin(touched_buckets) & (F.col("batch_id") < batch_id)
    )
    keys = ["extract_id", "reason", "id"]
    new_rejects = final.join(
        seen.select(*keys),
        [final[k].eqNullSafe(seen[k]) for k in keys],
        "left_anti",
    )
    _write_bucketed(
        new_rejects.withColumn("bucket", bucket_of(F.col("extract_id"))), f"{rejects_dir}/batch_id={batch_id}", "reason", "id"
    )


def start_snapshot_stream(responses: DataFrame, extract_runs: DataFrame, output_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start building snapshots from the response stream into ``output_dir``."""
    spark = responses.sparkSession
    for d, schema in (("emitted", _EMITTED), ("rejects", _REJECTS)):
        path = f"{output_dir}/{d}"
        spark.createDataFrame([], schema).drop("batch_id").write.mode("ignore").partitionBy("bucket").parquet(
            f"{path}/batch_id=-1"
        )
    runs = extract.distinct_runs(extract_runs)
    writer = (
        responses.writeStream.foreachBatch(lambda b, i: _process(b, i, runs, output_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def emitted_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every snapshot line emitted so far."""
    return spark.read.schema(_EMITTED).parquet(f"{output_dir}/emitted").select("extract_id", "page", "pos", "id", "line")


def emitted_rejects(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every final reject emitted so far."""
    return spark.read.schema(_REJECTS).parquet(f"{output_dir}/rejects").select("extract_id", "reason", "id")
