"""Versioned, all-or-nothing publishing of job outputs.

A failed ``mode("overwrite")`` write leaves its target empty, which would lose the
previous output.  Instead every publish writes a new version folder and, only after
that write has committed, appends a commit record naming the version::

    <root>/<output>/data/version=<v>/...        the rows (optionally partitioned)
    <root>/<output>/commits/version=<v>/...     one JSON record per committed unit

Readers take the newest committed version of each unit, so a half-written version is
never visible and the previous one stays readable until the new one is complete.
Old versions are left in place; expiring them is a separate housekeeping task.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder: ``spark.checkpoint.dir``, else the warehouse.

    Jobs that must write (published outputs, streaming checkpoints) put their files
    under this folder when the caller gives no explicit location.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.sparkContext.getCheckpointDir()
        except Exception:
            d = None
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir")
    return d.rstrip("/")


def new_version() -> str:
    """A version name that sorts by creation time and is unique across writers."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{shared_dir(spark)}/paceline/{job}/run={new_version()}"


_COMMIT_SCHEMA = T.StructType(
    [T.StructField("unit", T.StringType()), T.StructField("version", T.StringType())]
)


def publish(
    df: DataFrame,
    root: str,
    partition_by: str | None = None,
    fmt: str = "parquet",
    units: DataFrame | list[str] | None = None,
) -> str:
    """Write ``df`` as a new version of the output at ``root`` and commit it.

    ``partition_by`` splits the version into one folder per value (for example one
    folder per chart or per athlete).  ``units`` names what the commit covers; by
    default the whole output is one unit called ``all``.  Passing a DataFrame of unit
    names (column ``unit``) commits each unit separately, e.g. one per extract.
    ``fmt`` is ``parquet`` or ``text`` (for NDJSON, ``df`` must then hold the line
    column and the partition column only).  Returns the version name.
    """
    spark = df.sparkSession
    version = new_version()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.format(fmt).save(f"{root}/data/version={version}")
    if units is None:
        commits = spark.createDataFrame([("all", version)], _COMMIT_SCHEMA)
    elif isinstance(units, list):
        commits = spark.createDataFrame([(u, version) for u in units], _COMMIT_SCHEMA)
    else:
        commits = units.select(F.col("unit").cast("string").alias("unit")).distinct().withColumn(
            "version", F.lit(version)
        )
    commits.write.mode("errorifexists").json(f"{root}/commits/version={version}")
    return version


def committed_versions(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of every unit of the output at ``root``."""
    commits = spark.read.schema(_COMMIT_SCHEMA).json(f"{root}/commits")
    w = Window.partitionBy("unit").orderBy(F.col("version").desc())
    return commits.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def is_published(spark: SparkSession, root: str) -> bool:
    """Whether anything was ever committed at ``root``."""
    try:
        return bool(committed_versions(spark, root).take(1))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def latest_version(spark: SparkSession, root: str, unit: str = "all") -> str | None:
    """Name of the newest committed version of one unit, or None if never published."""
    if not is_published(spark, root):
        return None
    rows = committed_versions(spark, root).where(F.col("unit") == unit).select("version").collect()
    return rows[0]["version"] if rows else None


def read_published(spark: SparkSession, root: str, unit: str = "all", partition: str | None = None) -> DataFrame:
    """Read the newest committed version of ``unit`` (a Parquet output).

    ``partition`` selects one ``name=value`` folder of a partitioned version.
    """
    version = latest_version(spark, root, unit)
    if version is None:
        raise FileNotFoundError(f"nothing committed at {root} for {unit!r}")
    path = f"{root}/data/version={version}"
    if partition:
        return spark.read.option("basePath", path).parquet(f"{path}/{partition}")
    return spark.read.parquet(path)


def text_rows(spark: SparkSession, path: str, *keys: str) -> DataFrame:
    """Lines of the text files under ``path`` (column ``value``) with ``keys``, taken from folder names as text.

    An output without any line has no such folders; it gives no rows.  The folders are listed
    once, in a few tasks for each core: Spark's own choice is a task for each of up to 10,000
    folders, which takes longer than to list them.
    """
    settings = {
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism),
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = spark.read.text(path)
        found = rows.columns
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return rows.select("value", *[F.col(k) if k in found else F.lit(None).cast("string").alias(k) for k in keys])


def read_lines(spark: SparkSession, root: str, key: str, own_units: bool = False) -> DataFrame:
    """Lines of the newest committed version of an NDJSON output: columns ``key`` and ``line``.

    ``key`` names the output's folders.  With ``own_units``, each of them was committed as
    a unit of its own and is read in its own newest version.
    """
    rows = text_rows(spark, f"{root}/data", "version", key).withColumnRenamed("value", "line")
    rows = rows.withColumn("unit", F.col(key) if own_units else F.lit("all"))
    return rows.join(committed_versions(spark, root), ["unit", "version"], "left_semi").select(key, "line")


def materialize(df: DataFrame, job: str = "stage") -> DataFrame:
    """Compute ``df`` once and cut its lineage, for reuse by several writes of one job.

    Uses ``checkpoint()`` into the session's checkpoint folder (reliable storage, so a
    lost executor does not force recomputation); without one, writes Parquet under
    the shared work folder and reads it back.
    """
    spark = df.sparkSession
    checkpoint_dir = None
    try:
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    except Exception:
        checkpoint_dir = None
    if checkpoint_dir:
        return df.checkpoint(eager=True)
    path = f"{run_folder(spark, job)}/data"
    df.write.parquet(path)
    return spark.read.parquet(path)
