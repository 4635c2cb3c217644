"""Writers and readers of stored tables.

Layers are Parquet folders. A write is made replay-safe by leading the partition columns
with its write id (the stream's micro-batch number, or a backfill's run number) and writing
with dynamic partition overwrite: writing the same id again replaces exactly that write's
partitions, so a retried micro-batch never adds rows twice. The id is per write, not per
10-second window of broker time, so a backfill over days of sparse data still writes a
handful of folders instead of one per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ticklake.session import setting

FORMAT = "parquet"
WRITE_ID = "_write_id"
FOLDER_CHARS = 50
ROWS_PER_FILE = 500_000
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path``."""
    w = df.write.mode("overwrite").format(FORMAT)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("append").format(FORMAT)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df``, replacing only the partitions it holds (dynamic partition overwrite).

    Rows are first rebalanced by the partition columns: adaptive execution clusters each
    partition into few tasks (few files) and splits a hot partition, such as the busiest
    symbol, across several tasks instead of one.
    """
    (df.hint("rebalance", *partition_by)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(FORMAT).save(path))


def replace_write(df: DataFrame, path: str, write_id: int, partition_by: list[str]) -> None:
    """Write the rows of one write id into ``<path>/_write_id=<id>``, replacing that folder.

    Readers of ``path`` see ``_write_id`` as a partition column. This is the same replay
    guarantee as ``replace_partitions`` for a single write id, without Spark's staging and
    per-partition rename pass.
    """
    write_folders(df.drop(WRITE_ID), f"{path}/{WRITE_ID}={int(write_id)}", partition_by)


def write_folders(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``rows`` to ``path``, replacing it, with a folder per value of ``partition_by``.

    Folders are named by ``<column>_folder``, the first ``FOLDER_CHARS`` characters of the
    value: a file system bounds names and cannot hold an empty one. The exact value stays in
    the files. A folder gets one file for every ``ROWS_PER_FILE`` rows: only folders with more
    are split over several tasks, and these are few, so their counts are broadcast. ``rows``
    is read twice; pass rows that are cached or stored.
    """
    folders = {f"{c}_folder": F.substring(F.col(c).cast("string"), 1, FOLDER_CHARS) for c in partition_by}
    if not folders:
        rows.hint("rebalance").write.mode("overwrite").format(FORMAT).save(path)
        return
    key = F.xxhash64(*folders)
    rows = rows.withColumns(folders).withColumn("_folder_key", key)
    large = rows.groupBy("_folder_key").agg(F.ceil(F.count("*") / ROWS_PER_FILE).alias("_files")).where("_files > 1")
    spread = ["offset"] if "offset" in rows.columns else rows.columns
    part = F.pmod(F.xxhash64(*spread), F.coalesce("_files", F.lit(1)))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Counted on from the folder's own task, so that no two parts of a folder meet in one.
    task = F.pmod(F.pmod("_folder_key", F.lit(tasks)) + part, F.lit(tasks)).cast("int")
    rows = rows.join(F.broadcast(large), "_folder_key", "left").withColumn("_task", task).repartitionById(tasks, "_task")
    rows.drop("_folder_key", "_files", "_task").write.mode("overwrite").format(FORMAT).partitionBy(*folders).save(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.format(FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (a table that was never written does not)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_folders(spark: SparkSession, folders: list[str], schema: T.StructType | str) -> DataFrame:
    """The rows of several write folders together, each with or without folders per value inside.

    Spark lists many folders with a task for each, which costs more than the listing itself when
    there is a folder for every symbol. A few tasks per core list them all.
    """
    if not folders:
        return spark.createDataFrame([], schema)
    with setting(spark, LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism)):
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*folders)


def write_ids(spark: SparkSession, path: str) -> list[int]:
    """The write ids that a table has folders for, from one listing of its root."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(root)] if files.exists(root) else []
    return sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{WRITE_ID}="))


def scan_layer(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored layer by its declared schema; a layer never written reads as empty.

    Only absence means empty: any other read error is raised, never turned into zero rows.
    """
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    try:
        return read_table(spark, path, schema).select(*schema.names)
    except AnalysisException as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err) or "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
