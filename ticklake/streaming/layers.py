"""The stored layers of a consumer, and readers that see all of them at one moment.

Each micro-batch writes folders of its own and then a commit row. Maintenance jobs, such as
compaction, write new folders too and then publish a *generation*: one small file that lists
the folders standing for all micro-batches up to a number. Publishing is a single rename, so a
job that breaks off changes nothing. No job deletes or alters a folder that it did not write in
the same run, so readers keep what they have opened; a storage rule may expire folders that no
generation in use lists.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.schemas import LAYER_SCHEMAS
from ticklake.sinks.tables import WRITE_ID, read_folders, read_table, table_exists

MESSAGE_KEY = ["partition", "offset"]
NEW_FIELD_PREFIX = "field_"

COMMIT_SCHEMA = T.StructType([
    T.StructField(WRITE_ID, T.LongType()),
    T.StructField("bronze_rows", T.LongType()),
    T.StructField("silver_rows", T.LongType()),
    T.StructField("dlq_rows", T.LongType()),
    T.StructField("replaced_rows", T.LongType()),
    T.StructField("first_batch", T.LongType()),
    T.StructField("last_batch", T.LongType()),
    T.StructField("new_fields", T.ArrayType(T.StringType())),
    T.StructField("committed_at", T.TimestampType()),
])

# Partition columns of each layer below the leading write id.
LAYER_PARTITIONS = {
    "bronze": ["exchange", "schema_version"],
    "silver": ["symbol"],
    "dlq": [],
}
_LAYER_FOLDERS = {"bronze": "bronze", "silver": "silver", "dlq": "dead_letters"}


@dataclass(frozen=True)
class LayerPaths:
    """Locations of the layers written by one consumer, under one root folder."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def dlq(self) -> str:
        return f"{self.root}/dead_letters"

    @property
    def replaced(self) -> str:
        return f"{self.root}/_replaced"

    @property
    def commits(self) -> str:
        return f"{self.root}/_commits"

    @property
    def batch_counts(self) -> str:
        return f"{self.root}/_batch_counts"

    @property
    def generations(self) -> str:
        return f"{self.root}/_generations"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def new_field_column(name: str) -> str:
    """The bronze column of a payload field that the tick schema does not know.

    Column names ignore case, so capitals and signs are written as ``~`` and their code:
    ``Symbol`` is stored as ``field_~53ymbol``, apart from a field ``symbol``.
    """
    plain = lambda c: c.isascii() and (c.islower() or c.isdigit() or c == "_")
    return NEW_FIELD_PREFIX + "".join(c if plain(c) else f"~{ord(c):x}~" if ord(c) > 255 else f"~{ord(c):02x}" for c in name)


def read_commits(spark: SparkSession, paths: LayerPaths, after: int = -1) -> list[Row]:
    """One row per committed micro-batch above ``after``, in order."""
    if not table_exists(spark, paths.commits):
        return []
    return sorted(read_table(spark, paths.commits, COMMIT_SCHEMA).where(F.col(WRITE_ID) > after).select(*COMMIT_SCHEMA.names).collect(),
                  key=lambda row: row[WRITE_ID])


_FIRST_GENERATION = {"number": 0, "upto": -1, "layers": {"bronze": [], "silver": [], "dlq": []},
                     "removed": {"bronze": [], "silver": [], "dlq": []}, "recovered": [], "new_fields": []}


def _file_system(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location, location.getFileSystem(spark._jsc.hadoopConfiguration())


def read_generation(spark: SparkSession, paths: LayerPaths) -> dict:
    """The newest published generation; an empty one before the first."""
    folder, files = _file_system(spark, paths.generations)
    if not files.exists(folder):
        return _FIRST_GENERATION
    names = sorted(s.getPath().getName() for s in files.listStatus(folder) if s.getPath().getName().endswith(".json"))
    if not names:
        return _FIRST_GENERATION
    return json.loads(spark.read.text(f"{paths.generations}/{names[-1]}", wholetext=True).first()[0])


def publish_generation(spark: SparkSession, paths: LayerPaths, generation: dict) -> None:
    """Make ``generation`` the current one. Fails if another job has published its number first."""
    number = generation["number"]
    draft, files = _file_system(spark, f"{paths.generations}/{uuid.uuid4().hex}.draft")
    out = files.create(draft)
    out.write(bytearray(json.dumps(generation).encode()))
    out.close()
    jvm = spark._jvm
    final = jvm.org.apache.hadoop.fs.Path(f"{paths.generations}/{number:012d}.json")
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context.rename(draft, final, no_options)


class Snapshot:
    """All layers as of the moment it is made: one generation and the micro-batches committed since."""

    def __init__(self, spark: SparkSession, paths: LayerPaths):
        self.spark, self.paths = spark, paths
        self.generation = read_generation(spark, paths)
        self.commits = read_commits(spark, paths, self.generation["upto"])
        self._read: dict[tuple[str, bool], DataFrame] = {}

    @property
    def new_fields(self) -> list[str]:
        """Payload fields beyond the tick schema that any micro-batch has shown."""
        return sorted(set(self.generation["new_fields"]).union(*(c.new_fields or [] for c in self.commits)))

    def folders(self, layer: str) -> list[str]:
        rows = f"{layer}_rows"
        return ([f"{self.paths.root}/{f}" for f in self.generation["layers"][layer]]
                + [f"{self.paths.root}/{_LAYER_FOLDERS[layer]}/{WRITE_ID}={c[WRITE_ID]}" for c in self.commits if c[rows]])

    def removed(self, layer: str) -> DataFrame | None:
        """Messages whose rows no longer count in a layer, although their files still hold them."""
        folders = [f"{self.paths.root}/{f}" for f in self.generation["removed"][layer]]
        if layer == "silver":
            folders += [f"{self.paths.replaced}/{WRITE_ID}={c[WRITE_ID]}" for c in self.commits if c.replaced_rows]
        return read_folders(self.spark, folders, "partition int, offset long").distinct() if folders else None

    def read(self, layer: str, new_fields: bool = False) -> DataFrame:
        """The rows of a layer with its declared columns; a layer never written is empty.

        With ``new_fields``, bronze also has a text column for each payload field beyond the
        tick schema (``new_field_column``), null in rows written before the field appeared. The
        files of a layer, at least one for every symbol in silver, are listed at the first call only.
        """
        if (layer, new_fields) not in self._read:
            self._read[layer, new_fields] = self._rows(layer, new_fields)
        return self._read[layer, new_fields]

    def _rows(self, layer: str, new_fields: bool) -> DataFrame:
        schema = LAYER_SCHEMAS[layer]
        if new_fields and layer == "bronze":
            schema = T.StructType([*schema.fields, *(T.StructField(new_field_column(n), T.StringType()) for n in self.new_fields)])
        rows, removed = read_folders(self.spark, self.folders(layer), schema), self.removed(layer)
        return rows if removed is None else rows.join(removed, MESSAGE_KEY, "left_anti").select(*[F.col(f"`{n}`") for n in schema.names])


def committed_layer(spark: SparkSession, paths: LayerPaths, layer: str) -> DataFrame:
    """Rows of one layer from committed micro-batches. To compare layers, read them from one ``Snapshot``."""
    return Snapshot(spark, paths).read(layer)
