"""Running this package's Arrow functions in Spark's Python workers."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

import ticklake

_shipped: set[str] = set()


def ship_package(context: SparkContext) -> None:
    """Send this package to the executors once per application, so workers can import it.

    Workers import modules by name. Functions that they import keep their word caches from
    one task to the next, which code sent along with each task could not.
    """
    if context.applicationId in _shipped:
        return
    root = Path(ticklake.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in sorted(root.rglob("*.py")):
            archive.write(file, file.relative_to(root.parent))
    path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="ticklake-")), "ticklake_package.zip")
    Path(path).write_bytes(buffer.getvalue())
    context.addPyFile(path)
    _shipped.add(context.applicationId)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with this package present on the workers."""
    ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(function, schema)
