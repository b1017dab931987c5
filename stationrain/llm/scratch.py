"""Tables that a job keeps between its steps, on storage all executors share.

A stored table cuts lineage, survives lost executors, and has a size that the
optimizer knows, so that later joins are planned from measured bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationrain.session import ensure_checkpoint_dir, share_library

_recording: ContextVar[list[Scratch] | None] = ContextVar("recording", default=None)


@contextmanager
def recorded() -> Iterator[list[Scratch]]:
    """Lists the working folders that jobs open inside the block."""
    opened: list[Scratch] = []
    token = _recording.set(opened)
    try:
        yield opened
    finally:
        _recording.reset(token)


class Scratch:
    """A new folder for one run below ``spark.checkpoint.dir``.

    Tables that a returned DataFrame still reads stay there after the run;
    ``drop`` removes those that no later step needs.
    """

    def __init__(self, spark: SparkSession, job: str):
        share_library(spark)
        self.spark = spark
        self.folder = f"{ensure_checkpoint_dir(spark)}/stationrain/llm/{job}-{uuid.uuid4().hex}"
        self._tables: dict[str, str] = {}
        self._written = 0
        if (opened := _recording.get()) is not None:
            opened.append(self)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read from storage."""
        path = f"{self.folder}/{self._written:03d}-{name}"
        self._written += 1
        df.write.option("compression", "zstd").parquet(path)
        self._tables[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def tables(self) -> list[str]:
        """Names of the tables written so far."""
        return list(self._tables)

    def drop(self, name: str) -> None:
        """Delete a table that this run wrote."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._tables.pop(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def numbered(df: DataFrame, group: str, order: list[str | Column], name: str, part_rows: int = 200_000) -> DataFrame:
    """Add ``name``: the row's place in its group, without gaps from 0.

    ``df`` must be a stored table with few groups (they are broadcast as
    counts).  Each group is dealt over parts of about ``part_rows`` rows, so that
    a group of any share of the rows is numbered by many tasks; wide rows need
    smaller parts.
    """
    parts = df.groupBy(group).agg(F.ceil(F.count("*") / part_rows).alias("_parts"))
    dealt = df.join(F.broadcast(parts), group).withColumn(
        "_part", F.pmod(F.xxhash64(*order), F.col("_parts")).cast("int")).select(*df.columns, "_part")
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(group, "_part").count().select(
        group, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    own = Window.partitionBy(group, "_part").orderBy(*order)
    return (dealt.withColumn("_own", F.row_number().over(own) - 1)
            .join(F.broadcast(starts), [group, "_part"])
            .withColumn(name, (F.col("_start") + F.col("_own")).cast("long"))
            .drop("_part", "_start", "_own"))
