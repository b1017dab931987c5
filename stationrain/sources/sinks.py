"""Table writes: appends, replacements and publishing with a backup."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def _write(df: DataFrame, path: str, format: str, mode: str) -> None:
    writer = df.write.mode(mode)
    if format == "csv":
        # Labels compare exactly, so surrounding spaces must survive.
        writer = (writer.option("header", True).option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
    writer.format(format).save(path)


def append_table(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Append rows to a table; Spark's commit protocol makes each append all-or-nothing."""
    _write(df, path, format, "append")


def write_table(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Replace a table with ``df``.  ``df`` must not be read from ``path``."""
    _write(df, path, format, "overwrite")


def log_report(spark: SparkSession, report: dict, path: str) -> None:
    """Add a run's counts to the log of reports under ``path``."""
    row = spark.createDataFrame([(datetime.now(timezone.utc), json.dumps(report))], "reported_at timestamp, report string")
    append_table(row.coalesce(1), path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a working folder; only for those that the calling run made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def new_version(root: str) -> str:
    """A fresh folder name for one saved model under ``root``; later ones sort last."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{root.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"


# ---------------------------------------------------------------- published tables
#
# A published table is a folder of written parts and, under ``_versions``, one small
# file per version that lists the parts it consists of.  Creating that file is the
# whole act of publishing, so nothing depends on renames or on anybody's clock.

#: Additions after which a table is written anew, so that it doesn't end up in small files.
MAX_PARTS = 200


def _version_files(spark: SparkSession, path: str) -> dict[int, int]:
    """The length of each version's file, by number, oldest first."""
    root = f"{path.rstrip('/')}/_versions"
    if not path_exists(spark, root):
        return {}
    fs, p = _fs(spark, root)
    found = {int(s.getPath().getName()): s.getLen() for s in fs.listStatus(p)}
    return dict(sorted(found.items()))


def published_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all versions published under ``path``, oldest first."""
    # An empty file is a version whose writer stopped before it could list the parts.
    return [number for number, length in _version_files(spark, path).items() if length]


def _describe(spark: SparkSession, path: str, version: int | None = None) -> dict:
    """The parts of a version (the latest, if none is given) and its progress note."""
    versions = published_versions(spark, path)
    if not versions or version not in (None, *versions):
        raise FileNotFoundError(f"nothing is published under {path}" + ("" if version is None else f" as {version}"))
    fs, p = _fs(spark, f"{path.rstrip('/')}/_versions/{version or versions[-1]:010d}")
    stream = fs.open(p)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _next_version(spark: SparkSession, path: str) -> int:
    return max(_version_files(spark, path), default=0) + 1


def _commit(spark: SparkSession, path: str, number: int, parts: list[str], progress: int | None = None) -> None:
    """Make ``parts`` the version ``number``; fails if another run took that number."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/_versions/{number:010d}")
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(json.dumps({"parts": parts, "progress": progress}).encode()))
    finally:
        stream.close()


def read_published(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The latest version of the table published under ``path``, or an earlier one."""
    parts = _describe(spark, path, version)["parts"]
    return spark.read.parquet(*[f"{path.rstrip('/')}/{part}" for part in parts])


def published_progress(spark: SparkSession, path: str) -> int | None:
    """The last batch that the latest version holds, if a stream publishes the table."""
    return _describe(spark, path)["progress"] if published_versions(spark, path) else None


def publish_with_backup(df: DataFrame, path: str) -> int | None:
    """Publish ``df`` as the newest version under ``path``; earlier ones stay as backups.

    The rows are written to a folder of their own before the version is made, so
    whatever fails, and whenever, readers find the previous version or the new one.
    Of two runs that publish at once the later one fails.  ``df`` may be read from
    a published version.  Returns the previous version, or ``None`` without one.
    """
    spark = df.sparkSession
    previous, number = published_versions(spark, path), _next_version(spark, path)
    part = f"part-{uuid.uuid4().hex}"
    _write(df, f"{path.rstrip('/')}/{part}", "parquet", "errorifexists")
    _commit(spark, path, number, [part])
    return previous[-1] if previous else None


def publish_added(df: DataFrame, path: str) -> None:
    """Publish the latest version with the rows of ``df`` added.  Only they are written;
    the new version shares all other files with the one before."""
    spark = df.sparkSession
    number, parts = _next_version(spark, path), _describe(spark, path)["parts"]
    if len(parts) >= MAX_PARTS:
        publish_with_backup(read_published(spark, path).unionByName(df), path)
        return
    part = f"part-{uuid.uuid4().hex}"
    _write(df, f"{path.rstrip('/')}/{part}", "parquet", "errorifexists")
    _commit(spark, path, number, [*parts, part])


def publish_slices(df: DataFrame, path: str, by: str, progress: int | None = None) -> None:
    """Publish a version in which ``df`` replaces all rows whose ``by`` it has.

    Each value of ``by`` has files of its own, and those of other values are shared
    with the version before.  A table is written either this way or as a whole.
    ``progress`` is kept with the version (see ``published_progress``).
    """
    spark = df.sparkSession
    number = _next_version(spark, path)
    before = _describe(spark, path)["parts"] if published_versions(spark, path) else []
    part = f"part-{uuid.uuid4().hex}"
    df.withColumn("slice", df[by]).write.partitionBy("slice").parquet(f"{path.rstrip('/')}/{part}")
    fs, p = _fs(spark, f"{path.rstrip('/')}/{part}")
    slices = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
    kept = [old for old in before if old.rpartition("/")[2] not in slices]
    if kept or slices:
        _commit(spark, path, number, [*kept, *[f"{part}/{name}" for name in slices]], progress)
