"""Written tables: where they live and how they are written and read back.

Tables go under the session's shared storage root (``spark.checkpoint.dir``)
unless the caller names a folder. Writes are whole-job commits, and every
writer here is idempotent: running it again over the same input leaves the
same table.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from paneldash.session import storage_root


WAREHOUSE_CONF = "paneldash.warehouse"


def warehouse_for(spark: SparkSession, tables_dir: str) -> str:
    """Folder for the tables derived from one input folder.

    Lives under the session setting ``paneldash.warehouse`` when given, else
    under ``<spark.checkpoint.dir>/paneldash``.
    """
    # A path with a scheme is absolute already.
    place = tables_dir.rstrip("/") if ":/" in tables_dir else os.path.abspath(tables_dir)
    key = hashlib.sha1(place.encode()).hexdigest()[:12]
    name = os.path.basename(os.path.normpath(tables_dir)) or "tables"
    root = spark.conf.get(WAREHOUSE_CONF, None) or f"{storage_root(spark)}/paneldash"
    return f"{root.rstrip('/')}/{name}-{key}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (possibly remote) file system."""
    place, files = _file_system(spark, path)
    return bool(files.exists(place))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when missing)."""
    if not path_exists(spark, path):
        return []
    place, files = _file_system(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(place)]


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, replacing the whole table on overwrite."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def kept(df: DataFrame) -> DataFrame:
    """``df`` stored once in a folder of its own under the shared root, and read back.

    Unlike a checkpoint, this does not compute the rows a second time, and they
    take less space.
    """
    folder = f"{storage_root(df.sparkSession)}/paneldash-rows/{uuid.uuid4().hex}"
    write_table(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _file_system(spark: SparkSession, path: str):
    """A path and its file system, as the cluster's own file layer sees them."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Data files at or below ``path``, each with its size and modification time.

    Files and folders whose names start with ``_`` or ``.`` are left out, as
    Spark's readers do. Lists only; no file is read and no job is run.
    """
    if not path_exists(spark, path):
        return {}
    place, files = _file_system(spark, path)
    top, found = len(files.getFileStatus(place).getPath().toString()), {}
    entries = files.listFiles(place, True)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().toString()
        if not any(part[:1] in ("_", ".") for part in name[top:].split("/")):
            found[name] = f"{entry.getLen()}-{entry.getModificationTime()}"
    return found


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that readers see whole or not at all.

    Give each file a name of its own: the last step renames it to ``path``.
    """
    folder, _, name = path.rpartition("/")
    place, files = _file_system(spark, f"{folder}/_{name}")
    out = files.create(place)
    out.write(text.encode())
    out.close()
    if not files.rename(place, _file_system(spark, path)[0]):
        raise OSError(f"cannot write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    place, files = _file_system(spark, path)
    stream = files.open(place)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


# Snapshot tables: each version is a complete copy in a folder of its own,
# written once; readers take the last version with a success marker. Folders are
# named by number and a random part, so runs that overlap keep both their tables.

def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete versions of a snapshot table, oldest first."""
    return sorted(name for name in list_children(spark, path)
                  if name.startswith("v=") and path_exists(spark, f"{path}/{name}/_SUCCESS"))


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the last complete version of a snapshot table, or None."""
    versions = committed_versions(spark, path)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, path: str, version: str,
                 columns: tuple[str, ...] = ()) -> DataFrame:
    """One version of a snapshot table, optionally in a fixed column order."""
    df = spark.read.parquet(f"{path}/{version}")
    return df.select(*columns) if columns else df


def write_next_version(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the next version of a snapshot table and return its folder.

    The data is written to an attempt folder and renamed when complete. Earlier
    versions, and those of runs that overlap, stay as they are.
    """
    spark = df.sparkSession
    attempt = f"{path}/_attempt-{uuid.uuid4().hex}"
    write_table(df, attempt, partition_by)
    latest = latest_version(spark, path)
    number = 0 if latest is None else int(latest[2:].partition("-")[0]) + 1
    version = f"v={number:09d}-{uuid.uuid4().hex}"
    source, files = _file_system(spark, attempt)
    if not files.rename(source, _file_system(spark, f"{path}/{version}")[0]):
        raise OSError(f"cannot publish {path}/{version}")
    return version


def read_latest(spark: SparkSession, path: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """The last complete version of a snapshot table."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return read_version(spark, path, version, columns)
