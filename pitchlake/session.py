"""Session helpers: table access and the shared work folder.

Jobs that write tables or streaming checkpoints put them under one work
folder.  On a cluster this is the shared folder named by
``spark.checkpoint.dir``; a local session without that setting gets a fresh
folder of its own, which is then also registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchlake import store

DOCUMENT_SETTINGS = {
    # Spark otherwise stores the fields of alike documents as hundreds of nested
    # columns.  Readers of whole documents then need many times their size in memory.
    "spark.sql.variant.inferShreddingSchema": "false",
    # A Parquet reader otherwise holds 4,096 documents at once, however long they are.
    "spark.sql.parquet.columnarReaderBatchSize": "16",
}
# Writer options: small row groups let several tasks share a file of documents.
DOCUMENT_FILES = {"parquet.block.size": 16 * 1024 * 1024}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """The rows of a stored table as they arrive, whether it is one Parquet file or a folder of them."""
    reader, path = spark.readStream.schema(schema), table_path(tables_dir, name)
    if store.is_folder(path):
        return reader.parquet(path)
    # Streams read folders only, so a single file is picked out of the one that holds it.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(tables_dir)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables, models and checkpoints of this session.

    Reads ``spark.checkpoint.dir``.  Only a local session may fall back to a
    folder of its own when the setting is absent.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster; jobs keep their "
            "tables and streaming checkpoints there"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        folder = tempfile.mkdtemp(prefix="pitchlake-")
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "_rdd_checkpoints"))
        _LOCAL_ROOTS[app] = folder
    return _LOCAL_ROOTS[app]


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique path under the work root for one run of one job.

    Nothing is created here: the writers that fill it make the folder, in
    whichever store the path names.
    """
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def write_and_reread(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the work root and return the stored rows.

    Cuts the lineage with a copy that every executor can read, so a lost
    executor never causes the steps before it to run again.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def whole_documents(spark: SparkSession) -> Iterator[None]:
    """Reads and writes that run meanwhile handle a few whole documents at a time.

    A stream that is started meanwhile keeps to this until it stops.
    """
    before = {name: spark.conf.get(name, None) for name in DOCUMENT_SETTINGS}
    for name, value in DOCUMENT_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` and MLlib checkpoints have a shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(work_root(spark), "_rdd_checkpoints"))


def run_timestamp() -> datetime:
    """One timestamp for a whole run (UTC)."""
    return datetime.now(timezone.utc)
