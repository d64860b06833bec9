"""Tables that a stream replaces after each batch, without ever touching the current copy.

Each version is a new folder, and Spark's ``_SUCCESS`` file, written last, makes it current.  A job
that stops in between leaves the version before it in force.  A replayed batch writes its version
again beside the first try.  Nothing is deleted: clear old versions by the storage's own retention.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def new_version(target: str, batch_id: int) -> str:
    """A new folder for one batch's version of the table at ``target``."""
    return f"{target}/{batch_id:012d}-{uuid.uuid4().hex}"


def publish(table: DataFrame, target: str, batch_id: int) -> None:
    """Make a small ``table`` the current version at ``target``, as one file."""
    table.coalesce(1).write.parquet(new_version(target, batch_id))


def current_version(spark: SparkSession, target: str, before: int | None = None) -> str | None:
    """The folder of the latest finished version, or of the latest from batches before ``before``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/*/_SUCCESS")
    storage = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    names = [found.getPath().getParent().getName() for found in storage.globStatus(pattern) or []]
    finished = [name for name in names if before is None or int(name.partition("-")[0]) < before]
    return f"{target}/{max(finished)}" if finished else None


def read_current(spark: SparkSession, target: str, schema: str, before: int | None = None) -> DataFrame:
    """The current version of a table; no rows if there is none yet."""
    path = current_version(spark, target, before)
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)
