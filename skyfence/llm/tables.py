"""Small helpers shared by the text operators: table reading, free column names, shared files."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfence.session import checkpoint_dir, scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table `name` of `folder`, held as `<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, wish: str) -> str:
    """`wish`, with underscores added until no column of `df` has that name."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def share_of(doc_id: Column, folds: int) -> Column:
    """Fold 0..folds-1 of a row: the CRC-32 of its id as text, modulo `folds`; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % F.lit(folds)


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` written to the shared checkpoint folder, so that lost executors repeat nothing before it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet to a new folder below the shared checkpoint folder: smaller than a checkpoint, and as safe."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ship_file(spark: SparkSession, name: str, data: bytes) -> str:
    """Write `data` to the shared folder and have Spark bring it to every executor.

    Returns the name under which tasks find their copy with SparkFiles.get.
    """
    unique = f"{name}-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir(spark).rstrip('/')}/{unique}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(data)
    finally:
        out.close()
    spark.sparkContext.addFile(path.toString() if "://" in path.toString() or ":/" in path.toString() else f"file://{path.toString()}")
    return unique
