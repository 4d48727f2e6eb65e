"""Session helpers: a tuned local session for tests and the CLI, and lineage cutting.

Library functions never create a session themselves; they take the caller's. The settings
below are the ones the jobs rely on: adaptive execution (runtime broadcast conversion,
partition coalescing and skew-join splitting), UTC session time and ANSI semantics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes. ``apply_settings`` only fills the ones a cluster has not set.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "mirrorfolio") -> SparkSession:
    """A local session for tests and single-machine runs (UI off, no server ports)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "16g")
    )
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Set the recommended SQL settings that the session does not define yet."""
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a directory and return it.

    The shared folder named by ``spark.checkpoint.dir`` wins. Only a local-mode session
    without that setting (tests, laptops) gets a private temporary folder; a cluster session
    without it is an error, because a machine-local folder does not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder so that stage checkpoints survive executor loss")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mirrorfolio-ckpt-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a stage that several branches read by writing it once to the shared folder.

    The stage is written as a Parquet table under the checkpoint folder and read back, which
    computes it a single time (a reliable checkpoint of an unpersisted plan computes it twice),
    survives executor loss, and gives later stages a columnar input with statistics for
    adaptive planning.
    """
    spark = df.sparkSession
    folder = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{folder}/stages/{uuid.uuid4().hex}"
    _stage_folders.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_stage_folders: list[str] = []  # written by ``materialize`` in this process


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the stage tables written inside the ``with`` block when it ends.

    Write or collect results inside the block; what still reads a deleted stage fails afterwards.
    """
    before = len(_stage_folders)
    try:
        yield
    finally:
        made = _stage_folders[before:]
        del _stage_folders[before:]
        for path in made:
            _delete_stage(spark, path)


@contextmanager
def short_stage(df: DataFrame) -> Iterator[DataFrame]:
    """A stage table for the length of a ``with`` block, for what the next stages need and the result does not."""
    made = materialize(df)
    path = _stage_folders.pop()
    try:
        yield made
    finally:
        _delete_stage(df.sparkSession, path)


def _delete_stage(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
