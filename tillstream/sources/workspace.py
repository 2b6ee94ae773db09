"""Shared scratch storage accessible from every node in the cluster."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import scoped_settings
from tillstream.sources import files
from tillstream.sources.versioned import VersionedTable

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _get_shared_folder(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under `spark.checkpoint.dir` that lasts as long as this application."""
    return files.make_temporary_folder(
        spark, _get_shared_folder(spark), f"tillstream-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and return a scan of it.

    This truncates the lineage in a way that survives executor loss, and gives the planner the actual
    data size instead of an estimate.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    # By default, AQE does not split a skewed join partition if doing so would add a shuffle.
    with scoped_settings(spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class OutputFolder:
    """The root directory for a job's tables and checkpoints. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark)

    def path(self, name: str) -> str:
        """Return the path of `name` under this directory."""
        return f"{self.folder}/{name}"

    def table(self, name: str, keys: Sequence[str] = ()) -> VersionedTable:
        """Return the versioned table `name` under this directory."""
        return VersionedTable(self.spark, self.path(name), keys)
