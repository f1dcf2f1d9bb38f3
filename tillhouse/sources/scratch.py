"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local
from tillhouse.sources.folders import delete_on_exit
from tillhouse.sources.readers import literal_path


def new_scratch_path(spark: SparkSession, prefix: str = "step") -> str:
    """A new path under the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tillhouse/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Writes Parquet instead of a checkpoint so that downstream steps keep column pruning and size statistics. The
    write fails if the directory already exists, so it is safe to delete it when the application exits.
    """
    scratch_path = new_scratch_path(df.sparkSession)
    df.write.parquet(scratch_path)
    delete_on_exit(df.sparkSession, scratch_path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(scratch_path))
