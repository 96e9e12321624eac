"""Helpers for writing intermediate results to shared storage, where they survive executor loss."""

import tempfile
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession

from kerbstone.session import is_local


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. On a cluster the setting is
    required, because a folder on one machine is invisible to the others.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="kerbstone-")
    elif shared_dir.startswith("file:") and not is_local(spark):
        warnings.warn(f"{shared_dir} must be mounted on every machine", stacklevel=1)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def generate_unique_name(prefix: str) -> str:
    """Return a name that is unique across runs and valid for a directory, database or view."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{generate_unique_name(prefix)}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and return the checkpointed DataFrame."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
