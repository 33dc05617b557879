"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starvault.sources import files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, or set with ``SparkContext.setCheckpointDir``."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, grouped by application id to simplify cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/starvault/{app_id}/{prefix}-{uuid4().hex}"


def list_scratch_folders(spark: SparkSession) -> list[str]:
    """List the scratch folders of all applications. Each is needed only until its jobs have finished."""
    return files.glob_paths(spark, f"{get_checkpoint_dir(spark)}/starvault/*")


def materialize(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Compute ``df`` once by writing it to scratch storage as Parquet and reading it back.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    ``codec`` overrides the session's Parquet compression.
    """
    spark = df.sparkSession
    folder = new_folder(spark, "step")
    df.write.parquet(folder, compression=codec)
    return spark.read.schema(df.schema).parquet(folder)
