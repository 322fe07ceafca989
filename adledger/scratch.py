"""Materialization of intermediate results on shared storage that survives executor loss."""

import tempfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adledger import files

# Spark local property that holds the scratch directory during materialize_and_clean_up.
_SCOPE_PROPERTY = "adledger.scratch.scope"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adledger-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir`` that lasts as long as the application."""
    parent_dir = spark.sparkContext.getLocalProperty(
        _SCOPE_PROPERTY
    ) or _get_checkpoint_dir(spark)
    return f"{files.make_temporary_folder(spark, parent_dir)}/{label}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics, so it broadcasts the result exactly when it is small enough.
    """
    return _stored(df, scratch_path(df.sparkSession, label))


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """:func:`materialize` the result of ``build``, then delete its intermediate scratch tables."""
    sc = spark.sparkContext
    path = scratch_path(spark, label)
    previous_scope_dir = sc.getLocalProperty(_SCOPE_PROPERTY)
    with files.staging_folder(spark, _get_checkpoint_dir(spark)) as scope_dir:
        sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
        try:
            return _stored(build(), path)
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, previous_scope_dir)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
