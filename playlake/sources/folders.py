"""Parquet folder writers: plain, bucketed by key, or partitioned into valid and rejected rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlake.functions.cells import all_of, column
from playlake.session import scratch_folder

# Session setting for the bucket count of a keyed table. Increase it as the store grows.
BUCKETS_SETTING = "spark.playlake.keyBuckets"
DEFAULT_BUCKETS = 8


def write_folder(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``folder`` with ``df``, without a success marker, and read the result back."""
    writer = df.write.mode("overwrite").options(
        **{
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "partitionOverwriteMode": "static",
        }
    )
    writer.partitionBy(*partition_by).parquet(folder)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(folder)
        .select(*map(column, df.columns))
    )


def write_output(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write a job's result to the subfolder ``name`` of ``output_dir``, which defaults to a scratch folder."""
    return write_folder(df, f"{output_dir or scratch_folder(df.sparkSession)}/{name}")


def _compute_bucket(key_cols: Sequence[Column], num_buckets: Column) -> Column:
    return F.pmod(
        F.hash(*(key_col.cast("string") for key_col in key_cols)), num_buckets
    )


def write_by_key(
    df: DataFrame, folder: str, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` bucketed by ``keys`` so that :func:`read_by_key` can look up a key without a full scan.

    One partition per key would create millions of small files. Instead, keys are hashed into buckets and
    sorted within each file for row-group skipping. The bucket count is configurable and is
    encoded in the path, so readers need not know it. Rebalancing splits buckets skewed by a hot key.
    """
    num_buckets = F.lit(
        int(df.sparkSession.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
    )
    bucketed_df = df.withColumns(
        {
            "key_buckets": num_buckets,
            "key_bucket": _compute_bucket([column(key) for key in keys], num_buckets),
        }
    )
    partition_cols = [*partition_by, "key_buckets", "key_bucket"]
    sorted_df = bucketed_df.hint("rebalance", "key_bucket").sortWithinPartitions(
        *partition_cols, *map(column, keys)
    )
    return write_folder(sorted_df, folder, partition_cols).drop(
        "key_buckets", "key_bucket"
    )


def read_by_key(
    spark: SparkSession, folder: str, key: dict, schema: StructType | str | None = None
) -> DataFrame:
    """Read the rows matching ``key``, which maps column names to values in the same order as the writer's keys."""
    return filter_by_key(
        (spark.read.schema(schema) if schema else spark.read).parquet(folder), key
    )


def filter_by_key(df: DataFrame, key: dict) -> DataFrame:
    """Like :func:`read_by_key`, but filter a scan of one or more folders written by :func:`write_by_key`."""
    if "key_bucket" in df.columns:
        df = df.filter(
            F.col("key_bucket")
            == _compute_bucket(
                [F.lit(value) for value in key.values()], F.col("key_buckets")
            )
        )
    return df.filter(all_of(column(name) == value for name, value in key.items())).drop(
        "key_buckets", "key_bucket"
    )


class LoadResult(NamedTuple):
    """The result of a load: the valid rows, and the rejected rows with their ``reason``."""

    kept: DataFrame
    rejected: DataFrame


def write_by_status(
    df: DataFrame, folder: str, raw_col: str, keys: Sequence[str] = ()
) -> LoadResult:
    """Write rows with a null ``reason`` to ``status=kept`` and the rest to ``status=rejected``.

    Both partitions are written in one pass and one commit. ``raw_col`` names the unparsed input column,
    which is stored for rejected rows only. If ``keys`` is given, the rows are bucketed for lookup by key.
    """
    is_valid = F.col("reason").isNull()
    status_df = df.withColumns(
        {
            "status": F.when(is_valid, "kept").otherwise("rejected"),
            raw_col: F.when(~is_valid, F.col(raw_col)),
        }
    )
    stored_df = (
        write_by_key(status_df, folder, keys, ["status"])
        if keys
        else write_folder(status_df, folder, ["status"])
    )
    return LoadResult(
        kept=stored_df.filter(F.col("status") == "kept").drop(
            "status", "reason", raw_col
        ),
        rejected=stored_df.filter(F.col("status") == "rejected").drop("status"),
    )
