"""Assign records to weighted shards by rendezvous hashing, using only DataFrame functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from playlake.functions.cells import column
from playlake.operators.lookup import Lookup
from playlake.operators.rows import make_unique_column_name
from playlake.session import materialize, get_shuffle_partitions

_RANGES_PER_TASK = 16


def equal_weights(n_shards: int) -> dict[int, float]:
    """Return equal weights for ``n_shards`` shards, numbered from 0."""
    return dict.fromkeys(range(n_shards), 1.0)


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the highest-scoring shard for a key. Keys are distributed in proportion to the shard weights.

    A score depends only on the key, the shard id and its weight. Adding a shard or increasing its weight therefore
    only moves keys into that shard, and removing a shard only reassigns its own keys. Keys of any type are cast to
    string; null is a valid key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "sharding needs at least one shard, and a positive weight for each"
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 12) + 0.5
        ) / 2.0**52
        return F.struct((F.log(uniform) / weight).alias("bid"), shard.alias("shard"))

    shard_ids = F.lit(list(weights))
    shard_weights = F.lit([float(weight) for weight in weights.values()])
    return F.array_max(F.zip_with(shard_ids, shard_weights, score_shard))["shard"]


def assign_shards(
    df: DataFrame,
    weights: Mapping[int, float],
    key: str = "doc_id",
    copies_per_task: int = 100_000,
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the record's atomic columns, giving each shard a pseudorandom order that is
    independent of partitioning. To avoid sorting a shard in a single task, hash ranges are numbered separately and
    offset by the sizes of the preceding ranges, which also spreads out the records of a hot key. A row with more than
    ``copies_per_task`` copies goes to the end of its shard and is numbered per input partition. ``df`` is scanned
    several times.

    Records with the same key, including null, share a shard, and duplicate rows get consecutive slots. Null, empty
    and long texts get no special handling, and empty input gives empty output. Existing ``shard`` and ``slot``
    columns are replaced.
    """
    df = df.drop("shard", "slot")
    atomic_cols = [
        column(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    hash_col, range_col, salt_col, offset_col = (
        make_unique_column_name(df, name)
        for name in ("rank", "hash_range", "piece", "offset")
    )
    hashed_df = df.withColumns(
        {
            "shard": rendezvous_shard(column(key), weights),
            hash_col: F.xxhash64(*atomic_cols),
        }
    )
    range_bits = math.ceil(
        math.log2(
            1
            + _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession) / len(weights)
        )
    )

    hot_hashes = Lookup(
        hashed_df.groupBy(hash_col).count().filter(F.col("count") > copies_per_task),
        [hash_col],
        weight="count",
    )
    unsalted_exprs = {
        range_col: F.shiftright(hash_col, 64 - range_bits),
        salt_col: F.lit(0),
    }
    salted_exprs = {range_col: F.col(hash_col), salt_col: F.spark_partition_id() + 1}
    # Materialize the partition-based salts so they stay the same between counting and numbering.
    salted_df = materialize(
        hot_hashes.join(hashed_df, "left_semi").withColumns(salted_exprs)
    )
    bucketed_df = (
        hot_hashes.join(hashed_df, "left_anti")
        .withColumns(unsalted_exprs)
        .union(salted_df)
    )

    bucket_cols = ["shard", range_col, salt_col]
    shard_window = Window.partitionBy("shard").orderBy(
        F.col(salt_col) > 0, range_col, salt_col
    )
    sizes_df = bucketed_df.groupBy(*bucket_cols).count()
    offsets_df = sizes_df.select(
        *bucket_cols,
        (F.sum("count").over(shard_window) - F.col("count")).alias(offset_col),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*bucket_cols).orderBy(hash_col, *atomic_cols)
    )
    numbered_df = (
        Lookup(offsets_df, bucket_cols)
        .join(bucketed_df)
        .withColumn("slot", F.col(offset_col) + row_number - 1)
    )
    return numbered_df.select(*map(column, df.columns), "shard", "slot")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
