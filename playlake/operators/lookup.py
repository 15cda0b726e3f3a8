"""Join a large table with arbitrarily skewed keys to a lookup table."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, DataType

from playlake import filesystem
from playlake.functions.cells import LOSSLESS_JSON_OPTIONS, all_of, column
from playlake.operators.rows import make_unique_column_name
from playlake.session import (
    materialize,
    materialize_with_metric,
    scratch_folder,
    get_shuffle_partitions,
)

# Any key outside the top MAX_HOT_KEYS has less than 1 / MAX_HOT_KEYS of the rows, so it needs no salting.
MAX_HOT_KEYS = 10_000


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _fits_size_limit(df: DataFrame, path: str, max_bytes: int) -> bool:
    """Check whether a materialized table's uncompressed size is at most ``max_bytes``.

    The table is scanned only if its size on disk is within the limit.
    """
    if filesystem.get_size_bytes(df.sparkSession, path) > max_bytes:
        return False
    return (
        df.coalesce(1).agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    ) <= max_bytes


def _is_hashable_type(data_type: DataType) -> bool:
    """Check whether a type is atomic or an array of atomic values, which Spark can always hash."""
    return isinstance(
        data_type.elementType if isinstance(data_type, ArrayType) else data_type,
        AtomicType,
    )


class Lookup:
    """A materialized lookup table with one or a few rows per join key.

    The table is broadcast if its uncompressed size is within the session's broadcast threshold. Otherwise
    the join shuffles, and each hot key is salted in proportion to its row count. This does not rely on AQE
    skew join optimization, which is skipped when an aggregation on the key precedes or follows the join.
    If the table has a column with each key's row count, pass its name as ``weight`` to avoid recounting.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], weight: str | None = None
    ):
        self.keys = list(keys)
        self.weight = weight
        path = scratch_folder(table.sparkSession)
        self.table = materialize(table, path)
        self.is_small = _fits_size_limit(
            self.table, path, get_broadcast_threshold(table.sparkSession)
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is inner, left, left_semi or left_anti."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        salt_col = make_unique_column_name(df, "_salt")
        buckets_col = make_unique_column_name(df, "_slices")
        hot_keys = F.broadcast(self._hot_keys(df).toDF(*self.keys, buckets_col))
        n_buckets = F.coalesce(buckets_col, F.lit(1))
        # Hashing the partition ID spreads exact duplicates and, unlike a random salt, is stable across task retries.
        hash_columns = [
            column(field.name)
            for field in df.schema
            if _is_hashable_type(field.dataType)
        ]
        salted = df.withColumn(
            salt_col, F.hash(F.spark_partition_id(), *hash_columns)
        ).join(hot_keys, self.keys, "left")
        # Rows with a null join key never match, so they can go to any partition.
        has_key = all_of(column(key).isNotNull() for key in self.keys)
        salted = salted.withColumn(
            salt_col,
            F.when(has_key, F.pmod(salt_col, n_buckets)).otherwise(F.col(salt_col)),
        )
        salt_values = F.explode(F.sequence(F.lit(0), n_buckets - 1))
        replicated = self.table.join(hot_keys, self.keys, "left").withColumn(
            salt_col, salt_values
        )
        return (
            salted.drop(buckets_col)
            .join(replicated.drop(buckets_col), [*self.keys, salt_col], how)
            .drop(salt_col)
        )

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Return up to ``MAX_HOT_KEYS`` keys larger than half an average partition, with their salt bucket counts."""
        keys = [column(key) for key in self.keys]
        if self.weight:
            counts = self.table.select(*keys, column(self.weight).alias("_rows"))
            total = counts.agg(F.sum("_rows")).first()[0] or 0
        else:
            # Account for join fan-out. Unmatched rows still count because they are shuffled too.
            is_lookup = make_unique_column_name(df, "_is_fact")
            combined = self.table.select(*keys, F.lit(True).alias(is_lookup)).union(
                df.select(*keys, F.lit(False))
            )
            join_size = F.count_if(~F.col(is_lookup)) * F.greatest(
                F.count_if(is_lookup), F.lit(1)
            )
            counts, total = materialize_with_metric(
                combined.groupBy(*keys).agg(join_size.alias("_rows")), F.sum("_rows")
            )
        bucket_size = max(1, total // (2 * get_shuffle_partitions(df.sparkSession)))
        hot_keys = (
            counts.filter(F.col("_rows") > bucket_size)
            .orderBy(F.desc("_rows"), *keys)
            .limit(MAX_HOT_KEYS)
        )
        return hot_keys.select(*keys, F.ceil(F.col("_rows") / bucket_size).cast("int"))


class ScalarLookup:
    """A single-row global aggregate, attached to other rows as literals to avoid a join."""

    def __init__(self, table: DataFrame):
        row_json = table.select(
            F.to_json(F.struct("*"), LOSSLESS_JSON_OPTIONS)
        ).first()[0]
        row = F.from_json(F.lit(row_json), table.schema, LOSSLESS_JSON_OPTIONS)
        self._values = {name: row[name] for name in table.columns}

    def join(self, df: DataFrame) -> DataFrame:
        """Add the lookup values to ``df`` as literal columns."""
        return df.withColumns(self._values)


def build_lookup(table: DataFrame, keys: Sequence[str]) -> Lookup | ScalarLookup:
    """Build a lookup from a table with one row per key, or a scalar lookup from its single row if ``keys`` is empty."""
    return Lookup(table, keys) if keys else ScalarLookup(table)
