"""Null-safe and skew-resistant joins."""

from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.columns import ColumnOrName

# Salts are hashed to partitions, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 4
# With 16 buckets per salt, keys that collide with a hot key's bucket add 1/16 to the replicated rows.
_BUCKETS_PER_PARTITION = 64
# This many narrow rows make a broadcast of a few tens of megabytes.
_MAX_BROADCAST_ROWS = 250_000

type Salts = DataFrame | Literal[False]


def join_matching_nulls(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join.

    Also use this to look up an aggregate by a high-cardinality key that may be skewed. Each side
    gets its own shuffle, which adaptive query execution (AQE) needs in order to split a skewed
    partition; a plain join would inherit the aggregate's partitioning and leave it unsplit.
    """
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def sources_fit_broadcast_threshold(rows: DataFrame) -> bool:
    """Return whether every source table of ``rows`` is within the auto-broadcast threshold.

    Sizes come from file listings, so no Spark job runs. A table of unknown size is treated as too large.
    """
    threshold = _broadcast_threshold(rows.sparkSession)
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        int(str(leaves.apply(i).stats().sizeInBytes())) <= threshold
        for i in range(leaves.size())
    )


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether broadcasting is enabled and the narrow, materialised ``rows`` are few enough to broadcast.

    Spark decides by the full source table size, ignoring filter selectivity and the size of the other side.
    """
    return (
        _broadcast_threshold(rows.sparkSession) >= 0
        and rows.count() <= _MAX_BROADCAST_ROWS
    )


def compute_salt_counts(
    rows: DataFrame, *keys: Sequence[str], weight: ColumnOrName | None = None
) -> DataFrame:
    """Return a single-row DataFrame with the number of salts that :func:`salted_join` uses for each key.

    A key gets salts in proportion to its share of the rows, or of their ``weight``: one for a rare
    key, and enough to cover every shuffle partition for a key that has all the rows. Keys are counted
    by hash bucket, so neither the aggregation nor its result grows with key cardinality.

    Pass the ``keys`` of several joins on the same rows to share one result between them.
    """
    spark = rows.sparkSession
    num_partitions = _shuffle_partitions(spark)
    num_buckets = num_partitions * _BUCKETS_PER_PARTITION
    empty_buckets = spark.range(num_buckets, numPartitions=1).selectExpr(
        "int(id) AS slot", "0 AS load"
    )
    buckets = F.explode(
        F.array(*(_hash_bucket(columns, num_partitions) for columns in keys))
    )
    weights = empty_buckets.union(
        rows.select(buckets, F.lit(1) if weight is None else weight)
    )
    proportional_salts = f"ceil(try_divide(slot.load, sum(load)) * {len(keys) * num_partitions * _SALTS_PER_PARTITION})"
    salts = f"transform(sort_array(collect_list(struct(slot, load))), slot -> int(least(slot.load, {proportional_salts})))"
    # The limit drops no rows. It lets Spark collect the buckets without an extra query stage.
    bucket_totals = (
        weights.groupBy("slot")
        .agg(F.sum("load").alias("load"))
        .orderBy("slot")
        .limit(num_buckets)
    )
    return bucket_totals.agg(F.expr(salts).alias("salts"))


def salted_join(
    rows: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    salts: Salts | None = None,
) -> DataFrame:
    """Perform an inner, left or semi join, salting the hot keys of ``rows`` across many tasks.

    AQE detects skew from a partition's input size, so it misses keys that only blow up during or
    after the join. Here each key's rows are hashed on the ``spread_by`` columns into as many salts as
    needed, and ``partners`` rows are replicated only for keys with more than one salt.

    Computing the salt counts takes an extra scan of the keys of ``rows``. If that is expensive, set
    ``salts`` to the :func:`compute_salt_counts` of a similarly skewed table, or to False if there are
    too few rows for skew to matter. Salting never changes the result.
    """
    if salts is False:
        return (
            join_matching_nulls(rows, partners, keys, how)
            if match_nulls
            else rows.join(partners, list(keys), how)
        )
    salts_per_bucket = (
        compute_salt_counts(rows, keys) if salts is None else salts
    ).scalar()
    # Equal values only hash equally if they have the same data type.
    typed_keys = [F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    num_salts = F.greatest(
        F.get(
            salts_per_bucket,
            _hash_bucket(typed_keys, _shuffle_partitions(rows.sparkSession)),
        ),
        F.lit(1),
    )
    # Keep the salt non-nullable, or Spark would push a null check into the scans and block them on the salt counts.
    salted = rows.withColumn(
        "salt", F.coalesce(F.pmod(F.hash(*spread_by), num_salts), F.lit(0))
    )
    replicated = partners.withColumn("salt", num_salts).withColumn(
        "salt", F.expr("explode(sequence(0, salt - 1))")
    )
    join = partial(join_matching_nulls, salted) if match_nulls else salted.join
    return join(replicated, [*keys, "salt"], how).drop("salt")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    salts: DataFrame | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add ``aggregates`` over all rows with the same ``keys``, like an unbounded window would.

    A window processes each group in a single task. This uses partial aggregation and joins the result
    back using ``salts``. ``rows`` is read more than once, so materialise it or wrap it in ``shared``.
    """
    if not aggregates:
        return rows
    aggregated = rows.groupBy(*keys).agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
    )
    return salted_join(rows, aggregated, keys, spread_by, match_nulls=True, salts=salts)


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _shuffle_partitions(spark: SparkSession) -> int:
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _hash_bucket(keys: Sequence[ColumnOrName], num_partitions: int) -> Column:
    return F.pmod(
        F.xxhash64(*keys), F.lit(num_partitions * _BUCKETS_PER_PARTITION)
    ).cast("int")
