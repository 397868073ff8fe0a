"""Skew-tolerant joins between a large fact table and a lookup table."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    last,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from salesflow.settings import shuffle_partitions

_SALT = "_salt"
_DETAIL_SALT = "_detail_salt"

# Caps the number of hot keys at about 10,000. Adaptive query execution (AQE) handles milder skew.
_MIN_HOT_SHARE = 1e-4
# Keep each split of a hot key smaller than a partition, since several may hash to the same one.
_SPLITS_PER_PARTITION = 4
# Expected size of a hash bucket with no hot key, as a fraction of the hot threshold.
_COLD_BUCKET_FILL = 1 / 8


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within spark.sql.autoBroadcastJoinThreshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    even_keys: bool = False,
) -> DataFrame:
    """Equi-join facts to a lookup table using a left, inner, left_semi or left_anti join.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled and hot
    keys are salted across partitions. Detecting them takes an extra scan of the join keys, so
    `facts` should be cheap to re-read. Set `even_keys` to skip that scan when the keys cannot be
    skewed, for example when `facts` has one row per key.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    is_filter_join = how in ("left_semi", "left_anti")
    if is_filter_join:
        lookup = lookup.select(*keys)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    if is_filter_join:
        lookup = lookup.distinct()
    if even_keys:
        return facts.join(lookup, list(keys), how)
    facts, lookup, salted_keys = _salt_hot_keys(facts, lookup, keys)
    return facts.join(lookup, salted_keys, how).drop(_SALT)


@dataclass(frozen=True, eq=False)
class HotKeys:
    """Precomputed salt counts for hot keys, reusable across joins on subsets of the same facts.

    These affect partitioning only, never the join result. A key that is hot only within a subset
    has fewer rows than one partition of the full dataset and is left to AQE.
    """

    fact_pieces: Column | None = None
    detail_pieces: Column | None = None

    def lookup_join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Run `lookup_join` without rescanning the facts for hot keys."""
        facts, lookup, salted_keys = _apply_salt(
            facts, lookup, keys, self.fact_pieces, _SALT
        )
        return lookup_join(facts, lookup, salted_keys, how, even_keys=True).drop(_SALT)


def find_lookup_hot_keys(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> HotKeys:
    """Detect hot keys for a `lookup_join`, skipping the scan if `lookup` can be broadcast."""
    if fits_broadcast(lookup):
        return HotKeys()
    num_buckets = ceil(1 / (_hot_share_threshold(facts) * _COLD_BUCKET_FILL))
    return HotKeys(
        _hot_group_salt_count(facts, pmod(xxhash64(*keys), lit(num_buckets)))
    )


def find_expanding_hot_keys(df: DataFrame, details: DataFrame, key: str) -> HotKeys:
    """Detect hot keys on both sides of an `expanding_join`."""
    details = details.dropna(subset=key)
    if fits_broadcast(details):
        return HotKeys()
    salt_count = _hot_group_salt_count(details, col(key))
    details, df, keys = _apply_salt(details, df, [key], salt_count, _DETAIL_SALT)
    return HotKeys(find_lookup_hot_keys(df, details, keys).fact_pieces, salt_count)


def expanding_join(
    df: DataFrame,
    details: DataFrame,
    key: str,
    *,
    one_row_per_key: bool = False,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left-join `df` to all matching `details` on an integer key that may be skewed on either side.

    AQE cannot split the right side of a left join. Unless `details` can be broadcast, its hot keys
    are salted and the matching rows of `df` are replicated for each salt value.
    `one_row_per_key` skips hot key detection on `df`. Passing `hot_keys` from
    `find_expanding_hot_keys` skips it on both sides.
    """
    details = details.dropna(subset=key)
    if fits_broadcast(details):
        return df.join(broadcast(details), key, "left")
    details = details.withColumn("_matched", lit(True))
    if hot_keys is None:
        salt_count = _hot_group_salt_count(details, col(key))
        join_fn = DataFrame.join if one_row_per_key else lookup_join
    else:
        salt_count = hot_keys.detail_pieces
        join_fn = hot_keys.lookup_join
    details, df, keys = _apply_salt(details, df, [key], salt_count, _DETAIL_SALT)
    joined = join_fn(df, details, keys, "left")
    if _DETAIL_SALT in keys:
        # A hot key matches under at least one salt value, so unmatched replicas can be dropped.
        joined = joined.filter(col("_matched") | (col(_DETAIL_SALT) == 0))
    return joined.drop(_DETAIL_SALT, "_matched")


def prefilter(df: DataFrame, filter_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join `df` to the keys of `filter_df` if they can be broadcast; otherwise return `df`.

    Use before a step that ignores unmatched rows anyway, so that a small batch never causes a
    large table to be shuffled.
    """
    filter_df = filter_df.select(*keys)
    if not fits_broadcast(filter_df):
        return df
    return df.join(broadcast(filter_df), list(keys), "left_semi")


def as_of_join(
    facts: DataFrame, changes: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add `value_col` to each fact from its key's latest change at or before the fact's time.

    `changes` must have at most one row per key and time. A change with a null time applies from the
    beginning, and facts with a null time match only such changes. Facts are never duplicated: both
    sides are unioned and sorted in one shuffle, and the latest change is forward-filled.
    """
    changes = changes.filter(col(key).isNotNull()).select(
        key, time_col, struct(value_col).alias("_new")
    )
    facts, changes, salted_keys = _salt_hot_keys(facts, changes, [key])
    fill_window = (
        Window.partitionBy(*salted_keys)
        .orderBy(time_col, col("_new").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        facts.unionByName(changes, allowMissingColumns=True)
        .withColumn(
            value_col, last("_new", ignorenulls=True).over(fill_window)[value_col]
        )
        .filter(col("_new").isNull())
        .drop("_new", _SALT)
    )


def _salt_hot_keys(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hash buckets that contain a hot key using `_apply_salt`.

    Counting buckets instead of keys bounds each task's shuffle output at any key cardinality.
    """
    bucket = pmod(
        xxhash64(*keys),
        lit(ceil(1 / (_hot_share_threshold(facts) * _COLD_BUCKET_FILL))),
    )
    return _apply_salt(facts, lookup, keys, _hot_group_salt_count(facts, bucket), _SALT)


def _apply_salt(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_count: Column | None,
    salt_col: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot facts and replicate their lookup rows; return both sides and the new join keys.

    Rows with a non-null `salt_count` get salt values starting at 1. All other rows get 0.
    """
    if salt_count is None:
        return facts, lookup, list(keys)
    # Derive the salt from the input partition ID. Unlike a random number it is stable across task
    # retries, and unlike a row hash it also distributes duplicate rows.
    fact_salt = coalesce(spark_partition_id() % salt_count + 1, lit(0))
    lookup_salts = coalesce(sequence(lit(1), salt_count), lit([0]))
    return (
        facts.withColumn(salt_col, fact_salt),
        lookup.withColumn(salt_col, explode(lookup_salts)),
        [*keys, salt_col],
    )


def _hot_share_threshold(df: DataFrame) -> float:
    return max(0.5 / shuffle_partitions(df.sparkSession), _MIN_HOT_SHARE)


def _hot_group_salt_count(df: DataFrame, group: Column) -> Column | None:
    """Build a salt count expression for each non-null `group`, based on its share of the rows.

    The expression is null for groups that are not hot. Returns None if no group is hot. Groups are
    counted with a distributed aggregation, and only hot ones are collected to the driver. Salt
    counts are rounded up to powers of two to keep the expression short.
    """
    counts = df.groupBy(group.alias("group")).count()
    shares = counts.select("group", col("count") / counts.agg(F.sum("count")).scalar())
    groups_by_salt_count = defaultdict(list)
    for row in (
        shares.toDF("group", "share")
        .filter(col("share") >= _hot_share_threshold(df))
        .collect()
    ):
        target_splits = (
            _SPLITS_PER_PARTITION * shuffle_partitions(df.sparkSession) * row.share
        )
        groups_by_salt_count[2 ** ceil(log2(target_splits))].append(row.group)
    if not groups_by_salt_count:
        return None
    return coalesce(
        *(when(group.isin(groups_by_salt_count[n]), n) for n in groups_by_salt_count)
    )
