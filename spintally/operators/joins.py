"""Join and union helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally.session import shuffle_partitions

_KEY_HASH = "_key_hash"
_SALT = "_salt"
_WORD = "_word"
_BITS = "_bits"

# Maximum number of keys to salt. At this limit, each unsalted key holds less than 0.1% of the rows.
_MAX_SALTED_KEYS = 1000

# Session config key and default for the broadcast row limit. Assumes rows of a few numeric columns.
MAX_BROADCAST_ROWS = "spark.spintally.maxBroadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000

# At this many keys per 64-bit word, the Bloom filter's false positive rate is still below 50%.
_MAX_KEYS_PER_WORD = 32


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup with one row per key.

    Adaptive query execution (AQE) splits a skewed partition across tasks only if both sides come
    directly from the join's own shuffle. A lookup that was just aggregated by the join key is not
    reshuffled, which silently disables skew handling. Adding a hash of the key to the join columns
    forces both sides to shuffle. Spark still broadcasts the lookup if its measured size is small.
    """
    row_types = dict(rows.dtypes)
    lookup_types = dict(lookup.dtypes)
    mismatched_columns = [
        column for column in key if row_types[column] != lookup_types[column]
    ]
    if mismatched_columns:
        raise TypeError(
            f"join columns {mismatched_columns} must have the same type on both sides"
        )
    key_hash = F.xxhash64(*key)
    joined = rows.withColumn(_KEY_HASH, key_hash).join(
        lookup.withColumn(_KEY_HASH, key_hash), [*key, _KEY_HASH], how
    )
    return joined.drop(_KEY_HASH)


def join_salted(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `join_lookup` with salted hot keys, for materialized rows that may contain many exact duplicates.

    Duplicates compress so well that AQE, which measures bytes, misses the skew. A first pass over the
    key columns finds every key with more than one task's share of the rows. Those keys are salted by
    input partition to preserve their distribution, and their lookup rows are replicated for each salt.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    key_hash = F.xxhash64(*key)
    hot_keys = rows.select(key_hash.alias(_KEY_HASH)).freqItems(
        [_KEY_HASH], 1 / min(num_partitions, _MAX_SALTED_KEYS)
    )
    num_salts = F.when(key_hash.isin(hot_keys.first()[0]), num_partitions).otherwise(1)
    # Unlike a random salt, the input partition ID is stable across task retries.
    salted_rows = rows.withColumn(_SALT, F.pmod(F.spark_partition_id(), num_salts))
    replicated_lookup = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_lookup(salted_rows, replicated_lookup, [*key, _SALT], how).drop(_SALT)


def join_sieved(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    join: Callable[..., DataFrame] = join_lookup,
) -> DataFrame:
    """Join with a Bloom prefilter, for wide rows that mostly have no match in a materialized lookup.

    A Bloom filter of the lookup keys, with its word count capped at the broadcast limit, excludes most
    unmatched rows from the shuffle. Left and anti joins scan `rows` a second time to add them back. The
    filter is skipped if the lookup would saturate it. The remaining rows are joined using `join`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a sieved join cannot be of the kind {how!r}")
    num_words = get_broadcast_limit(rows.sparkSession)
    key_hash = F.xxhash64(*key)
    if not 0 < lookup.count() <= num_words * _MAX_KEYS_PER_WORD:
        return join(rows, lookup, key, how)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(num_words))
    mask = _bit_mask(key_hash, 0).bitwiseOR(_bit_mask(key_hash, 6))
    bloom_filter = lookup.groupBy(word_index.alias(_WORD)).agg(
        F.bit_or(mask).alias(_BITS)
    )
    probed = rows.withColumn(_WORD, word_index).join(
        F.broadcast(bloom_filter), _WORD, "left"
    )
    might_match = F.col(_BITS).bitwiseAND(mask).eqNullSafe(mask)
    joined = join(probed.filter(might_match).drop(_WORD, _BITS), lookup, key, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        probed.filter(~might_match).drop(_WORD, _BITS), allowMissingColumns=True
    )


def _bit_mask(key_hash: Column, offset: int) -> Column:
    """Return a 64-bit mask with one bit set, selected by the six hash bits starting at `offset`."""
    bit_index = F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BROADCAST_ROWS, str(_DEFAULT_BROADCAST_ROWS)))


def broadcast_join_if_small(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    entries: Column | None = None,
    otherwise: Callable[..., DataFrame] = join_lookup,
) -> DataFrame:
    """Join a large or wide DataFrame to a narrow, materialized lookup, broadcasting it if within the row limit.

    AQE would only detect a small lookup after shuffling `rows`. For lookups with array columns, `entries`
    gives the number of rows that each row counts as. Above the limit, the join falls back to `otherwise`.
    """
    lookup_size = (
        lookup.count()
        if entries is None
        else lookup.agg(F.sum(entries)).first()[0] or 0
    )
    if lookup_size <= get_broadcast_limit(rows.sparkSession):
        return rows.join(F.broadcast(lookup), list(key), how)
    return otherwise(rows, lookup, key, how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. They must have the same columns, in any order."""
    return reduce(DataFrame.unionByName, dfs)
