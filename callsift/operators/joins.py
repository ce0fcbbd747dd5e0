"""Skew-tolerant joins for data with hot keys, which is always the case when joining on words."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 2**20

# For larger tables, broadcast only the rows for this many most frequent keys, if they fit.
COMMON_KEYS = 20_000

# Otherwise, salt the HOT_KEYS most frequent keys with N_SALTS salt values each.
HOT_KEYS = 1000
N_SALTS = 256

# When hot keys cannot be counted up front, salt all keys, adding one salt per this many cores.
CORES_PER_SALT = 32

MAX_KEY_RANGES = 16
_N_KEY_BINS = 4096


def json_size_bytes(table: DataFrame) -> int:
    """Return the size of a table in bytes when serialized as JSON."""
    return table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table's measured size is within the broadcast threshold."""
    return json_size_bytes(table) <= MAX_BROADCAST_BYTES


def prune_by_key_range(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to the key ranges in ``rows``, enabling Parquet min/max data skipping.

    The integer keys of ``rows`` are covered by up to :data:`MAX_KEY_RANGES` ranges, split at the
    widest gaps, so a single late-arriving key does not force a scan of all the history after it.
    """
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return table.limit(0)
    bin_id = F.call_function(
        "div", F.col(key), F.lit((max_key - min_key) // _N_KEY_BINS + 1)
    )
    bins = rows.groupBy(bin_id.alias("cell")).agg(F.min(key), F.max(key)).dropna()
    bin_ranges = sorted(row[1:] for row in bins.collect())
    gaps = [(left[1], right[0]) for left, right in pairwise(bin_ranges)]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_KEY_RANGES - 1]
    bounds = sorted(
        [min_key, max_key, *(bound for gap in widest_gaps for bound in gap)]
    )
    predicates = [
        F.col(key).between(low, high) for low, high in zip(bounds[::2], bounds[1::2])
    ]
    return table.filter(reduce(or_, predicates))


def join_skewed(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join large, skewed ``rows`` to a ``table`` that has few rows per key.

    ``table`` is broadcast if its measured size allows. Otherwise only its rows for the most
    frequent keys are broadcast, so that only rows with rare keys are shuffled. If that subset is
    still too large, the hottest keys are salted with a hash of the ``salt_cols`` of ``rows``.

    Both inputs may be scanned several times, so they should be materialized or cheap to recompute.
    """
    keys = list(keys)
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), keys, how)

    # Equal values of different numeric types match in a join, so cast them to get equal hashes.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in keys)
    )
    by_count = (F.desc("count"), "_key")
    counts = rows.groupBy(key_hash.alias("_key")).count()
    top_key_counts = materialize(counts.orderBy(*by_count).limit(COMMON_KEYS), "keys")
    top_keys = F.broadcast(top_key_counts.select("_key"))
    join_cond = key_hash == F.col("_key")
    top_entries = materialize(table.join(top_keys, join_cond, "left_semi"), "head")
    if is_broadcastable(top_entries):
        broadcast_joined = rows.join(top_keys, join_cond, "left_semi").join(
            F.broadcast(top_entries), keys, how
        )
        shuffle_joined = rows.join(top_keys, join_cond, "left_anti").join(
            table, keys, how
        )
        return broadcast_joined.unionByName(shuffle_joined)

    hot_keys = [row["_key"] for row in top_key_counts.orderBy(*by_count).take(HOT_KEYS)]
    n_salts = F.when(key_hash.isin(hot_keys), N_SALTS).otherwise(1)
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash(*salt_cols), n_salts))
    salted_table = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(salted_table, [*keys, "_salt"], how).drop("_salt")


def join_in_one_pass(
    rows: DataFrame, table: DataFrame, key: str, hash_col: str
) -> DataFrame:
    """Left join ``rows``, which are scanned once and may be a stream, to a materialized ``table``.

    ``table`` is broadcast if its measured size allows. Otherwise all keys are salted using
    ``hash_col``, a column of hashes in ``rows``. Rows with a null key never match, so they use the
    full hash as their salt to spread them across partitions.
    """
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), key, "left")
    n_cores = table.sparkSession.sparkContext.defaultParallelism
    n_salts = F.lit(min(2 + n_cores // CORES_PER_SALT, N_SALTS)).cast("long")
    salt = F.when(F.col(key).isNotNull(), F.pmod(hash_col, n_salts)).otherwise(
        F.col(hash_col)
    )
    salted_table = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    joined = rows.withColumn("_salt", salt).join(
        salted_table.hint("merge"), [key, "_salt"], "left"
    )
    return joined.drop("_salt")
