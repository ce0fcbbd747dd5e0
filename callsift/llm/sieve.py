"""Bloom filter that isolates the rows a join may affect, so the rest of a corpus avoids a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words, which keeps it small enough to broadcast.
FILTER_WORDS = 2**20

# The high bits of a key's hash select three bits within its word.
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(lot, {shift}) & 63))" for shift in (58, 52, 46)
)


def split_by_bloom_filter(
    rows: DataFrame, key: Column, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` is definitely not in ``lookup_keys``, and possible matches.

    ``lookup_keys`` must have a single column of the key's type. Every row appears in exactly one
    output with its columns unchanged, and null keys never match. Beyond roughly ten million keys
    the filter saturates, which only adds false positives to the second output.
    """
    word_index = F.pmod("lot", F.lit(FILTER_WORDS)).alias("word")
    bit_mask = F.expr(_BLOOM_MASK_SQL)
    lookup_hashes = lookup_keys.toDF("key").select(F.xxhash64("key").alias("lot"))
    bloom_filter = lookup_hashes.groupBy(word_index).agg(
        F.bit_or(bit_mask).alias("marks")
    )

    key_hash = F.when(key.isNotNull(), F.xxhash64(key)).alias("lot")
    probes = rows.select(F.struct("*").alias("row"), key_hash).select("*", word_index)
    joined = probes.join(F.broadcast(bloom_filter), "word", "left")
    might_match = (F.col("marks").bitwiseAND(bit_mask) == bit_mask).eqNullSafe(True)
    return joined.filter(~might_match).select("row.*"), joined.filter(
        might_match
    ).select("row.*")
