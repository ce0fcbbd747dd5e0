"""Key-value lookups for the tokens of each text.

Exploding texts into tokens, joining and regrouping shuffles the whole corpus once per lookup table.
Tables whose measured size is small are therefore inlined in the query plan as literals and looked
up map-side. Larger tables fall back to the join. Both strategies accept the same inputs, including
streams, return the same results, and never materialize the texts.
"""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from callsift.functions.arrays import transform_sql, group_by_key
from callsift.operators.columns import compute_once
from callsift.operators.joins import join_in_one_pass
from callsift.sources.scratch import materialize

MAX_INLINE_ENTRIES = 200_000
MAX_INLINE_BYTES = 16 * 2**20

# Inline literals are serialized as JSON, and the JSON parser limits key length.
MAX_INLINE_KEY_BYTES = 10_000

_BUCKETS_PER_ROW = 64


class Lookup(ABC):
    """Maps unique, non-null ``key`` strings to a non-null ``value``, for use in column expressions.

    Spark map lookups are linear scans, so both implementations hash-bucket their keys into many
    small maps. For example::

        lookup.compute(rows, words, english=F.transform(words, lookup.get))
    """

    @staticmethod
    def of(entries: DataFrame) -> Lookup:
        """Create an inline or join-based lookup, depending on the size of ``entries``."""
        too_large_sql = (
            f"count(*) > {MAX_INLINE_ENTRIES} OR sum(octet_length(entry)) > {MAX_INLINE_BYTES} "
            f"OR max(octet_length(key)) > {MAX_INLINE_KEY_BYTES}"
        )
        entry_sql = (
            "to_json(array(string(hash(key)), key, to_json(array(value)))) AS entry"
        )
        [(entries_json,)] = (
            entries.selectExpr("key", entry_sql)
            .limit(MAX_INLINE_ENTRIES + 1)
            .selectExpr(
                f"if({too_large_sql}, NULL, array_join(collect_list(entry), ',')) AS listed"
            )
            .collect()
        )
        if entries_json is None:
            return JoinedLookup(materialize(entries, "lookup"))
        return InlineLookup(
            json.loads(f"[{entries_json}]"), entries.schema["value"].dataType
        )

    @abstractmethod
    def bind(self, rows: DataFrame, keys: Column) -> DataFrame:
        """Prepare ``rows`` for lookups of each row's ``keys`` array. May add a helper column."""

    @abstractmethod
    def code(self, key: Column) -> Column:
        """Return the key's value as a code that is cheap to compare, or null if not found."""

    @abstractmethod
    def decode(self, code: Column) -> Column:
        """Return the value for a code."""

    def get(self, key: Column) -> Column:
        """Return the key's value, or null if not found."""
        return self.decode(self.code(key))

    def compute(self, rows: DataFrame, keys: Column, **columns: Column) -> DataFrame:
        """Add ``columns``, whose expressions look up elements of the ``keys`` array."""
        computed = compute_once(self.bind(rows, keys), **columns)
        return computed.drop(*set(computed.columns).difference(rows.columns, columns))


class InlineLookup(Lookup):
    """A small lookup table inlined as a literal, which avoids a shuffle.

    Each entry holds Spark's hash of the key, the key, and the value as a single-element JSON array.
    """

    def __init__(self, entries: list[list[str]], value_type: DataType):
        # One key per bucket is fastest to search; large tables use fewer buckets per key, which
        # are faster to send to executors.
        buckets = [
            {} for _ in range(max(min(len(entries), 2048), len(entries) // 4, 1))
        ]
        codes: dict[str, int] = {}
        for key_hash, key, value_json in entries:
            code = codes.setdefault(value_json[1:-1], len(codes))
            buckets[int(key_hash) % len(buckets)][key] = code
        self._n_buckets = F.lit(len(buckets))
        buckets_json = json.dumps([bucket or None for bucket in buckets])
        self._buckets = _json_literal(buckets_json, "array<map<string,int>>")
        self._values = _json_literal(f"[{','.join(codes)}]", ArrayType(value_type))

    def bind(self, rows: DataFrame, keys: Column) -> DataFrame:
        return rows

    def code(self, key: Column) -> Column:
        return F.get(self._buckets, F.pmod(F.hash(key), self._n_buckets))[key]

    def decode(self, code: Column) -> Column:
        return F.get(self._values, code)


class JoinedLookup(Lookup):
    """A lookup table of any size, using a join to attach only the entries each row needs.

    Each row is exploded into one record for the row itself and one per key. All records go through
    the join and are regrouped by row hash (the ``ticket`` column), so the input is read only once.
    """

    def __init__(self, entries: DataFrame):
        self._entries = entries.select("key", "value")
        self._column = f"_entries_{uuid.uuid4().hex}"

    def bind(self, rows: DataFrame, keys: Column) -> DataFrame:
        joined = join_in_one_pass(
            _explode_lookup_keys(rows, keys), self._entries, "key", "ticket"
        )
        entry = F.struct(self._bucket(F.col("key")).alias("bucket"), "key", "value")
        is_matched = F.col("value").isNotNull()
        records = joined.filter(is_matched | F.col("row").isNotNull()).select(
            "ticket", "row", F.when(is_matched, entry).alias("entry")
        )
        grouped = (
            _collect_entries_streaming(records)
            if rows.isStreaming
            else _collect_entries(records)
        )

        buckets = F.transform(
            group_by_key(F.col("entries"), lambda e: e["bucket"]), F.array_distinct
        )
        maps = transform_sql(
            buckets,
            "b -> struct(b[0].bucket AS n, map_from_arrays(b.key, b.value) AS m)",
        )
        bound = compute_once(grouped, **{self._column: F.map_from_entries(maps)})
        return bound.select("row.*", self._column)

    def code(self, key: Column) -> Column:
        return F.col(self._column)[self._bucket(key)][key]

    def decode(self, code: Column) -> Column:
        return code

    @staticmethod
    def _bucket(key: Column) -> Column:
        return F.pmod(F.hash(key), F.lit(_BUCKETS_PER_ROW))


def _json_literal(json_text: str, schema: ArrayType | str) -> Column:
    """Build a nested literal from JSON, which Catalyst parses once during constant folding."""
    return F.from_json(F.lit(json_text), schema, {"mode": "FAILFAST"})


def _explode_lookup_keys(rows: DataFrame, keys: Column) -> DataFrame:
    """Explode each row into one record with the full ``row`` and one per distinct ``key``.

    The records share a row hash, ``ticket``. Collisions are safe, since extra entries from other
    rows do not affect lookups. Unlike generated IDs, the hash is stable across task retries, and
    duplicate rows share a hash only within the same partition.
    """
    row = F.struct("*")
    row_hash = F.xxhash64(F.spark_partition_id(), F.to_json(row))
    keys = F.array_union(
        F.array(F.lit(None).cast("string")), F.coalesce(keys, F.array())
    )
    hashed = rows.select(row_hash.alias("ticket"), row.alias("row"), keys.alias("keys"))
    records = hashed.select("ticket", "row", F.explode_outer("keys").alias("key"))
    return records.withColumn("row", F.when(F.col("key").isNull(), F.col("row")))


def _collect_entries(records: DataFrame) -> DataFrame:
    """Return each ``row`` with the ``entries`` for its row hash, which precede it in the window."""
    is_row = F.col("row").isNotNull()
    window = Window.partitionBy("ticket").orderBy(is_row.cast("long"))
    entries = F.collect_set("entry").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return records.select("row", entries.alias("entries")).filter(is_row)


def _collect_entries_streaming(records: DataFrame) -> DataFrame:
    """Streaming version of :func:`_collect_entries`.

    Uses a grouped map, which is the only stateless way to regroup a stream.
    """
    names = ("row", "entry")

    def collect_group(group: pa.Table) -> pa.Table:
        arrays = [group[name].combine_chunks().drop_null() for name in names]
        return pa.table(
            [pa.ListArray.from_arrays([0, len(arr)], arr) for arr in arrays], names
        )

    output_schema = records.select([F.array(name).alias(name) for name in names]).schema
    grouped = records.groupBy("ticket").applyInArrow(collect_group, output_schema)
    return grouped.select(
        F.explode("row").alias("row"), F.col("entry").alias("entries")
    )
