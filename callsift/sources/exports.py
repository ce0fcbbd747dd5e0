"""Parse CSV exports of calls into validated records.

A file is split into records in one of two ways, neither of which shuffles its text. A small file
is read as a single value. A large file is read by many tasks in parallel, even though quoted
fields can span lines. Both ways produce the same records. In a compressed file of any size, a
byte-order mark is dropped and a trailing carriage return is treated as a line ending.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from callsift.functions import csv
from callsift.operators.joins import join_skewed
from callsift.schemas import EXPORT_FIELDS, FIELD_WIDTHS
from callsift.session import register_pickle_by_value
from callsift.sources.dataset import build_file_stream_reader
from callsift.sources.scratch import materialize

MAX_WHOLE_FILE_BYTES = 64 * 2**20
LINES_PER_CHUNK = 2000

# Spark decompresses files with these extensions, so their size is scaled by an assumed ratio.
COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
COMPRESSION_RATIO = 16

BYTE_ORDER_MARK = "\ufeff"

QUOTING_ERROR = "quoting"
RECORD_ERRORS = ("field_count", "bad_date", "too_long")

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


@dataclass(frozen=True)
class ExportFolder:
    """Reads all files under a folder and its subfolders as CSV with one header line.

    A file's ``file_id`` is a hash of its path. If the exporter numbers its files, set
    ``id_pattern`` to a regular expression whose first group captures that number from the path.
    The id then stays stable when the file is moved or re-uploaded.
    """

    spark: SparkSession
    path: str
    id_pattern: str | None = None

    def records(self) -> DataFrame:
        """Return the validated records of all files; see :func:`validate_records`."""
        text_df = self._reader().text(self.path, wholetext=True)
        return self._records(*self._files(text_df, self._listing()))

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream non-empty files as they arrive. Pass each micro-batch to :meth:`records_of`."""
        text_reader = build_file_stream_reader(self.spark, files_per_batch).schema(
            "value STRING"
        )
        binary_reader = (
            build_file_stream_reader(self.spark, files_per_batch)
            .format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
        )
        small_df, large_df = self._files(
            text_reader.text(self.path, wholetext=True), binary_reader.load(self.path)
        )
        return small_df.unionByName(large_df, allowMissingColumns=True)

    def empty_files(self) -> DataFrame:
        """Return zero-byte files in the micro-batch schema. Only a folder listing finds them."""
        listing_df = self._listing()
        paths = pa.table({"path": pa.array(listing_df.inputFiles(), pa.string())})
        all_files_df = self.spark.createDataFrame(paths).select(*self._identity("path"))
        empty_files_df = all_files_df.join(
            listing_df.select(*self._identity()), "file_path", "left_anti"
        )
        return empty_files_df.selectExpr(
            "*", "'' AS content", "string(NULL) AS large_path"
        )

    def records_of(self, batch_df: DataFrame) -> DataFrame:
        """Return the validated records of the files in a micro-batch."""
        batch_df = materialize(batch_df, "files")
        is_large = F.col("large_path").isNotNull()
        return self._records(batch_df.filter(~is_large), batch_df.filter(is_large))

    def _records(self, small_df: DataFrame, large_df: DataFrame) -> DataFrame:
        records_df = split_files(small_df)
        if paths := [path for (path,) in large_df.select("large_path").collect()]:
            records_df = records_df.unionByName(split_chunks(self._chunks(paths)))
        return validate_records(records_df)

    def _chunks(self, paths: list[str]) -> DataFrame:
        lines_df = self.spark.read.text(paths, lineSep="\n").select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("block"),
            F.when(~_is_compressed(), F.col("_metadata.file_size")).alias("size"),
            "value",
        )
        register_pickle_by_value()
        schema = "uri STRING, block BIGINT, size BIGINT, text STRING, part BIGINT"
        return lines_df.mapInArrow(_pack_lines, schema).select(
            *self._identity("uri"),
            F.struct("block", "part").alias("chunk"),
            "size",
            "text",
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("recursiveFileLookup", True)

    def _listing(self) -> DataFrame:
        return self._reader().format("binaryFile").load(self.path)

    def _files(
        self, text_df: DataFrame, listing_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the small files with their ``content`` and the large ones with ``large_path``."""
        normalized_text = F.concat(
            F.regexp_replace("value", rf"\A{BYTE_ORDER_MARK}", ""), F.lit("\n")
        )
        content = (
            F.when(_is_compressed(), normalized_text)
            .otherwise(F.col("value"))
            .alias("content")
        )
        small_df = text_df.filter(~_is_large()).select(*self._identity(), content)
        large_df = listing_df.filter(_is_large()).select(
            *self._identity(), F.expr("path AS large_path")
        )
        return small_df, large_df

    def _identity(self, uri_col: str = "_metadata.file_path") -> list[Column]:
        # Normalize the URI: Spark reports the same local path with either one slash or three.
        path = F.regexp_replace(uri_col, r"\A(\w+):///", "$1:/")
        file_id = F.xxhash64(path)
        if self.id_pattern:
            extracted_id = F.regexp_extract(path, self.id_pattern, 1).try_cast("bigint")
            file_id = F.coalesce(extracted_id, file_id)
        return [file_id.alias("file_id"), path.alias("file_path")]


def split_files(files_df: DataFrame) -> DataFrame:
    """Split each ``(file_id, file_path, content)`` into rows of ``record_no`` and ``record``.

    Each file's header is replaced by row 0, which carries the ``broken_quoting`` flag. A file with
    broken quoting has no other rows, because its record boundaries cannot be determined.
    """
    records = F.when(csv.has_valid_quoting("content"), csv.split_records("content"))
    # The appended sentinel gives a valid file with no header its row 0; otherwise it is dropped.
    exploded_df = files_df.select(
        "file_id",
        "file_path",
        F.posexplode_outer(F.array_append(records, "")).alias("position", "record"),
    )
    record_no = F.coalesce(F.col("position").cast("bigint"), F.lit(0))
    return exploded_df.filter((record_no == 0) | (F.col("record") != "")).select(
        "file_id",
        "file_path",
        record_no.alias("record_no"),
        F.when(record_no > 0, F.col("record")).alias("record"),
        F.col("position").isNull().alias("broken_quoting"),
    )


def split_chunks(chunks_df: DataFrame) -> DataFrame:
    """Like :func:`split_files`, for files given as whole lines of ``text``, ordered by ``chunk``.

    A chunk starts inside a quoted field if an odd number of quotes precedes it. Padding each open
    end with a quote lets it be parsed like a small file. Only per-chunk counts and the few records
    that cross a chunk boundary are shuffled.

    Reading line by line loses a leading byte-order mark and whether the last line is terminated.
    Both are inferred by comparing the bytes read with the file's ``size``, when that is known.
    """
    join_keys = ["file_path", "chunk"]
    file_window = Window.partitionBy("file_path")

    def sum_preceding(count_col: str) -> Column:
        return F.sum(count_col).over(file_window.orderBy("chunk")) - F.col(count_col)

    quote_count = F.octet_length("text") - F.octet_length(F.replace("text", F.lit('"')))
    chunk_stats = {"quotes": quote_count, "bytes": F.octet_length("text") + 1}
    chunks_df = materialize(chunks_df.withColumns(chunk_stats), "chunks")
    size_diff = F.coalesce(F.col("size") - F.sum("bytes").over(file_window), F.lit(0))
    is_first, is_last = (
        F.col("chunk") == agg_fn("chunk").over(file_window) for agg_fn in (F.min, F.max)
    )
    boundaries_df = chunks_df.select(
        *join_keys,
        F.when(is_first & (size_diff > 0), BYTE_ORDER_MARK).otherwise("").alias("mark"),
        F.when(is_last & size_diff.isin(-1, 2), "").otherwise("\n").alias("line_end"),
        (sum_preceding("quotes") % 2).cast("int").alias("open_start"),
        ((sum_preceding("quotes") + F.col("quotes")) % 2).cast("int").alias("open_end"),
    )
    padded_df = join_skewed(
        chunks_df, materialize(boundaries_df, "ends"), join_keys, join_keys
    ).withColumn(
        "text",
        F.expr(
            """repeat('"', open_start) || mark || text || line_end || repeat('"', open_end)"""
        ),
    )

    counts_df = padded_df.select(
        "file_id",
        *join_keys,
        "quotes",
        csv.has_valid_quoting("text").alias("is_sound"),
        (F.size(csv.split_records("text")) - F.col("open_start")).alias("n_started"),
    )
    has_broken_quoting = (F.sum("quotes").over(file_window) % 2 == 1) | ~F.bool_and(
        "is_sound"
    ).over(file_window)
    metadata_df = counts_df.withColumns(
        {"broken_quoting": has_broken_quoting, "n_before": sum_preceding("n_started")}
    )
    metadata_df = materialize(metadata_df, "offsets")

    offsets_df = metadata_df.filter(~F.col("broken_quoting")).select(
        *join_keys, "n_before"
    )
    records_df = _assemble_chunk_records(
        join_skewed(padded_df, offsets_df, join_keys, join_keys)
    )
    headers_df = metadata_df.select(
        "file_id", "file_path", "broken_quoting", F.lit(0).alias("record_no")
    )
    return (
        records_df.filter(F.col("record_no") > 0)
        .withColumn("broken_quoting", F.lit(False))
        .unionByName(headers_df.distinct(), allowMissingColumns=True)
    )


def validate_records(records_df: DataFrame) -> DataFrame:
    """Add each record's ``reject_reason`` and, for valid records, the seven typed fields.

    The reason is the first error in :data:`RECORD_ERRORS` that applies. Row 0 of a file has no
    fields, and its reason is ``quoting`` if the file's quoting is broken.
    """
    raw_fields_df = records_df.withColumn(
        "_fields", csv.split_fields("record")
    ).withColumns(
        {
            name: csv.unquote_field(F.get("_fields", i))
            for i, name in enumerate(EXPORT_FIELDS)
        }
    )
    parsed_date = csv.parse_iso_date(F.col("date_created"))
    excess_length = F.greatest(
        *(F.length(name) - width for name, width in FIELD_WIDTHS.items())
    )
    reason = (
        F.when(F.col("record_no") == 0, F.when(F.col("broken_quoting"), QUOTING_ERROR))
        .when(F.size("_fields") != len(EXPORT_FIELDS), "field_count")
        .when(F.col("date_created").isNotNull() & parsed_date.isNull(), "bad_date")
        .when(excess_length > 0, "too_long")
    )
    typed_cols = {name: F.col(name) for name in EXPORT_FIELDS} | {
        "date_created": parsed_date
    }
    is_valid = F.col("reject_reason").isNull()
    return (
        raw_fields_df.withColumn("reject_reason", reason)
        .withColumns(
            {name: F.when(is_valid, value) for name, value in typed_cols.items()}
        )
        .drop("_fields", "broken_quoting")
    )


def build_file_report(records_df: DataFrame) -> DataFrame:
    """Summarize validated records per file: counts by error type and whether it is loadable."""
    reason = F.col("reject_reason")
    has_broken_quoting = F.bool_or(reason.eqNullSafe(QUOTING_ERROR))
    counts = {"n_records": F.count_if(F.col("record_no") > 0)} | {
        f"n_{error}": F.count_if(reason == error) for error in RECORD_ERRORS
    }
    return records_df.groupBy("file_id", "file_path").agg(
        has_broken_quoting.alias("broken_quoting"),
        *(
            F.when(~has_broken_quoting, count).alias(name)
            for name, count in counts.items()
        ),
        F.bool_and(reason.isNull()).alias("loadable"),
    )


def _is_compressed() -> Column:
    return F.col("_metadata.file_name").rlike(COMPRESSED_FILE_PATTERN)


def _is_large() -> Column:
    size_factor = F.when(_is_compressed(), COMPRESSION_RATIO).otherwise(1)
    return F.col("_metadata.file_size") * size_factor > MAX_WHOLE_FILE_BYTES


def _pack_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate adjacent lines into chunks within a partition, avoiding a ``groupBy`` shuffle."""
    slices = (
        pa.table(batch.slice(start, LINES_PER_CHUNK))
        for batch in batches
        for start in range(0, len(batch), LINES_PER_CHUNK)
    )
    for part, lines in enumerate(slices):
        group_keys = ["uri", "block", "size"]
        blocks = lines.group_by(group_keys, use_threads=False).aggregate(
            [("value", "list")]
        )
        text = pc.binary_join(
            blocks["value_list"], pa.scalar("\n", lines["value"].type)
        )
        chunks = blocks.select(group_keys).append_column("text", text)
        yield from chunks.append_column(
            "part", pa.repeat(part, len(blocks))
        ).to_batches()


def _assemble_chunk_records(padded_df: DataFrame) -> DataFrame:
    """Number the records of quote-padded chunks and reassemble those that span chunks."""
    position = F.col("position")
    fragment = F.col("piece")
    split_df = padded_df.withColumn("pieces", csv.split_records("text"))
    split_df = split_df.withColumn("last", F.size("pieces") - 1)
    left_padding = F.when(position == 0, F.col("open_start")).otherwise(0)
    right_padding = F.when(position == F.col("last"), F.col("open_end")).otherwise(0)
    fragments_df = split_df.select(
        "*", F.posexplode_outer("pieces").alias("position", "piece")
    ).select(
        "file_id",
        "file_path",
        "chunk",
        (F.col("n_before") + position - F.col("open_start")).alias("record_no"),
        fragment.substr(
            left_padding + 1, F.length(fragment) - left_padding - right_padding
        ).alias("record"),
        (left_padding + right_padding == 0).alias("is_whole"),
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("chunk", "record")))[
        "record"
    ]
    reassembled_df = (
        fragments_df.filter(~F.col("is_whole"))
        .groupBy("file_id", "file_path", "record_no")
        .agg(F.array_join(sorted_fragments, "").alias("record"))
    )
    return (
        fragments_df.filter("is_whole")
        .select(*reassembled_df.columns)
        .union(reassembled_df)
    )
