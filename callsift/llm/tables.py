"""Schemas and a reader for the tables in a corpus directory, each stored as ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a full corpus table, expected to have at least its columns in :data:`CORPUS_SCHEMAS`."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")
