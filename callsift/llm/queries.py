"""Predefined queries that each apply one operator to a full table in a corpus directory."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm import bpe, pii, search
from callsift.llm.batches import to_struct_array, map_text_batches, broadcast_with_code
from callsift.llm.decontamination import find_contamination
from callsift.llm.language_model import fit_language_model
from callsift.llm.main_text import extract_main_text, fit_weights
from callsift.llm.near_duplicates import find_near_duplicates
from callsift.llm.quality import fit_quality_model
from callsift.llm.tables import read_table
from callsift.sources.dataset import rebalance_scan
from callsift.sources.scratch import materialize


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return find_near_duplicates(_read_documents(spark, corpus_dir))


def token_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = _read_documents(spark, corpus_dir)
    tokenizer = broadcast_with_code(
        docs, bpe.Tokenizer(bpe.serialize_model(bpe.read_vocabulary()))
    )

    def compute_digests(texts: pa.Array) -> pa.Array:
        token_ids = tokenizer.value.encode(texts)
        decoded = tokenizer.value.decode(token_ids)
        return to_struct_array(
            n_tokens=token_ids.value_lengths().cast(pa.int64()),
            ids_sha256=[
                sha256(row.values.to_numpy().astype("<u4")).hexdigest()
                for row in token_ids
            ],
            decoded_sha256=[sha256(row).hexdigest() for row in decoded.to_pylist()],
        )

    digests = map_text_batches(
        compute_digests,
        "text",
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
    return docs.select("doc_id", digests.alias("found")).select("doc_id", "found.*")


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with one third of the labels held out."""
    docs = _read_documents(spark, corpus_dir)
    is_held_out = _assign_fold(3) == 1
    model = fit_quality_model(
        docs, read_table(spark, corpus_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages that mark up their article."""
    pages = rebalance_scan(read_table(spark, corpus_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages, fit_weights(pages)).select(
        "page_id", "url", "text", n_chars
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with one seventh held out."""
    docs = _read_documents(spark, corpus_dir)
    is_held_out = _assign_fold(7) == 2
    model = fit_language_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return counts and a digest of each document's unobfuscated PII, along with all its PII spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_plain_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return pii.find_pii(_read_documents(spark, corpus_dir)).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in pii.PII_DETECTORS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_overlaps(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark passage, and the matching item."""
    return find_contamination(
        _read_documents(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 20 embeddings by inner product for each id that is divisible by 20."""
    vectors = materialize(
        search.quantize(read_table(spark, corpus_dir, "embeddings")), "vectors"
    )
    neighbors = search.search(
        search.build_index(vectors), vectors.filter(F.col("id") % 20 == 0)
    )
    return neighbors.withColumnRenamed("id", "vec_id")


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return rebalance_scan(read_table(spark, corpus_dir, "documents"))


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
