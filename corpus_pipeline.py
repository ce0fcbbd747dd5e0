"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact, tokenize.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages
except the last preserve the input schema. Null text is treated as empty, tables may be empty, and
extra columns pass through unchanged unless a stage documents that it sets them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm import bpe
from callsift.llm.decontamination import drop_contaminated
from callsift.llm.near_duplicates import drop_near_duplicates
from callsift.llm.pii import redact
from callsift.llm.quality import fit_quality_model
from callsift.llm.tables import read_table
from callsift.sources.dataset import rebalance_scan
from callsift.sources.scratch import ScratchSteps, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality model trained on ``labels``. Keep all rows if a class is missing."""
    docs = rebalance_scan(docs)
    return fit_quality_model(docs, read_table(spark, sf_dir, "labels")).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one lowest-id row per near-duplicate cluster, plus all rows with no id or no words."""
    return drop_near_duplicates(rebalance_scan(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a passage from the ``benchmark`` table."""
    return drop_contaminated(
        rebalance_scan(docs), read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and set ``n_chars`` to the new length. No rows are dropped."""
    return redact(rebalance_scan(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode the text and set ``token_ids`` and ``n_tokens``. No rows are dropped."""
    encoded_df = bpe.encode(
        rebalance_scan(docs), bpe.serialize_model(bpe.read_vocabulary())
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = ScratchSteps(spark)
    for name, stage in STAGES:
        with scratch.step():
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
