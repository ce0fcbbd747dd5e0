"""All documents in these tests, including the low-quality text and email address, are synthetic."""

import corpus_pipeline
from callsift.llm import bpe
from callsift.llm.tables import read_table
from callsift.sources.scratch import materialize
from tests.llm.support import random_words, write_corpus


def make_text(seed, num_words=60):
    return " ".join(random_words(num_words, seed)) + "."


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = [
        (1, make_text(1)),
        (1, make_text(1)),
        (2, make_text(2).upper().replace(" ", "!! ")),
        (3, make_text(1) + " More."),
        (4, make_text(4) + " " + make_text("item", 20)),
        (5, make_text(5) + " Write to jane [at] example.org now."),
        (6, None),
        (7, ""),
        (8, make_text(8, 100_000)),
        (None, make_text(9)),
    ]
    labels = [(1, 1), (2, 0), (5, 1), (6, 1), (None, None)]
    items = [(1, make_text("item", 20))]
    corpus_dir = write_corpus(tmp_path, documents=texts, labels=labels, benchmark=items)
    conflicting_cols = [
        f"'x' AS {name}"
        for name in "score kept node row document spans n_tokens".split()
    ]
    docs = read_table(spark, corpus_dir, "documents").selectExpr("*", *conflicting_cols)

    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir), name)
        ids_by_stage[name] = sorted(
            row.doc_id or 0 for row in docs.select("doc_id").collect()
        )
    assert ids_by_stage == {
        "quality": [0, 1, 1, 3, 4, 5, 6, 7, 8],
        "near_duplicates": [0, 1, 4, 5, 6, 7, 8],
        "decontamination": [0, 1, 5, 6, 7, 8],
        "personal_data": [0, 1, 5, 6, 7, 8],
        "tokens": [0, 1, 5, 6, 7, 8],
    }
    row = bpe.decode(
        docs.filter("doc_id = 5"), bpe.serialize_model(bpe.read_vocabulary())
    ).first()
    assert row.decoded.decode() == row.text == make_text(5) + " Write to <EMAIL> now."
    assert (row.n_chars, row.n_tokens, row.score) == (
        len(row.text),
        len(row.token_ids),
        "x",
    )


def test_empty_corpus_produces_no_tokens(spark, empty_corpus):
    result_df = corpus_pipeline.run(spark, empty_corpus)
    assert (
        result_df.columns[-2:] == ["token_ids", "n_tokens"]
        and result_df.collect() == []
    )
