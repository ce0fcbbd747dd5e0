import pytest
from pyspark.sql import functions as F

from callsift.llm import sieve
from tests.support import bag


@pytest.mark.parametrize("words, most_doubtful", [(sieve.FILTER_WORDS, 210), (1, 2000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    frame, monkeypatch, words, most_doubtful
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    keys = [None, *range(-500, 500)] * 2
    df = frame("lot long, row string, marks int", [(key, "clash", 1) for key in keys])
    keys_df = frame("id long", [(None,), *((key,) for key in range(-500, 500, 10))])
    unmatched, candidates = map(
        bag, sieve.split_by_bloom_filter(df, F.col("lot"), keys_df)
    )
    assert unmatched + candidates == bag(df)
    assert all(key is None or key % 10 for key, _, _ in unmatched)
    assert unmatched[None, "clash", 1] == 2
    assert candidates.total() <= most_doubtful


def test_empty_bloom_filter_yields_no_candidates(spark):
    unmatched_df, candidates_df = sieve.split_by_bloom_filter(
        spark.range(5), F.col("id"), spark.range(0)
    )
    assert (unmatched_df.count(), candidates_df.count()) == (5, 0)
