"""All benchmark items and their perturbed copies in these tests are synthetic."""

import random
from itertools import combinations

from callsift.llm import queries
from callsift.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import random_words
from tests.support import bag, collect_by_key

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def matched_words(doc, item):
    """Return the highest matching word count among alignments that meet the overlap threshold."""
    max_overlap = 0
    for shift in range(-len(item), len(doc)):
        matches = [
            0 <= shift + i < len(doc) and doc[shift + i] == w
            for i, w in enumerate(item)
        ]
        if max(sum(matches[i : i + 17]) for i in range(len(item))) >= min(
            13, len(item)
        ):
            max_overlap = max(max_overlap, sum(matches))
    return max_overlap


def test_masks_tolerate_all_allowed_substitutions():
    config = OverlapConfig()
    mask_positions = [
        {start + offset for offset, flag in enumerate(mask) if flag == "1"}
        for mask in config.masks
        for start in range(config.window - len(mask) + 1)
    ]
    for substituted in combinations(
        range(config.window), config.window - config.matches
    ):
        assert any(positions.isdisjoint(substituted) for positions in mask_positions)


def test_overlaps_match_brute_force(frame):
    rng, words = random.Random(0), random_words(12, 0)
    items = [rng.choices(words, k=rng.randint(6, 30)) for _ in range(10)]
    items.append(items[0] + items[1])
    docs = []
    for _ in range(150):
        passage = rng.choice(items)[rng.choice([0, 0, 3]) :]
        perturbed = [
            rng.choice(words) if rng.random() < 0.2 else word for word in passage
        ]
        prefix, suffix = (rng.choices(words, k=rng.choice([0, 9])) for _ in range(2))
        docs.append(prefix + perturbed[: rng.choice([20, 99])] + suffix)

    expected = {}
    for doc_id, doc in enumerate(docs):
        overlaps = [matched_words(doc, item) for item in items]
        best_item_id = overlaps.index(max(overlaps)) if any(overlaps) else None
        expected[doc_id] = (
            any(overlaps),
            sum(map(bool, overlaps)),
            best_item_id,
            max(overlaps),
        )
    assert 30 < sum(row[0] for row in expected.values()) < 120
    result_df = find_contamination(
        frame(DOCS, list(enumerate(map(" ".join, docs)))),
        frame(ITEMS, list(enumerate(map(" ".join, items)))),
    )
    assert result_df.columns == [
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "matched_words",
    ]
    assert collect_by_key(result_df, *result_df.columns) == expected


def test_drop_contaminated_handles_edge_cases(frame):
    item = random_words(20, "item")
    filler = " ".join(random_words(300_000, "filler"))
    full_text, first_half, second_half = map(" ".join, (item, item[:10], item[10:]))
    benchmark = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (None, full_text),
        (None, full_text),
    ]
    clean = [(1, None), (2, ""), (3, "too short"), (4, first_half), (5, second_half)]
    clean += [(None, "fine"), (None, "fine"), (6, "same key as a leak")]
    contaminated = [
        (6, ", ".join(item).upper()),
        (None, " | ".join(item)),
        (7, f"{filler}\n{full_text}"),
    ]
    docs = frame(DOCS, clean + contaminated + contaminated[:1]).selectExpr(
        "*", "1 AS document", "2 AS row"
    )
    result_df = drop_contaminated(docs.coalesce(1), frame(ITEMS, benchmark))
    assert bag(result_df) == {(*row, 1, 2): clean.count(row) for row in clean}


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, corpus, corpus_rows
):
    def normalize_text(row):
        return "".join(filter(str.isalnum, row["text"].lower()))

    items = [normalize_text(item) for item in corpus_rows("benchmark")]
    texts = {doc["doc_id"]: normalize_text(doc) for doc in corpus_rows("documents")}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        collect_by_key(
            queries.benchmark_overlaps(spark, corpus), "doc_id", "contaminated"
        )
        == expected
    )


def test_empty_tables(spark, empty_corpus):
    assert queries.benchmark_overlaps(spark, empty_corpus).collect() == []
