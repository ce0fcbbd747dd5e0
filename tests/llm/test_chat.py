"""All conversations in these tests are synthetic."""

import random
from statistics import mean

from pyspark.sql import functions as F

from callsift.llm import chat
from tests.support import bag, collect_by_key

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def texts_by_branch(branches_df):
    texts = {}
    for row in sorted(branches_df.collect(), key=lambda row: row.position):
        texts.setdefault((row.conv_id, row.rank), []).append(row.text)
        assert row.position == len(texts[row.conv_id, row.rank]) - 1
    return texts


def test_top_branches_match_brute_force(frame):
    rng, rows, expected = random.Random(0), [], {}
    for conv_id in range(12):
        paths, scores = {0: [0]}, [rng.randint(0, 3) for _ in range(40)]
        for node in range(1, 40):
            paths[node] = [
                *paths[rng.randint(max(0, node - 1 - conv_id), node - 1)],
                node,
            ]
        parents = {node: path[-2] if node else None for node, path in paths.items()}
        rows += [
            (conv_id, n, parents[n], "user", str(n), float(scores[n])) for n in paths
        ]
        leaf_paths = [
            path for node, path in paths.items() if node not in parents.values()
        ]
        leaf_paths.sort(
            key=lambda path: (-mean(scores[n] for n in path), -len(path), path[-1])
        )
        expected |= {
            (conv_id, rank): list(map(str, p))
            for rank, p in enumerate(leaf_paths[:3], 1)
        }
    assert (
        texts_by_branch(
            chat.select_top_branches(frame(MESSAGES_SCHEMA, rows), branches=3)
        )
        == expected
    )


def test_handles_cycles_orphans_duplicates_and_missing_scores(frame):
    rows = [
        (1, 1, None, "user", "root", None),
        (1, 2, 1, "assistant", "unscored", float("nan")),
        (1, 3, 1, "assistant", "scored", -5.0),
        (1, 3, 1, "assistant", "scored", -5.0),
        (1, 3, 1, "assistant", "worse version", -6.0),
        (2, 1, 99, "user", "orphan", None),
        (3, 1, 2, "user", "in a cycle", 9.0),
        (3, 2, 1, "user", "in a cycle", 9.0),
        (3, 3, 2, "user", "under a cycle", 9.0),
        (3, 4, 4, "user", "its own parent", 9.0),
        (3, 5, None, "user", "sound", 0.0),
        (None, 1, None, "user", "no conversation", 1.0),
        (4, None, None, "user", "no id", 1.0),
    ]
    messages = frame(MESSAGES_SCHEMA, rows).withColumns(
        {"rank": F.lit(7), "steps": F.lit("clash")}
    )
    assert texts_by_branch(chat.select_top_branches(messages, branches=5)) == {
        (1, 1): ["root", "scored"],
        (1, 2): ["root", "unscored"],
        (2, 1): ["orphan"],
        (3, 1): ["sound"],
    }


def test_link_turns_uses_deterministic_order(frame):
    rows = [(1, None, "user", "last"), (1, 7, "user", "b"), *[(1, 7, "user", "a")] * 2]
    linked_df = chat.link_turns(frame(TURNS_SCHEMA, rows))
    assert bag(linked_df, "message_id", "parent_id", "text") == {
        (1, None, "a"): 1,
        (2, 1, "a"): 1,
        (3, 2, "b"): 1,
        (4, 3, "last"): 1,
    }


def test_turns_round_trip_and_loss_spans_cover_only_assistant_text(frame):
    rng = random.Random(1)
    fragments = "<|im_end|> <|im_start|> < | & amp; lt; #10; \n 😀 \\ $1".split(" ")

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = {
        n: [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(4)
        ]
        for n in range(200)
    }
    conversations[200] = [
        (None, None),
        ("assistant", None),
        ("assistant", "long " * 200_000),
    ]
    conversations[201] = [("user", "Q&A <|x|>"), ("assistant", "né")]
    rows = [
        (n, turn, *message)
        for n, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    formatted_df = chat.format_branches(
        chat.select_top_branches(chat.link_turns(frame(TURNS_SCHEMA, rows)))
    )
    turns = chat.parse_turns("formatted")
    loss_texts = chat.extract_loss_texts("formatted", "loss_spans")
    actual = collect_by_key(formatted_df, "conv_id", "formatted", turns, loss_texts)

    assert actual[201][0] == (
        "<|im_start|>user\nQ&A &lt;|x|><|im_end|>\n<|im_start|>assistant\nné<|im_end|>\n"
    )
    for n, messages in conversations.items():
        text, turns, loss_texts = actual[n]
        assert text.count("<|") == 2 * len(messages)
        assert turns == [(role or "", content or "") for role, content in messages]
        assert loss_texts == [
            content or "" for role, content in messages if role == "assistant"
        ]


def test_empty_table(frame):
    assert (
        chat.format_branches(
            chat.select_top_branches(frame(MESSAGES_SCHEMA, []))
        ).collect()
        == []
    )
