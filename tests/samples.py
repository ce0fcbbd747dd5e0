"""Small sample tables. All calls, chat turns, files and model replies are synthetic test data."""

import datetime as dt
import json
import random

NOON = dt.datetime(2024, 12, 30, 12, tzinfo=dt.timezone.utc)
MONDAY = dt.date(2024, 12, 30)

WORD_LISTS = {
    "language_profiles": [
        *(("en", word, 1) for word in ("the", "is", "and", "that")),
        *(("de", word, 1) for word in ("der", "die", "und", "ist")),
    ],
    "glossary": [
        ("rechnung", "invoice"),
        ("gut", "good"),
        ("Erstattung", "refund"),
        ("nicht", "not"),
        ("colis", "parcel"),
        ("perdu", "lost"),
    ],
    "sentiment_lexicon": [("excellent", 3), ("good", 1), ("bad", -1), ("terrible", -3)],
    "interaction_topics": [
        (topic, subtopic)
        for topic, subtopics in {
            "Shipping": ("Late", "Lost"),
            "Billing": ("Refund",),
            "Hardware": ("Broken",),
            "Account": ("Locked",),
        }.items()
        for subtopic in (*subtopics, "N/A")
    ],
    "label_terms": [
        ("Shipping", "parcel", 1),
        ("Billing", "invoice", 1),
        ("Hardware", "device", 1),
        ("Account", "account", 1),
        ("Plans", "tariff", 1),
        *(
            (label, label.lower(), 1)
            for label in ("Late", "Lost", "Refund", "Broken", "Locked")
        ),
    ],
    "stop_words": [(word,) for word in ("the", "IS", "and", "that", "a", None)],
}


def make_call(interaction_id, transcript, **overrides):
    return {
        "interaction_id": interaction_id,
        "date_created": MONDAY,
        "transcript": transcript,
        "landed_at": NOON,
        **overrides,
    }


def make_change(change_seq, interaction_id, action, transcript=None, **overrides):
    return {
        "change_seq": change_seq,
        "interaction_id": interaction_id,
        "change_action": action,
        "changed_at": NOON,
        "transcript": transcript,
        **overrides,
    }


def generate_edge_case_rows(seed):
    """Generate random rows, keyed by table name, from the values most likely to break a job."""
    rng = random.Random(seed)
    choice = rng.choice
    words = [
        *"alpha Beta GAMMA delta not NEVER good bad zero leer kein zwei écran ÉCRAN".split(),
        *"Customer: agent: AGENT: Kunde: xagent: 𝐀agent: 𝐀𝐁 привет かな e\u0301 der the".split(),
    ]
    separators = [" "] * 12 + [
        *".!?\n\t,-\"'\\7|🙂\u00a0\u2028",
        "\r\n",
        "  ",
        ". ",
        "",
    ]

    def random_text():
        if rng.random() < 0.1:
            return choice(
                [None, "", "12345", "123456", "      ", "🙂" * 5, "🙂" * 6, "agent:"]
            )
        return "".join(
            choice(words) + choice(separators) for _ in range(rng.randint(1, 25))
        )

    def random_fields():
        day = MONDAY + dt.timedelta(choice([-27, -26, -7, -1, 0, 1, 2, 7, 29, 30]))
        return {
            "date_created": choice([day] * 8 + [None, dt.date(1969, 12, 31)]),
            "language": choice(["en", " DE", "", None, "xx"]),
            "country": choice(["Malta", "malta ", "", None, "Österreich", "\tMalta"]),
            "product": choice(["Hot", "Hot", " HOT ", "", None, 'a,"b"']),
            "damage_type": choice(["Dent", "dent ", "Leak", "", None]),
        }

    def random_timestamp():
        return NOON + dt.timedelta(hours=choice([-4, 0, 4, 12, 36, 60]))

    def random_csv():
        def random_record():
            day = choice(
                ["2024-02-29"] * 9
                + ["", '""', "2023-02-29", "2024-2-9", '"2024-01-01"']
            )
            field_values = ["x", "", '""', '"a,""b"', "é" * 60, "a\rb", " y "] * 8 + [
                "é" * 61,
                'a"b',
            ]
            quoted_text = '"' + (random_text() or "").replace('"', '""') + '"'
            return ",".join(
                [
                    day,
                    *(choice(field_values) for _ in range(choice([5] * 15 + [4, 6]))),
                    quoted_text,
                ]
            )

        newline = choice(["\n", "\r\n", "\n\n"])
        records = [random_record() for _ in range(rng.randint(0, 3))]
        return (
            choice(["", newline])
            + newline.join(records)
            + choice(["", newline, newline, newline, newline, '"'])
        )

    bodies_by_task = {
        "translate": [
            *(
                json.dumps({"choices": [{"messages": m}]})
                for m in ("", ' a"\n', 4, [1, {}], None)
            ),
            *(
                '{"choices": {}}',
                '{"choices": [[]]}',
                "null",
                "[]",
                "{} x",
                "{'choices': []}",
                "",
            ),
        ],
        "classify": [
            *(
                json.dumps({"label": label})
                for label in ("ODD", "odd ", "n/a", True, {"a": 1})
            ),
            *(
                '{"Label": "Odd"}',
                '{"label": "Odd"',
                '"Odd"',
                '{"label": "Odd"}{}',
                " ",
            ),
        ],
        "sentiment": [
            "0.285",
            "-0.285",
            " 1\r\n",
            "1.004",
            "-1.0",
            "5e-3",
            ".5",
            "+1",
            "01",
            "NaN",
        ],
        "discover": [
            "\n".join(
                f"{n}{choice('.)-')}{choice(['', ' ', chr(9)])}"
                + " ".join(
                    rng.choices(
                        "a b c d e f g h i j k l M N".split(), k=rng.randint(0, 6)
                    )
                )
                for n in range(6)
            )
            for _ in range(8)
        ],
    }
    ids = [*range(-150, 150), 2**63 - 1, -(2**63)]
    changes = [
        make_change(
            -seq,
            choice([*ids[:30], 777, 778]),
            action,
            random_text(),
            **random_fields(),
        )
        for seq, action in enumerate(["INSERT", "UPDATE", "DELETE", "insert"] * 20, 1)
    ]
    replies = [
        (
            -request_id,
            attempt,
            task,
            NOON,
            *choice([(choice([*bodies, None]), None)] * 3 + [(None, "busy")]),
        )
        for request_id, (task, bodies) in enumerate(list(bodies_by_task.items()) * 40)
        for attempt in range(1, rng.randint(2, 4))
    ]
    return {
        "call_transcripts": [
            make_call(n, random_text(), landed_at=random_timestamp(), **random_fields())
            for n in ids
        ],
        "transcript_changes": changes + changes[:10],
        "transcript_files": [
            (-n, "same/path.csv", random_timestamp(), random_csv()) for n in range(60)
        ],
        "call_turns": [
            (
                choice([1, 1, 2, 3]),
                choice([-1, 0, 1, 2, 5, 9000, 2**31 - 1]),
                *speaker_and_text,
                random_timestamp(),
            )
            for speaker_and_text in [
                (choice(["Agent", "customer", "", None]), random_text())
                for _ in range(50)
            ]
        ]
        + [(4, 1, "Agent", None, NOON)],
        "model_replies": replies + replies[:10],
        "call_reviews": [
            (
                -n,
                choice(ids),
                NOON,
                *labels,
                choice([None, 0, 1, 3, 5, 99]),
                choice([None, random_text()]),
            )
            for n in range(200)
            for labels in [
                (
                    choice(["Odd", "Odd", "odd", "N/A", None]),
                    choice(["Twin", "N/A", None]),
                )
            ]
        ],
        "documents": [
            (-n, random_text(), choice(["en", " EN", "xx", "", None]))
            for n in range(1, 60)
        ],
        "interaction_topics": [
            *(
                ("Odd", "Twin"),
                ("odd", "twin"),
                ("odd", "Odd"),
                ("Odd ", None),
                ("", ""),
            ),
            *(
                ("N/A", "Twin"),
                ("n/a", "N/A"),
                (None, None),
                ("x" * 256, "a|b"),
                ("Alpha", "Beta"),
            ),
        ],
        "label_terms": [
            *(
                ("ODD", "Alpha", 2),
                ("odd", "alpha", -1),
                ("odd", "beta", -3),
                ("Odd ", "gamma", 0),
            ),
            *(
                ("twin", "delta", 0),
                ("N/A", "zero", 5),
                ("", "écran", 1),
                ("odd", "two words", 9),
            ),
            ("Twin", "𝐀𝐁", 2**31 - 1),
        ],
        "glossary": [
            *(
                ("leer", ""),
                ("kein", "really not"),
                ("ZWEI", "kein two"),
                ("zwei", "Zwo $1 \\"),
            ),
            *(
                (" ", "_"),
                (",", "comma"),
                ("", "nothing"),
                ("Écran", "screen."),
                ("привет", "hi?"),
            ),
        ],
        "sentiment_lexicon": [
            ("zero", 0),
            ("NOT", -1),
            ("alpha", -2),
            ("Alpha", -4),
            ("𝐀𝐁", 2**31 - 1),
        ],
        "language_profiles": [
            ("xx", "Alpha", 1),
            ("XX", "alpha", 1),
            ("", "beta", 0),
            ("yy", "delta", -2),
        ],
        "stop_words": [("",), ("Gamma",), ("two words",)],
    }


EDGE_CASE_ROWS = generate_edge_case_rows(seed=7)
