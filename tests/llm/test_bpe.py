import hashlib
import random
import struct

import pytest
import sentencepiece
import tiktoken

from callsift.llm import bpe, queries
from tests.support import collect_by_key

BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary()


@pytest.fixture(scope="module")
def model(vocabulary):
    return bpe.serialize_model(vocabulary)


def build_reference_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    return tiktoken.Encoding(
        "expected", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_model_loads_in_sentencepiece_with_negative_rank_scores(vocabulary, model):
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert processor.unk_id() == len(vocabulary) == len(processor) - 1
    assert [processor.get_score(n) for n in (0, 300, 50_255)] == [0, -300, -50_255]


def test_edge_case_texts_match_tiktoken_and_round_trip(frame, vocabulary, model):
    rng = random.Random(0)
    alphabet = "aAsté'  \n\r\t\x00\x1c\x85\xa0\u2003▁\u0301Ġ²7٣漢😀<|>.,"
    texts = [
        None,
        "",
        " ",
        "it's   IT'S\n\n x ",
        "<|endoftext|><unk><s>",
        "twice",
        "twice",
    ]
    texts += [
        "a" * 20_001,
        " " * 5000,
        "word " * 500_000,
        "".join(map(chr, range(0x800))),
    ]
    texts += ["".join(rng.choices(alphabet, k=40)) for _ in range(500)]
    docs = frame(
        "text string, token_ids string, decoded int", [(t, "clash", 0) for t in texts]
    )
    rows = bpe.decode(bpe.encode(docs, model), model).collect()
    encode = build_reference_encoder(vocabulary)
    assert [row.text for row in rows] == texts
    assert [row.token_ids for row in rows] == [encode(text or "") for text in texts]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]


def test_exact_match_uses_token_unreachable_by_merges(frame):
    vocabulary = [*BYTES, b"xyz"]
    docs = frame("text string", [("xyz xyz",)])
    ids = bpe.encode(docs, bpe.serialize_model(vocabulary)).first().token_ids
    assert ids == build_reference_encoder(vocabulary)("xyz xyz") == [256, *b" xyz"]


def test_lists_with_unknown_ids_decode_to_null(frame):
    id_lists = [[104, 195], [], None, [104, None], [256], [-1], [2**40]]
    docs = frame("token_ids array<long>", [(ids,) for ids in id_lists]).coalesce(1)
    decoded = [
        row.decoded for row in bpe.decode(docs, bpe.serialize_model(BYTES)).collect()
    ]
    assert decoded == [b"h\xc3", b"", None, None, None, None, None]


def test_rejects_invalid_vocabularies(tmp_path):
    (tmp_path / "gap").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="without gaps"):
        bpe.read_vocabulary(str(tmp_path / "gap"))
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.serialize_model(BYTES[1:])


def test_query_digests_match_reference(spark, corpus, corpus_rows, vocabulary):
    encode = build_reference_encoder(vocabulary)

    def compute_digests(text):
        ids = encode(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return len(ids), *(
            hashlib.sha256(data).hexdigest() for data in (packed, text.encode())
        )

    result_df = queries.token_round_trip(spark, corpus)
    expected = {
        doc["doc_id"]: compute_digests(doc["text"]) for doc in corpus_rows("documents")
    }
    assert (
        collect_by_key(result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_empty_table(spark, empty_corpus):
    assert queries.token_round_trip(spark, empty_corpus).collect() == []
