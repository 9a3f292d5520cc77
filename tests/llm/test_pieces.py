import random
import struct
import weakref

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    edge_case_rows,
    corpus,
    sort_rows,
    collect_results,
    read_vocabulary,
)
from trastienda.llm.piece_model import PieceModel
from trastienda.llm.pieces import DEFAULT_MODEL, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def bpe():
    model_proto = read_vocabulary(DEFAULT_MODEL)
    return PieceModel(model_proto), SentencePieceProcessor(model_proto=model_proto)


def make_unigram_model(scores):
    """Build a serialized unigram model with the given pieces, an ``<unk>`` piece and no byte fallback."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        encode_field(
            1, encode_field(1, text.encode()) + b"\x15" + struct.pack("<f", score)
        )
        for text, score in scores.items()
    ]
    return b"".join(
        [
            encode_field(1, encode_field(1, b"<unk>") + b"\x18\x02"),
            *pieces,
            encode_field(3, encode_field(1, b"identity")),
        ]
    )


def assert_matches_library(model, reference, texts):
    encoded = model.encode(pa.array(texts))
    expected = reference.encode(texts, num_threads=1)
    assert encoded.to_pylist() == expected
    assert model.decode(encoded).to_pylist() == [
        reference.decode(ids) for ids in expected
    ]


def test_bpe_ids_match_sentencepiece(bpe):
    rng, reference = random.Random(1), bpe[1]
    parts = [
        reference.id_to_piece(i).replace("▁", " ")
        for i in range(reference.get_piece_size())
    ]
    parts += [" ", "  ", "\n", "\r\n", "①", "aaaa", "====", "▁", "\0"] * 900
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    assert_matches_library(
        *bpe, [*texts, *(char * n + "a" for char in " -" for n in range(70))]
    )


def test_unigram_ids_match_sentencepiece():
    rng = random.Random(1)
    stems = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)]
    pieces = [*"▁abc", *stems[:30], *(f"▁{stem}" for stem in stems[30:])]
    model_proto = make_unigram_model(
        {piece: -rng.randrange(1 << 12, 1 << 15) / (1 << 12) for piece in pieces}
    )
    texts = [
        "".join(rng.choices("aaabbbcc  ?", k=rng.randrange(25))) for _ in range(1000)
    ]
    assert_matches_library(
        PieceModel(model_proto), SentencePieceProcessor(model_proto=model_proto), texts
    )


def test_shared_prefix_is_scored_once(bpe, monkeypatch):
    model, scored_prefixes = bpe[0], []
    original_best_by_merges = model._best_by_merges

    def spy_best_by_merges(path, word, end):
        scored_prefixes.append(word[:end])
        return original_best_by_merges(path, word, end)

    monkeypatch.setattr(model, "_best_by_merges", spy_best_by_merges)
    model.encode(pa.array(["tea ten team", "ten tea"]))
    assert scored_prefixes == ["▁", "▁t", "▁te", "▁tea", "▁team", "▁ten"]


def test_model_and_caches_are_freed_without_cyclic_gc():
    model = PieceModel(read_vocabulary(DEFAULT_MODEL))
    model.encode(pa.array(["tea ten team"]))
    weak_refs = [weakref.ref(model), weakref.ref(model._may_follow)]
    del model
    assert [ref() for ref in weak_refs] == [None, None]


def test_decode_skips_null_control_and_out_of_range_ids(bpe):
    model, reference = bpe
    token_ids = [
        None,
        [],
        [1, None, *reference.encode("hi there"), -5, 10**6, 2],
        [reference.piece_to_id("<0xC3>")],
    ]
    assert model.decode(pa.array(token_ids, pa.list_(pa.int32()))).to_pylist() == [
        "",
        "",
        "hi there",
        "�",
    ]


def test_rejects_pieces_that_span_words():
    with pytest.raises(ValueError, match="span two words"):
        PieceModel(make_unigram_model({"a": -1.0, "a▁a": -1.0}))


def test_dataframe_encode_decode_round_trip(spark, bpe):
    rows = [*edge_case_rows(), (1, "a▁mark")]
    decoded_df = decode_pieces(encode_pieces(corpus(spark, rows), verify=True))
    expected = [
        (i, (text or "").replace("▁", " "), len(bpe[1].encode(text or "")), i != 1)
        for i, text in rows
    ]
    assert collect_results(
        decoded_df, "doc_id", "text", "n_tokens", "round_trip"
    ) == sort_rows(expected)
    assert collect_results(encode_pieces(corpus(spark, [])), "token_ids") == []
