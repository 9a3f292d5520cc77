"""Shuffle-free SentencePiece encoding and decoding of DataFrames. See :mod:`.piece_model` for the algorithm.

The model file is read on the driver and shipped to executors in the UDF closure.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.llm.arrays import to_struct_array, chunk_slices, text_chunks
from trastienda.llm.corpus import tokenizer_file, text_or_empty, with_struct_fields
from trastienda.llm.piece_model import PieceModel

DEFAULT_MODEL = "piece_bpe_32k.model"

# More text per trie means more reuse of repeated words and shared prefixes.
_TRIE_BYTES = 8 << 20


def encode_pieces(
    docs: DataFrame, model_file: str | Path | None = None, verify: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns, without BOS or EOS tokens.

    Rows are encoded independently, and null or empty text produces no tokens. With ``verify``, a ``round_trip`` column
    reports whether the ids decode to the original text. It is false if the model's normalization changes the text or
    the text contains the space marker U+2581.
    """
    model_proto = _read_model(model_file)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = PieceModel(model_proto)
        for texts in text_chunks(batches, _TRIE_BYTES, max_rows=_TRIE_BYTES):
            encoded = model.encode(texts)
            lengths = pc.list_value_length(encoded).cast(pa.int64())
            for chunk in chunk_slices(lengths.to_numpy()):
                checks = (
                    {"round_trip": pc.equal(model.decode(encoded[chunk]), texts[chunk])}
                    if verify
                    else {}
                )
                yield to_struct_array(
                    token_ids=encoded[chunk], n_tokens=lengths[chunk], **checks
                )

    schema = "token_ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return with_struct_fields(
        docs, F.arrow_udf(encode_batches, schema)(text_or_empty())
    )


def decode_pieces(df: DataFrame, model_file: str | Path | None = None) -> DataFrame:
    """Decode ``token_ids`` into ``text``, skipping null and out-of-range ids. A null list becomes an empty string."""
    model_proto = _read_model(model_file)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = PieceModel(model_proto)
        for id_lists in batches:
            for chunk in chunk_slices(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            ):
                yield model.decode(id_lists[chunk])

    return df.withColumn("text", F.arrow_udf(decode_batches, "string")("token_ids"))


def _read_model(model_file: str | Path | None) -> bytes:
    return Path(model_file or tokenizer_file(DEFAULT_MODEL)).read_bytes()
