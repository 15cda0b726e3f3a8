"""Encode documents to BPE token ids and decode them back to text, without a shuffle."""

import os
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import batched, starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.documents import or_empty, with_struct_fields
from playlake.llm.transducers import Decoder, Encoder
from playlake.llm.vocabulary import Vocabulary

_CHUNK_SIZE = 1 << 13
_PREFETCH_CHUNKS = 256


def load_vocabulary(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> Vocabulary:
    """Load a tokenizer file from ``folder``, defaulting to TOKENIZER_DIR. Executors do not need access to the file."""
    return Vocabulary.from_json(
        Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, verify: bool = False
) -> DataFrame:
    """Tokenize each row's text, adding ``token_ids`` and the token count ``n_tokens``.

    The ids match those of the tokenizers library: no special tokens are added, but any in the text are recognised.
    Texts of any length are streamed through an :class:`Encoder`, so memory overhead beyond the text and its ids is
    constant. Null and empty texts have no tokens. Document ids and duplicate rows do not affect the result.
    With ``verify``, the same task decodes the ids, and ``lossless`` indicates whether the text round-trips.
    """
    lazy_encoder = _LazyEncoder(vocabulary)

    @F.arrow_udf(
        "token_ids array<int>, lossless boolean" if verify else "token_ids array<int>"
    )
    def encode(texts: pa.Array) -> pa.Array:
        results = {
            "token_ids": _encode_batch(
                lazy_encoder.encoder, (text.as_py() for text in texts)
            )
        }
        if verify:
            results["lossless"] = pc.equal(
                _decode_batch(Decoder(vocabulary.tokens), results["token_ids"]), texts
            )
        return pa.record_batch(results).to_struct_array()

    encoded_df = with_struct_fields(
        docs, encode(F.make_valid_utf8(or_empty(F.col("text"))))
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode_tokens(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded_text`` by streaming each row's ``token_ids`` through a :class:`Decoder`.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    tokens = vocabulary.tokens

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode_batch(Decoder(tokens), id_lists)

    return encoded_df.withColumn("decoded_text", decode("token_ids"))


def _iter_chunks(sequence: Sequence) -> Iterator[tuple[Sequence, bool]]:
    """Yield ``(chunk, is_last)`` pairs. Empty input yields one empty chunk."""
    for start in range(0, max(len(sequence), 1), _CHUNK_SIZE):
        yield sequence[start : start + _CHUNK_SIZE], start + _CHUNK_SIZE >= len(
            sequence
        )


def _encode_batch(encoder: Encoder, texts: Iterable[str]) -> pa.Array:
    ids, offsets = bytearray(), [0]
    for chunks in batched(
        (chunk for text in texts for chunk in _iter_chunks(text)), _PREFETCH_CHUNKS
    ):
        encoder.expect(" ".join(chunk for chunk, _ in chunks))
        for chunk, is_last in chunks:
            ids += encoder.feed(chunk, is_last)
            if is_last:
                offsets.append(len(ids) // 4)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(ids, np.int32))


def _decode_batch(decoder: Decoder, id_lists: pa.Array) -> pa.Array:
    rows = (
        row.values.to_numpy(zero_copy_only=False) if row.is_valid else ()
        for row in id_lists
    )
    return pa.array(
        ["".join(starmap(decoder.feed, _iter_chunks(ids))) for ids in rows], pa.string()
    )


class _LazyEncoder:
    """Builds the encoder on first use, so all batches in a task share its word cache."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self._vocabulary)
