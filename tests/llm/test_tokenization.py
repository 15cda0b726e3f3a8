"""Test the streaming encoder and decoder against the tokenizers library."""

import hashlib
import json
import os
import random
import struct
from array import array
from dataclasses import replace
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playlake.llm import queries
from playlake.llm.tokenization import decode_tokens, encode_texts, load_vocabulary
from playlake.llm.transducers import Decoder, Encoder
from playlake.llm.vocabulary import Vocabulary, compute_safe_lookahead
from playlake.session import create_local_table
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose, table
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

FRAGMENTS = [
    "'",
    "'l",
    "l",
    "s",
    "re",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "!",
    "7",
    "é",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
RUNS = st.builds(
    str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 70])
)
TEXTS = st.lists(RUNS | st.text(max_size=4), max_size=25).map("".join)


@pytest.fixture(scope="module")
def content():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def library(content):
    return Tokenizer.from_str(content)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def encode_with_library(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def encode_in_chunks(encoder, text, chunk_size):
    """Encode text in chunks and return the token IDs and the peak number of bytes buffered between chunks."""
    encoded_chunks, peak_buffered_bytes = [], 0
    for start in range(0, len(text), chunk_size):
        encoded_chunks.append(encoder.feed(text[start : start + chunk_size]))
        peak_buffered_bytes = max(peak_buffered_bytes, encoder.held_bytes)
    return (
        array("i", b"".join([*encoded_chunks, encoder.feed("", final=True)])).tolist(),
        peak_buffered_bytes,
    )


@settings(deadline=None, max_examples=400, database=None)
@given(TEXTS, st.sampled_from([1, 2, 7, 100]))
def test_encoding_matches_library_for_any_chunk_size(
    library, vocabulary, text, chunk_size
):
    encoder = Encoder(vocabulary)
    assert encode_in_chunks(encoder, text, chunk_size)[0] == encode_with_library(
        library, text
    )
    encoder.expect(text)
    assert encode_in_chunks(encoder, text, chunk_size)[0] == encode_with_library(
        library, text
    )


def test_splitting_of_new_unicode_letters_matches_library(library, vocabulary):
    text = "".join(
        f"{chr(codepoint)}'s"
        for codepoint in range(0x500, 0x34000, 7)
        if not 0xD800 <= codepoint < 0xE000
    )
    assert encode_in_chunks(Encoder(vocabulary), text, 5000)[0] == encode_with_library(
        library, text
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", "0123456789", " \n", "-=_.", "日本語"]
)
def test_long_pretoken_uses_bounded_memory(library, vocabulary, alphabet):
    text = "".join(random.Random(15).choices(alphabet, k=10_000))
    ids, peak_buffered_bytes = encode_in_chunks(Encoder(vocabulary), text, 300)
    assert ids == encode_with_library(library, text)
    assert peak_buffered_bytes <= 2 * vocabulary.lookahead


def test_merge_chain_encodes_with_safe_lookahead_but_not_short_lookahead(content):
    """Pairs merge right to left, so the last letter determines how the first letters are merged."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    merges = [list(letters[start : start + 2]) for start in range(24, -1, -1)]
    config = json.loads(content)
    byte_tokens = [token for token in config["model"]["vocab"] if len(token) == 1]
    tokens = [*byte_tokens, *map("".join, merges)]
    config["model"] |= {
        "merges": merges,
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
    }
    tokenizer_json = json.dumps(config | {"added_tokens": []})
    vocabulary = Vocabulary.from_json(tokenizer_json)
    text = (letters + letters[:-1]) * 9
    assert vocabulary.lookahead == 25 and compute_safe_lookahead([]) == 0
    expected = encode_with_library(Tokenizer.from_str(tokenizer_json), text)
    assert encode_in_chunks(Encoder(vocabulary), text, 11)[0] == expected
    assert (
        encode_in_chunks(Encoder(replace(vocabulary, lookahead=4)), text, 11)[0]
        != expected
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300), max_size=12))
def test_incremental_decoding_matches_library_on_partial_utf8(library, vocabulary, ids):
    decoder = Decoder(vocabulary.tokens)
    text = "".join(decoder.feed([token_id]) for token_id in ids) + decoder.feed(
        [], final=True
    )
    assert text == library.decode(ids, skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")


def test_dataframe_encode_decode_round_trip(spark, library, vocabulary):
    rows = [
        (1, generate_prose(random.Random(16), 40_000)),
        (2, "a<|endoftext|>b"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = table(spark, rows, ["token_ids", "n_tokens", "decoded_text"])
    expected = [
        {
            "doc_id": doc_id,
            "text": text,
            "token_ids": ids,
            "n_tokens": len(ids),
            "decoded_text": text or "",
        }
        for doc_id, text in rows
        for ids in [encode_with_library(library, text)]
    ]
    assert_same_rows(
        decode_tokens(encode_texts(docs_df, vocabulary), vocabulary), expected
    )
    assert (
        collect_rows(
            decode_tokens(encode_texts(table(spark, []), vocabulary), vocabulary)
        )
        == []
    )
    token_ids_df = create_local_table(
        spark, [(None,), ([64, None, -1, 65],)], "token_ids array<int>"
    )
    assert [
        row["decoded_text"]
        for row in collect_rows(decode_tokens(token_ids_df, vocabulary))
    ] == ["", "ab"]


def test_tokenization_report_matches_library(spark, sample_lake, library):
    def build_expected_row(row):
        ids = encode_with_library(library, row["text"])
        return {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        }

    report_df = queries.tokenization_report(spark, sample_lake.path)
    assert get_physical_plan(report_df).count("encode(") == 1
    assert_same_rows(
        report_df, list(map(build_expected_row, sample_lake.rows("documents")))
    )
