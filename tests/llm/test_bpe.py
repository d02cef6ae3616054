"""Test BPE tree concatenation against single-pass encoding by the tokenizers library."""

import os
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyguard.llm.bpe import decode, encode
from tallyguard.llm.byte_pairs import TOKEN_ID_DTYPE, Decoder, Encoder, Vocabulary
from tallyguard.llm.queries import VOCABULARY_FILE, load_vocabulary, token_round_trip
from tests.llm.support import (
    to_dataframe,
    assert_rows_equal,
    get_sample_folder,
    read_sample_rows,
    sha256,
    with_edge_case_rows,
)

# Fragments whose boundaries are edge cases for pre-tokenization or BPE merges.
TEXT_FRAGMENTS = [
    *(
        "'s",
        "'ll",
        "'re",
        "'",
        "it",
        " the",
        "l",
        "a",
        "aaaaaaa",
        "0",
        "000",
        "!",
        "...",
        "=" * 9,
    ),
    *(" ", "  ", "\n", "\r\n", "\t", "\xa0", "\x1c", "\x85"),
    *("\u2028", "\u3000", "\u180e", "\ufeff"),
    *("é", "e\u0301", "語", "\U0001f600", "\ufffd", "<|endoftext|>", "<|endof", "\x00"),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def encode_to_bytes(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, TOKEN_ID_DTYPE
    ).tobytes()


def generate_edge_case_text(rng, num_fragments):
    fragments = rng.sample(
        TEXT_FRAGMENTS, rng.choice([1, 2, 3, 6, len(TEXT_FRAGMENTS)])
    )
    return "".join(rng.choices(fragments, k=num_fragments))


def test_concatenate_matches_reference_at_any_split_point(library):
    rng = Random(1)
    encoder = Encoder(load_vocabulary())
    for _ in range(3000):
        text = generate_edge_case_text(rng, rng.randrange(1, 400))
        split_points = sorted(rng.choices(range(len(text) + 1), k=rng.randrange(1, 5)))
        leaves = [
            encoder.encode(text[start:end])
            for start, end in zip([0, *split_points], [*split_points, None])
        ]
        assert encoder.concatenate(leaves) == encode_to_bytes(library, text), (
            text,
            split_points,
        )


def test_merge_window_expands_over_millions_of_repeated_characters():
    encoder = Encoder(load_vocabulary())
    halves = ["\n" * 1_500_001, "\n" * 1_500_001]
    concatenated = encoder.concatenate([encoder.encode(half) for half in halves])
    assert concatenated == encoder.encode("\n\n") * 1_500_001


@pytest.mark.parametrize("leaf_chars", [500, 65_536])
def test_document_encoding_matches_reference_and_round_trips(
    spark, library, leaf_chars
):
    rng, vocabulary = Random(2), load_vocabulary()
    rows = with_edge_case_rows(
        [
            *[generate_edge_case_text(rng, 2000) for _ in range(30)],
            "a" * 150_001,
            " " * 70_001,
        ]
    )
    docs = to_dataframe(spark, "documents", rows, "token_ids", "leaf")
    encoded_df = encode(docs, vocabulary, leaf_chars)
    expected_ids = [encode_to_bytes(library, text) for _, text in rows]
    expected = [
        (doc_id, ids, len(ids) // 4, text or "")
        for (doc_id, text), ids in zip(rows, expected_ids)
    ]
    assert_rows_equal(decode(encoded_df, vocabulary), expected)


def test_decoding_partial_utf8_sequences_matches_reference(library):
    rng = Random(3)
    decoder = Decoder(load_vocabulary())
    for _ in range(300):
        ids = rng.choices([*range(90, 260), 50256], k=6)
        expected = library.decode(ids, skip_special_tokens=False)
        assert decoder.text(np.array(ids, TOKEN_ID_DTYPE).tobytes()) == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_token_round_trip_matches_reference_on_sample_data(spark, library):
    rows = read_sample_rows("documents")
    encoded = [
        (doc_id, encode_to_bytes(library, text), text) for doc_id, text, *_ in rows
    ]
    expected = [
        (doc_id, len(ids) // 4, sha256(ids), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert_rows_equal(token_round_trip(spark, get_sample_folder()), expected)
