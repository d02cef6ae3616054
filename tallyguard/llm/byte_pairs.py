"""Executor-side byte-level BPE: encode text chunks, merge their encodings and decode ids."""

import json
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken

TOKEN_ID_DTYPE = np.dtype("<u4")

# Byte-level pre-tokenization regex. Long whitespace runs are consumed in fixed strides, which gives
# the same splits but avoids a regex stack overflow on runs of millions of characters.
_WHITESPACE_STRIDE_PATTERN = r"(?:\s{128}(?=\s\s))*"
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
PRETOKENIZE_PATTERN = rf"{_WORD_PATTERN}|{_WHITESPACE_STRIDE_PATTERN}\s+(?!\S)|\s+"
# A `PRETOKENIZE_PATTERN` split point depends on at most four characters on either side.
PRETOKENIZE_CONTEXT_BYTES = 16


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, and a mapping from special tokens to their ids."""

    tokens: list[bytes]
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a ``tokenizer.json``, which must be a plain byte-level BPE with ids in merge order."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
        )
        if (
            model["type"] != "BPE"
            or config["normalizer"]
            or not (is_plain_byte_level and pre_tokenizer["use_regex"])
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        merge_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError(f"the ids of {path} do not follow the order of its merges")

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        unicode_to_byte = _byte_alphabet()
        tokens_by_id = {id_: name.encode() for name, id_ in special_tokens.items()}
        for name, id_ in model["vocab"].items():
            if name not in special_tokens:
                tokens_by_id[id_] = name.translate(unicode_to_byte).encode("latin-1")
        return cls(
            [tokens_by_id.get(id_, b"") for id_ in range(max(tokens_by_id) + 1)],
            special_tokens,
        )


class Decoder:
    """Decodes packed token ids to text."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = pa.array(vocabulary.tokens, pa.large_binary())
        self._lengths = np.array([len(token) for token in vocabulary.tokens])

    def text(self, ids: bytes) -> str:
        """Decode packed ids to text, replacing invalid UTF-8 with U+FFFD."""
        return self.raw(np.frombuffer(ids, TOKEN_ID_DTYPE)).decode(errors="replace")

    def raw(self, ids: np.ndarray) -> bytes:
        """Return the concatenated bytes of the tokens."""
        _, offsets, data = self._tokens.take(ids).buffers()
        return (
            data[: np.frombuffer(offsets, np.int64)[len(ids)]].to_pybytes()
            if len(ids)
            else b""
        )

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's starting byte offset, followed by the last token's end offset."""
        return np.concatenate(([0], np.cumsum(self._lengths[ids])))


class Encoder:
    """Encodes text as packed token ids."""

    def __init__(self, vocabulary: Vocabulary):
        special_tokens = vocabulary.special
        ranks = {token: id_ for id_, token in enumerate(vocabulary.tokens) if token}
        for name in special_tokens:
            del ranks[name.encode()]
        self._merges = tiktoken.Encoding(
            "byte-level",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._decoder = Decoder(vocabulary)
        self._reach = PRETOKENIZE_CONTEXT_BYTES + max(
            (len(name.encode()) for name in special_tokens), default=0
        )

    def encode(self, text: str) -> bytes:
        """Encode ``text`` as packed ids, without any surrounding context."""
        return (
            self._merges.encode_to_numpy(text, allowed_special="all")
            .astype(TOKEN_ID_DTYPE)
            .tobytes()
        )

    def concatenate(self, chunks: list[bytes]) -> bytes:
        """Recursively merge the encodings of consecutive chunks into that of the full text."""
        if len(chunks) == 1:
            return chunks[0]
        mid = len(chunks) // 2
        halves = (self.concatenate(chunks[:mid]), self.concatenate(chunks[mid:]))
        return self._join(
            *[np.frombuffer(half, TOKEN_ID_DTYPE) for half in halves]
        ).tobytes()

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Re-encode a window around the boundary, doubling it until it aligns with both sides.

        A side aligns once it shares a token with the window at the same offset, at least
        ``_reach`` bytes from any split point. The result is exact: a token sequence is the encoding
        of its text if and only if every adjacent pair is, and the splice creates no new pairs.
        """
        combined = np.concatenate((left, right))
        radius = self._reach
        while True:
            window_start = max(0, len(left) - radius)
            window_end = min(len(combined), len(left) + radius)
            old_ids = combined[window_start:window_end]
            old_offsets = self._decoder.offsets(old_ids)
            new_ids, new_offsets = self._encode_again(old_ids)
            _, old_idx, new_idx = np.intersect1d(
                old_offsets[:-1], new_offsets[:-1], True, True
            )
            is_match = old_ids[old_idx] == new_ids[new_idx]
            context_start = old_offsets[old_idx] - self._reach
            context_end = old_offsets[old_idx + 1] + self._reach
            boundary = old_offsets[len(left) - window_start]
            left_matches = np.flatnonzero(
                is_match & (context_start >= new_offsets[0]) & (context_end <= boundary)
            )
            right_matches = np.flatnonzero(
                is_match
                & (context_start >= boundary)
                & (context_end <= new_offsets[-1])
            )

            left_anchors = (
                [(0, 0)]
                if window_start == 0
                else list(zip(old_idx[left_matches], new_idx[left_matches]))
            )
            right_anchors = list(zip(old_idx[right_matches], new_idx[right_matches]))
            if window_end == len(combined):
                right_anchors = [(len(old_ids), len(new_ids))]
            if left_anchors and right_anchors:
                (old_start, new_start), (old_end, new_end) = (
                    left_anchors[0],
                    right_anchors[0],
                )
                parts = (
                    combined[: window_start + old_start],
                    new_ids[new_start:new_end],
                    combined[window_start + old_end :],
                )
                return np.concatenate(parts)
            radius *= 2

    def _encode_again(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Re-encode the complete UTF-8 characters the tokens cover, returning ids and offsets."""
        raw = self._decoder.raw(ids)
        skipped_bytes = len(raw) - len(raw.lstrip(bytes(range(0x80, 0xC0))))
        new_ids = np.frombuffer(
            self.encode(raw.decode(errors="ignore")), TOKEN_ID_DTYPE
        )
        return new_ids, skipped_bytes + self._decoder.offsets(new_ids)


def _byte_alphabet() -> dict[int, int]:
    """Map the placeholder code points in vocabulary files back to bytes.

    Space and non-printable bytes are stored from U+0100 upward; other bytes represent themselves.
    """
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {256 + i: byte for i, byte in enumerate(remapped_bytes)}
