"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are normalised to lowercase words separated by single spaces. Each word n-gram of each
benchmark item becomes a pattern in an automaton, which scans a document in one pass regardless of
the number of patterns. Matches are mapped back to offsets in the original text.
"""

import math
import re
from collections import defaultdict
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.columns import let, null_to_empty, unique_column_name
from tallyguard.llm.tasks import with_computed_columns
from tallyguard.operators.joins import lookup_join, prefilter_by_keys
from tallyguard.operators.unions import union_all
from tallyguard.runtime.scratch import materialize

# Matches runs of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_WORD_RE = re.compile(WORD_PATTERN)
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if _WORD_RE.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_PASSAGES_SCHEMA = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_HITS_SCHEMA = f"array<struct<passages: {_PASSAGES_SCHEMA}, item_ids: array<string>>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    automaton_bytes: int = 8_000_000,
) -> DataFrame:
    """Annotate ``docs`` with the n-gram overlap between their full ``text`` and ``benchmark``.

    Each benchmark item (``item_id``, ``text``) is split into n-grams of ``window_words`` words; a
    shorter item forms a single n-gram. To prevent n-grams from spanning a question and its answer,
    pass them as two rows with the same ``item_id``.

    Adds these columns, replacing any with the same names:

    - ``n_words``: the document's word count.
    - ``passages``: maximal spans covered by matched n-grams, as word offsets and as code point
      offsets into the original text. End offsets are exclusive.
    - ``n_hit``: the number of words in those passages.
    - ``item_ids``: the distinct matched item IDs, sorted as strings.
    - ``contaminated``: whether any n-gram matched.

    Null texts are treated as empty in both inputs. An item with a null ID still matches but is
    omitted from ``item_ids``. Every input row is returned, including duplicates.

    If the n-grams total more than about ``automaton_bytes``, they are sharded across several
    automata without changing the result. This bounds the data collected and broadcast, even for
    very long or heavily repeated items. Each extra shard requires another scan of the texts, but
    only its hits are materialized.
    """
    windows = materialize(_build_benchmark_ngrams(benchmark, window_words))
    total_bytes = windows.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "window")))
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / automaton_bytes)
    shard_id = F.pmod(F.xxhash64("item_id", "window"), F.lit(num_shards))
    *earlier_shards, last_shard = [
        windows.filter(shard_id == i) for i in range(num_shards)
    ]

    hits_col = unique_column_name(docs, "earlier")
    if earlier_shards:
        docs_with_hits = _with_hits(
            docs,
            union_all(_materialize_hits(docs, shard) for shard in earlier_shards),
            hits_col,
        )
    else:
        docs_with_hits = docs.withColumn(hits_col, F.lit(None).cast(_HITS_SCHEMA))
    scanned = _scan_documents(
        docs_with_hits, _shared_automaton(last_shard), hits_col
    ).drop(hits_col)
    return scanned.withColumn("contaminated", F.col("n_hit") > 0)


def _build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Return the distinct pairs of ``item_id`` and normalised n-gram (``window``)."""
    lowercased = F.translate(null_to_empty("text"), ascii_uppercase, ascii_lowercase)
    windows = let(
        F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0),
        lambda words: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1))),
            lambda start: F.array_join(F.slice(words, start, width), " "),
        ),
    )
    pairs = benchmark.select(
        F.col("item_id").cast("string"), F.explode(windows).alias("window")
    )
    return pairs.filter(F.col("window") != "").distinct()


def _shared_automaton(windows: DataFrame) -> Broadcast:
    """Build and broadcast an automaton that maps each n-gram to its word count and item IDs.

    Patterns are decoded as Latin-1 so that each character represents one byte.
    """
    item_ids_by_window = defaultdict(set)
    for item_id, window in windows.collect():
        item_ids_by_window[window].add(item_id)

    automaton = ahocorasick.Automaton()
    for window, item_ids in item_ids_by_window.items():
        words = window.encode().split()
        payload = len(words), frozenset(item_ids - {None})
        automaton.add_word(_pad_with_spaces(words).decode("latin-1"), payload)
    automaton.make_automaton()
    return windows.sparkSession.sparkContext.broadcast(automaton)


def _materialize_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Materialize ``digest`` and ``hit`` for each distinct text that matches any of ``windows``."""
    automaton = _shared_automaton(windows)
    texts = docs.select("text", F.lit(None).cast(_HITS_SCHEMA).alias("earlier"))
    matched = _scan_documents(texts, automaton, "earlier").filter(F.col("n_hit") > 0)
    hit = F.struct("passages", "item_ids").alias("hit")
    hits = materialize(
        matched.select(F.sha2("text", 256).alias("digest"), hit).distinct()
    )
    automaton.destroy()
    return hits


def _with_hits(docs: DataFrame, hits: DataFrame, name: str) -> DataFrame:
    """Add an array column ``name`` with each document's hits, at most one per automaton.

    Prefiltering keeps most documents without hits out of the shuffle.
    """
    hits_by_digest = materialize(
        hits.groupBy("digest").agg(F.collect_list("hit").alias(name))
    )
    rows = docs.select(F.struct("*").alias("row"), F.sha2("text", 256).alias("digest"))
    candidates = lookup_join(
        prefilter_by_keys(rows, hits_by_digest, ["digest"]), hits_by_digest, ["digest"]
    )
    unmatched = prefilter_by_keys(rows, hits_by_digest, ["digest"], matching=False)
    return union_all([candidates, unmatched]).select("row.*", name)


def _scan_documents(docs: DataFrame, automaton: Broadcast, earlier: str) -> DataFrame:
    return with_computed_columns(
        docs,
        lambda: partial(_scan_text, automaton.value),
        [null_to_empty("text").cast("binary"), earlier],
        f"n_words long, n_hit long, passages {_PASSAGES_SCHEMA}, item_ids array<string>",
    )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_BYTE_NORMALIZATION_TABLE).split()


def _pad_with_spaces(words: list[bytes]) -> bytes:
    """Join words with a space on both sides of each, so that only whole words can match."""
    return b" " + b" ".join(words) + b" "


def _scan_text(
    automaton: ahocorasick.Automaton, text: bytes, earlier: list[dict] | None
) -> tuple:
    """Scan ``text`` and merge the matches with the ``earlier`` hits from previous shards."""
    passages = [passage for hit in earlier or () for passage in hit["passages"]]
    item_ids = {item_id for hit in earlier or () for item_id in hit["item_ids"]}
    words = _words(text)
    normalized = _pad_with_spaces(words)
    matches = (
        list(automaton.iter(normalized.decode("latin-1"))) if len(automaton) else []
    )
    if not matches and not passages:
        return len(words), 0, [], []

    # Every match ends on a space, and the space at index n is preceded by n words.
    space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
    ends = np.searchsorted(space_offsets, [offset for offset, _ in matches]).tolist()
    spans = [(end - size, end) for end, (_, (size, _)) in zip(ends, matches)]
    spans = _merged(
        spans + [(passage["first_word"], passage["end_word"]) for passage in passages]
    )

    offsets = [word.span() for word in _WORD_RE.finditer(text.decode(errors="replace"))]
    return (
        len(words),
        sum(end - start for start, end in spans),
        [(start, end, offsets[start][0], offsets[end - 1][1]) for start, end in spans],
        sorted(item_ids.union(*{matched_ids for _, (_, matched_ids) in matches})),
    )


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
