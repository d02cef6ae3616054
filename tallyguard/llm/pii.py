"""Detect PII by bootstrapping from seed matches, using only built-in DataFrame functions.

Strict formats match the seeds: email and IP addresses, card and phone numbers. Loose formats match
candidates that only resemble identifiers, such as "555 0100 199" or "ann [at] example.org". The
words around each match are its context patterns, and patterns and distinct values form a bipartite
graph. Confidence propagates from the seeds to patterns that mostly occur with one kind of seed,
then to candidates, and on to further patterns (based on Agichtein and Gravano, "Snowball", 2000).
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.llm.columns import let, null_to_empty
from tallyguard.operators.joins import lookup_join
from tallyguard.runtime.scratch import materialize


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for propagating confidence from the seeds.

    A pattern's confidence is the total confidence of its values of one kind, divided by its
    distinct value count plus the smoothing term ``doubt``. A pattern therefore needs eight values
    to reach the default threshold. Values of another kind have full weight in that count, while
    unlabelled values have only ``unknown_weight``, since they may still turn out to be PII.
    Propagation runs until convergence, unless capped by ``iterations``.
    """

    iterations: int | None = None
    min_confidence: float = 0.8
    doubt: float = 2.0
    unknown_weight: float = 0.1


@dataclass(frozen=True)
class _PiiFormat:
    """A PII regex. Matches that pass ``check`` are seeds of ``kind``, or candidates if it is None.

    ``form`` separates the context patterns of addresses from those of numbers.
    """

    kind: str | None
    form: str
    regex: str
    check: Callable[[Column], Column] = lambda match: F.lit(True)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(
        F.split(F.reverse(_extract_digits(match)), ""), compute_luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(F.length(_extract_digits(match)).between(14, 19), checksum % 10 == 0)


# The lookbehinds and possessive quantifiers only prevent quadratic runtime and stack overflows on
# long runs of letters or digits. They do not affect what is matched.
_LOCAL_PART_CHAR_PATTERN = r"[A-Za-z0-9._%+-]"
_LOCAL_PART_PATTERN = (
    rf"(?:(?<!{_LOCAL_PART_CHAR_PATTERN})|\G){_LOCAL_PART_CHAR_PATTERN}++"
)
_DOMAIN_LABEL_PATTERN = r"[A-Za-z0-9-]++"
_SEED_FORMATS = (
    _PiiFormat(
        "email",
        "address",
        rf"{_LOCAL_PART_PATTERN}@{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})++",
    ),
    _PiiFormat("ip", "number", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    _PiiFormat("card", "number", r"[0-9](?:[ -]?[0-9])++", _is_card),
    _PiiFormat(
        "phone",
        "number",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
    ),
)
_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_CANDIDATE_FORMATS = (
    _PiiFormat(
        None,
        "address",
        rf"{_LOCAL_PART_PATTERN}{_AT}{_DOMAIN_LABEL_PATTERN}(?:{_DOT}{_DOMAIN_LABEL_PATTERN})*+",
    ),
    _PiiFormat(
        None,
        "number",
        r"[+(]?[0-9](?:[ ()./-]{0,2}[0-9]|[ -]?[Xx*]{4}|[a-f]{0,3}::?[0-9a-f]{1,4})++",
        lambda match: F.length(_extract_digits(match)) >= 6,
    ),
)
_FORMATS = (*_SEED_FORMATS, *_CANDIDATE_FORMATS)
PII_KINDS = tuple(seed_format.kind for seed_format in _SEED_FORMATS)

# A form's regexes run only on texts that pass its prefilter, which is much cheaper to evaluate.
_PREFILTERS = {
    "address": lambda text: text.contains("@")
    | text.contains("at]")
    | text.contains("at)"),
    "number": lambda text: text.rlike("[0-9]"),
}
_CONTEXT_CHARS = 60
_CONFIDENCE_DIGITS = 3


def detect_pii(
    docs_df: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in the full ``text`` of each row of ``docs_df``.

    A span has ``start`` and ``end`` in code points (end exclusive), ``kind`` (one of `PII_KINDS`),
    ``is_seed`` and ``confidence``. Spans are ordered by start, then kind. Seeds of different kinds
    may overlap; a discovered span never overlaps a seed. Null and empty texts have no spans.
    Duplicate rows and null ids are preserved, and duplicate values add no support to a pattern.
    Other columns are ignored. Intermediate results store matched values only as hashes.
    """
    text = null_to_empty("text")

    def find_form_matches(form: str) -> Column:
        match_arrays = [
            _find_matches(text, i) for i, fmt in enumerate(_FORMATS) if fmt.form == form
        ]
        return F.when(_PREFILTERS[form](text), F.concat(*match_arrays))

    matches = F.flatten(
        F.array_compact(F.array(*map(find_form_matches, _PREFILTERS)))
    ).alias("matches")
    scanned_df = materialize(
        docs_df.select("doc_id", F.monotonically_increasing_id().alias("row"), matches)
    )
    mentions_df = materialize(_extract_mentions(scanned_df))
    discovered_df = _propagate_confidence(mentions_df, config).withColumnRenamed(
        "kind", "learned"
    )

    is_seed = F.col("kind").isNotNull()
    kind = F.coalesce("kind", "learned")
    span = F.struct(
        "start",
        F.array_position(F.lit(list(PII_KINDS)), kind).alias("order"),
        "end",
        kind.alias("kind"),
        is_seed.alias("is_seed"),
        F.when(is_seed, 1.0).otherwise(F.col("confidence")).alias("confidence"),
    )
    sorted_spans = F.transform(
        F.sort_array(F.collect_list(span)), lambda s: s.dropFields("order")
    )
    spans_df = (
        lookup_join(mentions_df, discovered_df, ["value"])
        .filter(kind.isNotNull())
        .groupBy("row")
        .agg(sorted_spans.alias("spans"))
    )
    doc_spans_df = scanned_df.select("doc_id", "row").join(spans_df, "row", "left")
    return doc_spans_df.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _find_matches(text: Column, format_index: int) -> Column:
    """Return the leftmost matches of one format, each with the length of the preceding gap."""
    fmt = _FORMATS[format_index]

    def build_match_struct(match: Column, index: Column, gaps: Column) -> Column:
        return F.struct(
            F.lit(format_index).alias("format"),
            index.alias("at"),
            F.length(gaps[index]).alias("gap"),
            F.length(match).alias("length"),
            fmt.check(match).alias("passes"),
            F.lit(fmt.kind).cast("string").alias("kind"),
            F.xxhash64(F.lower(match)).alias("value"),
            _hash_context_patterns(fmt.form, gaps[index], gaps[index + 1]).alias(
                "patterns"
            ),
        )

    matches = F.regexp_extract_all(text, F.lit(fmt.regex), 0)
    return let(
        F.split(text, fmt.regex),
        lambda gaps: F.transform(
            matches, lambda match, index: build_match_struct(match, index, gaps)
        ),
    )


def _hash_context_patterns(form: str, before: Column, after: Column) -> Column:
    """Hash three contexts: the previous word, the previous two words, and the word on each side."""
    left = F.lower(F.right(before, F.lit(_CONTEXT_CHARS)))
    right = after.substr(1, _CONTEXT_CHARS)
    prev_word = F.regexp_extract(left, r"(\p{L}+)\P{L}{0,4}\z", 1)
    second_prev_word = F.regexp_extract(
        left, r"(\p{L}+)\P{L}{1,4}\p{L}+\P{L}{0,4}\z", 1
    )
    next_word = F.lower(F.regexp_extract(right, r"^\P{L}{0,4}(\p{L}+)", 1))
    contexts = (
        [prev_word],
        [second_prev_word, prev_word],
        [prev_word, F.lit("_"), next_word],
    )
    hashes = [
        F.when(~F.array_contains(F.array(*words), ""), F.xxhash64(F.lit(form), *words))
        for words in contexts
    ]
    return F.array_compact(F.array(*hashes))


def _extract_mentions(scanned_df: DataFrame) -> DataFrame:
    """Return one row with offsets per seed and per candidate that does not overlap a seed."""
    format_window = Window.partitionBy("row", "format").orderBy("at")
    offsets_df = (
        scanned_df.select("row", F.inline("matches"))
        .repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(format_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .filter("passes")
    )
    is_seed = F.col("kind").isNotNull()
    row_window = Window.partitionBy("row")
    max_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        row_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        row_window.orderBy(F.desc("start"))
    )
    overlaps_seed = F.coalesce(
        (max_seed_end > F.col("start")) | (next_seed_start < F.col("end")), F.lit(False)
    )
    return (
        offsets_df.withColumn("counts", is_seed | ~overlaps_seed)
        .filter("counts")
        .select("row", "start", "end", "kind", "value", "patterns")
    )


def _propagate_confidence(mentions_df: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return ``value``, ``kind`` and ``confidence`` for seeds and values discovered from them."""
    edges_df = materialize(
        mentions_df.select(F.explode("patterns").alias("pattern"), "value").distinct()
    )
    seeds_df = mentions_df.dropna(subset="kind").select(
        "value", "kind", F.lit(1.0).alias("confidence")
    )
    known_df = materialize(_select_most_confident(seeds_df, "value"))
    totals = _collect_convergence_totals(known_df)
    for _ in islice(count(), config.iterations):
        patterns_df = _find_confident_patterns(edges_df, known_df, config)
        extracted_df = lookup_join(edges_df, patterns_df, ["pattern"], "inner")
        known_df = materialize(
            _select_most_confident(
                known_df.union(extracted_df.select(known_df.columns)), "value"
            )
        )
        totals, prev_totals = _collect_convergence_totals(known_df), totals
        if totals == prev_totals:
            break
    return known_df


def _collect_convergence_totals(known_df: DataFrame) -> set[tuple]:
    """Collect the value count and total confidence per kind, to check for convergence.

    Values are never removed and confidence never decreases, so any change shows in these totals.
    """
    total_confidence = F.sum(F.col("confidence").cast("decimal(10,9)"))
    return set(known_df.groupBy("kind").agg(F.count("*"), total_confidence).collect())


def _find_confident_patterns(
    edges_df: DataFrame, known_df: DataFrame, config: BootstrapConfig
) -> DataFrame:
    # Decimal sums are order-independent, so results are deterministic even at the threshold.
    def compute_support(kind: str) -> Column:
        kind_confidence = (
            F.when(F.col("kind") == kind, F.col("confidence"))
            .otherwise(0)
            .cast("decimal(10,9)")
        )
        return F.struct(
            F.sum(kind_confidence).cast("double").alias("support"),
            F.lit(kind).alias("kind"),
        )

    best = F.greatest(*map(compute_support, PII_KINDS))
    weighted_count = F.count("kind") + config.unknown_weight * F.count_if(
        F.isnull("kind")
    )
    # Rounding makes confidence increase in discrete steps, which guarantees convergence.
    rounded_confidence = F.round("confidence", _CONFIDENCE_DIGITS)
    return (
        lookup_join(edges_df, known_df, ["value"])
        .groupBy("pattern")
        .agg(
            best["kind"].alias("kind"),
            (best["support"] / (weighted_count + config.doubt)).alias("confidence"),
        )
        .filter(F.col("confidence") >= config.min_confidence)
        .withColumn("confidence", rounded_confidence)
    )


def _select_most_confident(df: DataFrame, key_col: str) -> DataFrame:
    best_df = df.groupBy(key_col).agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best_df.select(key_col, "best.kind", "best.confidence")
