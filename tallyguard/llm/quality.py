"""Document-level and host-level quality rules, using only built-in DataFrame functions.

Hosts are scored by their documents' failure rate for each rule. Rates are shrunk towards a beta
prior fitted to all hosts, so a small host is not rejected for two bad pages, but a large host is
rejected for thousands.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.columns import extract_host, let, null_to_empty, with_struct_fields
from tallyguard.operators.joins import broadcast_if_small, lookup_join
from tallyguard.runtime.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Bounds on the prior's effective sample size in documents, regardless of between-host variance.
PRIOR_WEIGHT_RANGE = (4.0, 1000.0)
_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds at which a document or host fails a quality rule."""

    min_words: int = 50
    max_repeated_word_percent: int = 50
    max_symbols_per_100_words: int = 30
    max_duplicate_line_percent: int = 70
    max_host_failure_rate: float = 0.5


def compute_quality_metrics(docs_df: DataFrame) -> DataFrame:
    """Add the `QUALITY_METRICS` columns, computed over the full ``text`` without a shuffle.

    ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by any word trigram that occurs more than once.
    Null text is treated as empty and yields all zeros. Columns with the same names are replaced.
    """
    text = null_to_empty("text")
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            F.when(F.size(words) > 3, _repeated_words(words)).otherwise(0),
        )
        return F.struct(
            *[n.cast("long").alias(name) for name, n in zip(QUALITY_METRICS, counts)]
        )

    metrics = let(
        words, lambda words: let(lines, lambda lines: build_metrics(words, lines))
    )
    return with_struct_fields(docs_df, metrics, QUALITY_METRICS)


def apply_quality_rules(
    metrics_df: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    source_col: str = "source",
) -> DataFrame:
    """Apply the document and host rules to the output of `compute_quality_metrics`.

    Adds ``host``, ``failed_rules``, ``host_failed_rules`` and two flags. ``base_failed`` marks
    documents that are too short or repetitive. ``kept`` marks those where both the document and its
    host pass every rule. ``source_col`` holds a URL or domain; where it is null or blank, only
    document rules apply. Duplicate rows are each counted and returned. Columns with the same names
    are replaced.

    Rows are materialized once to avoid recomputing the metrics, so drop ``text`` first if possible.
    """
    rules = _rules(thresholds)
    failed_rules = F.array_compact(
        F.array(*[F.when(fails, F.lit(name)) for name, fails in rules.items()])
    )
    doc_columns = {
        "host": extract_host(source_col),
        "failed_rules": failed_rules,
        "base_failed": rules["too_short"] | rules["repetitive"],
    }
    flagged_df = materialize(
        metrics_df.drop("host_failed_rules").withColumns(doc_columns)
    )
    rejected_hosts_df = (
        compute_host_failure_rates(flagged_df, thresholds)
        .filter("rejected")
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("rule")).alias("host_failed_rules"))
    )
    packed_df = flagged_df.select("host", F.struct("*").alias("row"))
    joined_df = lookup_join(
        packed_df, broadcast_if_small(materialize(rejected_hosts_df)), ["host"]
    )
    result_df = joined_df.select("row.*", "host_failed_rules")
    return result_df.withColumn(
        "host_failed_rules",
        F.coalesce("host_failed_rules", F.array().cast("array<string>")),
    ).withColumn("kept", F.size("failed_rules") + F.size("host_failed_rules") == 0)


def compute_host_failure_rates(
    docs_df: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return ``n_docs``, ``n_failed``, ``shrunk_rate`` and ``rejected`` per ``host`` and ``rule``.

    ``docs_df`` must have ``host`` and ``failed_rules``. The rule "any" counts documents that fail
    at least one rule. A host is rejected if its shrunk rate exceeds the threshold and is more than
    two posterior standard deviations above the prior mean, so good documents are retained even in
    a uniformly low-quality corpus.
    """
    failures = {
        name: F.array_contains("failed_rules", name) for name in _rules(thresholds)
    }
    failures["any"] = F.size("failed_rules") > 0
    counts_df = (
        docs_df.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            *[F.count_if(fails).alias(name) for name, fails in failures.items()]
        )
        .unpivot(["host", "n_docs"], list(failures), "rule", "n_failed")
    )
    posterior_weight = F.col("n_docs") + F.col("prior_weight")
    rate = (
        F.col("n_failed") + F.col("prior_mean") * F.col("prior_weight")
    ) / posterior_weight
    stddev = F.sqrt(F.greatest(rate * (1 - rate), F.lit(0.0)) / (posterior_weight + 1))
    is_rejected = (rate > thresholds.max_host_failure_rate) & (
        rate - 2 * stddev > F.col("prior_mean")
    )
    return counts_df.join(F.broadcast(_estimate_beta_priors(counts_df)), "rule").select(
        "host",
        "rule",
        "n_docs",
        "n_failed",
        rate.alias("shrunk_rate"),
        is_rejected.alias("rejected"),
    )


def _rules(thresholds: QualityThresholds) -> dict[str, Column]:
    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > percent * F.col(total_col)

    return {
        "too_short": F.col("n_words") < thresholds.min_words,
        "repetitive": exceeds_percent(
            "n_repeat_words", thresholds.max_repeated_word_percent, "n_words"
        ),
        "symbols": exceeds_percent(
            "n_symbols", thresholds.max_symbols_per_100_words, "n_words"
        ),
        "duplicate_lines": exceeds_percent(
            "n_dup_lines", thresholds.max_duplicate_line_percent, "n_lines"
        ),
    }


def _estimate_beta_priors(counts_df: DataFrame) -> DataFrame:
    """Estimate each rule's prior mean and weight (alpha + beta) by the method of moments.

    Under a beta prior with mean m and weight w, the rate observed in n documents has variance
    m(1 - m)(1/n + (1 - 1/n)/(w + 1)). This is averaged over the hosts and solved for w.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean = F.avg(rate)
    sampling_ratio = F.avg(1 / F.col("n_docs"))
    variance_ratio = F.try_divide(F.var_pop(rate), mean * (1 - mean))
    min_weight, max_weight = PRIOR_WEIGHT_RANGE
    weight = F.when(
        variance_ratio > sampling_ratio,
        (1 - sampling_ratio) / (variance_ratio - sampling_ratio) - 1,
    ).otherwise(max_weight)
    return counts_df.groupBy("rule").agg(
        mean.alias("prior_mean"),
        F.least(F.greatest(weight, F.lit(min_weight)), F.lit(max_weight)).alias(
            "prior_weight"
        ),
    )


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting by a short hash finds candidate duplicates; comparing their words rules out collisions.
    """

    def get_trigram(position: Column) -> list[Column]:
        return [words[position], words[position + 1], words[position + 2]]

    def pack_hash_and_position(position: Column) -> Column:
        return F.shiftleft(F.hash(*get_trigram(position)).cast("long"), 31) + position

    def unpack_trigram(packed: Column) -> Column:
        position = packed.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(position)).alias("words"),
            position.alias("at"),
        )

    packed_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), pack_hash_and_position
    )
    candidates = _filter_duplicated_items(
        packed_hashes, lambda packed: F.shiftright(packed, 31)
    )
    duplicates = _filter_duplicated_items(
        F.transform(candidates, unpack_trigram), lambda item: item["words"]
    )
    covered_positions = F.transform(
        duplicates, lambda item: F.sequence(item["at"], item["at"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Items must sort primarily by key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, index: Column) -> Column:
            prev_item = F.get(sorted_items, index - 1)
            next_item = F.get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, has_duplicate)

    return let(F.sort_array(items), filter_duplicates)
