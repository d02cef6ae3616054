"""Toxicity classifier with a counterfactual fairness penalty.

The model is a logistic regression on binary bag-of-words features and the words' summed naive Bayes
evidence, which captures insults too rare to get an individual weight. For every labelled sentence
with an identity term, counterfactuals are generated by replacing or removing the term, and the
squared logit difference is added to the loss (Garg et al., "Counterfactual fairness in text
classification", 2019). This stops the model from treating mentions of groups that are targeted in
the training data as a sign of toxicity.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyguard.llm.columns import null_to_empty, unique_column_name
from tallyguard.llm.paired_logistic import SparseBinaryMatrix, fit_paired_logistic
from tallyguard.llm.tasks import with_computed_columns
from tallyguard.llm.word_evidence import (
    NUM_FOLDS,
    NO_FOLD,
    WordEvidence,
    build_evidence_table,
)
from tallyguard.operators.joins import lookup_join
from tallyguard.runtime.scratch import materialize, scratch_folder, scratch_scope

# Groups of identity terms that are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "straight", "queer", "transgender", "nonbinary"),
    ("muslim", "jewish", "christian", "catholic", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "african", "mexican", "chinese"),
    ("disabled", "deaf", "blind", "autistic", "elderly"),
    ("woman", "man", "girl", "boy", "immigrant", "refugee", "jew"),
    ("women", "men", "immigrants", "refugees", "muslims", "jews", "christians", "gays"),
)

_WORD_RE = re.compile(r"\w+")
_SENTENCE_END_RE = re.compile(r"[.!?\n]")
_IDENTITY_SUBSTITUTES = {
    term: [other for other in group if other != term]
    for group in IDENTITY_TERMS
    for term in group
}
_DECISION_THRESHOLD = 0.5
# Scales summed log odds and log lengths to roughly the magnitude of the other features.
_LOG_SCALE = 5
_PARTIAL_EVIDENCE_SCHEMA = "summed long, rest string"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the toxicity classifier.

    Training uses at most ``max_examples`` labelled documents, sampled by ID hash. Each word with a
    G statistic of at least ``min_significance`` (p = 0.001 by default) gets an individual weight.
    Evidence from all words, including rare ones, is pooled and weighted by how well it predicts
    out-of-fold labels. ``fairness`` is the weight of the counterfactual penalty.
    """

    max_examples: int = 100_000
    min_significance: float = 10.83
    fairness: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    The logit is the sum of the bias, the weights of the distinct words, a term for their count, and
    ``trust`` times their pooled ``evidence``. The evidence table is stored in scratch space.
    """

    weights: dict[str, float]
    evidence: WordEvidence
    trust: float = 0.0
    length_weight: float = 0.0
    bias: float = 0.0

    def probability(self, text: str) -> float:
        """Return the probability that ``text`` is toxic. Use `score` for batch scoring."""
        words = _words(text)
        logit = _compute_base_logit(self.weights, self.length_weight, self.bias, words)
        return (
            1 + math.tanh((logit + self.trust * self.evidence.pooled(words)) / 2)
        ) / 2


def train(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels_df``.

    Null labels and IDs are ignored, and an ID with conflicting labels is treated as toxic. If
    several texts share an ID, only one is used. Identical texts are deduplicated into one example,
    labelled toxic if at least half of the duplicates are. With no training examples, the model
    always predicts non-toxic.
    """
    spark = docs_df.sparkSession
    path = f"{scratch_folder(spark)}/evidence"
    with scratch_scope(spark):
        fold = F.pmod(F.hash("digest"), F.lit(NUM_FOLDS))
        examples_df = _build_training_examples(
            docs_df, labels_df, config.max_examples
        ).withColumn("fold", fold)
        build_evidence_table(examples_df).filter(
            ~F.col("word").isin(*_IDENTITY_SUBSTITUTES)
        ).write.parquet(path)
        return _fit(
            examples_df, WordEvidence.of_table(spark.read.parquet(path)), config
        )


def score(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` for the full ``text`` and a ``predicted`` label (1 if score >= 0.5).

    The score depends only on the text, and null text is treated as an empty string. All input rows
    are preserved, including duplicates. Existing columns with the same names are replaced.
    """
    base_logit_fn = partial(
        _compute_base_logit, model.weights, model.length_weight, model.bias
    )
    common_evidence = model.evidence.common

    def compute_logit_terms(text: str) -> tuple:
        words = _words(text)
        return base_logit_fn(words), NO_FOLD, *common_evidence.split(words, NO_FOLD)

    join_key = unique_column_name(docs_df, "digest")
    probability_col = unique_column_name(docs_df, "probability")
    texts_df = docs_df.select(
        _text_digest().alias(join_key), null_to_empty("text").alias("text")
    )
    logit_terms_df = with_computed_columns(
        texts_df,
        lambda: compute_logit_terms,
        ["text"],
        f"own double, fold int, {_PARTIAL_EVIDENCE_SCHEMA}",
    )
    logit = F.col("own") + model.trust * F.col("pooled")
    scores_df = (
        model.evidence.with_pooled(logit_terms_df.drop("text"))
        .groupBy(join_key)
        .agg(F.max((1 + F.tanh(logit / 2)) / 2).alias(probability_col))
    )
    joined_df = lookup_join(
        docs_df.withColumn(join_key, _text_digest()), scores_df, [join_key]
    )
    scored_df = joined_df.withColumn("score", F.col(probability_col)).drop(
        join_key, probability_col
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= _DECISION_THRESHOLD).cast("int")
    )


def generate_counterfactuals(text: str) -> Iterator[tuple[str, str | None]]:
    """Yield a (removed, added) word pair for each identity term swap in each sentence.

    The added word is None if the term is only removed or its substitute is already in the sentence.
    """
    for sentence in _SENTENCE_END_RE.split(text):
        words = _words(sentence)
        for term in _IDENTITY_SUBSTITUTES.keys() & words:
            yield term, None
            yield from (
                (term, None if other in words else other)
                for other in _IDENTITY_SUBSTITUTES[term]
            )


def _fit(
    examples_df: DataFrame, evidence: WordEvidence, config: TrainingConfig
) -> ToxicityModel:
    vocabulary = _select_significant_words(examples_df, config)
    common_evidence = evidence.common
    word_to_index = {word: i for i, word in enumerate(vocabulary)}

    def encode_words(words: list[str], fold: int) -> tuple:
        word_indices = sorted(
            word_to_index[word] for word in word_to_index.keys() & words
        )
        return word_indices, len(words), *common_evidence.split(words, fold)

    schema = f"present array<int>, size int, {_PARTIAL_EVIDENCE_SCHEMA}"
    features_df = with_computed_columns(
        examples_df, lambda: encode_words, ["words", "fold"], schema
    )
    table = (
        evidence.with_pooled(features_df.drop("words", "swaps"))
        .toArrow()
        .sort_by("digest")
    )
    if not table.num_rows:
        return ToxicityModel({}, evidence, bias=-math.inf)
    swap_counts = (
        examples_df.select(F.inline("swaps"))
        .groupBy("removed", "added")
        .count()
        .collect()
    )

    sparse_features = SparseBinaryMatrix.of_lists(
        table["present"].combine_chunks(), len(vocabulary)
    )
    word_log_odds = np.array(list(vocabulary.values())) / _LOG_SCALE
    pooled_evidence = table["pooled"].to_numpy() / _LOG_SCALE
    lengths = [_length_feature(size) for size in table["size"].to_pylist()]
    labels = table["toxic"].to_numpy()
    penalty_matrix = math.sqrt(config.fairness) * _build_swap_penalty_matrix(
        swap_counts, word_to_index
    )
    # With few labels the evidence weight can be negative, so insults would lower the score. The
    # optimal non-negative weight is then zero, so refit with the evidence feature zeroed out.
    for evidence_feature in (pooled_evidence, 0 * pooled_evidence):
        dense_features = np.column_stack(
            (
                sparse_features.times(word_log_odds),
                evidence_feature,
                lengths,
                np.ones(len(lengths)),
            )
        )
        word_weights, (log_odds_weight, evidence_weight, length_weight, bias) = (
            fit_paired_logistic(sparse_features, dense_features, labels, penalty_matrix)
        )
        if evidence_weight >= 0:
            break
    weights = dict(
        zip(vocabulary, (word_weights + log_odds_weight * word_log_odds).tolist())
    )
    return ToxicityModel(
        weights,
        evidence,
        *map(float, (evidence_weight / _LOG_SCALE, length_weight, bias)),
    )


def _compute_base_logit(
    weights: dict[str, float], length_weight: float, bias: float, words: set[str]
) -> float:
    logit = bias + length_weight * _length_feature(len(words))
    return logit + math.fsum(weights[word] for word in weights.keys() & words)


def _words(text: str) -> set[str]:
    return set(_WORD_RE.findall(text.lower()))


def _text_digest() -> Column:
    return F.unhex(F.sha2(null_to_empty("text"), 256))


def _length_feature(num_distinct_words: int) -> float:
    return math.log1p(num_distinct_words) / _LOG_SCALE - 1


def _build_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    sampled_df = (
        labels_df.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def extract_words_and_swaps(text: str) -> tuple:
        words = _words(text)
        has_identity_term = not words.isdisjoint(_IDENTITY_SUBSTITUTES)
        return " ".join(words), (
            list(set(generate_counterfactuals(text))) if has_identity_term else []
        )

    texts_df = docs_df.select("doc_id", null_to_empty("text").alias("text")).join(
        F.broadcast(sampled_df), "doc_id"
    )
    schema = "words string, swaps array<struct<removed: string, added: string>>"
    tokenized_df = materialize(
        with_computed_columns(
            texts_df, lambda: extract_words_and_swaps, ["text"], schema
        )
        .withColumns({"digest": _text_digest(), "row": F.monotonically_increasing_id()})
        .drop("text")
    )
    deduplicated_df = (
        tokenized_df.groupBy("doc_id")
        .agg(F.max(F.struct("digest", "toxic", "row")).alias("one"))
        .groupBy("one.digest")
        .agg(
            F.min("one.row").alias("row"),
            (F.avg("one.toxic") >= 0.5).cast("int").alias("toxic"),
        )
    )
    row_labels_df = F.broadcast(materialize(deduplicated_df.select("row", "toxic")))
    words = F.array_remove(F.split("words", " "), "").alias("words")
    return (
        tokenized_df.drop("toxic")
        .join(row_labels_df, "row")
        .select("digest", "toxic", words, "swaps")
    )


def _select_significant_words(
    examples_df: DataFrame, config: TrainingConfig
) -> dict[str, float]:
    """Map each significant word to its log-odds contribution. Identity terms always map to zero."""
    total_count, toxic_count = examples_df.agg(
        F.count("*"), F.zeroifnull(F.sum("toxic"))
    ).first()
    toxic_prior = (toxic_count + 1) / (total_count + 2)
    n = F.count("*")
    class_stats = ((F.sum("toxic"), toxic_prior), (n - F.sum("toxic"), 1 - toxic_prior))
    g_statistic = 2 * sum(
        F.zeroifnull(count * F.log(count / n / prior)) for count, prior in class_stats
    )
    toxic_evidence, non_toxic_evidence = (
        F.log1p(count / prior) for count, prior in class_stats
    )
    significant_words_df = (
        examples_df.select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            (toxic_evidence - non_toxic_evidence).alias("evidence"),
            g_statistic.alias("significance"),
        )
        .filter(F.col("significance") >= config.min_significance)
    )
    evidence = {
        row.word: row.evidence for row in sorted(significant_words_df.collect())
    }
    return evidence | dict.fromkeys(_IDENTITY_SUBSTITUTES, 0.0)


def _build_swap_penalty_matrix(
    swap_counts: list[Row], word_to_index: dict[str, int]
) -> np.ndarray:
    """Build a matrix M such that |M @ weights|^2 is the mean squared logit change over all swaps."""
    penalty_matrix = np.zeros((len(swap_counts), len(word_to_index)))
    total = sum(count for _, _, count in swap_counts)
    for row, (removed, added, count) in zip(
        penalty_matrix, sorted(swap_counts, key=str)
    ):
        row[word_to_index[removed]] = math.sqrt(count / total)
        if added:
            row[word_to_index[added]] = -math.sqrt(count / total)
    return penalty_matrix
