"""Naive Bayes evidence (log-odds weights) per word of the labelled texts, summed per text.

The most frequent words are shipped with the tasks, so most word occurrences avoid a shuffle. The
remaining words are joined from a table. The sums do not depend on the frequency cutoff.
"""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.operators.joins import lookup_join
from tallyguard.runtime.scratch import materialize

NUM_FOLDS = 5
# Fold index for texts that are scored using all examples, with no fold held out.
NO_FOLD = NUM_FOLDS
COMMON_WORDS = 200_000
# Smoothing pseudo-count per word, split between the classes according to the class prior.
_PRIOR_EXAMPLES = 10
# Evidence is quantized to integers so that sums do not depend on the order of addition.
_QUANTIZATION_SCALE = 2**20


@dataclass(frozen=True)
class CommonWords:
    """In-memory index of the most frequent words into a word-by-fold ``evidence`` matrix."""

    position: dict[str, int]
    evidence: np.ndarray

    def split(self, words: Collection[str], fold: int) -> tuple[int, str]:
        """Return the total evidence of the common ``words`` and the other words, space-separated."""
        indices = [self.position.get(word) for word in words]
        total = self.evidence[[i for i in indices if i is not None], fold].sum(
            dtype=np.int64
        )
        return int(total), " ".join(
            [word for word, i in zip(words, indices) if i is None]
        )


@dataclass(frozen=True)
class WordEvidence:
    """An evidence table split into in-memory ``common`` words and a DataFrame of the ``rest``."""

    common: CommonWords
    rest: DataFrame

    @classmethod
    def of_table(cls, table: DataFrame) -> Self:
        """Create an instance from the materialized output of `build_evidence_table`."""
        histogram = sorted(table.groupBy("seen").count().collect(), reverse=True)
        totals = accumulate(count for _, count in histogram)
        cutoff = next(
            (row.seen for row, total in zip(histogram, totals) if total > COMMON_WORDS),
            0,
        )
        common = table.filter(F.col("seen") > cutoff).toArrow()
        word_index = {word: i for i, word in enumerate(common["word"].to_pylist())}
        evidence = np.array(common["evidence"].combine_chunks().flatten()).reshape(
            -1, NUM_FOLDS + 1
        )
        rare = table.filter(F.col("seen") <= cutoff).select("word", "evidence")
        return cls(CommonWords(word_index, evidence), rare)

    def pooled(self, words: Collection[str]) -> float:
        """Return the total evidence of a single text's distinct ``words``."""
        common_sum, rare = self.common.split(words, NO_FOLD)
        rows = (
            self.rest.filter(F.col("word").isin(rare.split(" "))).collect()
            if rare
            else []
        )
        return (
            common_sum + sum(row.evidence[NO_FOLD] for row in rows)
        ) / _QUANTIZATION_SCALE

    def with_pooled(self, texts: DataFrame) -> DataFrame:
        """Add ``pooled``, the total evidence of each text. It replaces the input columns ``fold``,
        ``summed`` and ``rest``; the last two hold the output of `CommonWords.split`.
        """
        indexed = materialize(texts.withColumn("row", F.monotonically_increasing_id()))
        tokens = indexed.select(
            "row", "fold", F.explode(F.split("rest", " ")).alias("word")
        )
        rare_sums = (
            lookup_join(tokens.filter("word != ''"), self.rest, ["word"], "inner")
            .groupBy("row")
            .agg(F.sum(F.get("evidence", "fold")).alias("joined"))
        )
        total_evidence = (
            F.col("summed") + F.zeroifnull("joined")
        ) / _QUANTIZATION_SCALE
        scored = indexed.join(rare_sums, "row", "left").withColumn(
            "pooled", total_evidence
        )
        return scored.drop("row", "fold", "summed", "rest", "joined")


def build_evidence_table(examples: DataFrame) -> DataFrame:
    """Return one row per ``word``, with its document frequency (``seen``) and ``evidence`` array.

    Evidence is the word's contribution to the log odds of ``toxic``. Each ``fold`` entry is
    computed out of fold to avoid label leakage; the `NO_FOLD` entry uses all examples.
    """
    fold_label = 2 * F.col("fold") + F.col("toxic")
    counts = [F.count_if(fold_label == i).alias(f"n{i}") for i in range(2 * NUM_FOLDS)]
    totals = examples.agg(*counts).first()
    word_counts = [F.col(f"n{i}") for i in range(2 * NUM_FOLDS)]

    def out_of_fold_evidence(fold: int) -> Column:
        class_indices = [
            [2 * i + label for i in range(NUM_FOLDS) if i != fold] for label in (1, 0)
        ]
        class_sizes = [1 + sum(totals[i] for i in indices) for indices in class_indices]
        toxic_score, non_toxic_score = (
            F.log1p(
                sum(word_counts[i] for i in indices)
                / (_PRIOR_EXAMPLES * size / sum(class_sizes))
            )
            for indices, size in zip(class_indices, class_sizes)
        )
        return F.rint((toxic_score - non_toxic_score) * _QUANTIZATION_SCALE).cast("int")

    evidence = F.array(*map(out_of_fold_evidence, range(NUM_FOLDS + 1)))
    return (
        examples.select("fold", "toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(*counts)
        .select("word", sum(word_counts).alias("seen"), evidence.alias("evidence"))
    )
