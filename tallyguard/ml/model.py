"""Logistic regression fitted with Spark ML, saved as a table and applied as a column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import frexp, isfinite, ldexp
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.ml.examples import FEATURES, with_feature_vector
from tallyguard.runtime.session import create_literal_df
from tallyguard.sources.tables import Table

MAX_ITERATIONS = 100
DECISION_THRESHOLD = 0.5
INTERCEPT = "intercept"

_TOLERANCE = 1e-8


@dataclass(frozen=True)
class FraudModel:
    """The `INTERCEPT` and each feature's coefficient, on the original feature scale.

    All are None if a class was missing from the training data; such a model scores every row as null.
    """

    coefficients: Mapping[str, float | None]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        feature_cols: Sequence[str] = FEATURES,
        max_iterations: int = MAX_ITERATIONS,
    ) -> Self:
        """Fit an unregularized model. Materialize ``examples`` first: it is scanned three times."""
        terms = [INTERCEPT, *feature_cols]
        max_abs_values = list(
            examples.agg(*[F.max(F.abs(name)) for name in feature_cols]).first()
        )
        if None in max_abs_values:
            return cls(dict.fromkeys(terms))
        # Spark ML squares the features. Scaling by powers of two avoids overflow and is lossless.
        scales = [ldexp(1, -max(0, frexp(max_abs)[1])) for max_abs in max_abs_values]
        scaled = examples.withColumns(
            {c: F.col(c) * scale for c, scale in zip(feature_cols, scales)}
        )
        estimator = LogisticRegression(
            labelCol="fraud_label",
            family="binomial",
            maxIter=max_iterations,
            tol=_TOLERANCE,
        )
        model = estimator.fit(with_feature_vector(scaled, feature_cols))
        # Spark ML returns an infinite intercept when only one class is present.
        if not isfinite(model.intercept):
            return cls(dict.fromkeys(terms))
        weights = model.coefficients.toArray() * scales
        return cls(dict(zip(terms, [model.intercept, *weights.tolist()])))

    @classmethod
    def load(cls, table: Table) -> Self:
        """Load the model that `save` last wrote to the table."""
        return cls({row.term: row.coefficient for row in table.read().collect()})

    def save(self, table: Table) -> None:
        """Overwrite the table with this model's coefficients."""
        table.overwrite(self.terms(table.spark))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term``, with its ``coefficient``."""
        schema = {"term": "string", "coefficient": "double"}
        return create_literal_df(spark, schema, self.coefficients.items())

    def score(self, df: DataFrame) -> DataFrame:
        """Add the fraud ``probability`` and a 0/1 ``prediction``, both null if any feature is null."""
        weights = {
            term: F.lit(value).cast("double")
            for term, value in self.coefficients.items()
        }
        intercept = weights.pop(INTERCEPT)
        log_odds = sum(
            (weight * F.col(name) for name, weight in weights.items()), intercept
        )
        return df.withColumn("probability", 1 / (1 + F.exp(-log_odds))).withColumn(
            "prediction", (F.col("probability") > DECISION_THRESHOLD).cast("int")
        )
