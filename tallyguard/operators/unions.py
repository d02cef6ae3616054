"""DataFrame union and schema alignment helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def align_columns(*dfs: DataFrame) -> list[DataFrame]:
    """Align the DataFrames to the schema that `union_all` would produce."""
    schema = union_all(dfs).schema
    return [df.to(schema) for df in dfs]
