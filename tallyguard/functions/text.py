"""Normalize categorical values and column names."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In column names, separators are replaced with underscores and punctuation is removed.
_NAME_SEPARATORS = " -="
_NAME_PUNCTUATION = "(){};,"
_UNDERSCORES = "_" * len(_NAME_SEPARATORS)


def normalize_category(text: Column | str) -> Column:
    """Trim spaces and lowercase the text. Tabs and non-breaking spaces are preserved."""
    return F.lower(F.trim(text))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def clean_name(name: str) -> str:
    """Normalize a column name: ``' Fee (Local)'`` becomes ``'fee_local'``."""
    replacements = str.maketrans(_NAME_SEPARATORS, _UNDERSCORES, _NAME_PUNCTUATION)
    return name.strip().lower().translate(replacements)


def clean_header_name(name: Column) -> Column:
    """Apply the `clean_name` rules to column values, such as the header fields of landed files."""
    stripped = F.regexp_replace(name, r"(?U)\A\s+|\s+\z", "")
    return F.translate(
        F.lower(stripped), _NAME_SEPARATORS + _NAME_PUNCTUATION, _UNDERSCORES
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_clean_names(df: DataFrame) -> DataFrame:
    """Rename every column with `clean_name`. Raise ValueError if the cleaned names collide."""
    names = [clean_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"columns {df.columns} collide after cleaning: {duplicates}")
    return df if names == df.columns else df.toDF(*names)
