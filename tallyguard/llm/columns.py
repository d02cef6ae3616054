"""Column expressions shared by several operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Captures the host of a URL or bare domain, excluding scheme, user info, "www." and port.
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host of a URL or bare domain, without "www."; null if there is none."""
    return F.nullif(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_struct_fields(
    df: DataFrame, struct_column: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand a struct into the columns ``field_names``, replacing columns of the same name.

    The struct passes through a generator so downstream filters and projections do not recompute it.
    """
    replaced_names = {name.lower() for name in field_names}
    other_columns = [
        _quote_identifier(name)
        for name in df.columns
        if name.lower() not in replaced_names
    ]
    return df.select(
        *other_columns, F.inline(F.array(struct_column)).alias(*field_names)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name``, which must be lowercase, with underscores until it is unique in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
