"""Parse CSV lines into bronze rows and report schema mismatches.

Fields are mapped to columns using each file's header, so a feed can reorder, add or drop columns
without failing the load. A line that does not match the schema is parsed as far as possible, and
the full raw line is preserved in ``rescued``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.csv import parse_header_names, split_fields, unquote
from tallyguard.functions.text import clean_header_name, quoted_col, is_blank
from tallyguard.operators.joins import broadcast_if_small, lookup_join
from tallyguard.runtime.scratch import materialize
from tallyguard.sources.landing import get_data_lines

# Metadata columns appended to the source columns during ingestion.
INGEST_METADATA_COLUMNS = {
    "rescued": "string",
    "file_name": "string",
    "landed_at": "timestamp_ntz",
}

MAX_INFERRED_COLUMNS = 2000

SUMMARY_COLUMNS = {
    "column_name": "string",
    **dict.fromkeys(
        ("row_count", "rescued_rows", "filled_rows", "distinct_values"), "long"
    ),
}

Schemas = Mapping[str, Sequence[str]]


def get_source_columns(bronze: DataFrame) -> list[str]:
    """Return a bronze table's column names, excluding ingestion metadata."""
    return [name for name in bronze.columns if name not in INGEST_METADATA_COLUMNS]


def build_bronze_rows(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Parse each non-blank line into string ``columns`` followed by `INGEST_METADATA_COLUMNS`.

    Empty and missing fields become null. A line is rescued if its field count differs from its
    header's, or if the header contains a duplicate name or a name that is not in ``columns``.
    """
    names = parse_header_names(F.col("header"))
    schema = F.lit(list(columns))
    layouts = headers.withColumns(
        {
            "width": F.size(names),
            "header_fits": F.size(F.array_intersect(names, schema)) == F.size(names),
            "places": F.transform(
                schema, lambda name: F.array_position(names, name).cast("int")
            ),
        }
    )
    records = (
        get_data_lines(lines, layouts)
        .filter(~is_blank("line"))
        .withColumn("fields", split_fields(F.col("line")))
    )
    matches_schema = F.col("header_fits") & (F.size("fields") == F.col("width"))
    raw_fields = {
        f"field_{i}": F.get("fields", F.col("places")[i] - 1)
        for i in range(len(columns))
    }
    values = [F.nullif(unquote(F.col(field)), F.lit("")) for field in raw_fields]
    return records.withColumns(raw_fields).select(
        *[value.alias(name) for value, name in zip(values, columns)],
        F.when(~matches_schema, F.col("line")).alias("rescued"),
        "file_name",
        "landed_at",
    )


def infer_columns(headers: DataFrame) -> list[str]:
    """Infer valid column names from file ``headers``, in order of first appearance."""
    names = headers.select(
        "*", F.posexplode(parse_header_names(F.col("header"))).alias("index", "name")
    )
    first_seen = (
        names.filter(~F.col("name").isin("", *INGEST_METADATA_COLUMNS))
        .groupBy("name")
        .agg(F.min(F.struct("landed_at", "file_name", "index")).alias("first_use"))
    )
    inferred = first_seen.orderBy("first_use", "name").take(MAX_INFERRED_COLUMNS + 1)
    if len(inferred) > MAX_INFERRED_COLUMNS:
        raise ValueError(
            f"the files name over {MAX_INFERRED_COLUMNS} columns; have they headers?"
        )
    return [row.name for row in inferred]


def summarize_columns(bronze: DataFrame) -> DataFrame:
    """Profile each source column: total and rescued table rows, non-null and distinct values."""
    row_counts = F.count("*"), F.count("rescued")
    columns = {name: quoted_col(name) for name in get_source_columns(bronze)}
    summaries = [
        F.struct(F.lit(name), *row_counts, F.count(column), F.count_distinct(column))
        for name, column in columns.items()
    ]
    aggregated = bronze.agg(F.array(*summaries).alias("summaries"))
    return aggregated.select(F.inline("summaries")).toDF(*SUMMARY_COLUMNS)


def parse_header_columns(archive: DataFrame) -> DataFrame:
    """List each distinct header's raw and cleaned names, flagging collisions after cleaning."""
    fields = (
        archive.select("src", "header")
        .distinct()
        .withColumn("names", parse_header_names(F.col("header")))
        .select(
            "*", F.posexplode(split_fields(F.col("header"))).alias("index", "field")
        )
        .withColumn("raw_name", unquote(F.col("field")))
        .withColumn("clean_name", clean_header_name(F.col("raw_name")))
    )
    occurrences = F.size(F.filter("names", lambda name: name == F.col("clean_name")))
    position = (F.col("index") + 1).alias("position")
    return fields.select(
        "src",
        "header",
        position,
        "raw_name",
        "clean_name",
        (occurrences > 1).alias("collides"),
    )


def find_unmapped_fields(archive: DataFrame, schemas: Schemas) -> DataFrame:
    """Return the non-empty fields of archived lines that map to no column, with a ``reason``."""

    def unmapped_reason(name: Column, index: Column) -> Column:
        is_unknown = ~F.array_contains("schema", name)
        is_duplicate = F.array_position("names", name) <= index
        return F.when(is_unknown, "unknown_column").when(
            is_duplicate, "repeated_column"
        )

    distinct_headers = broadcast_if_small(
        materialize(archive.select("src", "header").distinct())
    )
    headers = (
        _with_schema(distinct_headers, schemas)
        .withColumn("names", parse_header_names(F.col("header")))
        .select(
            "src",
            "header",
            "names",
            F.transform("names", unmapped_reason).alias("faults"),
        )
    )
    fields = lookup_join(
        archive.filter(~is_blank("line")), headers, ["src", "header"], "inner"
    ).select("*", F.posexplode(split_fields(F.col("line"))).alias("index", "field"))
    is_surplus = F.col("index") >= F.size("names")
    return fields.select(
        "line_id",
        (F.col("index") + 1).alias("position"),
        "src",
        F.get("names", "index").alias("column_name"),
        unquote(F.col("field")).alias("value"),
        F.when(is_surplus, "surplus")
        .otherwise(F.get("faults", "index"))
        .alias("reason"),
    ).filter(F.col("reason").isNotNull() & (F.col("value") != ""))


def detect_header_drift(archive: DataFrame, schemas: Schemas) -> DataFrame:
    """Report each archived file's added, missing and moved columns relative to its schema.

    A column has moved if its position among the columns shared by header and schema differs.
    """
    files = _with_schema(
        archive.select("src", "file_name", "header").distinct(), schemas
    )
    expected_order = F.array_intersect("schema", "names")
    drift_map = F.create_map(
        F.lit("added"),
        F.array_except("names", "schema"),
        F.lit("missing"),
        F.array_except("schema", "names"),
        F.lit("moved"),
        F.filter(
            F.array_intersect("names", "schema"),
            lambda name, i: name != expected_order[i],
        ),
    )
    return (
        files.withColumn("names", parse_header_names(F.col("header")))
        .select("src", "file_name", F.explode(drift_map).alias("drift", "columns"))
        .select("src", "file_name", F.explode("columns").alias("column_name"), "drift")
        .distinct()
    )


def _with_schema(df: DataFrame, schemas: Schemas) -> DataFrame:
    """Keep rows whose ``src`` has a known schema and add its column names as ``schema``."""
    cases = [
        F.when(F.col("src") == src, F.lit(list(names)))
        for src, names in schemas.items()
    ]
    return df.filter(F.col("src").isin(*schemas)).withColumn(
        "schema", F.coalesce(*cases)
    )
