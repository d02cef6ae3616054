"""Corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the directory of the corpus
tables. All stages but the last return only the ``documents`` columns. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.llm import bpe, quality
from tallyguard.llm.decontamination import find_contamination
from tallyguard.llm.near_duplicates import drop_near_duplicates
from tallyguard.llm.queries import load_vocabulary, read_table
from tallyguard.llm.secret_examples import generate_synthetic_findings
from tallyguard.llm.secret_scan import scan_secrets, train_filter
from tallyguard.runtime.scratch import scratch_folder, scratch_scope

OUTPUT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a document- or host-level quality rule. Null and empty text fail."""
    return (
        quality.apply_quality_rules(
            quality.compute_quality_metrics(docs.select(OUTPUT_COLUMNS))
        )
        .filter("kept")
        .select(OUTPUT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping a single row with the lowest id in each cluster.

    Documents are clustered at 80% similarity of their five-word shingles. Documents with no
    words or a null id never match and are always kept.
    """
    return drop_near_duplicates(docs.select(OUTPUT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept."""
    flagged_df = find_contamination(
        docs.select(OUTPUT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select(OUTPUT_COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. Other rows are unchanged."""
    secret_filter = train_filter(generate_synthetic_findings(spark))
    scanned_df = scan_secrets(docs.select(OUTPUT_COLUMNS), secret_filter, path="source")
    n_chars = F.when(F.size("secrets") > 0, F.length("redacted")).otherwise(
        F.col("n_chars")
    )
    return scanned_df.withColumns(
        {"text": F.col("redacted"), "n_chars": n_chars}
    ).select(OUTPUT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, packed ``token_ids`` and ``n_tokens`` per row. Null text has no tokens."""
    return bpe.encode(docs, load_vocabulary())


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on ``documents``, writing each stage's output to Parquet for the next to read.

    A stage's scratch data is released as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
