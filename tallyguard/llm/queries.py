"""Reports that run each operator over a full table and return one summary row per input.

``data_dir`` holds the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``conversations`` (conv_id, turn, role, text).
"""

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.llm import bpe, chat, pii, quality, toxicity, warc
from tallyguard.llm.byte_pairs import Vocabulary
from tallyguard.llm.decontamination import find_contamination
from tallyguard.llm.main_text import extract_main_text
from tallyguard.llm.minhash import SimilarityConfig
from tallyguard.llm.near_duplicates import near_duplicate_groups
from tallyguard.llm.secret_examples import generate_synthetic_findings
from tallyguard.llm.secret_scan import scan_secrets, train_filter
from tallyguard.llm.tasks import map_rows
from tallyguard.runtime.scratch import scratch_folder

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)
VOCABULARY_FILE = "byte_bpe_50k.json"
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load `VOCABULARY_FILE` from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.from_file(os.path.join(vocabulary_dir, VOCABULARY_FILE))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's seed counts by kind, seed digest and PII spans as kind:start:end."""
    pii_df = pii.detect_pii(read_table(spark, data_dir, "documents"))
    seeds = F.filter("spans", lambda span: span["is_seed"])

    def count_seeds(kind: str) -> Column:
        return F.size(F.filter(seeds, lambda span: span["kind"] == kind)).cast("long")

    return pii_df.select(
        "doc_id",
        *[count_seeds(kind).alias(f"n_{kind}") for kind in pii.PII_KINDS],
        F.sha2(_format_spans(seeds, "kind"), 256).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind").alias("spans"),
        (F.size("spans") - F.size(seeds)).cast("long").alias("n_discovered"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    vocabulary = load_vocabulary()
    encoded_df = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained without the held-out fold's labels."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    model = toxicity.train(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = toxicity.score(docs_df, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's main text and its length."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts_df.select("page_id", "url", "text", n_chars, "by_consensus")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by `NEAR_DUPLICATE_SIMILARITY` and flag the one to keep in each group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read each back through the index and report its record metadata."""
    pages_df = read_table(spark, data_dir, "pages")
    archive_dir = scratch_folder(spark)
    warc.write_archive(pages_df, archive_dir)
    return warc.read_captures(pages_df, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def chat_round_trip(turns_df: DataFrame) -> DataFrame:
    """Format the conversations, parse the output back, and report counts and digests.

    Single-part conversations are hashed before the shuffle. Hashing is inherently sequential, so
    the parts of a longer conversation are shuffled to one task and streamed through it in order.
    """
    parts_df = chat.parse_formatted_conversations(chat.format_conversations(turns_df))
    lines = F.transform(
        "turns", lambda t: F.format_string("%s\n%s\n", t["role"], t["text"])
    )
    texts = (F.array_join(lines, ""), F.col("loss_text"))
    is_single_part = F.col("n_parts") == 1
    sorted_df = (
        parts_df.select(
            "conv_id",
            "part",
            F.array(
                F.size("turns"), F.length("loss_text"), F.length("formatted")
            ).alias("counts"),
            F.when(
                is_single_part, F.array(*[F.sha2(text, 256) for text in texts])
            ).alias("digests"),
            F.when(~is_single_part, F.array(*texts)).alias("texts"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = f"""
        conv_id {parts_df.schema["conv_id"].dataType.simpleString()}, n_turns long,
        turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long
    """
    return map_rows(sorted_df, _digest_conversations, schema)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, the rules it or its host fails, and whether it is kept."""
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return quality.apply_quality_rules(
        quality.compute_quality_metrics(docs_df).drop("text")
    ).select(
        "doc_id",
        *[name for name in quality.QUALITY_METRICS if name != "n_lines"],
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        F.array_join("host_failed_rules", ",").alias("host_failed_rules"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's n-gram overlap with the benchmark: words covered and items matched."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs_df, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as rule:start:end, and a digest of its redacted text."""
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return scan_secrets(
        docs_df, train_filter(generate_synthetic_findings(spark)), path="source"
    ).select(
        "doc_id",
        "n_candidates",
        F.size("secrets").cast("long").alias("n_secrets"),
        _format_spans(F.col("secrets"), "rule").alias("spans"),
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s[label_field], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def _digest_conversations(parts: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, lambda part: part[0]):
        totals, hashers = [0, 0, 0], [hashlib.sha256(), hashlib.sha256()]
        for _, _, counts, digests, texts in conv_parts:
            totals = [total + count for total, count in zip(totals, counts)]
            for hasher, text in zip(hashers, texts or ()):
                hasher.update(text.encode())
        n_turns, loss_chars, formatted_chars = totals
        turns_sha256, loss_sha256 = digests or [
            hasher.hexdigest() for hasher in hashers
        ]
        yield conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars
