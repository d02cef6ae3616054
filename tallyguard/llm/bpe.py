"""Distributed byte-level BPE encoding and decoding.

Long texts are split into chunks by repeated halving, regardless of token boundaries. The chunks
are encoded in parallel and then merged as the leaves of a binary tree, re-encoding the tokens
around each chunk boundary.

Token ids are packed as little-endian unsigned 32-bit integers, the format that training jobs
read: ``numpy.frombuffer(token_ids, "<u4")``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.byte_pairs import TOKEN_ID_DTYPE, Decoder, Encoder, Vocabulary
from tallyguard.llm.columns import null_to_empty
from tallyguard.llm.tasks import with_computed_columns


def encode(
    docs: DataFrame, vocabulary: Vocabulary, max_chunk_chars: int = 65_536
) -> DataFrame:
    """Tokenize each row's full ``text``, returning ``doc_id``, ``token_ids`` and ``n_tokens``.

    ``max_chunk_chars`` limits the chunk size and does not affect the resulting ids. Special tokens
    in the text are mapped to their ids, but none are added. Null and empty texts have no tokens.
    Duplicate rows and rows with a null ``doc_id`` are preserved; other columns are ignored.
    """
    get_vocabulary = _broadcast_vocabulary(docs, vocabulary)
    texts_df = docs.select("doc_id", null_to_empty("text").alias("text"))
    is_long = (F.octet_length("text") > max_chunk_chars) & (
        F.length("text") > max_chunk_chars
    )

    def with_token_ids(
        df: DataFrame, method: Callable[..., bytes], input_column: str
    ) -> DataFrame:
        def make_encode_fn() -> Callable[..., tuple]:
            encoder = Encoder(get_vocabulary())
            return lambda value: (method(encoder, value),)

        return with_computed_columns(
            df, make_encode_fn, [input_column], "token_ids binary"
        )

    chunks_df = with_token_ids(
        _split_into_chunks(texts_df.filter(is_long), max_chunk_chars),
        Encoder.encode,
        "text",
    )
    grouped_df = chunks_df.groupBy("doc_id", "digest", "copies").agg(
        F.sort_array(F.collect_list(F.struct("leaf", "token_ids")))["token_ids"].alias(
            "leaves"
        )
    )
    merged_df = with_token_ids(grouped_df, Encoder.concatenate, "leaves")
    long_df = merged_df.select(
        "doc_id", "token_ids", F.explode(F.sequence(F.lit(1), "copies"))
    )
    short_df = with_token_ids(texts_df.filter(~is_long), Encoder.encode, "text")
    encoded_df = short_df.select("doc_id", "token_ids").union(
        long_df.select("doc_id", "token_ids")
    )
    return encoded_df.withColumn(
        "n_tokens", (F.length("token_ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, replacing any existing column of that name.

    Special tokens are included in the output. Null and empty ids decode to an empty string.
    """
    get_vocabulary = _broadcast_vocabulary(encoded_df, vocabulary)

    def make_decode_fn() -> Callable[..., tuple]:
        decoder = Decoder(get_vocabulary())
        return lambda ids: (decoder.text(ids or b""),)

    return with_computed_columns(
        encoded_df, make_decode_fn, ["token_ids"], "text string"
    )


def _broadcast_vocabulary(
    df: DataFrame, vocabulary: Vocabulary
) -> Callable[[], Vocabulary]:
    broadcast_fields = df.sparkSession.sparkContext.broadcast(vars(vocabulary))
    return lambda: Vocabulary(**broadcast_fields.value)


def _split_into_chunks(texts_df: DataFrame, max_chunk_chars: int) -> DataFrame:
    """Split each text into numbered chunks and shuffle them across the cluster.

    Chunks of duplicate rows are deduplicated and counted in ``copies``.
    """
    tree_depth = F.ceil(F.log2(F.length("text") / max_chunk_chars))
    chunk_size = F.ceil(F.length("text") / F.pow(2, tree_depth))
    chunks = F.regexp_extract_all(
        "text", F.format_string("(?s).{1,%d}+", chunk_size), 0
    )
    hashed_df = texts_df.withColumn("digest", F.sha2("text", 256))
    return (
        hashed_df.select("doc_id", "digest", F.posexplode(chunks).alias("leaf", "text"))
        .groupBy("doc_id", "digest", "leaf", "text")
        .agg(F.count("*").alias("copies"))
    )
