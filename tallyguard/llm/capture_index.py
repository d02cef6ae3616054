"""A two-level index from URLs to the archive records that hold their captures.

The lower level is a sorted list of all captures, one per line, stored in gzip blocks. The upper
level is a sparse directory with the first and last key of every block. A lookup binary-searches
the directory, then reads and searches only the matching blocks.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import islice

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.columns import extract_host, null_to_empty
from tallyguard.llm.gzip_members import read_members, write_members
from tallyguard.llm.tasks import map_rows
from tallyguard.operators.unions import union_all

LOCATION_SCHEMA = "file string, offset long, length long"

_DIRECTORY_SCHEMA = f"first_key string, last_key string, {LOCATION_SCHEMA}"
_SHARD_BYTES = 2**30
# Longer keys are truncated and suffixed with a hash of the full key to keep directory rows small.
_MAX_KEY_CHARS = 256


def url_key(url: Column | str) -> Column:
    """Build a SURT-style key that sorts URLs by site: ``org,example,blog)/path?a=1&b=2``.

    Scheme, "www.", port, fragment, case and query parameter order are ignored.
    """
    normalized_url = F.lower(F.trim(null_to_empty(url)))
    reversed_host = F.array_join(
        F.reverse(F.split(null_to_empty(extract_host(url)), r"\.")), ","
    )
    path = F.regexp_extract(
        normalized_url, r"^(?:[a-z][a-z0-9+.-]*://)?[^/?#]*/?([^?#]*)", 1
    )
    query_params = F.split(
        F.regexp_extract(normalized_url, r"^[^?#]*\?([^#]*)", 1), "&"
    )
    query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    key = F.concat_ws("?", F.concat(reversed_host, F.lit(")/"), path), query)
    key = F.regexp_replace(key, r"[\x00-\x20]", "%20")
    truncated_key = F.concat(key.substr(1, _MAX_KEY_CHARS), F.sha2(key, 256))
    return F.when(F.length(key) > _MAX_KEY_CHARS, truncated_key).otherwise(key)


def write_index(captures: DataFrame, folder: str, block_lines: int = 1000) -> None:
    """Write an index of ``captures`` (``key``, ``file``, ``offset``, ``length``) to a new ``folder``.

    Sorting by all four columns spreads the captures of a hot URL across tasks and blocks.
    The directory is written last and references only complete files.
    """
    columns = ["key", "file", "offset", "length"]
    sorted_df = captures.select(columns).orderBy(columns)
    directory = map_rows(
        sorted_df, partial(_write_blocks, folder, block_lines), _DIRECTORY_SCHEMA
    )
    directory.write.parquet(f"{folder}/directory")


def find_captures(
    keys: DataFrame, folder: str, directory_rows: int = 100_000
) -> DataFrame:
    """Return ``file``, ``offset`` and ``length`` once for each capture that matches a ``key``.

    The directory is broadcast in hash buckets of about ``directory_rows``, searched separately.
    """
    spark = keys.sparkSession
    directory = spark.read.schema(_DIRECTORY_SCHEMA).parquet(f"{folder}/directory")
    distinct_keys_df = keys.select("key").distinct()
    num_buckets = max(1, math.ceil(directory.count() / directory_rows))

    def find_blocks(bucket: int) -> DataFrame:
        bucket_df = directory.filter(
            F.pmod(F.xxhash64("file", "offset"), F.lit(num_buckets)) == bucket
        )
        entries = spark.sparkContext.broadcast(sorted(map(tuple, bucket_df.collect())))
        return map_rows(
            distinct_keys_df,
            partial(_search_directory, entries),
            f"{LOCATION_SCHEMA}, key string",
        )

    blocks_df = union_all(map(find_blocks, range(num_buckets))).hint(
        "rebalance", "file", "offset"
    )
    sorted_df = blocks_df.sortWithinPartitions("file", "offset")
    return map_rows(sorted_df, partial(_search_blocks, folder), LOCATION_SCHEMA)


def _write_blocks(
    folder: str, block_lines: int, captures: Iterator[tuple]
) -> Iterator[tuple]:
    def iter_blocks() -> Iterator[tuple[tuple[str, str], bytes]]:
        while block := list(islice(captures, block_lines)):
            lines = "".join(" ".join(map(str, capture)) + "\n" for capture in block)
            yield (block[0][0], block[-1][0]), lines.encode()

    for key_range, *location in write_members(
        f"{folder}/blocks", ".cdx.gz", iter_blocks(), _SHARD_BYTES
    ):
        yield *key_range, *location


def _search_directory(
    directory: Broadcast, keys: Iterator[tuple[str]]
) -> Iterator[tuple]:
    entries = directory.value
    first_keys = [entry[0] for entry in entries]
    last_keys = [entry[1] for entry in entries]
    for (key,) in keys:
        for i in range(bisect_left(last_keys, key), bisect_right(first_keys, key)):
            yield *entries[i][2:], key


def _search_blocks(folder: str, wanted: Iterator[tuple]) -> Iterator[tuple]:
    """Binary-search each requested block for its key and yield the matching capture locations.

    The space delimiter sorts before every valid key character, so line order matches key order.
    """
    current_block, lines = None, []
    for (*_, key), block in read_members(f"{folder}/blocks", wanted):
        if block is not current_block:
            current_block = block
            lines = block.decode().split("\n")[:-1]
        for line in lines[
            bisect_left(lines, key + " ") : bisect_left(lines, key + "!")
        ]:
            _, file, offset, length = line.split(" ")
            yield file, int(offset), int(length)
