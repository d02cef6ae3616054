"""Group near-duplicate documents using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Index each representative by every (coordinate, value) pair in its signature. Documents with
   enough collisions must share one of their shortest posting lists, so only that prefix is kept.
3. Group overlapping posting lists into neighbourhoods, so each text is shuffled about once rather
   than once per list or pair.
4. In each task, count collisions within a size-bounded tile of a neighbourhood, verify candidate
   pairs against their full shingle sets, and emit one edge per document.

A neighbourhood too large for one tile is split into blocks, with its centre document replicated to
each. Documents connected to the centre within a block are marked ``settled``. Only pairs with an
unsettled document are then compared across blocks, so a large cluster of near-duplicates takes
linear work while every pair that could merge two groups is still checked.
"""

from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.columns import null_to_empty
from tallyguard.llm.minhash import MinHasher, SimilarityConfig
from tallyguard.llm.tasks import map_rows, with_computed_columns
from tallyguard.operators.components import connected_components
from tallyguard.operators.joins import (
    semi_join_keys,
    anti_join_keys,
    lookup_join,
    prefilter_by_keys,
)
from tallyguard.runtime.scratch import materialize
from tallyguard.runtime.tuning import get_shuffle_partitions


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 2_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``component_id`` is the smallest integer ``doc_id`` in the connected component, and ``kept``
    flags the document with that ID. Null and empty texts never match. Rows sharing an ID count as
    one document with the edges of all its texts. Rows with a null ID never match and are always
    kept. Columns other than ``doc_id`` and ``text`` are ignored.

    A task holds at most two blocks of about ``block_bytes``. This setting does not affect the result.
    """
    text = null_to_empty("text").cast("binary").alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), text)
    sketch_schema = "n_shingles long, fingerprint binary, signature array<long>"
    sketches = materialize(
        with_computed_columns(
            texts, lambda: MinHasher(similarity).sketch, ["text"], sketch_schema
        ).drop("text")
    )
    valid_sketches = sketches.dropna(subset=["doc_id", "fingerprint"])

    prefixes = materialize(
        _build_prefix_postings(valid_sketches, similarity.min_collisions())
    )
    neighbourhoods = materialize(_assign_neighbourhoods(prefixes))
    has_words = F.col("text").cast("string").rlike(r"\S")
    candidates = (
        prefilter_by_keys(texts, neighbourhoods, ["doc_id"])
        .distinct()
        .filter(has_words)
    )
    row_bytes = F.length("text") + 8 * similarity.coordinates
    members = materialize(
        lookup_join(candidates, neighbourhoods, ["doc_id"], "inner").withColumn(
            "weight", row_bytes
        )
    )

    edges = _find_near_duplicate_edges(members, similarity, block_bytes).union(
        _find_exact_duplicate_edges(valid_sketches)
    )
    grouped = lookup_join(
        sketches.select("doc_id", "n_shingles"), _assign_components(edges), ["doc_id"]
    )
    component = F.coalesce("component_id", "doc_id")
    return grouped.withColumns(
        {"component_id": component, "kept": F.col("doc_id").eqNullSafe(component)}
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that `near_duplicate_groups` keeps, with all their columns.

    If several rows share a kept ID, only the one whose text sorts last is retained. Rows with a
    null ID are always retained.
    """
    groups = near_duplicate_groups(docs, similarity).filter(F.col("doc_id").isNotNull())
    status_by_id = groups.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")
    )
    duplicate_ids = materialize(status_by_id.filter(~F.col("kept") | (F.col("n") > 1)))

    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    deduplicated = (
        semi_join_keys(rows, duplicate_ids.filter("kept"), ["doc_id"])
        .groupBy("doc_id")
        .agg(F.max_by("row", F.struct("row.text", F.to_json("row"))).alias("row"))
    )
    return (
        anti_join_keys(rows, duplicate_ids, ["doc_id"])
        .union(deduplicated)
        .select("row.*")
    )


def _find_exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    representatives = (
        sketches.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("root"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    duplicates = lookup_join(
        sketches.select("doc_id", "fingerprint"),
        representatives,
        ["fingerprint"],
        "inner",
    )
    return duplicates.select("doc_id", "root")


def _build_prefix_postings(sketches: DataFrame, min_collisions: int) -> DataFrame:
    """Return prefix-filtered postings as ``key``, ``doc_id`` and ``rank``.

    Drops each document's ``min_collisions - 1`` longest posting lists. Single-document lists are
    also dropped, which eliminates most documents. A higher rank means more collisions with other
    documents.
    """
    representatives = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")
    )
    postings = representatives.select("doc_id", F.explode("signature").alias("key"))
    shared_keys = (
        postings.groupBy("key")
        .agg(F.count("doc_id").alias("size"))
        .filter(F.col("size") > 1)
    )
    lists_by_doc = (
        lookup_join(postings, shared_keys, ["key"], "inner")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("size", "key")).alias("lists"),
            F.sum("size").alias("met"),
        )
        .filter(F.size("lists") >= min_collisions)
    )
    prefix = F.slice(F.sort_array("lists"), 1, F.size("lists") - min_collisions + 1)
    rank = F.struct("met", "doc_id").alias("rank")
    return lists_by_doc.select(F.explode(prefix["key"]).alias("key"), "doc_id", rank)


def _assign_neighbourhoods(prefixes: DataFrame) -> DataFrame:
    """Assign each entire posting list to a neighbourhood, returning ``centre`` and ``doc_id``.

    A list's hub is its top-ranked document. Its centre is the top-ranked document across all lists
    containing that hub.
    """
    hubs = (
        prefixes.groupBy("key")
        .agg(F.max("rank").alias("hub"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    doc_hubs = materialize(
        lookup_join(prefixes, hubs, ["key"], "inner").select("doc_id", "hub").distinct()
    )
    centres = doc_hubs.groupBy(F.col("doc_id").alias("hub_id")).agg(
        F.max("hub")["doc_id"].alias("centre")
    )
    assignments = lookup_join(
        doc_hubs.withColumn("hub_id", F.col("hub.doc_id")), centres, ["hub_id"], "inner"
    )
    member_id = F.explode(F.array("doc_id", "centre")).alias("doc_id")
    return assignments.select("centre", member_id).distinct()


def _find_near_duplicate_edges(
    members: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return an edge from each ``doc_id`` to its group's ``root`` in every tile containing it."""
    block_counts = members.groupBy("centre").agg(
        _count_blocks(F.lit(True), block_bytes).alias("blocks")
    )
    centre_blocks = F.when(
        F.col("doc_id") == F.col("centre"), F.sequence(F.lit(0), F.col("blocks") - 1)
    )
    tile_id = F.explode(centre_blocks.otherwise(F.array(_block("blocks")))).alias(
        "tile"
    )
    tiles = lookup_join(members, block_counts, ["centre"], "inner").select(
        "centre", tile_id, "doc_id", F.col("doc_id").alias("root"), "text"
    )
    within_block = materialize(_link_tiles(tiles, similarity))
    edges = within_block.select("doc_id", "root")

    status_by_centre = within_block.groupBy("centre").agg(
        ((F.max("tile") > 0) & ~F.min("settled")).alias("unfinished")
    )
    partial_groups = materialize(
        lookup_join(
            within_block, status_by_centre.filter("unfinished"), ["centre"], "left_semi"
        )
        .groupBy("centre", "doc_id")
        .agg(F.min("root").alias("root"), F.max("settled").alias("settled"))
    )
    if partial_groups.isEmpty():
        return edges
    join_keys = ["centre", "doc_id"]
    pending = materialize(
        lookup_join(
            prefilter_by_keys(members, partial_groups, join_keys),
            partial_groups,
            join_keys,
            "inner",
        )
    )
    cross_block = _link_tiles(
        _build_cross_block_tiles(pending, block_bytes), similarity
    )
    return edges.union(cross_block.select("doc_id", "root"))


def _build_cross_block_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build a tile for every pair of blocks in which at least one block is unsettled."""
    settled = F.col("settled")
    block_counts = members.groupBy("centre").agg(
        _count_blocks(~settled, block_bytes).alias("open"),
        _count_blocks(settled, block_bytes).alias("closed"),
    )
    num_blocks = F.col("open") + F.col("closed")
    block_id = F.when(settled, F.col("open") + _block("closed")).otherwise(
        _block("open")
    )
    other_block_ids = F.sequence(
        F.lit(0), F.when(settled, F.col("open")).otherwise(num_blocks) - 1
    )
    paired = lookup_join(members, block_counts, ["centre"], "inner").withColumn(
        "other", F.explode(other_block_ids)
    )
    return paired.select(
        "centre",
        (F.least(block_id, "other") * num_blocks + F.greatest(block_id, "other")).alias(
            "tile"
        ),
        "doc_id",
        F.when(settled, F.col("centre")).otherwise(F.col("root")).alias("root"),
        "text",
    )


def _count_blocks(condition: Column, block_bytes: int) -> Column:
    return F.ceil(F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_bytes)


def _block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(num_blocks_col))


def _link_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Cluster each tile, updating ``root`` and marking members of the centre's group ``settled``."""

    def cluster_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        hasher = MinHasher(similarity)
        for (centre, tile), members in groupby(rows, lambda row: row[:2]):
            _, _, doc_ids, group_ids, texts = zip(*members)
            roots = dict(zip(doc_ids, hasher.link(texts, group_ids)))
            for doc_id, root in roots.items():
                yield centre, tile, doc_id, root, root == roots.get(centre)

    # Tiles are small but CPU-intensive, so set the partition count to prevent size-based coalescing.
    repartitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "centre", "tile"
    )
    schema = "centre long, tile long, doc_id long, root long, settled boolean"
    return map_rows(
        repartitioned.sortWithinPartitions("centre", "tile"), cluster_partition, schema
    )


def _assign_components(edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``component_id``.

    Connected components only needs to run on roots that share a document.
    """
    edges = materialize(edges)
    min_roots = edges.groupBy("doc_id").agg(F.min("root").alias("node"))
    root_pairs = lookup_join(edges, min_roots, ["doc_id"], "inner").filter(
        F.col("root") != F.col("node")
    )
    root_edges = root_pairs.selectExpr("root AS a", "node AS b").distinct()
    components = materialize(connected_components(root_edges))
    labels = components.groupBy("component").agg(F.min("node").alias("name"))
    labelled = lookup_join(
        min_roots, lookup_join(components, labels, ["component"], "inner"), ["node"]
    )
    return labelled.select("doc_id", F.coalesce("name", "node").alias("component_id"))
