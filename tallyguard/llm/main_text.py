"""Extract the main text of web pages using per-host consensus on the content path.

In the first pass, each page votes for the tag-class path of its best-scoring container. The second
pass extracts text at the host's consensus paths. This finds a short article even when a longer
block of teasers would outscore it on that page alone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.columns import extract_host, null_to_empty
from tallyguard.llm.html_layout import Layout
from tallyguard.llm.tasks import with_computed_columns
from tallyguard.operators.joins import broadcast_if_small, lookup_join
from tallyguard.runtime.scratch import materialize


def find_consensus_paths(
    pages: DataFrame, min_votes: int = 3, min_share: float = 0.2
) -> DataFrame:
    """Return each ``host`` and its consensus ``paths``, by descending votes, then lexicographically.

    A path needs at least ``min_votes`` votes and ``min_share`` of its host's total, which limits
    each host to a few paths. Paths omit classes containing digits. If most pages voting for a path
    also agree on those classes (e.g. "col-8", but not "post-17"), the literal path is listed before
    it. Pages with no host or text do not vote; duplicate rows each get a vote.
    """
    pages_with_host = pages.select(extract_host("url").alias("host"), "html").dropna()
    vote_schema = "path array<string>, literal array<string>"
    votes = materialize(
        with_computed_columns(
            pages_with_host, lambda: _vote_for_content_path, ["html"], vote_schema
        )
        .filter(F.col("path").isNotNull())
        .groupBy("host", "path", "literal")
        .count()
        .groupBy("host", "path")
        .agg(
            F.sum("count").alias("votes"),
            F.max(F.struct("count", "literal")).alias("usual"),
        )
    )
    totals = votes.groupBy("host").agg(F.sum("votes").alias("total"))
    majority_literal = F.when(
        2 * F.col("usual.count") > F.col("votes"), F.col("usual.literal")
    )
    path_variants = F.array_compact(F.array(majority_literal, "path")).alias("forms")
    ranked = F.sort_array(
        F.collect_list(F.struct(-F.col("votes"), "path", path_variants))
    )
    return (
        lookup_join(votes, totals, ["host"], "inner")
        .filter(
            (F.col("votes") >= min_votes)
            & (F.col("votes") >= min_share * F.col("total"))
        )
        .groupBy("host")
        .agg(F.array_distinct(F.flatten(ranked["forms"])).alias("paths"))
    )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``by_consensus`` for every row of ``pages``.

    Extracts the article from the full ``html``, removing menus, headers, footers, sidebars,
    notices, adverts, forms and comments. Text blocks are joined with single spaces.

    Uses the first of the host's ``paths`` that contains text on the page; ``paths`` defaults to
    `find_consensus_paths` of these pages. Falls back to the page's best container if no path
    matches or ``url`` is null. Null or empty ``html`` produces empty text. Duplicate rows are
    preserved, and other columns are ignored.
    """
    consensus_paths = materialize(
        find_consensus_paths(pages) if paths is None else paths
    )
    pages_with_host = pages.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    pages_with_paths = lookup_join(
        pages_with_host, broadcast_if_small(consensus_paths), ["host"]
    )
    inputs = [null_to_empty("html"), "paths"]
    schema = "text string, by_consensus boolean"
    extracted = with_computed_columns(
        pages_with_paths, lambda: _extract_page_text, inputs, schema
    )
    return extracted.select("page_id", "url", "text", "by_consensus")


def _vote_for_content_path(html: str) -> tuple[list[str] | None, list[str] | None]:
    best = Layout(html).best_container()
    return (best.path(), best.path(literal=True)) if best.mass else (None, None)


def _extract_page_text(html: str, paths: list[list[str]] | None) -> tuple[str, bool]:
    layout = Layout(html)
    for path in paths or ():
        if containers := layout.at_path(path):
            return layout.text(containers), True
    return layout.text([layout.best_container()]), False
