"""Test quality metrics against a brute-force reference, and host filtering on synthetic hosts."""

from collections import Counter
from random import Random

from tallyguard.llm.quality import (
    QUALITY_METRICS,
    compute_host_failure_rates,
    apply_quality_rules,
    compute_quality_metrics,
)
from tallyguard.llm.queries import quality_verdicts, read_table
from tests.llm.support import (
    to_dataframe,
    assert_rows_equal,
    get_sample_folder,
    generate_text,
    with_edge_case_rows,
)


def brute_force_quality_metrics(text):
    raw = (text or "").encode()
    words = [word.decode() for word in raw.split()]
    lines = [line for line in raw.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeated_starts for offset in range(3)
    }
    n_symbols = sum(map(raw.count, b"#*$%&|<>"))
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines),
        n_duplicate_lines,
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    """The longest text has enough trigrams to cause collisions in the short hash."""
    rng = Random(1)
    fragments = ["a", "b", "A", "é#", " ", " ", " ", "\n", "\r\n", "\t", "<|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    rows = with_edge_case_rows(
        [*texts, "a b c", "a a a a", generate_text(rng, 250_000)]
    )
    metrics_df = compute_quality_metrics(
        to_dataframe(spark, "documents", rows, "N_Words", "n_lines", "a.b")
    )
    assert_rows_equal(
        metrics_df.select("doc_id", *QUALITY_METRICS),
        [(i, *brute_force_quality_metrics(t)) for i, t in rows],
    )


def make_site_documents(rng, source, n_good, n_bad):
    texts = [generate_text(rng, 60) for _ in range(n_good)] + ["too short"] * n_bad
    return [(rng.randrange(10**9), text, "en", source) for text in texts]


def test_drops_good_pages_of_low_quality_hosts_unless_host_is_small_or_null(spark):
    rng = Random(2)
    rows = [
        row
        for i in range(30)
        for row in make_site_documents(rng, f"site{i}.test", 20, i % 4)
    ]
    rows += make_site_documents(
        rng, "https://www.Spam.test:80/a", 3, 60
    ) + make_site_documents(rng, "spam.test", 2, 20)
    rows += make_site_documents(rng, "unlucky.test", 1, 2) + make_site_documents(
        rng, None, 1, 50
    )
    colliding_columns = (
        "host",
        "kept",
        "host_failed_rules",
        "row",
        "_route",
        "_table_host",
    )
    verdicts_df = apply_quality_rules(
        compute_quality_metrics(
            to_dataframe(spark, "documents", rows, *colliding_columns)
        )
    )
    kept_counts = Counter(row.host for row in verdicts_df.filter("kept").collect())
    assert kept_counts == {
        **{f"site{i}.test": 20 for i in range(30)},
        "unlucky.test": 1,
        None: 1,
    }

    rates = dict(
        compute_host_failure_rates(verdicts_df)
        .filter("rule = 'any'")
        .select("host", "shrunk_rate")
        .collect()
    )
    assert 0 < rates["site0.test"] < 0.1 < rates["unlucky.test"] < 0.5
    assert 0.5 < rates["spam.test"] < 80 / 85


def test_keeps_good_documents_when_all_hosts_are_low_quality(spark):
    rows = [
        row for host in "ab" for row in make_site_documents(Random(host), host, 10, 40)
    ]
    assert (
        apply_quality_rules(
            compute_quality_metrics(to_dataframe(spark, "documents", rows))
        )
        .filter("kept")
        .count()
        == 20
    )


def test_verdicts_agree_with_quality_labels(spark):
    labels_df = read_table(spark, get_sample_folder(), "labels")
    verdicts_df = quality_verdicts(spark, get_sample_folder()).filter("NOT base_failed")
    labelled_df = verdicts_df.join(labels_df, "doc_id").selectExpr(
        "quality", "int(kept) AS kept"
    )
    pass_rates = dict(labelled_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.2


def test_metrics_plan_has_no_python_udfs_or_shuffles(spark):
    plan = (
        compute_quality_metrics(read_table(spark, get_sample_folder(), "documents"))
        ._jdf.queryExecution()
        .toString()
    )
    assert "Python" not in plan and "Exchange" not in plan
