"""Test automaton-based decontamination against brute-force n-gram matching. All texts are synthetic."""

import re
from random import Random

import pytest

from tallyguard.llm import decontamination
from tallyguard.llm.decontamination import find_contamination
from tallyguard.llm.queries import benchmark_overlap
from tallyguard.runtime.scratch import materialize
from tests.llm.support import (
    to_dataframe,
    assert_rows_equal,
    get_sample_folder,
    read_sample_rows,
    generate_text,
    sha256,
    with_edge_case_rows,
)


def split_words(text):
    lower = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower))


def brute_force_overlap(docs, items, ngram_size):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for i in range(max(1, len(words) - ngram_size + 1) if words else 0):
            item_ids_by_ngram.setdefault(words[i : i + ngram_size], set()).add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text, *_ in docs:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if words[i : i + size] in item_ids_by_ngram:
                    hit_positions.update(range(i, i + size))
                    matched_ids.update(item_ids_by_ngram[words[i : i + size]])
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions)


@pytest.mark.parametrize("automaton_bytes", [10**6, 1500])
def test_hits_match_brute_force_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    rng = Random(1)

    def random_text(word_limit):
        words = rng.choices(
            ["a", "B", "ab", "é", "É", "7"], k=rng.randrange(2, word_limit)
        )
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [
        *[(i % 30, random_text(9)) for i in range(40)],
        (None, "one"),
        (50, None),
        (51, "?!"),
    ]
    docs = with_edge_case_rows(
        [*[random_text(40) for _ in range(200)], random_text(100_000)]
    )
    result_df = find_contamination(
        to_dataframe(
            spark,
            "documents",
            docs,
            "n_hit",
            "passages",
            "contaminated",
            "earlier",
            "row",
        ),
        to_dataframe(spark, "benchmark", items, "n_words"),
        window_words=4,
        automaton_bytes=automaton_bytes,
    )
    actual_df = result_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert_rows_equal(actual_df, list(brute_force_overlap(docs, items, 4)))


def test_long_duplicated_item_is_sharded_without_materializing_text(spark, monkeypatch):
    rng = Random(2)
    item = generate_text(rng, 300)
    contaminated_text = f"{generate_text(rng, 20)} {' '.join(item.split()[100:160])} {generate_text(rng, 20)}"
    rows = with_edge_case_rows(
        [*[contaminated_text] * 50, *[generate_text(rng, 100) for _ in range(100)]]
    )
    items = [(1, item)] * 200
    materialized_columns, automaton_sizes = [], []

    def spy_materialize(df):
        materialized_columns.extend(df.columns)
        return materialize(df)

    def spy_shared_automaton(windows, build=decontamination._shared_automaton):
        automaton = build(windows)
        automaton_sizes.append(sum(map(len, automaton.value.keys())))
        return automaton

    monkeypatch.setattr(decontamination, "materialize", spy_materialize)
    monkeypatch.setattr(decontamination, "_shared_automaton", spy_shared_automaton)
    docs_df = to_dataframe(spark, "documents", rows, "earlier", "digest")
    result_df = find_contamination(
        docs_df, to_dataframe(spark, "benchmark", items), automaton_bytes=8000
    )

    assert len(automaton_sizes) == 3 and max(automaton_sizes) < 10_000
    assert {"text", "row"}.isdisjoint(materialized_columns)
    actual_df = result_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated", "earlier"
    )
    assert_rows_equal(
        actual_df, [(*row, "clash") for row in brute_force_overlap(rows, items, 10)]
    )


def test_passage_offsets_refer_to_original_text(spark):
    text = "\U0001f600 Quiz:  WHAT is\n two+two? Nobody knows what is twofold."
    docs_df = to_dataframe(spark, "documents", [(1, text)])
    row = find_contamination(
        docs_df, to_dataframe(spark, "benchmark", [(1, "what is two two")])
    ).first()
    assert [text[span.start : span.end] for span in row.passages] == [
        "WHAT is\n two+two"
    ]


def test_empty_benchmark_flags_no_documents(spark):
    docs_df = to_dataframe(spark, "documents", with_edge_case_rows(["some words"]))
    result_df = find_contamination(docs_df, to_dataframe(spark, "benchmark", []))
    assert result_df.filter("contaminated").isEmpty()


def test_benchmark_overlap_matches_brute_force_on_sample_data(spark):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids)),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in brute_force_overlap(
            read_sample_rows("documents"), read_sample_rows("benchmark"), 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(benchmark_overlap(spark, get_sample_folder()), expected)
