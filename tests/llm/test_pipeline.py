"""Test the pipeline end to end and every report on empty tables. All texts and tokens are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import corpus_pipeline
from tallyguard.llm import bpe, queries
from tallyguard.llm.secret_scan import REDACTION_PLACEHOLDER
from tests.llm.support import (
    to_dataframe,
    assert_rows_equal,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = Random(1)
    clean_text = generate_text(rng, 200)
    other_text = generate_text(rng, 80)
    question = generate_text(rng, 12)
    secret_template = generate_text(rng, 80) + ' token = "%s"'
    texts = [
        clean_text,
        clean_text,
        f"{clean_text} and more",
        "too short",
        "spam and eggs " * 40,
        f"{generate_text(rng, 60)} {question.upper()}",
        secret_template % rng.randbytes(20).hex(),
        other_text,
    ]
    folder = write_corpus(
        tmp_path, documents=with_edge_case_rows(texts), benchmark=[(1, question)]
    )
    decoded_df = bpe.decode(
        corpus_pipeline.run(spark, folder), queries.load_vocabulary()
    )
    expected = [
        (0, clean_text),
        (6, secret_template % REDACTION_PLACEHOLDER),
        (7, other_text),
        (None, clean_text),
    ]
    assert_rows_equal(decoded_df.select("doc_id", "text"), expected)


def test_stages_handle_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    rows = with_edge_case_rows([generate_text(Random(2), 40_000)])
    colliding_columns = ("kept", "n_words", "contaminated", "secrets", "token_ids")
    docs_df = to_dataframe(spark, "documents", rows, *colliding_columns)
    folder = write_corpus(tmp_path)
    with ThreadPoolExecutor() as pool:
        stages = dict(corpus_pipeline.STAGES).values()
        results = list(
            pool.map(lambda stage: stage(spark, docs_df, folder).toArrow(), stages)
        )
    assert [result.column_names for result in results[:-1]] == [
        corpus_pipeline.OUTPUT_COLUMNS
    ] * 4
    assert [result.num_rows for result in results] == [
        3,
        len(rows) - 2,
        *[len(rows)] * 3,
    ]


def test_empty_tables_give_empty_results(spark, tmp_path):
    folder = write_corpus(tmp_path)
    reports = [
        corpus_pipeline.run,
        queries.personal_data,
        queries.token_round_trip,
        queries.toxicity_scores,
        queries.page_texts,
        queries.near_duplicates,
        queries.archive_round_trip,
        lambda *args: queries.chat_round_trip(
            queries.read_table(*args, "conversations")
        ),
        queries.quality_verdicts,
        queries.benchmark_overlap,
        queries.secret_findings,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(lambda report: report(spark, folder).collect(), reports)
        )
