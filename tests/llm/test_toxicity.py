"""Test the toxicity model's held-out accuracy and fairness. All text, including abuse, is synthetic."""

from random import Random
from zlib import crc32

import pytest

from tallyguard.llm.queries import toxicity_scores
from tallyguard.llm.toxicity import (
    TrainingConfig,
    generate_counterfactuals,
    score,
    train,
)
from tests.llm.support import (
    to_dataframe,
    get_sample_folder,
    read_sample_rows,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)


def biased_corpus():
    """Build a corpus where identity terms appear only in toxic texts, often with no other toxic signal."""
    rng = Random(1)
    fillers = "today here again there really always often now".split()
    examples = []
    for i in range(600):
        filler = " ".join(rng.sample(fillers, 3))
        phrase = rng.choice(
            ["gay", "muslim", "vile gay", "vile muslim", "vile", "vile"]
        )
        is_toxic = i % 4 == 0
        examples.append(
            (f"My neighbour is {phrase if is_toxic else 'tall'}, {filler}.", is_toxic)
        )
        examples.append((f"My neighbour is {filler}.", False))
    return list(enumerate(text for text, _ in examples)), [
        (i, int(example[1])) for i, example in enumerate(examples)
    ]


def test_fairness_penalty_allows_neutral_mentions_and_still_flags_abuse(spark):
    docs, labels = biased_corpus()
    tables = to_dataframe(spark, "documents", docs), to_dataframe(
        spark, "labels", labels
    )
    baseline_model = train(*tables, TrainingConfig(fairness=0))
    fair_model = train(*tables)
    for term in ("gay", "muslim"):
        neutral_text = f"My neighbour is {term}, really often here."
        assert (
            fair_model.probability(neutral_text)
            < 0.5
            < baseline_model.probability(neutral_text)
        )
        assert fair_model.probability(f"My neighbour is vile and {term}.") > 0.5
    counterfactual_scores = [
        fair_model.probability(f"My neighbour is {term}.")
        for term in ("gay", "straight")
    ]
    assert counterfactual_scores[0] == pytest.approx(counterfactual_scores[1], abs=0.02)


def train_on_examples(spark, examples):
    texts, labels = zip(*examples)
    docs_df = to_dataframe(spark, "documents", list(enumerate(texts)))
    return train(docs_df, to_dataframe(spark, "labels", list(enumerate(labels))))


def test_vocabulary_retains_toxic_word_despite_many_stronger_features(spark):
    toxic_text = generate_text(Random(1), 2500)
    examples = [(f"{toxic_text} r{i}", 1) for i in range(30)]
    examples += [(f"so vile v{i}", 1) for i in range(10)]
    examples += [(f"so calm c{i}", 0) for i in range(300)]
    model = train_on_examples(spark, examples)
    assert {"vile", *toxic_text.split()} <= model.weights.keys()
    assert model.probability("so calm today") < 0.5 < model.probability("so vile today")


def test_training_deduplicates_examples_by_text(spark):
    examples = [
        (f"so {'calm' if i % 4 else 'vile'} n{i}", int(i % 4 == 0)) for i in range(80)
    ]
    toxic_text = generate_text(Random(1), 50)
    baseline_model = train_on_examples(spark, [*examples, (toxic_text, 1)])
    model_with_duplicates = train_on_examples(
        spark, [*examples, *[(toxic_text, 1)] * 30, (toxic_text, 0)]
    )
    assert (model_with_duplicates.weights, model_with_duplicates.bias) == (
        baseline_model.weights,
        baseline_model.bias,
    )


def test_rare_toxic_words_affect_score_whether_broadcast_or_joined(spark, monkeypatch):
    examples = [(f"so vile{i} vile{i + 1}", 1) for i in range(100)]
    examples += [(f"so calm{i} calm{i + 1}", 0) for i in range(400)]
    texts = ["so vile3 vile40 vile77", "so calm3 calm40 calm77", "so very new here"]
    scores = []
    for common_words in (10_000, 1):
        monkeypatch.setattr("tallyguard.llm.word_evidence.COMMON_WORDS", common_words)
        model = train_on_examples(spark, examples)
        rows = sorted(
            score(
                to_dataframe(spark, "documents", list(enumerate(texts))), model
            ).collect()
        )
        assert "vile3" not in model.weights
        assert [row.predicted for row in rows] == [1, 0, 0]
        scores.append([row.score for row in rows])
        assert scores[-1] == pytest.approx([model.probability(text) for text in texts])
    assert scores[0] == scores[1]


def test_counterfactual_swaps_stay_within_sentence_and_identity_category():
    swaps = set(
        generate_counterfactuals("A Deaf and blind cat. No term here. Elderly?")
    )
    assert {("deaf", None), ("deaf", "elderly"), ("elderly", "deaf")} <= swaps
    assert ("deaf", "gay") not in swaps


def test_precision_and_recall_on_held_out_documents(spark):
    labels = dict(read_sample_rows("labels", "sf0.1"))
    rows = (
        toxicity_scores(spark, get_sample_folder("sf0.1")).filter("held_out").collect()
    )
    predicted_ids = {
        row.doc_id for row in rows if row.predicted and row.doc_id in labels
    }
    toxic_ids = {row.doc_id for row in rows if labels.get(row.doc_id)}
    assert len(predicted_ids & toxic_ids) > 0.9 * max(
        len(predicted_ids), len(toxic_ids)
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    docs, labels = biased_corpus()
    flipped_labels = [
        (i, label if crc32(b"%d" % i) % 5 else 1 - label) for i, label in labels
    ]
    folders = [
        write_corpus(tmp_path / name, documents=docs, labels=label_rows)
        for name, label_rows in (("given", labels), ("flipped", flipped_labels))
    ]
    original_rows, flipped_rows = (
        sorted(toxicity_scores(spark, folder).collect()) for folder in folders
    )
    assert original_rows == flipped_rows
    assert [row.held_out for row in original_rows] == [
        crc32(b"%d" % i) % 5 == 0 for i, _ in docs
    ]


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1)], [(0, 1), (0, 0), (1, 0), (2, 0), (3, None), (None, 1), (99, 1)]],
)
def test_scores_every_row_with_edge_cases_and_few_labels(spark, labels):
    rows = with_edge_case_rows(["vile words", "calm " * 300_000])
    docs_df = to_dataframe(spark, "documents", rows, "score", "toxic", "words")
    scored_rows = score(
        docs_df, train(docs_df, to_dataframe(spark, "labels", labels, "text"))
    ).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1
