"""Test PII seeds against reference regexes, and context-based discovery. All identifiers are synthetic."""

import re
from random import Random

from tallyguard.llm.pii import PII_KINDS, BootstrapConfig, detect_pii
from tallyguard.llm.queries import personal_data
from tests.llm.support import (
    to_dataframe,
    assert_rows_equal,
    read_sample_rows,
    sha256,
    with_edge_case_rows,
    write_corpus,
)


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(match)[::-1])
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force_pii(doc_id, text):
    spans = sorted(
        (match.start(), PII_KINDS.index(kind), f"{kind}:{match.start()}:{match.end()}")
        for kind, (regex, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    )
    counts = [
        sum(kind_index == i for _, kind_index, _ in spans)
        for i in range(len(PII_KINDS))
    ]
    return doc_id, *counts, sha256(",".join(span for *_, span in spans))


def test_seeds_match_reference_regexes(spark, tmp_path):
    rng = Random(1)
    fragments = [
        *(
            "a@b.c",
            "_d",
            "@",
            ".",
            "-",
            " ",
            " ",
            "+",
            "(",
            ")",
            "1",
            "25",
            "256",
            "0" * 12,
            "é",
        ),
        *(
            "4111 1111 1111 1111",
            "+1 (555) 010-0199",
            "10.0.0.1",
            "\U0001f600",
            "\n",
            "٣",
        ),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    rows = with_edge_case_rows(
        [*texts, "a@b.c_d@e.f", *[row[1] for row in read_sample_rows("documents")]]
    )
    result_df = personal_data(spark, write_corpus(tmp_path, documents=rows))
    assert_rows_equal(
        result_df.drop("spans", "n_discovered"), [brute_force_pii(*row) for row in rows]
    )


def test_handles_long_repetitive_input_and_many_matches(spark):
    texts = [
        "x" * 500_000 + " @",
        "7" * 500_000,
        "1 " * 200_000,
        "a@b" + ".c" * 100_000,
    ]
    rows = list(enumerate([*texts, "write to a@b.test or " * 20_000]))
    result_df = detect_pii(
        to_dataframe(spark, "documents", rows, "spans", "row", "kind")
    )
    assert dict(result_df.selectExpr("doc_id", "size(spans)").collect()) == {
        0: 0,
        1: 0,
        2: 0,
        3: 1,
        4: 20_000,
    }


def test_confidence_propagates_from_seeds_to_new_values_across_iterations(spark):
    local_numbers = [f"555 01{i:02d} 77" for i in range(30)]
    texts = [
        *[f"Call +1 202 555 {i:04d} today" for i in range(300)],
        *[f"Call {number} today" for number in local_numbers],
        *[f"Hotline: {number}" for number in local_numbers],
        *[f"Contact user{i}@mail.test now" for i in range(20)],
        *[f"invoice {9_000_000 + i} paid" for i in range(50)],
        *["invoice +1 202 555 0001 paid"] * 100,
        "Hotline: 555 9999 11",
        "Contact ann [at] mail [dot] test now",
    ]
    docs_df = to_dataframe(spark, "documents", list(enumerate(texts)))

    def discover_pii(iterations):
        rows = detect_pii(docs_df, BootstrapConfig(iterations)).collect()
        spans = [
            (texts[doc_id], span)
            for doc_id, doc_spans in rows
            for span in doc_spans
            if not span.is_seed
        ]
        return {(span.kind, text[span.start : span.end]) for text, span in spans}

    first_iteration_pii = {
        ("email", "ann [at] mail [dot] test"),
        *[("phone", number) for number in local_numbers],
    }
    assert discover_pii(iterations=1) == first_iteration_pii
    assert discover_pii(iterations=3) == {
        *first_iteration_pii,
        ("phone", "555 9999 11"),
    }


def find_discovered_values(spark, texts):
    rows = detect_pii(
        to_dataframe(spark, "documents", list(enumerate(texts)))
    ).collect()
    return {
        texts[doc_id][s.start : s.end]
        for doc_id, spans in rows
        for s in spans
        if not s.is_seed
    }


def test_context_discovers_more_values_than_seeds_unless_seed_kinds_conflict(spark):
    local_numbers = [f"555 {i:04d} 77" for i in range(450)]
    texts = [
        *[f"Call +1 202 555 {i:04d}" for i in range(300)],
        *[f"Call {number}" for number in local_numbers],
        *[f"See +1 202 555 {i:04d}" for i in range(300)],
        *[f"See 10.0.0.{i}" for i in range(100)],
        "See 555 9999 11",
    ]
    assert find_discovered_values(spark, texts) == set(local_numbers)


def test_discovers_values_transitively_across_contexts(spark):
    groups = [[f"+1 202 555 {i:04d}" for i in range(1000)]]
    sizes = (200, 45, 20, 1)
    groups += [
        [f"555 {i:04d} 7{hop}" for i in range(size)] for hop, size in enumerate(sizes)
    ]
    hops = zip(("Call", "Hotline", "Fax", "Dial"), groups, groups[1:])
    texts = [
        f"{context} {number}" for context, known, new in hops for number in known + new
    ]
    assert find_discovered_values(spark, texts) == {
        number for group in groups[1:] for number in group
    }
