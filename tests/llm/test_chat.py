"""Test the template compiler and round trips of synthetic conversations."""

from dataclasses import replace
from random import Random

import pytest

from tallyguard.llm.chat import TAGGED_TURNS, format_conversations
from tallyguard.llm.queries import chat_round_trip
from tallyguard.llm.templates import (
    Node,
    TemplateError,
    compile_template,
    fold_constants,
    parse,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_dataframe,
    assert_rows_equal,
    read_sample_rows,
    sha256,
)

EDGE_CASE_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<says>",
    "\\",
    "<",
    "<\\turn>",
    "/turn>",
    "\n",
    "a",
    "\U0001f600",
]


@pytest.mark.parametrize(
    ("source", "text", "spans"),
    [
        ("a {{- x + 1 -}} \n b", "a3b", []),
        ("{% for i in [1, x] %}{{ i }},{% endfor %}", "1,2,", []),
        (
            "{% if x < 2 %}a{% elif x % 2 == 0 and not false %}b{% else %}c{% endif %}",
            "b",
            [],
        ),
        (
            "{{ upper(m.role) if 'role' in m else missing }}{{ 0 or length(m['role']) }}",
            "ÉA2",
            [],
        ),
        (
            "é{% generation %}a{% generation %}b" + "{% endgeneration %}" * 2,
            "éab",
            [(1, 3)],
        ),
        ("{% for false in 'ab' %}{{ false }}{% endfor %}{{ false }}", "abFalse", []),
    ],
)
def test_templates_render(source, text, spans):
    assert compile_template(source, {"false": False})(x=2, m={"role": "éa"}) == (
        text,
        spans,
    )


def test_folds_constants_and_eliminates_dead_branches():
    tree = parse(
        "{{ bos + '!' }}{% if length(bos) > 1 %} {{ 1 + 2 }}{% else %}{{ x }}{% endif %}"
    )
    assert fold_constants(tree, {"bos": "<s>"}) == Node("text", "<s>! 3")


@pytest.mark.parametrize(
    "source",
    [
        "{{ ''.__class__ }}",
        "{{ open('file') }}",
        "{{ x.upper() }}",
        "{{ [y for y in x] }}",
        "{{ 'a' * 10 ** 10 }}",
        "{{ 1 + }}",
        "{{ x",
        "{% if x %}",
        "{% for x %}{% endfor %}",
        "{% endif %}",
        "{% include 'file' %}",
    ],
)
def test_rejects_malformed_templates_and_sandbox_violations(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_escaping_removes_control_strings_and_is_reversible():
    rng = Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=6))
        escaped = TAGGED_TURNS.escape(text)
        assert not any(control in escaped for control in TAGGED_TURNS.control_strings)
        assert TAGGED_TURNS.unescape(escaped) == text


def test_round_trip_preserves_turns_and_limits_loss_to_assistant_text(spark):
    rng = Random(2)
    roles = ["user", "assistant", "assistant", "Assistant", "<says>\n", None]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=5)) for _ in range(30)],
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(num_turns)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, num_turns in [
            (None, 300),
            (-1, 900),
            *[(-i, i) for i in range(2, 20)],
        ]
        for _ in range(num_turns)
    ]
    rows += [(-30, 0, "assistant", "same")] * 600 + [
        (-31, 0, "assistant", "long " * 300_000)
    ]
    rows += read_sample_rows("conversations")

    expected = []
    for conv_id in {row[0] for row in rows}:
        sorted_turns = sorted(
            (t is None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id
        )
        loss_text = "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
        expected.append(
            (
                conv_id,
                len(sorted_turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    actual_df = chat_round_trip(
        to_dataframe(spark, "conversations", rows, "part", "index", "n_turns")
    )
    assert_rows_equal(actual_df.drop("formatted_chars"), expected)


def test_parts_concatenate_to_full_conversation(spark):
    constants = {**TAGGED_TURNS.constants, "add_generation_prompt": True}
    turns = to_dataframe(
        spark, "conversations", [(1, i * 5, "user", f"{i}") for i in range(10)]
    )
    parts = format_conversations(
        turns, replace(TAGGED_TURNS, constants=constants), part_turns=3
    )
    texts = [part.formatted for part in parts.orderBy("part").collect()]
    full_text = "".join(f"<turn>user<says>{i}</turn>\n" for i in range(10))
    assert len(texts) == 4 and "".join(texts) == full_text + "<turn>assistant<says>"


def test_template_prefix_and_suffix_render_once_per_conversation(spark):
    template = "<s>{{ n_messages }}:{% for m in messages %}{{ m.text }}{% endfor %}</s>"
    rows = [(1, i, "user", letter) for i, letter in enumerate("abcdefg")] + [
        (2, 0, "user", "z")
    ]
    turns = to_dataframe(spark, "conversations", rows)
    parts = format_conversations(
        turns, replace(TAGGED_TURNS, template=template), part_turns=3
    )
    expected = [
        (1, 0, "<s>7:abc"),
        (1, 1, "def"),
        (1, 2, "g</s>"),
        (2, 0, "<s>1:z</s>"),
    ]
    assert_rows_equal(parts.select("conv_id", "part", "formatted"), expected)


@pytest.mark.parametrize(
    "source",
    [
        "{{ length(items) }}{% for item in items %}{% endfor %}",
        "{% for item in items %}{{ items[0] }}{% endfor %}",
        "{% for item in items %}{% endfor %}" * 2,
        "{% if x %}{% for item in items %}{% endfor %}{% endif %}",
    ],
)
def test_rejects_template_requiring_entire_partitioned_list(source):
    with pytest.raises(TemplateError):
        compile_template(source, divided="items")
