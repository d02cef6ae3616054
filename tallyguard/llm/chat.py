"""Render conversations as training text with a loss mask, using a compiled chat template."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.columns import null_to_empty
from tallyguard.llm.tasks import with_computed_columns
from tallyguard.llm.templates import compile_template
from tallyguard.operators.joins import broadcast_if_small, lookup_join
from tallyguard.operators.ordered import with_sums_before
from tallyguard.runtime.scratch import materialize

_ESCAPE_RE = re.compile(r"\\(.)", re.DOTALL)
_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its reserved control strings, and a regex capturing a turn's role and text.

    The template receives ``constants`` and ``n_messages``, and loops once over ``messages``, each
    with ``role``, ``text``, ``index``, ``first`` and ``last``. Control strings must have at least
    two characters and no backslashes.
    """

    template: str
    control_strings: tuple[str, ...]
    turn_pattern: str
    constants: Mapping[str, object] = field(default_factory=dict)

    def escape(self, text: str) -> str:
        """Double every backslash and insert one after the first character of each control string."""
        return self._hazards.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse `escape`, restoring the original text."""
        return _ESCAPE_RE.sub(r"\1", text)

    @cached_property
    def _hazards(self) -> re.Pattern:
        prefix_patterns = [
            f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in self.control_strings
        ]
        return re.compile("|".join([r"\\", *prefix_patterns]))


TAGGED_TURNS = ChatFormat(
    template="""
        {%- for message in messages -%}
            {{ start + message.role + separator }}
            {%- if message.role == learner -%}
                {% generation %}{{ message.text }}{% endgeneration %}
            {%- else -%}
                {{ message.text }}
            {%- endif -%}
            {{ end + "\\n" }}
            {%- if add_generation_prompt and message.last -%}
                {{ start + learner + separator }}
            {%- endif -%}
        {%- endfor -%}
    """,
    control_strings=("<turn>", "<says>", "</turn>"),
    turn_pattern=r"(?s)<turn>(.*?)<says>(.*?)</turn>\n",
    constants={
        "start": "<turn>",
        "separator": "<says>",
        "end": "</turn>",
        "learner": "assistant",
        "add_generation_prompt": False,
    },
)


def format_conversations(
    turns_df: DataFrame, chat_format: ChatFormat = TAGGED_TURNS, part_turns: int = 256
) -> DataFrame:
    """Render turns into ``conv_id``, ``part``, ``n_parts``, ``formatted`` and ``loss_spans``.

    ``turns_df`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows
    are ordered by turn (nulls last), with ties broken by role and text. Null roles and texts are
    treated as empty, duplicate rows are kept, and rows with a null ``conv_id`` form one conversation.

    Conversations longer than ``part_turns`` turns are rendered in parallel as zero-indexed parts
    that concatenate to the full text. ``loss_spans`` (``start``, ``end``) mark the template's
    generation blocks, as code point offsets within the part.
    """
    render = compile_template(
        chat_format.template, chat_format.constants, divided="messages"
    )

    def format_part(part: int, n_turns: int, rows: list[dict]) -> tuple:
        messages = [
            {
                "role": chat_format.escape(row["role"]),
                "text": chat_format.escape(row["text"]),
                "index": index,
                "first": index == 0,
                "last": index == n_turns - 1,
            }
            for index, row in enumerate(rows, part * part_turns)
        ]
        part_flags = {
            "is_first_part": messages[0]["first"],
            "is_last_part": messages[-1]["last"],
        }
        return render(messages=messages, n_messages=n_turns, **part_flags)

    schema = "formatted string, loss_spans array<struct<start: int, end: int>>"
    parts_df = _split_conversations(turns_df, part_turns)
    formatted_df = with_computed_columns(
        parts_df, lambda: format_part, ["part", "n_turns", "rows"], schema
    )
    n_parts = F.ceil(F.col("n_turns") / part_turns).alias("n_parts")
    return formatted_df.select("conv_id", "part", n_parts, "formatted", "loss_spans")


def parse_formatted_conversations(
    formatted_df: DataFrame, chat_format: ChatFormat = TAGGED_TURNS
) -> DataFrame:
    """Parse the output of `format_conversations`, adding unescaped ``turns`` and ``loss_text``.

    ``turns`` holds each turn's role and text. ``loss_text`` concatenates the text of all loss spans.
    """

    def make_parse_fn() -> Callable[..., tuple]:
        turn_re = re.compile(chat_format.turn_pattern)
        unescape = chat_format.unescape
        return lambda text, spans: (
            [
                (unescape(role), unescape(content))
                for role, content in turn_re.findall(text)
            ],
            "".join(unescape(text[span["start"] : span["end"]]) for span in spans),
        )

    schema = "turns array<struct<role: string, text: string>>, loss_text string"
    return with_computed_columns(
        formatted_df, make_parse_fn, ["formatted", "loss_spans"], schema
    )


def _split_conversations(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Split conversations into parts of at most ``part_turns`` turns.

    Return ``conv_id``, ``part``, the part's sorted ``rows`` and the conversation's ``n_turns``.
    """
    normalized_df = turns_df.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    turn_counts_df = normalized_df.groupBy("conv_id").agg(F.count("*").alias("n_turns"))
    long_convs_df = broadcast_if_small(
        materialize(turn_counts_df.filter(F.col("n_turns") > part_turns))
    )

    single_part_df = lookup_join(
        normalized_df, long_convs_df, ["conv_id"], "left_anti", null_matches=True
    )
    multi_part_df = lookup_join(
        normalized_df, long_convs_df, ["conv_id"], "inner", null_matches=True
    )
    keyed_df = multi_part_df.withColumns(
        {"key": F.to_json(F.struct("conv_id")), "copy": F.monotonically_increasing_id()}
    )
    indexed_df = with_sums_before(
        materialize(keyed_df), "key", [*_TURN_SORT_COLUMNS, "copy"], {"index": F.lit(1)}
    )
    return (
        single_part_df.unionByName(indexed_df, allowMissingColumns=True)
        .groupBy("conv_id", F.floor(F.zeroifnull("index") / part_turns).alias("part"))
        .agg(
            F.coalesce(F.max("n_turns"), F.count("*")).alias("n_turns"),
            F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS))).alias("rows"),
        )
    )
