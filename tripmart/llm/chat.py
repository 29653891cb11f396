"""Format conversations with any chat template and compute character spans for loss masking.

A template is an opaque function from a list of turns to text. It is rendered for successively longer prefixes of a
conversation, and the text appended at each step belongs to the latest turn. Two more renders, with that turn's text
replaced by probe strings, separate the text from its surrounding markup. A template whose output does not start with
its previous output *rewrites history*, which invalidates all earlier spans.

Long conversations are split into segments that concatenate to the full text. Any turn may depend on or modify an
earlier one, so a single task renders all prefixes, in quadratic time. Segments are rendered independently, with the
two preceding turns as context, only if the template is known to have bounded lookback (``short_memory``).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from itertools import accumulate, pairwise
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.documents import sanitize_text
from tripmart.llm.tasks import stored, value_udf
from tripmart.operators.joins import join_on_key
from tripmart.operators.ordinal import with_ordinal
from tripmart.operators.sizing import broadcast_if_small

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_CONTEXT_TURNS = 2
_PROBE_TEXTS = ("a", "b")
_MARKED_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)")
_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
_SPAN_SCHEMA = "role: string, start: long, text_start: long, text_end: long, end: long, loss: boolean"
_RENDERED_SCHEMA = f"formatted string, turns array<struct<{_SPAN_SCHEMA}>>, rewrites_history boolean, looks_far_back boolean"


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]


def marked_turns(turns: Sequence[Turn]) -> str:
    """Render the default ChatML template: ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.

    Backslashes are doubled and ``<|`` becomes ``<\\|``, so that a role or text cannot inject markup.
    """
    roles = (_escape(turn.role).replace("\n", "\\n") for turn in turns)
    texts = (_escape(turn.text) for turn in turns)
    return "".join(
        f"{TURN_START}{role}\n{text}{TURN_END}\n"
        for role, text in zip(roles, texts, strict=True)
    )


def parse_marked_turns(formatted: str) -> list[Turn]:
    """Parse the output of :func:`marked_turns` back into turns."""
    return [
        Turn(unescape(role), unescape(text))
        for role, text in _MARKED_TURN_PATTERN.findall(formatted)
    ]


def unescape(text: str) -> str:
    """Undo the escaping of :func:`marked_turns`."""
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def format_conversations(
    turns: DataFrame,
    template: Template = marked_turns,
    loss_roles: Collection[str] = ("assistant",),
    segment_turns: int = 64,
    short_memory: bool = False,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` into one row per segment of at most ``segment_turns`` turns.

    * ``conv_id``, the zero-based ``segment``, and ``whole``: whether this is the conversation's only segment.
    * ``formatted``: the template's output.
    * ``turns``: each turn's role, its half-open character span ``start .. end`` in ``formatted``, the span
      ``text_start .. text_end`` of its text, and ``loss``: whether that text contributes to the training loss.
    * ``rewrites_history``: a turn changed the output of earlier turns. If so, all segments of the conversation are
      flagged, contain slices of its final text, and have empty ``turns``.
    * ``looks_far_back``: in a full segment, the template was found to depend on more than the last two turns, for
      example by numbering them. Such a template must not be used with ``short_memory``.

    Set ``short_memory`` only if the template never rewrites history and looks back at most two turns. It distributes
    a long conversation across many tasks. The default template is known to meet these conditions.

    Turns are ordered by ``turn``, nulls last, then by role and text. A null role or text is treated as empty,
    duplicate rows are kept, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    if segment_turns <= _CONTEXT_TURNS:
        raise ValueError(f"a segment needs more than {_CONTEXT_TURNS} turns")

    def render_segment(rows: list[dict], segment: int, is_whole: bool) -> tuple:
        window = [Turn(row["role"], row["text"]) for row in rows]
        num_context = _CONTEXT_TURNS if segment else 0
        exceeds_context = (
            not is_whole
            and len(window) - num_context == segment_turns
            and _exceeds_context_window(template, window)
        )
        return *_render(template, window, num_context, loss_roles), exceeds_context

    def render_conversation(rows: list[dict]) -> list[tuple]:
        return _render_segments(
            template,
            [Turn(row["role"], row["text"]) for row in rows],
            segment_turns,
            loss_roles,
        )

    text_columns = (sanitize_text(name).alias(name) for name in ("role", "text"))
    turns = turns.select(
        "conv_id", F.isnull("turn").alias("unnumbered"), "turn", *text_columns
    )
    if not short_memory and template is not marked_turns:
        render_udf = value_udf(
            render_conversation,
            f"array<struct<segment long, whole boolean, {_RENDERED_SCHEMA}>>",
        )
        return (
            turns.groupBy("conv_id")
            .agg(_collect_sorted_turns())
            .select("conv_id", F.inline(render_udf("turns")))
        )
    rendering = value_udf(render_segment, _RENDERED_SCHEMA)(
        "turns", "segment", "whole"
    ).alias("rendering")
    rendered_df = _split_into_segments(turns, segment_turns).select(
        "conv_id", "segment", "whole", rendering
    )
    return rendered_df.select("conv_id", "segment", "whole", "rendering.*")


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS))).alias("turns")


def _split_into_segments(df: DataFrame, size: int) -> DataFrame:
    """Group turns into ``conv_id, segment, whole, turns``. Only long conversations need distributed row numbering."""
    long_ids_df = broadcast_if_small(
        stored(
            df.groupBy("conv_id").count().filter(F.col("count") > size).drop("count")
        )
    )
    short_df = join_on_key(df, long_ids_df, ["conv_id"], "left_anti").withColumn(
        "segment", F.lit(0).cast("long")
    )
    long_df = with_ordinal(
        join_on_key(df, long_ids_df, ["conv_id"], "left_semi"),
        "place",
        _TURN_SORT_COLUMNS,
        ["conv_id"],
    )
    segment_ids_expr = f"array_distinct(array(place DIV {size}, (place + {_CONTEXT_TURNS}) DIV {size}))"
    long_df = long_df.withColumn("segment", F.explode(F.expr(segment_ids_expr)))

    def group_by_segment(turns_df: DataFrame, is_whole: bool) -> DataFrame:
        return (
            turns_df.groupBy("conv_id", "segment")
            .agg(_collect_sorted_turns())
            .withColumn("whole", F.lit(is_whole))
        )

    return group_by_segment(short_df, True).union(
        group_by_segment(long_df, False).filter(F.size("turns") > _CONTEXT_TURNS)
    )


def _render_segments(
    template: Template, turns: list[Turn], size: int, loss_roles: Collection[str]
) -> list[tuple]:
    """Render each segment of a conversation with all preceding turns as context."""
    offsets = range(0, len(turns), size)
    is_whole = len(turns) <= size
    renderings = [
        _render(template, turns[: offset + size], offset, loss_roles)
        for offset in offsets
    ]
    if any(rewritten for *_, rewritten in renderings):
        full_text = template(turns)
        bounds = accumulate(
            (
                len(commonprefix([template(turns[:offset]), full_text]))
                for offset in offsets[1:]
            ),
            max,
        )
        renderings = [
            (full_text[start:end], [], True)
            for start, end in pairwise((0, *bounds, len(full_text)))
        ]

    def exceeds_context(end: int) -> bool:
        return (
            not is_whole
            and end <= len(turns)
            and _exceeds_context_window(template, turns[:end])
        )

    return [
        (i, is_whole, *rendering, exceeds_context((i + 1) * size))
        for i, rendering in enumerate(renderings)
    ]


def _render(
    template: Template, turns: list[Turn], num_context: int, loss_roles: Collection[str]
) -> tuple[str, list, bool]:
    """Return the text and spans of the turns after the first ``num_context``, and whether history was rewritten."""
    output = context_text = template(turns[:num_context]) if num_context else ""
    spans, rewritten = [], False
    for count in range(num_context + 1, len(turns) + 1):
        previous, output = output, template(turns[:count])
        rewritten = rewritten or not output.startswith(previous)
        if not rewritten:
            start = len(previous) - len(context_text)
            end = len(output) - len(context_text)
            role = turns[count - 1].role
            prefix_len, suffix_len = _measure_markup(
                template, turns[:count], len(previous), output[len(previous) :]
            )
            spans.append(
                (
                    role,
                    start,
                    start + prefix_len,
                    end - suffix_len,
                    end,
                    role in loss_roles,
                )
            )
    return (
        output[len(commonprefix([context_text, output])) :],
        [] if rewritten else spans,
        rewritten,
    )


def _measure_markup(
    template: Template, turns: list[Turn], offset: int, rendered_turn: str
) -> tuple[int, int]:
    """Return the number of markup characters before and after the last turn's text in ``rendered_turn``."""
    probe_a, probe_b = (
        template([*turns[:-1], Turn(turns[-1].role, probe)])[offset:]
        for probe in _PROBE_TEXTS
    )
    prefix_len = len(commonprefix([probe_a, probe_b, rendered_turn]))
    return prefix_len, len(
        commonprefix(
            [text[prefix_len:][::-1] for text in (probe_a, probe_b, rendered_turn)]
        )
    )


def _exceeds_context_window(template: Template, turns: list[Turn]) -> bool:
    def render_last_turn(history: list[Turn]) -> str:
        return template(history)[len(template(history[:-1])) :]

    return render_last_turn(turns[:-1]) != render_last_turn(
        turns[-2 - _CONTEXT_TURNS : -1]
    )


def _escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")
