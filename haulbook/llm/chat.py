"""Format conversations with any chat template and locate each turn in the output without parsing it.

The template is treated as an opaque function from turns to text. It is rendered for each prefix of the
conversation, and the text appended by each rendering is that turn's span. Re-rendering with placeholder text
identifies the turn's text within the span. If a rendering doesn't start with the previous one, the template
rewrites history. This is flagged in the output, and the texts are located in the final rendering instead.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import dropwhile, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from haulbook.llm.chat_template import Turn, bracket_template
from haulbook.llm.staging import save
from haulbook.llm.tasks import map_rows, sanitize_text
from haulbook.operators.joins import lookup_join
from haulbook.operators.numbering import rank_rows

Template = Callable[[Sequence[Turn]], str]
Span = tuple[int, int]

TURNS_PER_CHUNK = 256
PLACEHOLDER_TEXTS = ("a", "b")
FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, text string, "
    "turns array<struct<role string, start int, end int, text_start int, text_end int>>, "
    "loss_spans array<struct<start int, end int>>, rewrites_history boolean"
)


def format_conversations(
    conversations: DataFrame,
    template: Template = bracket_template,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_CHUNK,
    lead_in_turns: int | None = None,
) -> DataFrame:
    """Return each conversation's formatted `text`, the spans of its `turns`, `loss_spans` and `rewrites_history`.

    Spans are zero-based, end-exclusive code point offsets. The loss mask covers only the texts of `loss_roles`.
    If the template rewrites history, a turn's span covers only its text, and is empty if the template
    dropped that text.

    A conversation with more than `turns_per_part` turns is split into chunks, one per row, numbered by `part`
    from 0. Each chunk is rendered with all preceding turns as context and stores only the text it appends, so the
    chunks concatenate to the full rendering. A chunk that rewrites history keeps its context, outside the loss mask.

    This is quadratic in the number of turns, and the task for the last chunk holds all of them. Set
    `lead_in_turns` to avoid both costs. The template must then not depend on the turn count, and must need at
    most that many preceding turns, starting from the first prompt among them. The default template renders each
    turn independently and needs no context.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. Duplicate rows are kept. A null
    role or text is treated as empty, and long texts are not truncated. Rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    if lead_in_turns is None and template is bracket_template:
        lead_in_turns = 0
    turns_df = conversations.select(
        col("conv_id").cast("bigint"), "turn", sanitize_text("role"), sanitize_text()
    )
    turns_df = turns_df.toDF("conv_id", "turn", "role", "text")
    sort_cols = [asc_nulls_last("turn"), "role", "text"]
    chunks_df = _assign_chunks(
        turns_df, sort_cols, turns_per_part, lead_in_turns
    ).repartition("conv_id", "part")
    sorted_df = chunks_df.sortWithinPartitions("conv_id", "part", *sort_cols)
    sorted_df = sorted_df.select("conv_id", "part", "leads_in", "role", "text")
    format_partition = partial(
        _format_chunks, template, loss_roles, lead_in_turns is not None
    )
    return map_rows(sorted_df, format_partition, FORMATTED_SCHEMA, rows_per_batch=64)


def locate_turns(
    template: Template, turns: Sequence[Turn], start_index: int = 0
) -> tuple[str, list[tuple[Span, Span]], bool]:
    """Render the turns and locate those from `start_index` onward.

    Return the rendered text, a (turn span, text span) pair per located turn, and whether any rewrote history.
    """
    previous = template(turns[:start_index]) if start_index else ""
    spans = []
    indices = range(start_index, len(turns))
    for i in indices:
        rendered = template(turns[: i + 1])
        if not rendered.startswith(previous):
            full_text = template(turns)
            return (
                full_text,
                [
                    (_find_text_span(template, turns, j, full_text),) * 2
                    for j in indices
                ],
                True,
            )
        spans.append(
            (
                (len(previous), len(rendered)),
                _find_text_span(template, turns[: i + 1], i, rendered),
            )
        )
        previous = rendered
    return previous, spans, False


def _assign_chunks(
    turns_df: DataFrame, sort_cols: list, turns_per_part: int, lead_in_turns: int | None
) -> DataFrame:
    """Assign turns to chunks. Only long conversations need their turns ranked, which uses a distributed sort."""
    long_ids_df = save(
        turns_df.groupBy("conv_id")
        .count()
        .filter(col("count") > turns_per_part)
        .drop("count")
    )
    short_df = lookup_join(turns_df, long_ids_df, ["conv_id"], "left_anti").selectExpr(
        "*", "0L AS part", "false AS leads_in"
    )
    if long_ids_df.isEmpty():
        return short_df
    ranked_df = rank_rows(
        lookup_join(turns_df, long_ids_df, ["conv_id"], "left_semi"),
        ["conv_id", *sort_cols],
        "rank",
        "total",
    )
    bounds_df = save(
        ranked_df.groupBy("conv_id").agg(
            F.min("rank").alias("first_rank"), F.max("rank").alias("last_rank")
        )
    )
    context_end_rank = (
        "last_rank" if lead_in_turns is None else f"rank + {lead_in_turns}"
    )
    first_chunk, last_chunk = (
        f"({rank} - first_rank) div {turns_per_part}"
        for rank in ("rank", context_end_rank)
    )
    chunks_df = lookup_join(ranked_df, bounds_df, ["conv_id"]).selectExpr(
        "*", f"explode(sequence({first_chunk}, {last_chunk})) AS part"
    )
    return short_df.unionByName(
        chunks_df.selectExpr(
            *turns_df.columns, "part", f"part > {first_chunk} AS leads_in"
        )
    )


def _format_chunks(
    template: Template,
    loss_roles: Sequence[str],
    starts_midway: bool,
    rows: Iterator[tuple],
) -> Iterator[tuple]:
    for key, chunk_rows in groupby(rows, key=lambda row: row[:2]):
        context, chunk_turns = [], []
        for _, _, is_context, role, text in chunk_rows:
            (context if is_context else chunk_turns).append(Turn(role, text))
        if starts_midway:
            # Many templates reject a conversation that starts with an assistant turn.
            context = (
                list(dropwhile(lambda turn: turn.role in loss_roles, context))
                or context
            )
        if chunk_turns:
            yield *key, *_format_chunk(template, loss_roles, context, chunk_turns)


def _format_chunk(
    template: Template,
    loss_roles: Sequence[str],
    context: list[Turn],
    chunk_turns: list[Turn],
) -> tuple:
    text, spans, rewrites_history = locate_turns(
        template, context + chunk_turns, len(context)
    )
    offsets = [(*span, *text_span) for span, text_span in spans]
    start = 0 if rewrites_history else offsets[0][0]
    turn_spans = [
        (turn.role, *(offset - start for offset in turn_offsets))
        for turn, turn_offsets in zip(chunk_turns, offsets)
    ]
    return (
        text[start:],
        turn_spans,
        [turn[-2:] for turn in turn_spans if turn[0] in loss_roles],
        rewrites_history,
    )


def _find_text_span(
    template: Template, turns: Sequence[Turn], index: int, rendered: str
) -> Span:
    """Locate a turn's text from the common prefix and suffix of two renderings that differ only in that text."""
    probe_a, probe_b = (
        template(
            [*turns[:index], turns[index]._replace(text=text), *turns[index + 1 :]]
        )
        for text in PLACEHOLDER_TEXTS
    )
    start = min(
        _common_prefix_length(probe_a, probe_b),
        _common_prefix_length(probe_a, rendered),
    )
    probe_a, probe_b, reversed_tail = (
        text[start:][::-1] for text in (probe_a, probe_b, rendered)
    )
    return start, len(rendered) - min(
        _common_prefix_length(probe_a, probe_b),
        _common_prefix_length(probe_a, reversed_tail),
    )


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(min(len(left), len(right))),
        True,
        key=lambda i: not left.startswith(right[: i + 1]),
    )
