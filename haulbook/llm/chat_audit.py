"""Round-trip audit to verify that the formatted text and loss mask of a conversation match its original turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame

from haulbook.llm.chat_template import parse_turns, unescape
from haulbook.llm.tasks import map_rows

AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, rewrites_history boolean"
)


def audit_round_trip(formatted_df: DataFrame) -> DataFrame:
    """Compute digests for each conversation that `format_conversations` rendered with the default template.

    `turns_sha256` covers the role and text of each parsed turn, each followed by a newline. `loss_sha256`
    and `loss_chars` cover the unescaped text in the loss mask. Hashing is order-dependent, so the chunks
    of a conversation are streamed sequentially through a single task.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return map_rows(
        sorted_df.select("conv_id", "text", "loss_spans", "rewrites_history"),
        _compute_digests,
        AUDIT_SCHEMA,
    )


def _compute_digests(parts: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, chunks in groupby(parts, key=lambda row: row[0]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        turn_count = 0
        loss_chars = 0
        total_chars = 0
        any_rewritten = False
        for _, text, loss_spans, rewrites_history in chunks:
            for turn in parse_turns(text):
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                turn_count += 1
            loss_text = "".join(
                unescape(text[span["start"] : span["end"]]) for span in loss_spans
            )
            loss_hash.update(loss_text.encode())
            loss_chars = loss_chars + len(loss_text)
            total_chars = total_chars + len(text)
            any_rewritten = any_rewritten or rewrites_history
        yield conv_id, turn_count, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), total_chars, any_rewritten
