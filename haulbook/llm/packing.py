"""Pack tokenized documents into training sequences with minimal padding and few splits.

A document longer than a sequence is split into full-length pieces and a remainder. Spark builds a fixed-size
histogram of piece lengths, which the cutting-stock solver turns into packing patterns. The pieces are then
ranked by length with a distributed sort, and each piece's sequence is derived from its rank: every pattern
takes a contiguous rank range from each of its sizes. Pieces in patterns that would still waste too much space
are concatenated instead and split at sequence boundaries. These steps shuffle only lengths; the token ids are
attached in a single final join.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    explode,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from haulbook.llm.cutting_stock import solve_cutting_stock
from haulbook.llm.staging import save
from haulbook.llm.tokens import ID_BYTES, pack_token_ids
from haulbook.operators.numbering import rank_rows

PLACEMENT_RULES_SCHEMA = (
    "length bigint, runs array<struct<first_rank bigint, first_sequence bigint, per_sequence bigint>>, "
    "first_loose_rank bigint, first_loose_token bigint"
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    Each sequence holds `capacity` tokens. Patterns round piece lengths up to one of `sizes` size classes
    and may leave at most a `max_waste` fraction of the capacity unused.
    """

    capacity: int = 4096
    sizes: int = 512
    max_waste: float = 0.02

    def size_of(self, length: int) -> int:
        return -(-length * min(self.sizes, self.capacity) // self.capacity)


def pack(tokenized_df: DataFrame, config: PackingConfig = PackingConfig()) -> DataFrame:
    """Split the output of `tokenize` into pieces, each with its position in its document and its sequence.

    Returns one row per piece with `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id` (zero-based),
    `offset` (contiguous from 0) and the piece's `ids`. Every token belongs to exactly one piece, regardless of
    document length. Duplicate rows and rows with a null `doc_id` are packed too; rows without token ids produce
    no pieces. Pieces of equal length are ranked by `doc_id`. Other columns are ignored, and empty input
    produces empty output.
    """
    docs_df = tokenized_df.selectExpr(
        "doc_id", "ids", f"octet_length(ids) div {ID_BYTES} AS doc_tokens"
    )
    docs_df = save(
        docs_df.where("doc_tokens > 0").withColumn("row", monotonically_increasing_id())
    )
    pieces_df = save(_assign_to_sequences(docs_df.drop("ids"), config)).join(
        docs_df.select("row", "ids"), "row"
    )
    ids_expr = f"substring(ids, {ID_BYTES} * start + 1, {ID_BYTES} * length) AS ids"
    return pieces_df.selectExpr(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", ids_expr
    )


def assemble_sequences(
    pieces_df: DataFrame, config: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, non-padding `tokens` count and piece start `offsets`.

    A sequence is padded to the capacity unless its length is a power of two.
    """
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    width_expr = (
        f"int({ID_BYTES} * if(bit_count(tokens) = 1, tokens, {config.capacity}))"
    )
    concat_expr = "aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids))"
    padded_expr = (
        f"rpad({concat_expr}, {width_expr}, X'{pack_token_ids([pad_id]).hex()}') AS ids"
    )
    return grouped_df.selectExpr(
        "sequence_id", padded_expr, "tokens", "pieces.offset AS offsets"
    )


def _assign_to_sequences(docs_df: DataFrame, config: PackingConfig) -> DataFrame:
    capacity = config.capacity
    pieces_df = docs_df.selectExpr(
        "*", f"explode(sequence(0L, doc_tokens - 1, {capacity})) AS start"
    )
    pieces_df = pieces_df.withColumn(
        "length", expr(f"least(doc_tokens - start, {capacity})")
    )
    # Safe to collect and broadcast: the histogram and the rules have at most one row per possible length.
    rules = _build_placement_rules(
        dict(pieces_df.groupBy("length").count().collect()), config
    )
    ranked_df = rank_rows(
        pieces_df, ["length", "doc_id", "start", "row"], "rank", "pieces"
    )
    ranked_df = ranked_df.join(
        broadcast(docs_df.sparkSession.createDataFrame(rules)), "length"
    )

    run_expr = "element_at(filter(runs, run -> run.first_rank <= rank), -1)"
    pattern_df = ranked_df.where("rank < first_loose_rank").withColumn(
        "run", expr(run_expr)
    )
    pattern_df = pattern_df.selectExpr(
        *pieces_df.columns,
        "rank",
        "run.first_sequence + (rank - run.first_rank) div run.per_sequence AS sequence_id",
    )

    leftover_df = ranked_df.where("rank >= first_loose_rank")
    leftover_df = leftover_df.withColumn(
        "place", expr("first_loose_token + (rank - first_loose_rank) * length")
    )
    spanned_sequences = expr(
        f"sequence(place div {capacity}, (place + length - 1) div {capacity})"
    )
    leftover_df = leftover_df.withColumn("sequence_id", explode(spanned_sequences))
    begin = f"greatest(place, sequence_id * {capacity})"
    end = f"least(place + length, (sequence_id + 1) * {capacity})"
    leftover_df = leftover_df.withColumns(
        {"start": expr(f"start + {begin} - place"), "length": expr(f"{end} - {begin}")}
    )

    offset_expr = (
        "sum(length) OVER (PARTITION BY sequence_id ORDER BY rank) - length AS offset"
    )
    return (
        pattern_df.unionByName(leftover_df.select(pattern_df.columns))
        .selectExpr("*", offset_expr)
        .drop("rank")
    )


def _build_placement_rules(
    histogram: dict[int, int], config: PackingConfig
) -> pa.Table:
    """Return, per length, the rank ranges assigned to patterns and where its concatenated leftover pieces start."""
    demand = Counter()
    tokens_by_size = Counter()
    next_rank = {}
    for length, count in sorted(histogram.items()):
        size = config.size_of(length)
        next_rank.setdefault(size, 1 + demand.total())
        demand[size] += count
        tokens_by_size[size] += length * count

    runs, next_sequence_id = defaultdict(list), 0
    for pattern, num_sequences in sorted(
        solve_cutting_stock(demand, config.size_of(config.capacity)).items()
    ):
        if (
            sum(tokens_by_size[size] / demand[size] for size in pattern)
            >= (1 - config.max_waste) * config.capacity
        ):
            for size, per_sequence in Counter(pattern).items():
                runs[size].append((next_rank[size], next_sequence_id, per_sequence))
                next_rank[size] += per_sequence * num_sequences
            next_sequence_id += num_sequences

    rules = []
    rank = 1
    token_offset = next_sequence_id * config.capacity
    for length, count in sorted(histogram.items()):
        first_leftover_rank = max(next_rank[config.size_of(length)], rank)
        rules.append(
            (length, runs[config.size_of(length)], first_leftover_rank, token_offset)
        )
        rank += count
        token_offset += length * max(rank - first_leftover_rank, 0)
    schema = to_arrow_schema(DataType.fromDDL(PLACEMENT_RULES_SCHEMA))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, rule)) for rule in rules], schema
    )
