"""Topic extraction from the free-text notes on loads and receipts, with trip outcomes per topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from haulbook.operators.joins import lookup_join, union_all
from haulbook.reports.profit import join_receipt_totals
from haulbook.schema import MONEY_TOTAL_TYPE, TABLES, Books
from haulbook.sources.scratch import stage

CLAUSE_DELIMITER_PATTERN = r"[.,;!?]+(?:\s+|$)|[\r\n]+|\s/\s"
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Words ignored when matching clauses. Negations are not listed because they change the meaning.
STOP_WORDS = tuple("a an and at by for had has in is it of on the to was were".split())
# A clause is a continuation of another if it follows that clause in at least this fraction of its mentions.
MIN_CONTINUATION_RATIO = 0.9
# Trips are peers if these columns fall into the same log-scale buckets, each about 20% wide.
PEER_GROUP_COLUMNS = ("total_miles", "fuel_rows", "expense_rows")


def extract_note_topics(books: Books, min_trips: int = 3) -> DataFrame:
    """Return one row per topic mentioned on at least `min_trips` trips, with counts by table and trip outcomes.

    Notes are split into clauses. Clauses belong to the same topic when they have the same words, ignoring
    order, case, numeric values and stop words. Each trip counts once per topic.

    Long trips have more receipts and therefore more notes on any topic. To control for this, `profit_gap` and
    `wait_gap` compare each trip with peers of similar mileage and receipt counts. Profits are approximate
    medians because a mean would be skewed by a catch-all load, which is linked to every receipt topic.
    """
    mentions = stage(_extract_mentions(books))
    variants = stage(_count_clause_variants(mentions))
    topics = stage(_build_topics(variants, min_mentions=min_trips))

    clause_topics = lookup_join(
        variants.select("clause", "words").distinct(), topics, ["words"], "left_semi"
    )
    load_topics = (
        lookup_join(mentions.select("clause", "load_id"), clause_topics, ["clause"])
        .drop("clause")
        .distinct()
    )
    outcomes = (
        load_topics.join(_compute_peer_baselines(books), "load_id")
        .groupBy("words")
        .agg(
            count("*").alias("trip_count"),
            F.expr("count_if(net_profit < 0) AS loss_trips"),
            F.expr(f"{_approx_median_sql('net_profit')} AS median_net_profit"),
            avg("wait").alias("avg_wait_hours"),
            F.expr(f"{_approx_median_sql('net_profit - usual_profit')} AS profit_gap"),
            F.expr("avg(wait - usual_wait) AS wait_gap"),
        )
    )
    return topics.join(outcomes.filter(col("trip_count") >= min_trips), "words").drop(
        "words"
    )


def _compute_peer_baselines(books: Books) -> DataFrame:
    """Return each load's `net_profit` and `wait` with its peer group's approximate median profit and mean wait."""
    buckets_sql = ", ".join(
        f"floor(4 * log2(1D + {column}))" for column in PEER_GROUP_COLUMNS
    )
    trips = join_receipt_totals(books).selectExpr(
        "load_id",
        f"concat_ws(' ', {buckets_sql}) AS peers",
        f"cast(revenue - fuel_cost - other_cost AS {MONEY_TOTAL_TYPE}) AS net_profit",
        "double(coalesce(wait_time_hours, 0)) AS wait",
    )
    trips = stage(trips)
    baseline_aggs = F.expr(f"{_approx_median_sql('net_profit')} AS usual_profit"), avg(
        "wait"
    ).alias("usual_wait")
    return lookup_join(
        trips, stage(trips.groupBy("peers").agg(*baseline_aggs)), ["peers"]
    )


def _approx_median_sql(amount_sql: str) -> str:
    return f"cast(percentile_approx({amount_sql}, 0.5, 1000) AS {MONEY_TOTAL_TYPE})"


def _extract_mentions(books: Books) -> DataFrame:
    """Explode notes into one row per `clause`, with the `previous` clause, `source` table and `load_id`."""
    notes = union_all(
        books.table(spec).selectExpr(f"'{spec.name}' AS source", "load_id", "notes")
        for spec in TABLES
    )
    clause_pairs_sql = (
        "inline(arrays_zip(clauses, array_prepend(clauses, ''))) AS (clause, previous)"
    )
    return (
        notes.filter("notes != ''")
        .selectExpr(
            "source",
            "load_id",
            f"split(lower(notes), r'{CLAUSE_DELIMITER_PATTERN}') AS clauses",
        )
        .selectExpr("source", "load_id", clause_pairs_sql)
        .filter("trim(clause) != ''")
    )


def _count_clause_variants(mentions: DataFrame) -> DataFrame:
    """Count mentions per clause variant. Clauses repeat, so they are tokenized into `words` only after aggregation."""

    def build_key_sql(column: str) -> str:
        tokens_sql = rf"regexp_extract_all(regexp_replace({column}, r'\d+', '0'), r'{WORD_PATTERN}', 0)"
        return f"array_join(sort_array(array_except({tokens_sql}, array{STOP_WORDS})), ' ')"

    counts = mentions.groupBy("source", "clause", "previous").agg(
        count("*").alias("uses")
    )
    return counts.selectExpr(
        "source",
        "clause",
        "uses",
        f"{build_key_sql('clause')} AS words",
        f"{build_key_sql('previous')} AS head",
    )


def _build_topics(variants: DataFrame, min_mentions: int) -> DataFrame:
    """Label frequent clauses with their most common variant and merge continuations into the preceding clause."""
    source_count_exprs = {
        f"in_{spec.name}": f"sum(if(source = '{spec.name}', uses, 0))"
        for spec in TABLES
    }
    clauses = (
        variants.filter("words != ''")
        .groupBy("words", "clause")
        .agg(
            F.sum("uses").alias("uses"),
            *(F.expr(f"{expr} AS {name}") for name, expr in source_count_exprs.items()),
        )
        .groupBy("words")
        .agg(
            F.expr("trim(min_by(clause, struct(-uses, clause))) AS wording"),
            F.sum("uses").alias("mentions"),
            *(F.sum(name).alias(name) for name in source_count_exprs),
        )
        .filter(col("mentions") >= min_mentions)
    )
    continuations = (
        variants.filter("head NOT IN ('', words)")
        .groupBy("words", "head")
        .agg(F.sum("uses").alias("together"))
        .filter(col("together") >= min_mentions)
        .join(clauses, "words")
        .filter(col("together") >= MIN_CONTINUATION_RATIO * col("mentions"))
    )
    top_continuations = continuations.groupBy(col("head").alias("words")).agg(
        F.expr("max(struct(together, wording)) AS ending")
    )

    head_clauses = clauses.join(
        continuations.select("words"), "words", "left_anti"
    ).join(top_continuations, "words", "left")
    topic_sql = "concat_ws(', ', wording, if(2 * ending.together > mentions, ending.wording, NULL)) AS topic"
    return head_clauses.selectExpr("words", topic_sql, "mentions", *source_count_exprs)
