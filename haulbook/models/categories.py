"""Naive Bayes classifier that predicts an expense's category from its description, notes and amount.

Categories are free text, so their cardinality is unbounded. The model is therefore stored as two
DataFrames, and scoring is a join on terms.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, coalesce, explode, expr, sort_array

from haulbook.functions.labels import normalize_text
from haulbook.operators.joins import lookup_join
from haulbook.sources.scratch import stage

# Additive smoothing: the pseudocount per label and term, over a vocabulary of the assumed size.
SMOOTHING = 0.1
ASSUMED_VOCABULARY_SIZE = 2**14


@dataclass(frozen=True)
class CategoryModel:
    """A fitted naive Bayes model.

    `labels` holds each label's `log_prior` and `log_unseen`, the log probability of an unseen term.
    `gains` holds the log probability `gain` over that baseline for each observed term and label.
    """

    labels: DataFrame
    gains: DataFrame

    def predict(self, expenses: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted category, in lowercase, as `output_col`.

        Each distinct term set is scored once, against the labels that share at least one of its terms. If
        there are none, the prediction falls back to the most frequent label.
        """
        with_terms = expenses.withColumn("terms", _extract_terms())
        exploded_terms = (
            with_terms.select("terms").distinct().withColumn("term", explode("terms"))
        )
        label_gains = (
            exploded_terms.join(self.gains, "term")
            .groupBy("terms", "label")
            .agg(F.sum("gain").alias("gain"))
        )
        score = "log_prior + size(terms) * log_unseen + gain"
        best_labels = lookup_join(label_gains, self.labels, ["label"]).groupBy("terms")
        best_labels = stage(
            best_labels.agg(
                expr(f"max_by(label, struct({score}, label)) AS best_label")
            )
        )
        fallback_label = self.labels.selectExpr(
            "max_by(label, struct(log_prior, label))"
        ).scalar()
        scored = lookup_join(with_terms, best_labels, ["terms"], "left")
        return scored.select(
            *expenses.columns, coalesce("best_label", fallback_label).alias(output_col)
        )


def fit_category_model(expenses: DataFrame) -> CategoryModel:
    """Fit the classifier on all categories, however rare, ignoring their case and surrounding spaces."""
    examples = stage(
        expenses.groupBy(
            normalize_text("category").alias("label"), _extract_terms().alias("terms")
        ).count()
    )
    labels = examples.groupBy("label").agg(
        expr("ln(sum(count)) AS log_prior"),
        expr(
            f"-ln(sum(count * size(terms)) / {SMOOTHING}D + {ASSUMED_VOCABULARY_SIZE}) AS log_unseen"
        ),
    )
    by_term_and_label = examples.withColumn("term", explode("terms")).groupBy(
        "term", "label"
    )
    return CategoryModel(
        stage(labels),
        stage(
            by_term_and_label.agg(expr(f"ln(1 + sum(count) / {SMOOTHING}D) AS gain"))
        ),
    )


def _extract_terms() -> Column:
    """Return an expense's distinct terms: description words, prefixed note words and a log-scale amount bucket."""

    def extract_words(col_name: str) -> str:
        return rf"regexp_extract_all(lower(upper(coalesce({col_name}, ''))), r'\p{{L}}+', 0)"

    amount_bucket = "array('amount:' || floor(2 * log2(1 + amount)))"
    terms = f"concat({extract_words('description')}, transform({extract_words('notes')}, word -> 'note:' || word), {amount_bucket})"
    return sort_array(array_distinct(expr(terms)))
