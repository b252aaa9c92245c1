"""A document quality classifier, co-trained on two views (Blum and Mitchell, 1998).

One classifier uses the text content, the other only page attributes. In each co-training round, Spark scores
every unlabelled document with both. When one is confident and the other doesn't confidently disagree, its
prediction becomes a pseudo-label for the other. Both are calibrated on human labels, and their log odds are
summed as independent evidence.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, struct

from haulbook.llm.logistic import LinearModel, fit_calibrated, sigmoid
from haulbook.llm.quality_views import (
    CONTENT_FEATURES,
    dequantize_content_features,
    quantize_content_features,
    hash_page_attributes,
    build_page_features,
)
from haulbook.llm.staging import draw_stratified_sample, save
from haulbook.llm.tasks import make_arrow_udf, map_slices, sanitize_text

CONTENT_RIDGE = 0.05
PAGE_RIDGE = 1.0
SCORE_FIELDS = {
    "content_score": "double",
    "page_score": "double",
    "quality_score": "double",
    "kept": "boolean",
}


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. Models are fitted on at most `max_labels` + `exchanges` * `guesses_per_exchange` rows.

    The rows are sampled by hash from all labelled documents and all pseudo-labels that reach `confidence`.
    `metadata` lists the columns of the page view, and `label` names the 0/1 label column.
    """

    max_labels: int = 6000
    exchanges: int = 3
    guesses_per_exchange: int = 1000
    confidence: float = 0.95
    metadata: tuple[str, ...] = ("source", "lang")
    label: str = "quality"


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, the prior log odds, and the number of labels from each source."""

    content: LinearModel
    page: LinearModel
    prior: float
    metadata: tuple[str, ...]
    labels_from: Mapping[str, int]

    def score(self, documents_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add each view's probability that the document is good, the combined `quality_score`, and `kept`.

        Each row is scored independently on its full text, without a shuffle, so duplicate rows get the same
        scores. A text that is null or has no words scores 0 and isn't kept; null metadata is treated as a regular
        value. `threshold` is inclusive. Existing columns with the output names are overwritten.
        """
        scores = self._scores(documents_df.sparkSession, threshold)
        return documents_df.withColumns({name: scores[name] for name in SCORE_FIELDS})

    def keep(self, documents_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the rows that `score` marks as `kept`, without adding columns."""
        return documents_df.filter(
            self._scores(documents_df.sparkSession, threshold)["kept"]
        )

    def _scores(self, spark: SparkSession, threshold: float) -> Column:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in SCORE_FIELDS.items()
        )
        return make_arrow_udf(spark, partial(self._judge, threshold), schema)(
            sanitize_text(), hash_page_attributes(self.metadata)
        )

    def _judge(self, threshold: float, texts: pa.Array, facts: pa.Array) -> pa.Array:
        quantized = quantize_content_features(texts)
        content_logits = self.content.log_odds(dequantize_content_features(quantized))
        page_logits = self.page.log_odds(build_page_features(facts))
        has_words = quantized.any(axis=1)
        scores = [
            has_words * sigmoid(logits.astype(float))
            for logits in (
                content_logits,
                page_logits,
                content_logits + page_logits - self.prior,
            )
        ]
        return pa.StructArray.from_arrays(
            [*scores, has_words & (scores[-1] >= threshold)], list(SCORE_FIELDS)
        )

    def _view_odds(
        self, doc_ids: pa.Array, packed_features: pa.Array, facts: pa.Array
    ) -> list:
        return [
            doc_ids,
            self.content.log_odds(_unpack_content_features(packed_features)),
            self.page.log_odds(build_page_features(facts)),
        ]


def train_quality_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Co-train a model on `documents_df`, a subset of which `labels_df` labels as good (1) or bad (0).

    Null labels, labels for unknown documents, and documents with no id or no words are ignored. Duplicate labels
    are resolved by majority vote, with ties counted as good. With no labels, every text scores 0.5.
    """
    features_df = documents_df.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"),
        sanitize_text().alias("text"),
        hash_page_attributes(config.metadata).alias("facts"),
    )
    features_df = save(
        map_slices(
            features_df,
            _pack_feature_views,
            "doc_id bigint, levels binary, facts array<int>",
        )
    )

    human_labels_df = labels_df.groupBy("doc_id").agg(
        (avg(col(config.label).cast("int")) >= 0.5).cast("int").alias("label")
    )
    human_labels_df = (
        human_labels_df.filter("label IS NOT NULL")
        .join(features_df, "doc_id", "left_semi")
        .withColumn("teacher", lit("people"))
    )
    train_labels_df = save(
        draw_stratified_sample(save(human_labels_df), config.max_labels, "teacher")
    )
    examples = _fetch_features(train_labels_df, features_df)
    model = _fit_quality_model(examples, config)

    for round_number in range(1, config.exchanges + 1):
        unlabelled_df = features_df.join(
            broadcast(train_labels_df), "doc_id", "left_anti"
        )
        pseudo_labels_df = save(
            _select_pseudo_labels(unlabelled_df, model, config.confidence)
        )
        pseudo_labels_df = save(
            draw_stratified_sample(
                pseudo_labels_df,
                config.guesses_per_exchange,
                "teacher",
                seed=round_number,
            )
        )
        train_labels_df = train_labels_df.unionByName(pseudo_labels_df)
        examples = pa.concat_tables(
            [examples, _fetch_features(pseudo_labels_df, features_df)]
        )
        model = _fit_quality_model(examples, config)
    return model


def _select_pseudo_labels(
    features_df: DataFrame, model: QualityModel, confidence: float
) -> DataFrame:
    min_logit = math.log(confidence / (1 - confidence))
    logits_df = map_slices(
        features_df, model._view_odds, "doc_id bigint, content float, page float"
    )
    unpivot_expr = "stack(2, 'content', content, page, 'page', page, content) AS (teacher, own, other)"
    confident_df = logits_df.selectExpr("doc_id", unpivot_expr).filter(
        f"abs(own) >= {min_logit} AND sign(own) * other > -{min_logit}"
    )
    return confident_df.selectExpr("doc_id", "int(own > 0) AS label", "teacher")


def _fetch_features(sample_df: DataFrame, features_df: DataFrame) -> pa.Table:
    """Collect the features of a bounded sample to the driver, with one row per sample row."""
    examples_df = features_df.join(broadcast(sample_df), "doc_id").groupBy(
        "doc_id", "teacher", "label"
    )
    examples_df = (
        examples_df.agg(F.min(struct("levels", "facts")).alias("views"))
        .select("*", "views.*")
        .drop("views")
    )
    return examples_df.toArrow().sort_by(
        [("doc_id", "ascending"), ("teacher", "ascending")]
    )


def _fit_quality_model(examples: pa.Table, config: CoTrainingConfig) -> QualityModel:
    label_sources = np.array(examples["teacher"].to_pylist(), str)
    labels = examples["label"].to_numpy()

    def fit_view(view: str, features: np.ndarray, ridge: float) -> LinearModel:
        train_mask = label_sources != view
        return fit_calibrated(
            features[train_mask],
            labels[train_mask],
            label_sources[train_mask] == "people",
            ridge,
        )

    num_positive, num_negative = (
        (labels[label_sources == "people"] == label).sum() for label in (1, 0)
    )
    return QualityModel(
        content=fit_view(
            "content", _unpack_content_features(examples["levels"]), CONTENT_RIDGE
        ),
        page=fit_view(
            "page", build_page_features(examples["facts"].combine_chunks()), PAGE_RIDGE
        ),
        prior=math.log((num_positive + 1) / (num_negative + 1)),
        metadata=config.metadata,
        labels_from={
            source: int((label_sources == source).sum())
            for source in ("people", "content", "page")
        },
    )


def _pack_feature_views(doc_ids: pa.Array, texts: pa.Array, facts: pa.Array) -> list:
    quantized = quantize_content_features(texts)
    has_words = quantized.any(axis=1)
    return [
        doc_ids.filter(has_words),
        [row.tobytes() for row in quantized[has_words]],
        facts.filter(has_words),
    ]


def _unpack_content_features(packed_features: pa.Array) -> np.ndarray:
    return dequantize_content_features(
        np.frombuffer(b"".join(packed_features.to_pylist()), np.uint8).reshape(
            -1, CONTENT_FEATURES
        )
    )
