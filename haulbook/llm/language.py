"""Language identification by averaged subword embeddings (Joulin, Grave, Bojanowski and Mikolov, 2017).

Subwords are character n-grams of length one to four from lowercased words, including word boundaries. Each
is hashed to an embedding, the embeddings are averaged, and a linear softmax classifier predicts the language.
The model is trained by stochastic gradient descent on a bounded sample, and full texts are scored on the
executors. Scores are calibrated on held-out documents so that low-confidence predictions can be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from haulbook.llm.arrays import (
    GOLDEN_GAMMA,
    EncodedWords,
    character_classes,
    to_code_points,
    lengths_to_offsets,
    sum_segments,
    expand_spans,
)
from haulbook.llm.staging import draw_stratified_sample, save
from haulbook.llm.tasks import make_arrow_udf, split_batch, sanitize_text

UNDETERMINED = "und"
BUCKET_BITS = 18
MAX_SUBWORD_LENGTH = 4
EMBEDDING_RATE, OUTPUT_RATE = 4.0, 0.05
CALIBRATION_INTERVAL = 5
PREDICTION_FIELDS = {"lang_pred": "string", "score": "double", "accepted": "boolean"}


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings. Full texts are sampled evenly by language, up to `max_documents` and `max_bytes`.

    A prediction is rejected if its calibrated probability is below `min_score`, or if the text's fraction of
    known subwords is less than half the 5th percentile for held-out texts, as with an unknown script.
    """

    max_documents: int = 4000
    max_bytes: int = 32 * 2**20
    dimensions: int = 16
    epochs: int = 3
    min_steps: int = 8000
    min_score: float = 0.6
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier, stored as per-subword logits in `evidence[language, bucket]`.

    Each logit is a subword's embedding times the softmax weights, so averaging logits equals averaging embeddings.
    The mean logits of n subwords are scaled by `sharpness` * n / (n + `damping`), so short texts score lower.
    A prediction is accepted if its score reaches `min_score` and its fraction of `seen` subwords reaches
    `min_familiar`.
    """

    languages: tuple[str, ...]
    evidence: np.ndarray
    seen: np.ndarray
    min_score: float
    sharpness: float = 1.0
    damping: float = 0.0
    min_familiar: float = 0.0

    def predict(self, documents_df: DataFrame) -> DataFrame:
        """Add `lang_pred`, its calibrated `score` from 0 to 1, and an `accepted` flag. Only `text` is read.

        Each row is scored independently on its full text, without a shuffle, so duplicates get the same result.
        Null texts and texts without letters are labeled `und` with score 0 and rejected, as are all texts if the
        model is untrained. Ties go to the language that sorts first. Existing columns with these names are replaced.
        """
        prediction = self._prediction(documents_df.sparkSession)
        return documents_df.withColumns(
            {name: prediction[name] for name in PREDICTION_FIELDS}
        )

    def keep(self, documents_df: DataFrame) -> DataFrame:
        """Filter to the rows whose prediction is accepted, leaving their columns unchanged."""
        return documents_df.filter(
            self._prediction(documents_df.sparkSession)["accepted"]
        )

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's mean logit per language, subword count, and fraction of subwords seen in training."""
        words = EncodedWords.of(texts)
        buckets, offsets = hash_subwords(words.distinct)
        subword_counts = sum_segments(np.diff(offsets)[words.numbers], words.offsets)

        def average_per_text(bucket_values: np.ndarray) -> np.ndarray:
            word_sums = sum_segments(bucket_values[buckets].astype(float), offsets)
            return sum_segments(word_sums[words.numbers], words.offsets) / np.maximum(
                subword_counts, 1
            )

        return (
            np.column_stack([average_per_text(logits) for logits in self.evidence]),
            subword_counts,
            average_per_text(self.seen),
        )

    def chances(self, logits: np.ndarray, subword_counts: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * (
                self.sharpness
                * subword_counts
                / np.maximum(subword_counts + self.damping, 1)
            )[:, None]
        )

    def _prediction(self, spark: SparkSession) -> Column:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in PREDICTION_FIELDS.items()
        )
        return make_arrow_udf(
            spark,
            partial(_predict_languages, spark.sparkContext.broadcast(self)),
            schema,
        )(sanitize_text())


def train_language_model(
    documents_df: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train on `text` and `lang`, skipping rows with a null `doc_id`, `text` or `lang`, or with no letters."""
    texts, text_languages = _sample_documents(documents_df, config)
    if not texts:
        zeros = np.zeros(2**BUCKET_BITS, bool)
        return LanguageModel((UNDETERMINED,), zeros[None], zeros, config.min_score)
    languages, labels = np.unique(text_languages, return_inverse=True)
    held_out = np.zeros(len(texts), bool)
    for label in range(len(languages)):
        held_out[
            np.flatnonzero(labels == label)[
                CALIBRATION_INTERVAL - 1 :: CALIBRATION_INTERVAL
            ]
        ] = True

    rng = np.random.RandomState(config.seed)
    examples = [[text, *_sample_excerpts(text, rng)] for text in texts]
    training_set, calibration_set = (
        pa.record_batch(
            {
                "text": pa.array(
                    [text for row in rows for text in examples[row]], pa.string()
                ),
                "label": np.repeat(labels[rows], len(examples[0])),
            }
        )
        for rows in (np.flatnonzero(~held_out), np.flatnonzero(held_out))
    )
    bucket_logits, seen = _run_sgd(
        list(_iter_subword_bags(training_set)), len(languages), config, rng
    )
    model = LanguageModel(
        tuple(languages.tolist()), bucket_logits, seen, config.min_score
    )
    return _calibrate(model, calibration_set) if len(calibration_set) else model


def hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the subword hash buckets and each word's offset into them. Non-letters act as word boundaries."""
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(" ", pc.utf8_lower(words), "")
    )
    letters = np.append(
        code_points * character_classes(r"\p{L}")[code_points],
        np.zeros(MAX_SUBWORD_LENGTH, np.uint32),
    )
    size = len(code_points)
    buckets = np.empty((size, MAX_SUBWORD_LENGTH), np.int32)
    valid = np.empty((size, MAX_SUBWORD_LENGTH), bool)
    hashes = np.ones(size, np.uint64)
    has_letter = np.zeros(size, bool)
    within_word = np.ones(size, bool)
    for position in range(MAX_SUBWORD_LENGTH):
        last_chars = letters[position : position + size]
        hashes = (hashes + last_chars) * GOLDEN_GAMMA
        has_letter |= last_chars > 0
        buckets[:, position], valid[:, position] = (
            hashes >> (64 - BUCKET_BITS),
            has_letter & within_word,
        )
        within_word &= (last_chars > 0) | (position == 0)
    return (
        buckets[valid],
        lengths_to_offsets(valid.ravel())[offsets * MAX_SUBWORD_LENGTH],
    )


def _predict_languages(shared: Broadcast, texts: pa.Array) -> pa.Array:
    model: LanguageModel = shared.value
    logits, subword_counts, coverage = model.read(texts)
    probs = model.chances(logits, subword_counts)
    is_scorable = (subword_counts > 0) & model.seen.any()
    predictions = pa.array([*model.languages, UNDETERMINED]).take(
        np.where(is_scorable, probs.argmax(1), len(model.languages))
    )
    scores = is_scorable * probs.max(axis=1)
    accepted = (
        is_scorable & (scores >= model.min_score) & (coverage >= model.min_familiar)
    )
    return pa.StructArray.from_arrays(
        [predictions, scores, accepted], list(PREDICTION_FIELDS)
    )


def _sample_documents(
    documents_df: DataFrame, config: LanguageTrainingConfig
) -> tuple[list[str], list[str]]:
    """Sample full texts and their languages within the configured limits, ordered by the sampling key `lot`."""
    valid_df = documents_df.select(
        "doc_id", "lang", sanitize_text().alias("text")
    ).dropna()
    valid_df = valid_df.filter(col("text").rlike(r"\p{L}")).withColumn(
        "bytes", octet_length("text")
    )
    sizes_df = save(valid_df.drop("text").filter(col("bytes") <= config.max_bytes))
    candidates = draw_stratified_sample(
        sizes_df, config.max_documents, "lang", config.seed
    ).toArrow()
    selected_df = documents_df.sparkSession.createDataFrame(
        candidates.filter(np.cumsum(candidates["bytes"]) <= config.max_bytes)
    )
    sample = (
        valid_df.join(broadcast(selected_df), sizes_df.columns)
        .groupBy("lot", "lang")
        .agg(F.min("text").alias("text"))
    )
    sample = sample.toArrow().sort_by([("lot", "ascending"), ("lang", "ascending")])
    return sample["text"].to_pylist(), sample["lang"].to_pylist()


def _sample_excerpts(text: str, rng: np.random.RandomState) -> Iterator[str]:
    """Yield two short random excerpts, so that training and calibration also include hard examples."""
    words = text.split()
    for max_words in (6, 40):
        start = rng.randint(len(words))
        yield " ".join(words[start : start + 1 + rng.randint(max_words)])


def _iter_subword_bags(
    examples: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield the distinct buckets, their relative frequencies and the label of each example that has subwords."""
    for batch in split_batch(examples):
        words = EncodedWords.of(batch["text"])
        buckets, offsets = hash_subwords(words.distinct)
        for word_ids, label in zip(
            np.split(words.numbers, words.offsets[1:-1]), batch["label"].to_pylist()
        ):
            indices = expand_spans(
                offsets[word_ids], offsets[word_ids + 1] - offsets[word_ids]
            )
            distinct_buckets, counts = np.unique(buckets[indices], return_counts=True)
            if len(distinct_buckets):
                yield distinct_buckets, (counts / counts.sum()).astype(
                    np.float32
                ), label


def _run_sgd(
    bags: list[tuple],
    num_languages: int,
    config: LanguageTrainingConfig,
    rng: np.random.RandomState,
) -> tuple[np.ndarray, np.ndarray]:
    """Run per-example SGD with a learning rate that decays linearly to 0. Unseen subwords keep a zero embedding."""
    embeddings = np.zeros((2**BUCKET_BITS, config.dimensions), np.float32)
    output_weights = rng.standard_normal((num_languages, config.dimensions)).astype(
        np.float32
    )
    seen = np.zeros(len(embeddings), bool)
    epochs = max(config.epochs, config.min_steps // max(len(bags), 1))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, example_index in enumerate(order):
        buckets, frequencies, label = bags[example_index]
        bag_embeddings = embeddings.take(buckets, axis=0)
        hidden = frequencies @ bag_embeddings
        error = _softmax(output_weights @ hidden)
        error[label] -= 1
        error *= 1 - step / len(order)
        embeddings[buckets] = bag_embeddings - np.outer(
            frequencies, EMBEDDING_RATE * error @ output_weights
        )
        output_weights -= np.outer(OUTPUT_RATE * error, hidden)
        seen[buckets] = True
    return output_weights @ embeddings.T, seen


def _calibrate(model: LanguageModel, examples: pa.RecordBatch) -> LanguageModel:
    """Grid-search the logit scaling that minimizes held-out log loss, and set the subword coverage threshold."""
    logits, subword_counts, coverage = map(
        np.concatenate,
        zip(*(model.read(batch["text"]) for batch in split_batch(examples))),
    )
    labels = examples["label"].to_numpy()
    logits, coverage, labels, subword_counts = (
        column[subword_counts > 0]
        for column in (logits, coverage, labels, subword_counts)
    )
    # As in Platt scaling, smooth the targets according to the sample size to avoid overconfidence.
    targets = (np.eye(len(model.languages))[labels] * len(labels) + 1) / (
        len(labels) + len(model.languages)
    )

    def log_loss(candidate: LanguageModel) -> float:
        return -np.sum(
            targets * np.log(candidate.chances(logits, subword_counts) + 1e-300)
        )

    param_grid = product(np.geomspace(0.25, 16, 13), (0, 5, 20, 80, 320))
    model = min(
        (
            replace(model, sharpness=sharpness, damping=damping)
            for sharpness, damping in param_grid
        ),
        key=log_loss,
    )
    return replace(model, min_familiar=float(np.quantile(coverage, 0.05)) / 2)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
