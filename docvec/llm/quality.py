"""Document quality classifier trained with co-training (Blum and Mitchell, 1998).

One logistic regression model uses content features and another uses metadata features. Both are
first fitted on the labelled documents. In each round, both score every unlabelled document, and
each model's high-confidence predictions become pseudo-labels for the other. Finally, each model is
calibrated on held-out labelled documents, and the two calibrated predictions are combined into a
single probability.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docvec.llm.frames import (
    nest_columns,
    unnest_columns,
    materialize_with_metrics,
    splittable,
    text_or_empty,
)
from docvec.llm.quality_features import VIEWS, extract_features, to_feature_matrix

_RIDGE_PENALTY = 0.1
_TOLERANCE = 1e-9
_HOLDOUT_MODULUS = 4
_BLOCK_ROWS = 2048


class LogisticModel(NamedTuple):
    """A logistic regression model that predicts log-odds."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j->i", features, self.weights) + self.bias


class ViewModel(NamedTuple):
    """The classifier for one feature view and the model that calibrates its log-odds."""

    model: LogisticModel
    calibration: LogisticModel

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.calibration.log_odds(self.model.log_odds(features)[:, None])


@dataclass(frozen=True)
class QualityModel:
    """A trained document quality classifier.

    Attributes:
        taught: Number of pseudo-labels each view produced for the other, per round.
    """

    views: Mapping[str, ViewModel]
    combination: LogisticModel
    categories: Sequence[str]
    taught: Sequence[Mapping[str, int]]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the probability columns `content_score`, `metadata_score` and `quality_score`.

        Text that is null or has no words gets a quality score of 0. A null categorical value is
        treated as a regular category.
        """
        nested_df = nest_columns(docs, features=extract_features(self.categories))
        nested_df = nested_df.withColumn(
            "odds", _predict_log_odds(self.views, F.col("features"))
        )
        view_weights = zip(VIEWS, self.combination.weights.tolist(), strict=True)
        log_odds = sum(F.col(f"odds.{view}") * weight for view, weight in view_weights)
        quality = F.when(
            F.col("odds.words") > 0, _sigmoid(log_odds + self.combination.bias)
        )
        scores = {f"{view}_score": _sigmoid(F.col(f"odds.{view}")) for view in VIEWS}
        scores["quality_score"] = quality.otherwise(0.0)
        return unnest_columns(nested_df.withColumns(scores), *scores)

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows with a quality score of at least `threshold`, keeping the input schema."""
        input_cols = {name: F.col(name) for name in ["text", *self.categories]}
        scored_df = self.score(nest_columns(docs, **input_cols))
        return unnest_columns(scored_df.where(F.col("quality_score") >= threshold))


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    categories: Sequence[str] = ("lang", "source"),
    rounds: int = 3,
    confidence: float = 0.9,
    max_labelled: int = 30_000,
    pseudo_per_round: int = 3_000,
    seed: int = 0,
) -> QualityModel:
    """Train a quality classifier on partially labelled documents.

    `labels` provides a `quality` of 0 or 1, joined on `doc_id`. Labels with a null id or value are
    ignored, and multiple labels for the same id are averaged. With no documents or no labels, the
    model scores 0.5 for any text that contains words.

    Args:
        categories: Categorical columns of `docs` used by the metadata view.
        confidence: Minimum calibrated probability for a prediction to become a pseudo-label.
        max_labelled: Maximum number of labelled rows to fit on, sampled by a seeded hash.
        pseudo_per_round: Number of rows by which each view's pseudo-label sample grows per round.
            Sampling is stratified to match the class distribution of the true labels.
    """
    if not 0.5 < confidence < 1:
        raise ValueError("the confidence must lie between 0.5 and 1")
    mean_labels_df = labels.groupBy("doc_id").agg(
        F.avg((F.col("quality") > 0).cast("int")).alias("label")
    )
    features_df = docs.select(
        "doc_id",
        extract_features(categories).alias("features"),
        (F.xxhash64(F.lit(seed), "doc_id", text_or_empty()) / 2.0**64 + 0.5).alias(
            "draw"
        ),
    )
    features_df, metrics = materialize_with_metrics(
        features_df.join(splittable(mean_labels_df), "doc_id", "left"),
        labelled=F.count("label"),
    )
    sample_fraction = max_labelled / max(metrics["labelled"], 1)
    sample_df = features_df.where(
        F.col("label").isNotNull() & (F.col("draw") <= sample_fraction)
    )
    labelled = _collect_sample(sample_df).slice(0, max_labelled)
    is_held_out = np.arange(len(labelled)) % _HOLDOUT_MODULUS == 1
    training = labelled.filter(~is_held_out)
    held_out = labelled.filter(is_held_out)
    positive_rate = (labelled["label"].to_numpy().sum() + 1) / (len(labelled) + 2)

    view_models, pseudo_label_counts = {
        view: _fit_view(view, [training], held_out) for view in VIEWS
    }, []
    for round_number in range(1, rounds + 1):
        sample_size = round_number * pseudo_per_round
        quotas = {
            1.0: sample_size * positive_rate,
            0.0: sample_size * (1 - positive_rate),
        }
        pseudo_labels = _sample_pseudo_labels(
            features_df.where("label IS NULL"), view_models, confidence, quotas
        )
        pseudo_label_counts.append(
            {teacher: len(examples) for teacher, examples in pseudo_labels.items()}
        )
        view_models = {
            student: _fit_view(student, [training, pseudo_labels[teacher]], held_out)
            for student, teacher in zip(VIEWS, reversed(VIEWS), strict=True)
        }
    held_out_log_odds = [
        view_models[view].log_odds(to_feature_matrix(held_out[view], view))
        for view in VIEWS
    ]
    stacking_model = fit_logistic(
        np.column_stack(held_out_log_odds), held_out["label"].to_numpy()
    )
    return QualityModel(
        view_models, stacking_model, tuple(categories), pseudo_label_counts
    )


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> LogisticModel:
    """Fit L2-regularized logistic regression using Newton's method with step halving."""
    weights = np.zeros(features.shape[1] + 1)
    loss, gradient, hessian = _loss_and_derivatives(weights, features, labels)
    while gradient @ (step := np.linalg.solve(hessian, gradient)) > _TOLERANCE * (
        1 + loss
    ):
        while (trial := _loss_and_derivatives(weights - step, features, labels))[
            0
        ] > loss:
            step /= 2
        weights, (loss, gradient, hessian) = weights - step, trial
    return LogisticModel(weights[:-1], float(weights[-1]))


def _loss_and_derivatives(
    weights: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss, gradient and Hessian in blocks to avoid copying the full feature matrix."""
    loss = _RIDGE_PENALTY / 2 * weights @ weights
    gradient = _RIDGE_PENALTY * weights
    hessian = _RIDGE_PENALTY * np.eye(len(weights))
    for start in range(0, len(features), _BLOCK_ROWS):
        block_features, block_labels = (
            values[start : start + _BLOCK_ROWS] for values in (features, labels)
        )
        design_matrix = np.column_stack([block_features, np.ones(len(block_features))])
        log_odds = design_matrix @ weights
        probabilities = (1 + np.tanh(log_odds / 2)) / 2
        loss += (np.logaddexp(0, log_odds) - block_labels * log_odds).sum()
        gradient += design_matrix.T @ (probabilities - block_labels)
        design_matrix *= np.sqrt(probabilities * (1 - probabilities))[:, None]
        hessian += design_matrix.T @ design_matrix
    return loss, gradient, hessian


def _fit_view(view: str, training: Sequence[pa.Table], held_out: pa.Table) -> ViewModel:
    features = np.vstack([to_feature_matrix(table[view], view) for table in training])
    model = fit_logistic(
        features, np.concatenate([t["label"].to_numpy() for t in training])
    )
    held_out_log_odds = model.log_odds(to_feature_matrix(held_out[view], view))
    return ViewModel(
        model, fit_logistic(held_out_log_odds[:, None], held_out["label"].to_numpy())
    )


def _sample_pseudo_labels(
    unlabelled_df: DataFrame,
    view_models: Mapping[str, ViewModel],
    confidence: float,
    quotas: dict[float, float],
) -> dict[str, pa.Table]:
    """Sample each view's high-confidence predictions, targeting `quotas[label]` rows per label."""
    scored_df = unlabelled_df.withColumn(
        "odds", _predict_log_odds(view_models, F.col("features"))
    )
    predictions_df = scored_df.select(
        "features", "draw", *(f"odds.{view}" for view in VIEWS)
    )
    confident_df = (
        predictions_df.unpivot(["features", "draw"], list(VIEWS), "teacher", "odds")
        .where(F.abs("odds") >= float(np.log(confidence / (1 - confidence))))
        .withColumn("label", (F.col("odds") > 0).cast("double"))
    )
    is_sampled = F.lit(False)
    for teacher, label, count in (
        confident_df.groupBy("teacher", "label").count().collect()
    ):
        in_stratum = (F.col("teacher") == teacher) & (F.col("label") == label)
        is_sampled |= in_stratum & (F.col("draw") <= quotas[label] / count)
    pseudo_labels = _collect_sample(confident_df.where(is_sampled), "teacher")
    return {
        view: pseudo_labels.filter(pc.equal(pseudo_labels["teacher"], view))
        for view in VIEWS
    }


def _collect_sample(sample_df: DataFrame, *extra_cols: str) -> pa.Table:
    """Collect a sample in deterministic order. Repeated rows share a `draw` and are deduplicated."""
    table = (
        sample_df.select("features.*", "label", "draw", *extra_cols)
        .distinct()
        .toArrow()
    )
    return table.sort_by([("draw", "ascending"), ("metadata", "ascending")])


def _predict_log_odds(view_models: Mapping[str, ViewModel], features: Column) -> Column:
    @F.arrow_udf("struct<content: double, metadata: double, words: long>")
    def predict_batch(features: pa.Array) -> pa.Array:
        log_odds = [
            view_models[view].log_odds(to_feature_matrix(features.field(view), view))
            for view in VIEWS
        ]
        return pa.StructArray.from_arrays(
            [*log_odds, features.field("words")], [*VIEWS, "words"]
        )

    return predict_batch(features)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
