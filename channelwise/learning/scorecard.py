"""Logistic regression scorecards: fitted with MLlib, stored as a weights table and applied as a SQL expression."""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    exp,
    expr,
    lit,
    pmod,
    try_element_at,
)

from channelwise.functions.columns import decode, alias_columns
from channelwise.functions.draws import random_int64
from channelwise.session import run_concurrently
from channelwise.sources.tables import create_small_table

log = logging.getLogger(__name__)

FOLDS = 3

# The L2 penalty is this divided by the example count, so it stabilizes small fits and barely affects large ones.
RIDGE = 20.0
MAX_PASSES = 100

# Newton's method (IRLS) needs a quarter of the iterations of L-BFGS, but memory quadratic in the feature count.
# It is used for models with up to this many features.
NEWTON_FEATURES = 1000

# Distributed floating-point sums vary slightly between runs; rounding the weights makes them reproducible.
WEIGHT_DIGITS = 6

_INTERCEPT = "(intercept)"


class Feature(NamedTuple):
    """A numeric column, or the indicator of one ``level`` of a categorical column."""

    column: str
    level: str | None = None


@dataclass(frozen=True)
class Scorecard:
    """A fitted logistic regression model. Null numeric values and null or unseen levels contribute 0."""

    intercept: float
    weights: dict[Feature, float]
    converged: bool = True

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a ``score`` column with the predicted probability."""
        return rows.withColumn("score", self.probability())

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = [f"{self.intercept!r}D"]
        categorical_weights = {}
        for (column, level), weight in self.weights.items():
            if level is None:
                terms.append(f"{_number(column)} * {weight!r}D")
            else:
                categorical_weights.setdefault(column, {})[level] = weight
        log_odds = expr(" + ".join(terms))
        for column, weights in categorical_weights.items():
            weight_map = create_map(*map(lit, chain.from_iterable(weights.items())))
            log_odds += coalesce(
                try_element_at(weight_map, col(column).cast("string")), lit(0.0)
            )
        return 1 / (1 + exp(-log_odds))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a DataFrame for storage or inspection."""
        weights = {Feature(_INTERCEPT): self.intercept, **self.weights}
        rows = [
            (*feature, weight, self.converged) for feature, weight in weights.items()
        ]
        return create_small_table(
            spark,
            rows,
            "feature string, level string, weight double, converged boolean",
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Scorecard:
        """Load a scorecard from the output of ``to_table``."""
        rows = table.collect()
        weights = {Feature(row.feature, row.level): row.weight for row in rows}
        return cls(weights.pop(Feature(_INTERCEPT)), weights, rows[0].converged)


def cross_fit(
    examples: DataFrame,
    key: str,
    label: str,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
) -> tuple[Scorecard, DataFrame]:
    """Return a scorecard fitted on all examples, and the examples with out-of-fold scores.

    Folds are grouped by ``key``. Every categorical level gets a weight. The scorecard is marked as converged
    only if all fits converged. ``examples`` is read many times and should be checkpointed. ``label`` is 0 or 1.
    """
    with_fold = examples.withColumn("_fold", pmod(random_int64(key, 0, "fold"), FOLDS))
    inputs = with_fold.select(
        "_fold",
        *alias_columns(_label=label),
        *alias_columns(**{column: _number(column) for column in numeric}),
        *alias_columns(**{column: f"string({column})" for column in categorical}),
    )
    min_max_exprs = {
        column: f"array(min({column}), max({column}))" for column in numeric
    }
    fold_stats = inputs.groupBy("_fold").agg(
        *alias_columns(_examples="count(*)", _positives="sum(_label)", **min_max_exprs)
    )
    level_counts = []
    if categorical:
        # Collects only one row per categorical level and fold.
        unpivoted = inputs.unpivot("_fold", list(categorical), "name", "level").dropna()
        level_counts = unpivoted.groupBy(unpivoted.columns).count().collect()
    fit = partial(_fit, inputs, numeric, fold_stats.collect(), level_counts)

    # The extra last fold is empty, so holding it out fits on all examples.
    *fold_models, full_model = run_concurrently(
        examples.sparkSession, *(partial(fit, k) for k in range(FOLDS + 1))
    )
    score = decode(
        "_fold", {fold: model.probability() for fold, model in enumerate(fold_models)}
    )
    converged = all(model.converged for model in (*fold_models, full_model))
    if not converged:
        log.warning("a fit of %s did not converge in %d passes", label, MAX_PASSES)
    return replace(full_model, converged=converged), with_fold.withColumn(
        "score", score
    ).drop("_fold")


def quality(scored: DataFrame, label: str) -> DataFrame:
    """Return one row of evaluation metrics for ``score``: positive rate, mean score, Brier score and ROC AUC.

    The AUC is computed from a histogram of 10,001 score bins to avoid sorting all examples.
    """
    bins = scored.groupBy(F.round("score", 4).alias("bin")).agg(
        *alias_columns(
            positives=f"sum({label})",
            negatives=f"sum(1 - {label})",
            score_sum="sum(score)",
            squared_error=f"sum(pow(score - {label}, 2))",
        )
    )
    ranked = bins.withColumn(
        "beaten", expr("sum(negatives) OVER (ORDER BY bin) - negatives / 2")
    )
    example_count = "sum(positives + negatives)"
    return ranked.agg(
        *alias_columns(
            examples=f"coalesce({example_count}, 0)",
            positive_rate=f"sum(positives) / {example_count}",
            mean_score=f"sum(score_sum) / {example_count}",
            brier_score=f"sum(squared_error) / {example_count}",
            area_under_roc="try_divide(sum(positives * beaten), double(sum(positives)) * sum(negatives))",
        )
    )


def _fit(
    inputs: DataFrame,
    numeric: Sequence[str],
    folds: Sequence[Row],
    levels: Sequence[Row],
    held_out: int,
) -> Scorecard:
    """Fit on all folds except ``held_out``. Constant features would make the fit singular, so they get weight 0."""
    training_folds = [fold for fold in folds if fold["_fold"] != held_out]
    num_examples, num_positives = (
        sum(fold[name] for fold in training_folds)
        for name in ("_examples", "_positives")
    )
    level_counts = Counter()
    for fold, column, level, count in levels:
        level_counts[Feature(column, level)] += count * (fold != held_out)
    non_constant = [
        Feature(name)
        for name in numeric
        if len({bound for fold in training_folds for bound in fold[name]}) > 1
    ]
    non_constant += sorted(
        feature for feature, count in level_counts.items() if 0 < count < num_examples
    )
    weights = dict.fromkeys([*map(Feature, numeric), *sorted(level_counts)], 0.0)
    if not non_constant or num_positives in (0, num_examples):
        return Scorecard(
            math.log((num_positives + 1) / (num_examples - num_positives + 1)), weights
        )

    params = {
        "labelCol": "_label",
        "regParam": RIDGE / num_examples,
        "maxIter": MAX_PASSES,
    }
    training = _assemble_feature_vectors(
        inputs.where(col("_fold") != held_out), non_constant
    ).persist()
    try:
        if len(non_constant) <= NEWTON_FEATURES:
            model = GeneralizedLinearRegression(
                family="binomial", tol=0.01, **params
            ).fit(training)
            iterations = model.summary.numIterations
        else:
            model = LogisticRegression(standardization=False, **params).fit(training)
            iterations = model.summary.totalIterations
    finally:
        training.unpersist()
    for feature, weight in zip(non_constant, model.coefficients.toArray(), strict=True):
        weights[feature] = round(float(weight), WEIGHT_DIGITS)
    return Scorecard(
        round(model.intercept, WEIGHT_DIGITS), weights, iterations < MAX_PASSES
    )


def _number(column: str) -> str:
    return f"coalesce(double({column}), 0)"


def _assemble_feature_vectors(
    inputs: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Return the label and the feature vector, which is sparse when there are many categorical levels."""
    columns = [feature.column for feature in features if feature.level is None]
    for column in dict.fromkeys(
        feature.column for feature in features if feature.level is not None
    ):
        levels = [feature.level for feature in features if feature.column == column]
        index_col = f"_{column}_index"
        one_hot_col = f"_{column}_indicators"
        # All other values map to an extra last index, which the encoder drops.
        inputs = StringIndexerModel.from_labels(
            levels, column, index_col, "keep"
        ).transform(inputs)
        inputs = (
            OneHotEncoder(inputCol=index_col, outputCol=one_hot_col)
            .fit(inputs)
            .transform(inputs)
        )
        columns.append(one_hot_col)
    assembler = VectorAssembler(inputCols=columns, outputCol="features")
    return assembler.transform(inputs).select("_label", "features")
