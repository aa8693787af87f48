"""An additive model with one effect per categorical feature value, such as ``ward=ICU``.

Some features are free text, so their cardinality is unbounded. Effects are therefore stored as DataFrames that are
joined to the input and never collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    when,
    zeroifnull,
)

from wardlens.sources.scratch import materialize

# Pseudo-count of examples at the global mean added to each feature value, shrinking the effects of rare values.
_PRIOR_EXAMPLES = 20


def age_bucket(years: Column) -> Column:
    """Bucket ages by decade, clamping implausible values to the lowest and highest buckets."""
    return when(years.isNotNull(), greatest(least(floor(years / 10), lit(11)), lit(-1)))


def log2_bucket(value: Column) -> Column:
    """Bucket values on a log2 scale (0, 1-2, 3-6, ...), returning null for negative values."""
    return when(value >= 0, floor(log2(value + 1)))


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model holding each feature value's offset from ``mean``, in log-odds if ``logistic``."""

    mean: float
    effects: Mapping[str, DataFrame]
    logistic: bool

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a non-null ``prediction`` column. Null is its own category, and unseen values have zero effect."""
        joined_df, total_effect = df, lit(0.0)
        for feature, effects_df in self.effects.items():
            value_col = f"_{feature}_value"
            effect_col = f"_{feature}_effect"
            joined_df = joined_df.join(
                effects_df.toDF(value_col, effect_col),
                col(feature).eqNullSafe(col(value_col)),
                "left",
            )
            total_effect += zeroifnull(effect_col)
        positive_weight = self.mean * exp(total_effect)
        prediction = (
            positive_weight / (positive_weight + (1 - self.mean))
            if self.logistic
            else self.mean + total_effect
        )
        return joined_df.select(*df.columns, prediction.alias("prediction"))


def fit_additive_model(
    train_df: DataFrame,
    features: Sequence[str],
    label: Column,
    *,
    logistic: bool,
    sweeps: int = 1,
) -> AdditiveModel:
    """Fit an additive model to all of ``train_df`` by backfitting.

    Each feature is fitted in turn to the residuals of the others. Additional ``sweeps`` help only when features are
    correlated. Rows are pre-aggregated by feature combination, so each pass scans the distinct combinations instead
    of every row. If all combinations have the same mean label, the model predicts that mean, or 0 for empty input.
    """
    aggregated_df = materialize(
        train_df.groupBy(*features).agg(
            avg(label).alias("label"), count("*").alias("weight")
        )
    )
    mean, has_variance = aggregated_df.selectExpr(
        "sum(label * weight) / sum(weight)", "min(label) < max(label)"
    ).first()

    def compute_smoothed_estimate(column: str) -> Column:
        weighted_sum = F.sum(col(column) * col("weight"))
        smoothed_mean = (weighted_sum + _PRIOR_EXAMPLES * mean) / (
            F.sum("weight") + _PRIOR_EXAMPLES
        )
        return log(smoothed_mean / (1 - smoothed_mean)) if logistic else smoothed_mean

    effects: dict[str, DataFrame] = {}
    for feature in list(features) * sweeps if has_variance else []:
        effects.pop(feature, None)
        by_value = (
            AdditiveModel(mean, effects, logistic)
            .predict(aggregated_df)
            .groupBy(feature)
        )
        effects[feature] = materialize(
            by_value.agg(
                (
                    compute_smoothed_estimate("label")
                    - compute_smoothed_estimate("prediction")
                ).alias("effect")
            )
        )
    return AdditiveModel(mean or 0.0, effects, logistic)
