"""Predict a listing's nightly price.

Log price is modelled as a sum of effects. Room type, group and area effects are stored as tables,
since location cardinality is too high for one parameter vector. The residuals are fitted with a
ridge regression on the title words.
"""

from dataclasses import dataclass

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import has_required_labels
from staylens.functions.numbers import clamp
from staylens.learning.features import log_bucket, with_split, with_token_features
from staylens.operators.joins import join_lookup, union_by_name, with_summary_columns
from staylens.schema import AREA_COLUMNS, LABEL_COLUMNS
from staylens.sources.scratch import materialise
from staylens.sources.tables import single_row
from staylens.sources.warehouse import Draft, Release

# Effect tables and their join keys, in fitting order.
EFFECT_KEYS = {
    "room_type_effect": ["room_type"],
    "group_effect": ["neighbourhood_group"],
    "area_effect": AREA_COLUMNS,
}

# Shrinkage pseudo-count: each effect is fitted as if this many extra listings had zero residual.
_PRIOR_WEIGHT = 3
_NUM_TITLE_FEATURES = 1024
_RIDGE_PENALTY = 0.02
_LOG_PRICE_RANGE = (0.0, 22.0)


def split_by_price(listings: DataFrame) -> DataFrame:
    """Split listings with all labels into 'train', 'test' and 'unpriced' (no positive price)."""
    return with_split(
        listings.where(has_required_labels()), F.col("price") > 0, "unpriced"
    )


@dataclass(frozen=True)
class PriceModel:
    """A trained price model."""

    typical_log_price: float
    effects: dict[str, DataFrame]
    titles: GeneralizedLinearRegressionModel

    @classmethod
    def train(cls, train_df: DataFrame, draft: Draft) -> None:
        """Fit the model on listings with a positive price and save it to `draft`."""
        agg_exprs = F.count("*").alias("n"), F.avg(F.log("price")).alias("mean")
        stats = materialise(train_df.groupBy(*LABEL_COLUMNS).agg(*agg_exprs))
        intercept = (
            stats.agg(F.expr("try_divide(sum(n * mean), sum(n))")).first()[0] or 0.0
        )
        effects: dict[str, DataFrame] = {}
        effect = F.expr(f"sum(n * (mean - expected)) / (sum(n) + {_PRIOR_WEIGHT})")
        for name, keys in EFFECT_KEYS.items():
            fitted = (
                _with_baseline_prediction(stats, intercept, effects)
                .groupBy(*keys)
                .agg(effect.alias(name))
            )
            effects[name] = draft.write(name, fitted)

        residuals = _with_baseline_prediction(train_df, intercept, effects).withColumn(
            "label", F.log("price") - F.col("expected")
        )
        # A dummy row with zero residual keeps the regression defined when the training set is empty.
        dummy_row = single_row(train_df.sparkSession).select(F.lit(0.0).alias("label"))
        # Unlike `LinearRegression`, this does not rescan the data to compute a training summary.
        regression = GeneralizedLinearRegression(
            family="gaussian", regParam=_RIDGE_PENALTY
        )
        title_model = regression.fit(
            _with_features(union_by_name(residuals, dummy_row))
        )
        title_model.save(draft.attach("title_regression"))
        draft.notes["typical_log_price"] = intercept

    @classmethod
    def load(cls, release: Release) -> "PriceModel":
        """Load the model saved by `train`."""
        title_model = GeneralizedLinearRegressionModel.load(
            release.attachment("title_regression")
        )
        effects = {name: release.read(name) for name in EFFECT_KEYS}
        return cls(release.notes["typical_log_price"], effects, title_model)

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add a positive `predicted_price`, rounded to cents. Unseen labels have zero effect."""
        with_baseline = _with_baseline_prediction(
            listings, self.typical_log_price, self.effects
        )
        log_price = clamp(F.col("expected") + F.col("prediction"), *_LOG_PRICE_RANGE)
        return self.titles.transform(_with_features(with_baseline)).select(
            *listings.columns, F.round(F.exp(log_price), 2).alias("predicted_price")
        )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compare mean absolute log error on the test set with a per-room-type geometric mean baseline."""
    train_df = predictions.where("split = 'train'")
    log_price = F.log("price")
    room_type_means = train_df.groupBy("room_type").agg(
        F.avg(log_price).alias("room_mean")
    )
    test_df = join_lookup(
        predictions.where("split = 'test'"), room_type_means, ["room_type"], "left"
    )

    def mean_abs_log_error(log_prediction: Column) -> Column:
        return F.avg(F.abs(log_prediction - log_price))

    return with_summary_columns(
        test_df, train_df.agg(F.avg(log_price).alias("overall_mean"))
    ).agg(
        F.count("*").alias("test_rows"),
        mean_abs_log_error(F.log("predicted_price")).alias("model_error"),
        mean_abs_log_error(F.coalesce("room_mean", "overall_mean")).alias(
            "baseline_error"
        ),
    )


def _with_baseline_prediction(
    df: DataFrame, intercept: float, effects: dict[str, DataFrame]
) -> DataFrame:
    for name, effect_df in effects.items():
        df = join_lookup(df, effect_df, EFFECT_KEYS[name], "left")
    return df.withColumn("expected", sum(map(F.zeroifnull, effects), F.lit(intercept)))


def _with_features(listings: DataFrame) -> DataFrame:
    categoricals = {
        "room_type": F.col("room_type"),
        "minimum_nights": log_bucket("minimum_nights"),
    }
    return with_token_features(listings, categoricals, _NUM_TITLE_FEATURES)
