"""Predict a listing's room type from its title and price using naive Bayes.

Training is a single counting pass, so it is deterministic and costs no more than an aggregation.
"""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.learning.features import log_bucket, with_split, with_token_features
from staylens.operators.joins import union_by_name, with_summary_columns
from staylens.schema import ROOM_TYPES
from staylens.sources.tables import single_row
from staylens.sources.warehouse import Draft, Release

CLASSES = list(ROOM_TYPES.values())

_NUM_FEATURES = 2**15
_SMOOTHING = 0.05


def split_by_room_type(listings: DataFrame) -> DataFrame:
    """Split all listings into 'train', 'test' and 'unlabelled' (no standard room type)."""
    return with_split(listings, F.col("room_type").isin(CLASSES), "unlabelled")


@dataclass(frozen=True)
class RoomTypeModel:
    """A trained room-type classifier."""

    classifier: NaiveBayesModel

    @classmethod
    def train(cls, train_df: DataFrame, draft: Draft) -> None:
        """Fit the model on listings with a standard room type and save it to `draft`."""
        # One dummy row per class keeps class indexes stable when a class is missing from the data.
        dummy_rows = single_row(train_df.sparkSession).select(
            F.explode(_class_labels()).alias("room_type")
        )
        label = F.array_position(_class_labels(), F.col("room_type")) - 1
        examples = _with_features(union_by_name(train_df, dummy_rows)).withColumn(
            "label", label
        )
        NaiveBayes(smoothing=_SMOOTHING).fit(examples).save(
            draft.attach("room_type_classifier")
        )

    @classmethod
    def load(cls, release: Release) -> "RoomTypeModel":
        """Load the model saved by `train`."""
        return cls(NaiveBayesModel.load(release.attachment("room_type_classifier")))

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add `predicted_room_type`, which is always one of the standard types."""
        predicted = _class_labels()[F.col("prediction").cast("int")].alias(
            "predicted_room_type"
        )
        classified = self.classifier.transform(_with_features(listings))
        return classified.select(*listings.columns, predicted)


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute test accuracy for the model and for a majority-class baseline."""
    train_df = predictions.where("split = 'train'")
    majority_class = train_df.agg(
        F.mode("room_type", deterministic=True).alias("commonest")
    )

    def accuracy(prediction_col: str) -> Column:
        return F.avg(F.equal_null(prediction_col, "room_type").cast("double"))

    return with_summary_columns(
        predictions.where("split = 'test'"), majority_class
    ).agg(
        F.count("*").alias("test_rows"),
        accuracy("predicted_room_type").alias("model_accuracy"),
        accuracy("commonest").alias("baseline_accuracy"),
    )


def _class_labels() -> Column:
    return F.lit(CLASSES)


def _with_features(listings: DataFrame) -> DataFrame:
    categoricals = {
        "price": log_bucket("price", 2),
        "minimum_nights": log_bucket("minimum_nights"),
    }
    return with_token_features(listings, categoricals, _NUM_FEATURES)
