"""Market segmentation using k-means on price, minimum stay, reviews and availability.

Each measure is log1p-transformed, then standardised over all valid listings.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ["price", "minimum_nights", "number_of_reviews", "availability_365"]
FEATURES = [f"{measure}_feature" for measure in MEASURES]

# Grid cell width in feature space, in standard deviations.
_CELL_WIDTH = 0.2


def segment_listings(
    listings: DataFrame, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster listings whose measures are all >= 0, returning `id`, `segment`, measures and features."""
    valid_df = listings.where(" AND ".join(f"{measure} >= 0" for measure in MEASURES))
    stat_exprs = (
        f"struct(min({name}) < max({name}), avg(log1p({name})), stddev_pop(log1p({name})))"
        for name in MEASURES
    )
    stats = valid_df.selectExpr(*stat_exprs).first()
    features = [
        ((F.log1p(measure) - mean) / stddev if has_variance else F.lit(0.0)).alias(name)
        for measure, name, (has_variance, mean, stddev) in zip(
            MEASURES, FEATURES, stats
        )
    ]
    features_df = valid_df.select("id", *MEASURES, *features)
    # Spark's k-means fails unless there are at least two distinct points.
    if not any(has_variance for has_variance, _, _ in stats):
        return features_df.withColumn("segment", F.lit(0))
    vector = array_to_vector(F.array(*FEATURES))
    # Fit on the weighted centroids of small grid cells, whose count barely grows with the data.
    cells = features_df.groupBy(
        *(F.floor(F.col(name) / _CELL_WIDTH) for name in FEATURES)
    )
    points = cells.agg(
        F.count("*").alias("count"), *(F.avg(name).alias(name) for name in FEATURES)
    )
    k_means = KMeans(
        k=num_segments, seed=seed, tol=0.01, weightCol="count", predictionCol="segment"
    )
    model = k_means.fit(points.withColumn("features", vector))
    return model.transform(features_df.withColumn("features", vector)).drop("features")


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Compute each segment's size and centroid, both in feature space and in original units."""
    return segmented.groupBy("segment").agg(
        F.count("*").alias("listing_count"),
        *(F.avg(feature).alias(feature) for feature in FEATURES),
        *(
            F.expm1(F.avg(F.log1p(measure))).alias(f"typical_{measure}")
            for measure in MEASURES
        ),
    )
