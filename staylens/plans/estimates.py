"""Low-cost approximate queries with known error bounds, using sketches, summaries and samples."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import (
    average_price,
    has_required_labels,
    has_coordinates,
    has_price,
    merged_price_totals,
    price_totals,
)
from staylens.functions.numbers import bucket_index
from staylens.operators.joins import join_lookup
from staylens.operators.ordering import with_row_number
from staylens.plans.nearby import BOX_HALF_WIDTH
from staylens.schema import LOCATION_COLUMNS
from staylens.sources.scratch import materialise

STRATUM = ["neighbourhood_group", "room_type"]

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# A host sketch has 2 ** 14 registers, for a standard error of about 0.8%.
HOST_SKETCH_BITS = 14

# Summary cell width in degrees. Box edges are accurate to half a cell, just under 0.001 degrees.
SUMMARY_CELL_WIDTH = 2.0**-9
_BLOCK_BITS = 3

# Expected number of candidate listings per listing needed in the sample.
_OVERSAMPLING_FACTOR = 1.3


def price_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate each group's 0.025, 0.5 and 0.975 price quantiles in one pass, without sorting."""
    quantiles = {"p025": 0.025, "p50": 0.5, "p975": 0.975}
    estimates = F.percentile_approx(
        "price", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        listings.where(has_required_labels() & has_price())
        .groupBy("neighbourhood_group")
        .agg(
            F.count("*").alias("listing_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def host_sketches(listings: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of each group's hosts. Sketches can be merged across loads."""
    return (
        listings.where(has_required_labels() & F.isnotnull("host_id"))
        .groupBy("neighbourhood_group")
        .agg(
            F.count("*").alias("listing_count"),
            F.hll_sketch_agg("host_id", HOST_SKETCH_BITS).alias("sketch"),
        )
    )


def host_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct hosts per group from sketches. The null group holds the grand total."""
    return sketches.rollup("neighbourhood_group").agg(
        F.sum("listing_count").alias("listing_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("host_estimate"),
    )


def frequent_neighbourhoods(
    requests: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Find neighbourhoods that appear in at least `min_support` of distinct requests naming one.

    Uses a fixed-size frequent-items sketch whose error is well below `min_support / 4`.
    Neighbourhoods with a frequency below `min_support / 2` are never reported.
    """
    valid_requests = (
        requests.where("neighbourhood != ''")
        .select("request_id", "neighbourhood")
        .distinct()
    )
    k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(100 / min_support)
    return (
        valid_requests.agg(
            F.expr(f"approx_top_k(neighbourhood, {k}, {max_items_tracked})").alias(
                "top"
            ),
            F.count("*").alias("total_requests"),
        )
        .select(
            F.inline("top").alias("neighbourhood", "request_estimate"), "total_requests"
        )
        .where(
            F.col("request_estimate") >= 0.75 * min_support * F.col("total_requests")
        )
    )


def price_summary(listings: DataFrame) -> DataFrame:
    """Aggregate price totals on a fine grid. Output size scales with area, not listing count."""
    return (
        listings.where(has_required_labels() & has_price() & has_coordinates())
        .groupBy(
            bucket_index("latitude", SUMMARY_CELL_WIDTH).alias("y"),
            bucket_index("longitude", SUMMARY_CELL_WIDTH).alias("x"),
        )
        .agg(*price_totals())
    )


def answer_probes(
    probes: DataFrame, summary: DataFrame, half_width: float = BOX_HALF_WIDTH
) -> DataFrame:
    """Estimate the listing count and mean price around each distinct probe.

    Aggregates the summary cells whose centre lies in the probe's box. Probes covering the same
    cells are computed once, and each box is joined only to cells in the few small blocks it
    overlaps, regardless of listing density.
    """
    inner_half_width = half_width - SUMMARY_CELL_WIDTH / 2
    bounds = {
        f"{axis}_{bound}": bucket_index(
            f"{name} {sign} {inner_half_width}D", SUMMARY_CELL_WIDTH
        )
        for axis, name in zip("yx", LOCATION_COLUMNS)
        for sign, bound in (("-", "min"), ("+", "max"))
    }
    probe_boxes = (
        probes.select("probe_id", *LOCATION_COLUMNS).distinct().withColumns(bounds)
    )
    boxes = probe_boxes.select(*bounds).dropna().distinct()
    cells = summary
    for axis in "yx":
        first_block, last_block = (
            F.shiftright(f"{axis}_{bound}", _BLOCK_BITS) for bound in ("min", "max")
        )
        boxes = boxes.withColumn(
            f"block_{axis}", F.explode(F.sequence(first_block, last_block))
        )
        cells = cells.withColumn(f"block_{axis}", F.shiftright(axis, _BLOCK_BITS))
    totals = (
        join_lookup(boxes, cells, ["block_y", "block_x"])
        .where("y BETWEEN y_min AND y_max AND x BETWEEN x_min AND x_max")
        .groupBy(*bounds)
        .agg(*merged_price_totals())
    )
    return join_lookup(probe_boxes, totals, list(bounds), "left").select(
        "probe_id",
        F.zeroifnull("listing_count").alias("listing_count"),
        average_price(),
    )


def stratified_sample(
    listings: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / `downsample_factor`) of the n priced listings per group and room type.

    Listings are selected by a hash of their id, so the sample is reproducible regardless of input
    order. Each sampled listing includes the `listing_count` of its stratum.
    """
    priced = listings.where(has_required_labels() & has_price())
    id_hash = F.xxhash64("id", F.lit(seed))
    # The lowest hashes are selected, so sort only those below the cutoff if a stratum has enough.
    is_below_cutoff = (
        id_hash < (_OVERSAMPLING_FACTOR / downsample_factor - 0.5) * 2.0**64
    )
    stratum_counts = priced.groupBy(*STRATUM).agg(
        F.count("*").alias("listing_count"),
        F.count_if(is_below_cutoff).alias("low_count"),
    )
    needs_full_sort = F.col("low_count") * downsample_factor < F.col("listing_count")
    candidates = join_lookup(priced, materialise(stratum_counts), STRATUM).where(
        is_below_cutoff | needs_full_sort
    )
    ranked = with_row_number(candidates, STRATUM, [id_hash, "id"], "draw")
    sampled = ranked.where(
        (F.col("draw") - 1) * downsample_factor < F.col("listing_count")
    )
    return sampled.select(*priced.columns, "listing_count")


def sample_average_prices(sample: DataFrame) -> DataFrame:
    """Compute the mean price per stratum from the output of `stratified_sample`."""
    return sample.groupBy(*STRATUM, "listing_count").agg(
        F.count("*").alias("sample_count"), F.avg("price").alias("sample_average_price")
    )
