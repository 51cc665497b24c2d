"""Shared job helpers for reading inputs and setting up the warehouse and model."""

from pyspark.sql import DataFrame, SparkSession

from staylens.functions.listings import has_required_labels
from staylens.plans.model import Model, write_model
from staylens.sources.scratch import new_output_path
from staylens.sources.tables import read_table
from staylens.sources.warehouse import Draft, Warehouse


def all_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw listings table."""
    return read_table(spark, data_dir, "listings")


def read_labelled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read listings with all three labels: the fact table's listings, without dimension joins."""
    return all_listings(spark, data_dir).where(has_required_labels())


def get_or_create_warehouse(spark: SparkSession, destination: str | None) -> Warehouse:
    """Return the warehouse at `destination`, or at a new output path if none is given."""
    return Warehouse(spark, destination or new_output_path(spark))


def prepare_draft_model(draft: Draft, data_dir: str | None) -> Model:
    """Normalise the raw table into `draft`, or read the published model if `data_dir` is None."""
    if data_dir is None:
        return Model.read(draft)
    return write_model(draft, all_listings(draft.warehouse.spark, data_dir))


def publish_or_read_model(data_dir: str | None, warehouse: Warehouse) -> Model:
    """Publish a model built from the raw table, or read the published one if `data_dir` is None."""
    draft = warehouse.amend()
    model = prepare_draft_model(draft, data_dir)
    if data_dir is not None:
        draft.publish()
    return model
