"""Ingestion of raw export deliveries into typed listings.

A delivery is a ZIP archive, a CSV file or a batch of staged records, identified by `source`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.casts import is_present, cast_or_null
from staylens.operators.joins import drop_matching, join_lookup, explode_alternatives
from staylens.operators.ordering import get_latest_records
from staylens.schema import LISTING_COLUMNS, LISTING_TYPES
from staylens.sources.blobs import write_files
from staylens.sources.blocks import csv_folder_blocks, unzip_blocks, zip_folder_blocks
from staylens.sources.exports import split_records
from staylens.sources.folders import Folder
from staylens.sources.scratch import materialise
from staylens.sources.warehouse import Release, Warehouse

RAW_TABLE = "raw_listing"
REJECTED_TABLE = "rejected_delivery"
QUARANTINE_TABLE = "quarantined_record"

# The statuses of a source that yields no records, then all rejection reasons, most severe first.
UNREAD_STATUSES = ["hidden", "unreadable", "bad_header"]
_REJECTION_REASONS = [*UNREAD_STATUSES, "bad_record", "bad_id", "bad_host"]


@dataclass(frozen=True)
class LoadResult:
    """The accepted listings, each with its `source`, and the rejected deliveries."""

    listings: DataFrame
    rejected: DataFrame


def cast_records(records: DataFrame) -> DataFrame:
    """Cast the output of `split_records` to the listing schema.

    An invalid record has its error in `fault` and keeps its raw text in `line`.
    """
    typed_columns = [
        cast_or_null(name, dtype).alias(f"typed_{name}")
        for name, dtype in LISTING_TYPES.items()
    ]
    error = F.when(F.col("field_count") > len(LISTING_COLUMNS), "too many fields")
    for name, dtype in LISTING_TYPES.items():
        if dtype != "string":
            error = error.when(
                F.isnull(f"typed_{name}") & is_present(name), f"invalid {name}"
            )
    return (
        records.select("*", *typed_columns)
        .withColumn("fault", F.when(F.col("kind") == "record", error))
        .select(
            "source",
            "kind",
            "field_count",
            "fault",
            F.when(F.isnotnull("fault"), F.col("line")).alias("line"),
            *(F.col(f"typed_{name}").alias(name) for name in LISTING_COLUMNS),
        )
    )


def extract_archive_records(archives: DataFrame) -> DataFrame:
    """Extract untyped records from a table of zipped exports, with `archive_id` as the source."""
    files = archives.selectExpr("archive_id AS source", "zip_bytes AS content")
    return split_records(unzip_blocks(files))


def staging_to_records(staging: DataFrame) -> DataFrame:
    """Convert staged rows to the `split_records` schema, with `batch_id` as the source."""
    return staging.select(
        F.col("batch_id").alias("source"),
        F.lit("record").alias("kind"),
        F.lit(None).cast("string").alias("line"),
        F.lit(len(LISTING_COLUMNS)).alias("field_count"),
        *LISTING_COLUMNS,
    )


def audit_sources(
    records: DataFrame, check_ids: bool = True, check_hosts: bool = True
) -> DataFrame:
    """Validate each source of typed records independently.

    Its `status` is the first that applies of 'hidden', 'unreadable', 'bad_header', 'bad_record',
    'bad_id' (missing or duplicate), 'bad_host' (missing, or with conflicting names) and 'ok'.
    `record_count` and `invalid_count` are null if the source's records could not be read.
    """
    kind = F.col("kind")
    is_record = F.col("kind") == "record"

    def severity_rank(status: str) -> int:
        return _REJECTION_REASONS.index(status)

    row_error_rank = (
        F.when(kind == "hidden", severity_rank("hidden"))
        .when(kind == "unreadable", severity_rank("unreadable"))
        .when(
            ~is_record & (F.col("field_count") != len(LISTING_COLUMNS)),
            severity_rank("bad_header"),
        )
        .when(F.isnotnull("fault"), severity_rank("bad_record"))
        .when(is_record & F.isnull("id") & check_ids, severity_rank("bad_id"))
        .when(is_record & F.isnull("host_id") & check_hosts, severity_rank("bad_host"))
    )
    # Detect both duplicate ids and conflicting host names in a single shuffle of a few columns.
    id_check = {
        "clash": F.lit(severity_rank("bad_id")),
        "key": F.when(is_record & check_ids, F.col("id")),
        "name": F.lit(0),
        "worst": row_error_rank,
        "records": is_record.cast("int"),
        "invalid": F.isnotnull("fault").cast("int"),
    }
    host_check = id_check | {
        "clash": F.lit(severity_rank("bad_host")),
        "key": F.when(is_record, F.col("host_id")),
        "name": F.xxhash64("host_name"),
        "records": F.lit(0),
        "invalid": F.lit(0),
    }
    has_conflict = F.isnotnull("key") & (
        (F.sum("records") > 1) | (F.min("name") < F.max("name"))
    )
    key_stats = (
        records.select(
            "source", explode_alternatives(id_check, *[host_check] * check_hosts)
        )
        .groupBy("source", "clash", "key")
        .agg(
            F.least(F.min("worst"), F.when(has_conflict, F.col("clash"))).alias(
                "worst"
            ),
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("records", "invalid")
            ),
        )
    )
    status = F.lit([*_REJECTION_REASONS, "ok"])[
        F.coalesce(F.min("worst"), F.lit(len(_REJECTION_REASONS)))
    ]
    return key_stats.groupBy("source").agg(
        status.alias("status"),
        F.when(~status.isin(UNREAD_STATUSES), F.sum("records")).alias("record_count"),
        F.when(~status.isin(UNREAD_STATUSES), F.sum("invalid")).alias("invalid_count"),
    )


def validate_deliveries(records: DataFrame, check_hosts: bool = False) -> LoadResult:
    """Accept each source of untyped records in full, or reject it with its most severe error."""
    records = materialise(cast_records(records).drop("line"))
    rejected = materialise(
        audit_sources(records, check_hosts=check_hosts).where("status != 'ok'")
    )
    listings = records.where("kind = 'record'").select("source", *LISTING_COLUMNS)
    return LoadResult(drop_matching(listings, rejected, ["source"]), rejected)


def parse_delivery_number() -> Column:
    """Return the integer prefix of a source's file name, or null if it has none."""
    return F.regexp_extract("source", r"(?:\A|/)(-?[0-9]+)[^/]*\z", 1).try_cast(
        "bigint"
    )


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate by id, taking each listing and each host's name from its latest delivery.

    Deliveries are ordered by the numeric prefix of their name, then by name.
    """
    numbered = listings.withColumn("delivery", parse_delivery_number())
    order_by = ["delivery", "source"]
    host_name = F.struct("host_name")
    hosts = numbered.groupBy("host_id").agg(
        F.max_by(host_name, F.struct(*order_by)).alias("last"),
        (F.min(host_name) < F.max(host_name)).alias("renamed"),
    )
    # Few hosts are ever renamed, so joining only those avoids a second shuffle of the listings.
    renamed_hosts = materialise(hosts.where("renamed"))
    return (
        join_lookup(
            get_latest_records(numbered, ["id"], order_by),
            renamed_hosts,
            ["host_id"],
            "left",
        )
        .withColumn("host_name", F.nvl2("last", "last.host_name", "host_name"))
        .select(*LISTING_COLUMNS)
    )


def load_archives(source: str, destination: Warehouse) -> Release:
    """Overwrite the raw table with the records from a folder of zipped exports."""
    result = validate_deliveries(
        split_records(zip_folder_blocks(destination.spark, source))
    )
    return destination.publish_tables(
        {RAW_TABLE: result.listings, REJECTED_TABLE: result.rejected}
    )


def load_staged(staging: DataFrame, destination: Warehouse) -> Release:
    """Overwrite the raw table with staged batches, taking each id from its latest accepted batch."""
    result = validate_deliveries(staging_to_records(staging))
    latest_listings = get_latest_records(result.listings, ["id"], ["source"])
    return destination.publish_tables(
        {RAW_TABLE: latest_listings, REJECTED_TABLE: result.rejected}
    )


def load_csv_files(source: str, destination: Warehouse) -> Release:
    """Overwrite the raw table with the valid records from a folder of CSV exports.

    This loader is permissive: it quarantines individual invalid records and skips key validation.
    """
    records = materialise(
        cast_records(split_records(csv_folder_blocks(destination.spark, source)))
    )
    audit_results = audit_sources(records, check_ids=False, check_hosts=False)
    rejected = materialise(audit_results.where(F.col("status").isin(UNREAD_STATUSES)))
    readable = drop_matching(records.where("kind = 'record'"), rejected, ["source"])
    valid = readable.where(F.isnull("fault"))
    invalid = readable.where(F.isnotnull("fault"))
    return destination.publish_tables(
        {
            RAW_TABLE: valid.select("source", *LISTING_COLUMNS),
            QUARANTINE_TABLE: invalid.select("source", "fault", "field_count", "line"),
            REJECTED_TABLE: rejected,
        }
    )


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record in a folder of trusted exports as a listing. Invalid values become null.

    Hidden files are skipped. Any other unreadable file fails the job.
    """
    failure = F.raise_error(F.concat(F.lit(f"not UTF-8: {folder}/"), "source"))
    is_record = F.when(F.col("kind") == "unreadable", failure).otherwise(
        F.col("kind") == "record"
    )
    records = split_records(csv_folder_blocks(spark, folder)).where(is_record)
    return cast_records(records).select(*LISTING_COLUMNS)


def unpack_deliveries(
    deliveries: DataFrame,
    number_col: str,
    content_col: str,
    suffix: str,
    folder: Folder,
) -> str:
    """Write deliveries stored in a table to `<number><suffix>` files, byte for byte."""
    file_name = F.concat(number_col, F.lit(suffix)).alias("file")
    files = deliveries.select(
        file_name, F.col(content_col).cast("binary").alias("content")
    )
    write_files(files, folder.path)
    return folder.path
