"""Test the loaders against the reference reader on valid and corrupted synthetic input files."""

import csv
import random
import zipfile

import pytest
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from staylens.plans import ingest
from staylens.queries import streams
from staylens.sources import blocks
from staylens.streaming.listings import REJECTED_ARCHIVE_TABLE
from tests import plain_exports
from tests.compare import assert_same_rows
from tests.samples import to_csv, listing, read_rows, zipped

LOADABLE_STATUSES = ("ok", "bad_host")


@pytest.fixture(scope="module")
def archives(odd_data) -> dict[int, plain_exports.ParseResult]:
    rows = read_rows(odd_data, "listing_archives")
    return {
        row["archive_id"]: plain_exports.read_archive(row["zip_bytes"]) for row in rows
    }


def expected_rejections(parse_results, accepted_statuses):
    return [
        (str(delivery_id), result.status, result.record_count, result.invalid_count)
        for delivery_id, result in parse_results.items()
        if result.status not in accepted_statuses
    ]


def read_rejections(warehouse, table=ingest.REJECTED_TABLE):
    rejected_df = warehouse.read(table)
    return rejected_df.withColumn(
        "source", ingest.parse_delivery_number().cast("string")
    )


def test_streaming_ingest_keeps_latest_record_per_id(
    spark, odd_data, archives, warehouse
):
    expected = {
        record["id"]: (archive_id, *record.values())
        for archive_id, result in sorted(archives.items())
        if result.status in LOADABLE_STATUSES
        for record in result.valid
    }
    assert_same_rows(
        streams.stream_archive_ingest(spark, odd_data, warehouse.path),
        expected.values(),
    )
    rejected_df = read_rejections(warehouse, REJECTED_ARCHIVE_TABLE)
    assert_same_rows(rejected_df, expected_rejections(archives, LOADABLE_STATUSES))


FIELDS = st.lists(
    st.text('a ,"\\\r\n\N{HOUSE BUILDING}', max_size=6), min_size=1, max_size=18
)


def test_storage_error_is_not_treated_as_corruption():
    class UnreachableFile:
        def size(self):
            return 1_000

        def read_at(self, size, offset):
            raise OSError("timed out")

    with pytest.raises(blocks.ReadError, match="timed out"):
        list(blocks._read_first_member(UnreachableFile(), blocks.BLOCK_BYTES))


@pytest.mark.parametrize("suffix", ["csv", "zip"])
def test_oversized_record_raises_error_with_file_name(
    spark, tmp_path, monkeypatch, suffix
):
    monkeypatch.setattr(blocks, "LONGEST_VALUE_BYTES", 2000)
    text = to_csv([listing(listing_id) for listing_id in range(100)]).replace(
        "Loft", '"Loft', 1
    )
    (tmp_path / f"endless.{suffix}").write_bytes(
        zipped(text) if suffix == "zip" else text.encode()
    )
    reader = blocks.zip_folder_blocks if suffix == "zip" else blocks.csv_folder_blocks
    with pytest.raises(PySparkException, match=f"endless.{suffix}"):
        reader(spark, str(tmp_path), 1000).collect()


def test_invalid_utf8_export_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "spoilt.csv").write_bytes(to_csv([listing(1)]).encode() + b"\xff")
    with pytest.raises(PySparkException, match="spoilt.csv"):
        ingest.read_export(spark, str(tmp_path)).collect()
