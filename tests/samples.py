"""Builders for small test inputs. All listings, hosts and locations in the tests are synthetic."""

import csv
import datetime as dt
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from staylens.schema import INPUT_TABLES, LISTING_COLUMNS

NEW_YEAR = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)
HOME = "Entire home/apt"
PRIVATE = "Private room"
SHARED = "Shared room"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def listing(listing_id, **values) -> dict:
    """Build a fully populated listing, overriding the defaults with the given values."""
    defaults = [
        *(listing_id, "Loft", 10, "Ada", "North", "Alder", 40.7128, -74.006, HOME),
        *(100, 1, 5, dt.date(2023, 5, 1), 0.5, 1, 30),
    ]
    return {**dict(zip(LISTING_COLUMNS, defaults)), **values}


def update(
    update_id: int, day: float, listing_id: int, removed: bool = False, **values
) -> dict:
    """Build a change record timestamped `day` days after 2024-01-01."""
    change_metadata = {
        "update_id": update_id,
        "changed_at": on_day(day),
        "removed": removed,
    }
    return {**change_metadata, **listing(listing_id, **values)}


def on_day(day: float) -> dt.datetime:
    return NEW_YEAR + dt.timedelta(days=day)


def sample_listings() -> list[dict]:
    """Return a hand-checkable dataset with ties, duplicate coordinates and cell boundary cases."""
    columns = (
        "id host_id host_name neighbourhood_group neighbourhood latitude longitude room_type price "
        "number_of_reviews reviews_per_month"
    ).split()
    rows = [
        (1, 10, "Ada", "North", "Alder", 40.7128, -74.006, HOME, 300, 40, 2.0),
        (2, 10, "Ada", "North", "Alder", 40.7128, -74.006, HOME, 200, 50, 1.0),
        (3, 10, "Ada", "North", "Alder", 40.7135, -74.0055, HOME, 100, 0, None),
        (4, 11, "Ben", "North", "Birch", 40.509, -73.745, HOME, 100, 10, 0.5),
        (5, 11, "Ben", "North", "Birch", 40.51, -73.744, PRIVATE, 60, 15, None),
        (6, 12, None, "South", "Cedar", 40.69, -73.95, HOME, 1000, 70, 3.0),
        (7, 12, None, "South", "Cedar", 40.71, -73.95, PRIVATE, 80, 5, 0.25),
        (8, 13, "Dee", "South", "Dune", 40.6, -74.1, SHARED, 0, 0, None),
    ]
    return [listing(row[0], **dict(zip(columns, row))) for row in rows]


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in INPUT_TABLES[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(
    spark: SparkSession, rows: Iterable[Mapping], name: str = "listings"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples and a schema string such as 'id bigint, name string'."""
    fields = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [dict(zip(fields, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(fields)))


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables to a directory as Parquet; omitted tables are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def to_csv(
    records: Iterable[Mapping | Sequence], header=LISTING_COLUMNS, **dialect
) -> str:
    """Serialise listings or raw field lists to CSV text."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerow(header)
    writer.writerows(
        record.values() if isinstance(record, dict) else record for record in records
    )
    return buffer.getvalue()


def zipped(*members: str | bytes, method: int = zipfile.ZIP_DEFLATED) -> bytes:
    """Build a ZIP archive whose member names sort in reverse insertion order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for index, member in enumerate(members):
            archive.writestr(f"{9 - index}.csv", member)
    return buffer.getvalue()
