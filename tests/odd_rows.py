"""Synthetic edge-case rows for every input table, some of them deliberately corrupted."""

import csv
import datetime as dt
import math
import random
import zipfile

from staylens.schema import LISTING_COLUMNS
from tests.samples import HOME, PRIVATE, to_csv, listing, on_day, zipped

FIRST_ID = 10**17

TITLES = [
    *(
        "Loft",
        "LO FT",
        "loft",
        "Łoft",
        "",
        " ",
        "NA",
        "None",
        " outer ",
        'a "b", c',
        '"',
        "back\\",
    ),
    *(
        "two\nlines",
        "crlf\r\ninside",
        "lone\rreturn",
        "ends in return\r",
        "\n",
        "#1",
        "it's 100%",
    ),
    *(
        "\N{ZERO WIDTH NO-BREAK SPACE}mark",
        "nul\0",
        "tab\t",
        "🏠 静か",
        "long, " * 8000,
    ),
]
LABELS = [
    *(
        "",
        " ",
        "Downtown",
        "downtown",
        " Down  town",
        "Down town",
        "King's Quay",
        "100%",
    ),
    *(
        "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
        "Cafe\N{COMBINING ACUTE ACCENT}",
        "Cafe",
    ),
    *("\N{FULLWIDTH LATIN CAPITAL LETTER A}", "🏠"),
]
ROOM_TYPES = [HOME, PRIVATE, "private room", "", "Hotel room"]
LATITUDES = [
    40.7128,
    40.7,
    40.69,
    40.71,
    40.509,
    0.0,
    -0.0,
    -1e-9,
    0.0005,
    -0.007,
    95.5,
    -1e9,
]
LONGITUDES = [-74.006, -73.996, -74.0, 0.0, -0.0, -0.0005, 180.0, -180.0, 179.995]
NON_FINITE = [math.nan, math.inf, -math.inf]
INTS = [0, 0, -1, 1, 100, 100, 200, 200, 350, 10_000, 2**31 - 1, -(2**31)]
DAYS = [0, 0.5, 31, 31 - 1e-11, 59.99, 60, 200, 500, 560, -20_000.25]

STAGED_VALUES = [
    *(
        "",
        "NA",
        " NA",
        "none",
        None,
        "7",
        " 7 ",
        "+7",
        "007",
        "7.0",
        "7.",
        ".5",
        "1e3",
        "1e999",
    ),
    *(
        "1.5d",
        "0x10",
        "7\n",
        "\t7",
        "٧",
        "-",
        "2147483648",
        "9223372036854775808",
        "Infinity",
    ),
    *(
        "2024-02-29",
        "2023-02-29",
        "2023-06",
        " 2023-06-01 ",
        "2023-6-1",
        "0000-01-01",
        "$120",
    ),
]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    ids = [-(2**63), -5, 0, 2**63 - 1, *range(FIRST_ID, FIRST_ID + 400)]
    return {
        "listings": [_random_listing(rng, listing_id) for listing_id in ids],
        "listing_updates": _with_duplicates(
            [_random_update(rng, index) for index in range(400)]
        ),
        "listing_archives": _make_delivery_rows(
            "archive_id", "zip_bytes", make_archives()
        ),
        "listing_csv_files": _make_delivery_rows(
            "file_id", "csv_text", [None, *make_csv_exports()]
        ),
        "listing_staging": [_random_staged_record(rng, index) for index in range(400)],
        "price_requests": _with_duplicates(
            [_random_request(rng, index) for index in range(200)]
        ),
        "point_requests": _with_duplicates(
            [_random_probe(rng, index) for index in range(200)]
        ),
    }


def make_csv_exports() -> list[str]:
    listings = [
        listing(FIRST_ID + index, name=title) for index, title in enumerate(TITLES)
    ]
    renamed_header_csv = to_csv(listings[:3], header="abcdefghijklmnop")
    fields = list(listing(1).values())
    return [
        to_csv(listings),
        to_csv(listings, lineterminator="\r\n", quoting=csv.QUOTE_ALL),
        "\N{ZERO WIDTH NO-BREAK SPACE}\n\r\n" + renamed_header_csv.strip(),
        to_csv([listing(2, host_name="Later", price=" +12 ")]).replace(
            "\n", "\n\r\n\n"
        ),
        to_csv([[3, "short", 11]]),
        to_csv([[*fields, ""], listing(4)]),
        to_csv(
            [listing(5, price="7.0"), listing(6, last_review="2023-02-30"), listing(7)]
        ),
        to_csv([listing("012"), listing(12)]),
        to_csv([listing(None), listing(8), listing(8)]),
        to_csv([listing(9, host_id=None)]),
        to_csv([listing(10), listing(11, host_name="NA")]),
        to_csv([listing(13), [""], [" "]]),
        to_csv([]),
        to_csv([listing(14)], delimiter=";"),
        to_csv([listing(15)], header=[*LISTING_COLUMNS, ""]),
        "",
        "\n\n",
    ]


def make_archives() -> list[bytes | None]:
    valid_csv = to_csv([listing(20)])
    uncompressed_zip = zipped(valid_csv, method=zipfile.ZIP_STORED)
    return [
        *map(zipped, make_csv_exports()),
        zipped(to_csv([listing(21)]), valid_csv),
        zipped("See the next member.", valid_csv),
        zipped(to_csv([listing(22)]), method=zipfile.ZIP_BZIP2),
        zipped(to_csv([listing(23, name="Café")]).encode("latin-1")),
        uncompressed_zip.replace(b"Loft", b"Lift"),
        uncompressed_zip[:-30],
        zipped(),
        b"not an archive",
        b"",
        None,
    ]


def _random_listing(rng: random.Random, listing_id: int) -> dict:
    choices = {
        "name": TITLES,
        "host_id": [1, 1, 1, 2, 3, -4, 2**63 - 1],
        "host_name": ["Ada", "ada", "", "🏠", "\N{FULLWIDTH LATIN CAPITAL LETTER A}"],
        "neighbourhood_group": LABELS[:4] + LABELS[-2:],
        "neighbourhood": LABELS,
        "latitude": LATITUDES + NON_FINITE,
        "longitude": LONGITUDES + NON_FINITE[:2],
        "room_type": ROOM_TYPES,
        "last_review": [
            dt.date.min,
            dt.date(1969, 12, 31),
            dt.date(2024, 2, 29),
            dt.date.max,
        ],
        "reviews_per_month": [0.0, -0.0, 0.1, 10.0, -3.5, 5e-324, 1 / 3, *NON_FINITE],
    }
    values = {
        name: _choice_or_null(rng, choices.get(name, INTS)) for name in LISTING_COLUMNS
    }
    return {**values, "id": listing_id}


def _random_update(rng: random.Random, index: int) -> dict:
    listing_id = FIRST_ID if index % 3 == 0 else FIRST_ID + rng.randrange(350, 450)
    change_metadata = {
        "update_id": FIRST_ID + index,
        "changed_at": on_day(rng.choice([*DAYS, *range(70, 80)])),
        "removed": rng.random() < 0.2,
    }
    return {**change_metadata, **_random_listing(rng, listing_id)}


def _random_staged_record(rng: random.Random, index: int) -> dict:
    fields = {name: str(value) for name, value in listing(rng.randrange(300)).items()}
    fields[rng.choice(LISTING_COLUMNS)] = rng.choice(STAGED_VALUES)
    return {"record_id": FIRST_ID + index, "batch_id": index // 2 - 300, **fields}


def _random_request(rng: random.Random, index: int) -> dict:
    return {
        "request_id": FIRST_ID + index,
        "requested_at": _choice_or_null(rng, list(map(on_day, DAYS))),
        "neighbourhood": _choice_or_null(rng, [*LABELS, None, "Nowhere"]),
        "room_type": _choice_or_null(rng, [*ROOM_TYPES, None, "Tent"]),
    }


def _random_probe(rng: random.Random, index: int) -> dict:
    return {
        "probe_id": FIRST_ID + index,
        "requested_at": _choice_or_null(rng, list(map(on_day, DAYS))),
        "latitude": _choice_or_null(rng, LATITUDES + NON_FINITE),
        "longitude": _choice_or_null(rng, LONGITUDES + NON_FINITE),
    }


def _make_delivery_rows(
    id_column: str, content_column: str, contents: list
) -> list[dict]:
    return [
        {
            id_column: i - 100,
            "file_name": "odd",
            "received_at": on_day(0),
            content_column: value,
        }
        for i, value in enumerate(contents)
    ]


def _choice_or_null(rng: random.Random, values: list):
    return None if rng.random() < 0.08 else rng.choice(values)


def _with_duplicates(rows: list[dict]) -> list[dict]:
    return rows + rows[::9]
