"""A slow, simple reference reader built on the csv module, used to verify the export loaders."""

import csv
import datetime as dt
import io
import math
import re
import zipfile
from dataclasses import dataclass, field

from staylens.functions.casts import NULL_TOKENS
from staylens.schema import LISTING_TYPES


@dataclass
class ParseResult:
    status: str
    valid: list[dict] = field(default_factory=list)
    invalid_count: int | None = None

    @property
    def record_count(self) -> int | None:
        return (
            None if self.invalid_count is None else len(self.valid) + self.invalid_count
        )


def read_archive(content: bytes | None) -> ParseResult:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        return read_text(archive.read(archive.infolist()[0]).decode())
    except (zipfile.BadZipFile, IndexError, UnicodeDecodeError):
        return ParseResult("unreadable")


def parse_csv(text: str | None) -> list[list[str]]:
    text_without_bom = (text or "").encode().decode("utf-8-sig")
    return [
        fields
        for fields in csv.reader(io.StringIO(text_without_bom, newline=""))
        if fields
    ]


def read_text(text: str | None) -> ParseResult:
    header, *records = parse_csv(text) or [[]]
    if len(header) != 16:
        return ParseResult("bad_header")
    valid = [record for record in map(_parse_record, records) if record]
    ids = {row["id"] for row in valid}
    hosts = {row["host_id"] for row in valid}
    if len(valid) < len(records):
        status = "bad_record"
    elif None in ids or len(ids) < len(valid):
        status = "bad_id"
    elif None in hosts or len(hosts) < len(
        {(row["host_id"], row["host_name"]) for row in valid}
    ):
        status = "bad_host"
    else:
        status = "ok"
    return ParseResult(status, valid, len(records) - len(valid))


def parse_value(text: str, dtype: str):
    """Parse a field as the given type. Return None for null tokens; raise ValueError if invalid."""
    if text in NULL_TOKENS:
        return None
    if dtype == "string":
        return text
    text = text.strip(" ")
    if dtype == "date" and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return dt.date.fromisoformat(text)
    if (
        dtype == "double"
        and re.fullmatch(r"[-+.eE0-9]+", text)
        and math.isfinite(float(text))
    ):
        return float(text)
    limit = {"int": 2**31, "bigint": 2**63}.get(dtype, 0)
    if re.fullmatch(r"[-+]?[0-9]+", text) and -limit <= int(text) < limit:
        return int(text)
    raise ValueError(text)


def _parse_record(fields: list[str]) -> dict | None:
    padded = fields + [""] * (16 - len(fields))
    try:
        pairs = zip(padded, LISTING_TYPES.items(), strict=True)
        return {name: parse_value(text, dtype) for text, (name, dtype) in pairs}
    except ValueError:
        return None
