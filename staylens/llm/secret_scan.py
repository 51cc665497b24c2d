"""Credential detection using regex patterns and assignment analysis.

Three patterns produce the *base* spans. Each text is also lexed into assignments, with constant
propagation between variables. An assignment's score is the sensitivity of its target name times the
plausibility of its value. If the score meets the threshold, every literal that contributed to the
value is reported, regardless of its location or the variable it was first assigned to.
"""

import math
import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple, Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.assignments import read_assignments
from staylens.llm.columns import map_text_chunks, unique_column_name, sanitized_text

MIN_SCORE = 0.5

# Maps each base kind to (regex, capture group, minimum length of that group).
BASE_KINDS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
KINDS = (*BASE_KINDS, "literal")

# Sensitivity weights, matched against the snake_case name. The first match takes precedence.
_SENSITIVE_NAMES = {
    r"pass(word|wd|_?phrase)|secret|credential|(api|private|access|signing|encryption)_?key": 1.0,
    r"(^|_)(token|pwd|pass|bearer)(_|\d|$)|(auth|access|refresh)token": 0.9,
    r"(^|_)(auth|authorization|dsn)(_|$)|connection_?string|(license|master|session)_?key": 0.7,
}
# Prefilter: every name above contains one of these, so texts without a match can only score 0.
_SENSITIVE_HINT = r"(?i)pass|secret|credential|key|token|pwd|bearer|auth|dsn|connection"
# Name suffixes that indicate metadata about a secret rather than the secret itself.
_SECRET_METADATA_PATTERN = (
    r"_(file|path|dir|url|uri|name|type|kind|length|size|count|limit|label|field|prompt|hint"
    r"|header|env|var|policy|pattern|method|expiry|timeout)$"
)
# Placeholder values used instead of a real secret.
_PLACEHOLDER = (
    r"(?i)^(?:[$%{<].*[})>%]|\$\w+|[x*.#0_-]+|change_?me|(?:your|my)[_ -].*|example|placeholder"
    r"|redacted|required|optional|undefined|password|secret|string|(?:process\.env|os\.environ).*)$"
)
_PLAIN_WORD = r"(?:[^\W\d]|[.-])++[.:!?]*+"

_SECRETS_SCHEMA = (
    "array<struct<start int, end int, kind string, target string, score double>>"
)
_SECRET_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "target": pa.string(),
        "score": pa.float64(),
    }
)


class _ValueStats(NamedTuple):
    """Fixed-size statistics for scoring a value, mergeable across its literals."""

    length: float
    gaps: float
    byte_set: int
    quoted: bool
    plain_word: bool
    placeholder: bool

    @classmethod
    def of(cls, literal: str, quoted: bool) -> Self:
        return cls(
            float(len(literal)),
            float(len(re.findall(r"\s+", literal, re.ASCII))),
            sum(1 << byte for byte in set(literal.encode())),
            quoted,
            bool(re.fullmatch(_PLAIN_WORD, literal)),
            bool(re.match(_PLACEHOLDER, literal)),
        )

    def joined(self, other: Self) -> Self:
        return _ValueStats(
            self.length + other.length,
            self.gaps + other.gaps,
            self.byte_set | other.byte_set,
            self.quoted and other.quoted,
            self.plain_word and other.plain_word,
            self.placeholder and other.placeholder,
        )

    def plausibility(self) -> float:
        if self.length < 6 or self.placeholder:
            return 0.0
        # Unquoted plain words are likely prose or identifiers defined elsewhere.
        if self.plain_word and not self.quoted:
            return 0.3
        alphabet_size = self.byte_set.bit_count()
        if self.gaps > 1 or alphabet_size == 1:
            return 0.4
        return min(0.4 + self.length * math.log2(alphabet_size) / 100, 1.0)


def find_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add `secrets`, an array of structs with `start`, `end`, `kind`, `target` and `score`.

    Spans are sorted by start, then kind. Offsets are in code points and `end` is exclusive. A base
    span covers a full regex match and has a null `target` and a score of 1. Matches of each kind
    are leftmost and non-overlapping, and those below the minimum length are dropped. A literal is
    reported once, with its highest-scoring target, even if it falls inside a base span. Texts
    without secrets, including empty texts, get an empty array.
    """
    spans_col = unique_column_name(docs, "spans")

    def is_first_occurrence(span: Column, index: Column) -> Column:
        return ~_place(span).eqNullSafe(_place(F.get(spans_col, index - 1)))

    def meets_threshold(span: Column) -> Column:
        return (span["kind"] != "literal") | (span["score"] >= min_score)

    return (
        docs.withColumn(
            spans_col, _sort_spans(map_text_chunks(_scan_chunk, _SECRETS_SCHEMA))
        )
        .withColumn(
            "secrets",
            F.filter(F.filter(spans_col, is_first_occurrence), meets_threshold),
        )
        .drop(spans_col)
    )


def format_spans(secrets: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end`."""
    parts = F.transform(
        secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")


def redacted_text(mask: str = "[SECRET]") -> Column:
    """Return the text with each span in `secrets` replaced by `mask`, merging overlaps."""

    def redact(text: str, secrets: list) -> str:
        parts, cursor = [], 0
        for start, end, *_ in secrets:
            if start >= cursor:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    return F.udf(redact, "string", useArrow=True)(sanitized_text(), "secrets")


def _place(span: Column) -> Column:
    kind_rank = F.array_position(F.lit(list(KINDS)), span["kind"])
    return F.struct(
        span["start"].alias("start"), kind_rank.alias("kind"), span["end"].alias("end")
    )


def _sort_spans(spans: Column) -> Column:
    """Sort spans by start, kind and end, breaking ties by descending score."""
    keyed_spans = F.transform(
        spans, lambda s: F.struct(_place(s), -s["score"], s.alias("span"))
    )
    return F.sort_array(keyed_spans)["span"]


def _scan_chunk(texts: pa.StringArray) -> pa.ListArray:
    def find_matching_texts(pattern: str) -> list[tuple[int, str]]:
        row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
        return list(zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist()))

    spans = [[] for _ in range(len(texts))]
    for kind, (pattern, group, min_length) in BASE_KINDS.items():
        for row, text in find_matching_texts(pattern):
            for match in re.finditer(pattern, text, re.ASCII):
                if len(match[group]) >= min_length:
                    spans[row].append((*match.span(), kind, None, 1.0))
    for row, text in find_matching_texts(_SENSITIVE_HINT):
        spans[row] += _score_literals(text)
    return pa.array(spans, pa.list_(_SECRET_ARROW_TYPE))


def _score_literals(text: str) -> Iterator[tuple[int, int, str, str, float]]:
    """Score literals by propagating value stats forward, then best scores back to their sources."""
    assignments = read_assignments(text)
    stats = []
    best_scores = []
    for name, literals, sources in assignments:
        parts = [
            _ValueStats.of(text[start:end], quoted) for start, end, quoted in literals
        ]
        stats.append(
            reduce(_ValueStats.joined, parts + [stats[source] for source in sources])
        )
        best_scores.append(
            (_score_name_sensitivity(name) * stats[-1].plausibility(), name)
        )
    for _, literals, sources in reversed(assignments):
        score, target = best_scores.pop()
        if score > 0:
            for source in sources:
                best_scores[source] = max(best_scores[source], (score, target))
            yield from (
                (start, end, "literal", target, score) for start, end, _ in literals
            )


def _score_name_sensitivity(name: str) -> float:
    snake_name = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|[.-]", "_", name).lower()
    if re.search(_SECRET_METADATA_PATTERN, snake_name):
        return 0.0
    weights = (
        weight
        for regex, weight in _SENSITIVE_NAMES.items()
        if re.search(regex, snake_name)
    )
    return next(weights, 0.0)
