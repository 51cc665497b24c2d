"""Sliding-window SimHash fingerprints and Hamming-distance blocking in pure Spark SQL.

Bit `i` of a fingerprint is the majority vote of bit `i` across a window's feature hashes
(Charikar, "Similarity estimation techniques from rounding algorithms", 2002). All 64 bit positions
are counted in parallel with bit-sliced counters: each binary digit of the count is a column,
updated by full adders built from bitwise operations. A wider window reuses the count of the
narrower window with the same start offset.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 4
_BLOCK_BITS = 64 // BLOCKS


def window_fingerprints(df: DataFrame, widths: Sequence[int], stride: int) -> DataFrame:
    """Return one row per window of the `features` array, with `start`, `width` and `fingerprint`.

    Windows start at every multiple of `stride`, with one for each width that fits in the array.
    `widths` must be odd and in ascending order.
    """
    last_start = f"greatest(size(features) - {widths[0]}, 0)"
    df = df.withColumn("start", F.expr(f"explode(sequence(0, {last_start}, {stride}))"))
    circuit = _Circuit()
    count_bits, fingerprints = [], []
    for prev_width, width in zip([0, *widths], widths):
        # An adder repeats these expressions, so Spark's codegen extracts each into its own method.
        # That keeps the loop over windows under the JVM's 8,000-byte JIT compilation limit.
        votes = [
            f"coalesce(get(features, start + {i}), 0L)"
            for i in range(prev_width, width)
        ]
        count_bits = circuit.add(votes, count_bits, width)
        fingerprints.append(_count_at_least_sql(count_bits, width // 2 + 1))
    stack_args = ", ".join(
        f"{width}, {bits}" for width, bits in zip(widths, fingerprints)
    )
    return (
        circuit.apply(df)
        .selectExpr(
            *df.columns, f"stack({len(widths)}, {stack_args}) AS (width, fingerprint)"
        )
        .where("start + width <= size(features)")
    )


def block_keys() -> Column:
    """Generate one row per block of `fingerprint`, holding a blocking key scoped to `width`."""
    keys = (
        f"(bigint(width * {BLOCKS} + {block}) << {_BLOCK_BITS})"
        f" | ((fingerprint >>> {block * _BLOCK_BITS}) & {(1 << _BLOCK_BITS) - 1})"
        for block in range(BLOCKS)
    )
    return F.expr(f"stack({BLOCKS}, {', '.join(keys)})")


def block_error_masks(radius: int) -> list[int]:
    """Return the XOR masks to probe for matches within Hamming distance `radius`.

    Any two fingerprints within that distance differ by one of these masks in at least one block.
    """
    return [
        sum(1 << bit for bit in bits)
        for n_flipped in range(radius // BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), n_flipped)
    ]


class _Circuit:
    """A DAG of named SQL expressions, layered so that shared subexpressions are computed once."""

    def __init__(self):
        self._depth: dict[str, int] = {}
        self._layers: dict[int, list[str]] = defaultdict(list)

    def wire(self, expression: str, *inputs: str) -> str:
        """Register an expression as a wire (an intermediate column) and return its name.

        `inputs` are its dependencies: other wires or expressions over the input columns.
        """
        name = f"wire_{len(self._depth)}"
        self._depth[name] = 1 + max(
            self._depth.get(dependency, 0) for dependency in inputs
        )
        self._layers[self._depth[name]].append(f"{expression} AS {name}")
        return name

    def add(self, votes: list[str], count_bits: list[str], max_count: int) -> list[str]:
        """Add `votes` to a bit-sliced count and return the sum's bits, least significant first.

        The sum must not exceed `max_count`.
        """
        sum_bits = []
        for position in range(max_count.bit_length()):
            addends = votes + count_bits[position : position + 1]
            votes = []
            while len(addends) > 1:
                inputs, addends = addends[:3], addends[3:]
                a, b, *carry_in = inputs
                carry_out = f"{a} & {b}" + "".join(
                    f" | {c} & ({a} | {b})" for c in carry_in
                )
                addends.append(self.wire(" ^ ".join(inputs), *inputs))
                votes.append(self.wire(carry_out, *inputs))
            sum_bits += addends
        return sum_bits

    def apply(self, df: DataFrame) -> DataFrame:
        """Add every registered expression as a column, in dependency order."""
        for depth in sorted(self._layers):
            df = df.selectExpr("*", *self._layers[depth])
        return df


def _count_at_least_sql(count_bits: list[str], threshold: int) -> str:
    """Build a SQL bitmask of the positions whose count is at least `threshold`.

    `count_bits` holds the bit-sliced count, least significant bit first.
    """
    mask_sql = "-1L"
    for position, bit in enumerate(count_bits):
        mask_sql = f"({bit} {'&' if threshold >> position & 1 else '|'} {mask_sql})"
    return mask_sql
