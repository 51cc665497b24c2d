import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens.functions import casts, numbers, text
from tests import odd_rows
from tests.compare import assert_same_rows
from tests.plain_exports import parse_value
from tests.samples import make_dataframe


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.floats(-1e9, 1e9), min_size=50),
    st.sampled_from([0.007, 0.01, 1.0, 1e-5]),
)
def test_bin_index_is_floor_division(spark, values, width):
    values = [
        *values,
        *(step / 1000 for step in range(40_000, 41_000)),
        -0.007,
        -1e-300,
    ]
    df = make_dataframe(spark, zip(values), "value double")
    expected = [(int(value // width),) for value in values]
    assert_same_rows(
        df.select(numbers.bin_index("value", width)), expected, ordered=True
    )


def test_indexes_are_null_for_non_finite_values_and_saturate_on_overflow(spark):
    df = make_dataframe(
        spark, zip([None, math.nan, -math.inf, 1e308, -1e308]), "value double"
    )
    indexes_df = df.select(
        numbers.bin_index("value", 0.007), numbers.bucket_index("value", 0.007)
    )
    expected = [(index, index) for index in (None, None, None, 2**62, -(2**62))]
    assert_same_rows(indexes_df, expected, ordered=True)


def test_rescale_and_clamp_preserve_nulls_and_handle_zero_width_range(spark):
    rows = [(5, 0, 10), (3, 3, 3), (None, 3, 3), (None, 0, 1), (20, 0, 10)]
    columns = [F.col(name) for name in "abc"]
    df = make_dataframe(spark, rows, "a double, b double, c double")
    result_df = df.select(numbers.rescale(*columns, 1, 10), numbers.clamp(*columns))
    assert_same_rows(
        result_df,
        [(5.5, 5), (1, 3), (None, None), (None, None), (19, 10)],
        ordered=True,
    )


def test_casts_match_reference_parser(spark):
    def reference_cast(value, dtype):
        try:
            return parse_value(value or "", dtype), False
        except ValueError:
            return None, True

    values = [
        *odd_rows.STAGED_VALUES,
        *casts.NULL_TOKENS,
        "0" * 40 + "1",
        "-2147483648",
        "1_0",
    ]
    df = make_dataframe(spark, zip(values), "value string")
    for dtype in ("string", "int", "bigint", "double", "date"):
        result_df = df.select(
            casts.cast_or_null("value", dtype), casts.is_invalid("value", dtype)
        )
        assert_same_rows(
            result_df, [reference_cast(value, dtype) for value in values], ordered=True
        )


def test_title_key_normalises_only_spaces_and_ascii_case(spark):
    df = make_dataframe(spark, [(" Big\tÉ Loft 🏠",), (None,)], "name string")
    assert_same_rows(df.select(text.title_key("name")), [("big\tÉloft🏠",), (None,)])


def test_spelling_key_normalises_unicode_and_preserves_accents(spark):
    labels = [" CAFE\N{COMBINING ACUTE ACCENT}   Row ", "Cafe\tRow", None]
    keys_df = make_dataframe(spark, zip(labels), "label string").select(
        text.spelling_key("label")
    )
    assert_same_rows(keys_df, [("café row",), ("cafe\trow",), (None,)])
