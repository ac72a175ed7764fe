"""Test field cleaning and numeric functions against their Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cytoloom.functions.fields import clean_text, is_blank, parse_integer
from cytoloom.functions.numeric import percentage, round_half_even
from tests.awkward import BLANKS, NON_INTEGERS, EDGE_CASE_INTEGERS

INT64_BOUNDARY_VALUES = [
    str(number) for number in (2**63 - 1, 2**63, -(2**63), -(2**63) - 1)
] + ["0" * 40 + "7"]
UNICODE_PADDED_FIELDS = [
    text
    for code_point in range(0x3100)
    for text in (f"{chr(code_point)}7", f"7{chr(code_point)}", chr(code_point))
]


def reference_parse_field(field: str | None) -> tuple:
    text = (field or "").strip()
    is_integer = re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
    return text or None, not text, int(text) if is_integer else None


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text("0123456789+-. \t\n\xa0\x1f\x00e٣~", max_size=6),
        min_size=100,
        max_size=200,
    )
)
@example([*BLANKS, *NON_INTEGERS, *EDGE_CASE_INTEGERS, *INT64_BOUNDARY_VALUES])
@example(UNICODE_PADDED_FIELDS)
def test_field_parsing_matches_python_reference(spark, fields):
    df = spark.createDataFrame(
        pa.table({"field": pa.array(fields, pa.string())})
    ).repartition(1)
    for field, *actual in df.select(
        "field", clean_text("field"), is_blank("field"), parse_integer("field")
    ).collect():
        assert tuple(actual) == reference_parse_field(field), repr(field)


def test_rounding_matches_numpy_on_halfway_values(spark):
    values = (np.arange(10_000) + 0.5) / 1000
    rounded_df = spark.createDataFrame(pa.table({"value": values})).select(
        round_half_even("value", 3)
    )
    assert rounded_df.toArrow()["value"].to_pylist() == values.round(3).tolist()


def test_percentage_divides_first_and_is_null_for_zero_total(spark):
    df = spark.createDataFrame(pa.table({"count": [1, 0, 5], "total": [3, 0, 0]}))
    assert [row[0] for row in df.select(percentage("count", "total")).collect()] == [
        1 / 3 * 100,
        None,
        None,
    ]
    assert 1 / 3 * 100 != 100 * 1 / 3
