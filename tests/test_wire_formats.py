"""Tests for binary encoding, number formatting, names and headers, with Python as the reference."""

import math
import random
import struct
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
import pytest

from marketflow.functions import binary, text
from marketflow.functions.headers import get_first_header
from marketflow.sources.schemas import HEADERS


def generate_finite_doubles():
    rng = random.Random(3)
    powers = [2.0**exponent for exponent in range(-1074, 1024)]
    power_neighbors = [
        math.nextafter(power, direction)
        for power in powers
        for direction in (0, math.inf)
    ]
    random_doubles = [struct.unpack(">d", rng.randbytes(8))[0] for _ in range(3000)]
    amounts = [
        round(10 ** rng.uniform(-4, 18), rng.randint(0, 17)) for _ in range(6000)
    ]
    edge_cases = [
        0.0,
        470.0,
        0.001,
        0.00099,
        9999999.99,
        1e7,
        1.25e7,
        1.005,
        0.995,
        0.005,
        2e23,
        1e23,
    ]
    values = [*powers, *power_neighbors, *random_doubles, *amounts, *edge_cases]
    return [
        signed for value in values if math.isfinite(value) for signed in (value, -value)
    ]


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies column functions in sequence to a list of values."""

    def apply(values, *functions):
        df = spark.createDataFrame(pa.table({"x": values}))
        for function in functions:
            df = df.select(function("x").alias("x"))
        return df.toArrow()["x"].to_pylist()

    return apply


def test_int32_is_big_endian_twos_complement(evaluate):
    values = [0, 1, -1, 1_000_000, 2**31 - 1, -(2**31)]
    payloads = [struct.pack(">i", value) for value in values]
    assert evaluate([*values, None], binary.encode_int32) == [*payloads, None]
    assert evaluate(payloads, binary.decode_int32) == values
    assert evaluate([None, b"", b"abc", b"abcde"], binary.decode_int32) == [None] * 4


def test_float64_round_trip_is_bit_exact(evaluate):
    values = [*generate_finite_doubles(), math.inf, -math.inf, math.nan]
    payloads = [struct.pack(">d", value) for value in values]
    assert evaluate([*values, None], binary.encode_float64) == [*payloads, None]

    decode_steps = (binary.payload_bits, binary.float64_from_bits)
    assert list(map(repr, evaluate(payloads, *decode_steps))) == list(map(repr, values))
    assert evaluate([None, b"", b"1234567", b"123456789"], *decode_steps) == [None] * 4


def test_shortest_decimal_switches_to_scientific_notation_at_thresholds(evaluate):
    values = [470.0, 0.0, -0.001, 0.00099, 9999999.99, 1e7, -1.25e7, 2e23, 1e-100, None]
    assert evaluate(values, text.shortest_decimal) == [
        *["470.0", "0.0", "-0.001", "9.9E-4", "9999999.99"],
        *["1.0E7", "-1.25E7", "2.0E23", "1.0E-100", None],
    ]


def test_shortest_decimal_is_minimal_round_trip_representation(evaluate):
    # The format always emits at least two digits, one more than the smallest subnormals need.
    values = [value for value in generate_finite_doubles() if abs(value) > 1e-320]
    formatted_values = evaluate(values, text.shortest_decimal)
    assert [Decimal(formatted) for formatted in formatted_values] == [
        Decimal(repr(value)) for value in values
    ]


def test_two_decimals_rounds_shortest_representation_half_away_from_zero(evaluate):
    values = generate_finite_doubles()
    decimal_context = Context(prec=400, rounding=ROUND_HALF_UP)
    expected = [
        f"{decimal_context.quantize(Decimal(repr(value)), Decimal('0.01')):f}"
        for value in values
    ]
    assert evaluate(values, text.two_decimals) == expected

    special_values = evaluate([math.nan, math.inf, -math.inf, None], text.two_decimals)
    assert special_values == ["NaN", "Infinity", "-Infinity", None]


def test_topic_name_replaces_each_invalid_code_point_with_one_underscore(evaluate):
    assert evaluate(["A&B Inc.", " é🌲-_9"], text.topic_name) == ["A_B_Inc.", "___-_9"]


def test_folder_name_is_safe_and_unique_per_topic(evaluate):
    topics = ["t-indexes", "", "a/b", "a b", "ü", "x" * 300, "x" * 301, "a._COPYING_"]
    names = evaluate(topics, text.folder_name)
    assert set(names) & set(topics) == {"t-indexes"}
    assert len(set(names)) == len(names)
    assert all(
        name.isascii() and "/" not in name and 0 < len(name) < 250 for name in names
    )


def test_get_first_header_returns_first_exact_match_even_if_null(spark):
    header_lists = [
        None,
        [],
        [("id", b"a")],
        [(None, b"a"), ("ID", b"b"), ("ID", b"c")],
    ]
    header_lists += [[("ID", None), ("ID", b"c")], [None, ("ID", b"")]]
    df = spark.createDataFrame(
        [(headers,) for headers in header_lists], f"headers {HEADERS}"
    )
    actual = [value for (value,) in df.select(get_first_header("ID")).collect()]
    assert actual == [None, None, None, "b", None, ""]
