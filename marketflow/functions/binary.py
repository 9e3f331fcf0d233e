"""Encode and decode big-endian log payloads: four-byte integers and eight-byte IEEE 754 doubles.

Each function takes a column name.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_IMPLICIT_BIT = 1 << 52


def encode_int32(value: str) -> Column:
    """Encode an integer as four bytes in two's complement, preserving nulls."""
    return expr(f"unhex(lpad(hex(bigint({value}) & 4294967295), 8, '0'))")


def decode_int32(payload: str) -> Column:
    """Decode a four-byte payload as a signed integer. Return null for any other payload."""
    unsigned = f"bigint(conv(hex({payload}), 16, 10))"
    signed = f"int(shiftright(shiftleft({unsigned}, 32), 32))"
    return expr(f"CASE WHEN length({payload}) = 4 THEN {signed} END")


def encode_float64(value: str) -> Column:
    """Encode a double as its exact eight-byte bit pattern, preserving nulls."""
    bits = f"bigint(reflect('java.lang.Double', 'doubleToLongBits', {value}))"
    return expr(
        f"CASE WHEN {value} IS NOT NULL THEN unhex(lpad(hex({bits}), 16, '0')) END"
    )


def payload_bits(payload: str) -> Column:
    """Decode an eight-byte payload as a 64-bit integer. Return null for any other payload."""
    return expr(
        f"CASE WHEN length({payload}) = 8 THEN bigint(conv(hex({payload}), 16, -10)) END"
    )


def float64_from_bits(bits: str) -> Column:
    """Reinterpret the bit pattern in a :func:`payload_bits` column as a double.

    Uses exact arithmetic because Spark cannot push predicates down past a Java reflection call.
    """
    exponent = f"(shiftright({bits}, 52) & 2047)"
    fraction = f"({bits} & {_IMPLICIT_BIT - 1})"
    return expr(f"""
        if({bits} < 0, -1, 1) * CASE {exponent}
            WHEN 2047 THEN if({fraction} = 0, double('Infinity'), double('NaN'))
            WHEN 0 THEN {fraction} * pow(2, -1074)
            ELSE ({fraction} + {_IMPLICIT_BIT}) * pow(2, {exponent} - 1075) END""")
