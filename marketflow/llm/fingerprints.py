"""Additive document fingerprints: a homomorphic hash of the multiset of paragraphs.

Each paragraph is hashed into a wide vector, and a fingerprint is the lane-wise sum of those vectors
modulo 2^32 (Bellare and Micciancio, "A new paradigm for collision-free hashing", 1997). As a
result, fingerprints are independent of paragraph order, can be updated incrementally without
rereading the text, and can be summed across documents to fingerprint a collection.

A paragraph's 64 lanes are the bytes of its SHA-512, centred on zero. The values are small enough
for the sums to preserve vector geometry, so a fingerprint also serves as a sketch for
:func:`fingerprint_similarity`. It detects accidental changes but does not resist deliberately
constructed collisions.

Only built-in column expressions are used, so there are no shuffles or Python UDFs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    call_function,
    coalesce,
    conv,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sha2,
    shiftright,
    split,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

from marketflow.llm import rows

LANES = 64
_MODULUS = 1 << 32


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add the :func:`fingerprint` of the full ``text``; null or empty text yields the zero vector.

    Each row, including duplicates, is hashed on its text alone, so equal texts have equal
    fingerprints. Empty input produces empty output. Other columns pass through; an existing
    ``fingerprint`` is replaced.
    """
    return docs.withColumn("fingerprint", fingerprint(rows.sanitize_text()))


def fingerprint(text: Column) -> Column:
    """Compute a text's fingerprint. Each non-empty line is a paragraph, including duplicates.

    Null or empty text yields the zero vector.
    """
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: sha2(paragraph, 512))

    def split_digest(digest: Column) -> Column:
        starts = lit(list(range(1, 2 * LANES, 8)))
        chunks = transform(
            starts, lambda start: conv(substring(digest, start, 8), 16, 10)
        )
        return chunks.cast("array<long>")

    def add_paragraph(sums: Column, chunks: Column) -> Column:
        def add_byte(lane_sum: Column, lane: Column) -> Column:
            shifted = call_function(
                "shiftright", chunks[shiftright(lane, 2)], 24 - lane % 4 * 8
            )
            return lane_sum + shifted.bitwiseAND(255) * 2 - 255

        return transform(sums, add_byte)

    zero = array_repeat(lit(0).cast("long"), LANES)
    return transform(
        aggregate(transform(digests, split_digest), zero, add_paragraph), _wrap_to_int32
    )


def insert(current: Column, paragraphs: Column) -> Column:
    """Return the updated fingerprint after adding ``paragraphs`` to the document."""
    return zip_with(
        current,
        fingerprint(paragraphs),
        lambda a, b: _wrap_to_int32(a.cast("long") + b),
    )


def delete(current: Column, paragraphs: Column) -> Column:
    """Return the updated fingerprint after removing ``paragraphs`` from the document."""
    return zip_with(
        current,
        fingerprint(paragraphs),
        lambda a, b: _wrap_to_int32(a.cast("long") - b),
    )


def total(fingerprints: Column) -> Column:
    """Aggregate a group's fingerprints, independent of how its paragraphs are split across rows."""
    sums = [F.sum(fingerprints[lane].cast("decimal(20,0)")) for lane in range(LANES)]
    return transform(array(*sums), lambda lane: _wrap_to_int32(coalesce(lane, lit(0))))


def fingerprint_similarity(a: Column, b: Column) -> Column:
    """Estimate the fraction of shared paragraphs (0 to 1) to within about 0.1; return 1 if equal."""

    def sum_lanes(term_fn) -> Column:
        terms = zip_with(a, b, lambda x, y: term_fn(x.cast("double"), y))
        return aggregate(terms, lit(0.0), lambda acc, value: acc + value)

    dot_product = greatest(sum_lanes(lambda x, y: x * y), lit(0.0))
    squared_distance = sum_lanes(lambda x, y: (x - y) * (x - y))
    # Tanimoto coefficient, dot_product / (dot_product + squared_distance), rearranged so that each
    # sum is evaluated only once.
    similarity = coalesce(1 / (1 + try_divide(squared_distance, dot_product)), lit(0.0))
    return when(a == b, 1.0).otherwise(similarity)


def to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a hex string with eight digits per lane."""
    digits = transform(
        lanes, lambda lane: lpad(F.hex(pmod(lane, lit(_MODULUS))), 8, "0")
    )
    return lower(array_join(digits, ""))


def _wrap_to_int32(value: Column) -> Column:
    """Reduce a value modulo 2^32 to a signed 32-bit integer."""
    return (pmod(value + _MODULUS // 2, lit(_MODULUS)) - _MODULUS // 2).cast("int")
