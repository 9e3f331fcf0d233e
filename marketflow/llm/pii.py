"""PII detection and redaction using regex patterns supplemented by a skip-chain CRF."""

import re
from bisect import bisect_left
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from marketflow.llm import rows
from marketflow.llm.batches import merge_ranges, blank_non_matching, make_text_udf
from marketflow.llm.pii_tagger import EntityTagger

_MAX_SAMPLE_CHARS = 1500


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    """Return whether the text has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(text)[::-1]
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


# Regex and match validator for each PII kind. To avoid rescanning a long run of characters from
# every offset, the email pattern also consumes runs that are not addresses, and the IP pattern
# only matches from the first digit of a number.
_BASE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda text: "@" in text,
    ),
    "ip": (r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}
BASE_KINDS = tuple(_BASE_DETECTORS)


def fit_tagger(docs: DataFrame, sample_size: int = 500, seed: int = 0) -> EntityTagger:
    """Fit the tagger on at most ``sample_size`` documents of up to 1,500 characters.

    The sample represents the corpus's non-PII text, so documents containing "@" or three
    consecutive digits are excluded.
    """
    sample = rows.bounded_sample(docs, "text", sample_size, _MAX_SAMPLE_CHARS)
    return EntityTagger.fit(
        [text for text in sample if not re.search(r"@|\d{3}", text)], seed=seed
    )


def find_pii(docs: DataFrame, tagger: EntityTagger) -> DataFrame:
    """Add a ``pii`` column of spans in ``text``: ``kind``, ``start`` and ``end`` in code points.

    Regexes detect ``email``, ``ip``, ``card`` and ``phone``. The tagger adds ``address``,
    ``number`` and ``person`` spans that the regex matches do not already cover. Spans are sorted
    by kind in the order above, then by start. Spans of different kinds may overlap.

    Each row, including duplicates, is processed independently using its full text. Null or empty
    text yields no spans, and empty input yields an empty DataFrame. Other columns are preserved,
    but an existing ``pii`` column is overwritten.
    """
    find_spans_udf = make_text_udf(partial(_spans, tagger=tagger), rows.SPANS_SCHEMA)
    return docs.withColumn("pii", find_spans_udf(rows.sanitize_text()))


def redact_pii(docs: DataFrame, tagger: EntityTagger) -> DataFrame:
    """Replace each :func:`find_pii` span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null text stays null. All rows
    and all other columns are preserved.
    """

    def redact(texts: pa.Array, null_mask: pa.Array) -> list[str | None]:
        records = zip(texts.to_pylist(), _spans(texts, tagger), null_mask.to_pylist())
        return [
            None if is_null else _redact_spans(text, spans)
            for text, spans, is_null in records
        ]

    redacted_text = make_text_udf(redact, "string")(
        rows.sanitize_text(), docs["text"].isNull()
    )
    return docs.withColumn("text", redacted_text)


def _spans(texts: pa.Array, tagger: EntityTagger) -> list[list[tuple[str, int, int]]]:
    spans_by_doc = []
    for text, tagged_spans in zip(
        blank_non_matching(texts, "[0-9@]"), tagger.spans(texts)
    ):
        base_spans = _find_base_spans(text) if text else []
        covered = [(0, 0), *merge_ranges(span[1:] for span in base_spans)]
        covered_ends = (
            covered[bisect_left(covered, (start + 1,)) - 1][1]
            for _, start, _ in tagged_spans
        )
        extra_spans = [
            span for span, end in zip(tagged_spans, covered_ends) if end < span[2]
        ]
        spans_by_doc.append(base_spans + sorted(extra_spans))
    return spans_by_doc


def _find_base_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _BASE_DETECTORS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def _redact_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    segments, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            segments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
