"""Secret detection that uses nearby credential parts to confirm weak matches.

A working credential has several parts: an *identifier* such as a username, a *secret*, and often an
*endpoint*. A high-entropy string or a short password on its own is usually a false positive, so
these weak candidates are reported only if an interval join finds a complementary part nearby in the
same scope. Matches of the base patterns are always reported.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from marketflow.llm import rows
from marketflow.llm.batches import blank_non_matching, make_text_udf

BASE_KINDS = ("assign", "access", "hex")
SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


class CredentialPart(NamedTuple):
    """A matched part of a credential. For weak candidates, ``kind`` equals ``role``."""

    start: int
    end: int
    kind: str
    role: str


def _compile_ascii(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.ASCII)


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_VALUE_PATTERN = r"""([^\s"',;]+)"""
_PASSWORD_KEY_PATTERN = "(?:pass(?:word|wd|phrase)?|pwd?)"
_SERVICE_SCHEME_PATTERN = "(?:postgres(?:ql)?|mysql|mongodb|redis|amqps?|s?ftp|s3)"

# (kind, role, pattern, minimum length of the capture group)
_BASE_DETECTORS = (
    (
        "assign",
        SECRET,
        _compile_ascii(
            rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)"
        ),
        8,
    ),
    ("access", IDENTIFIER, _compile_ascii(r"(AKIA[A-Z0-9]+)"), 16),
    ("hex", SECRET, _compile_ascii(r"([0-9a-f]{32,})"), 32),
)

# (role, pattern) for weak candidates. The capture group holds the candidate.
_WEAK_DETECTORS = (
    (
        IDENTIFIER,
        _compile_ascii(
            r"(?i)(?<![a-z])(?:user(?:[_ ]?(?:name|id))?|login|uid|account(?:_?(?:name|sid))?"
            rf"|(?:client|app|tenant|key)_?id){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}"
        ),
    ),
    (IDENTIFIER, _compile_ascii(r"\b(ASIA[A-Z0-9]{16})\b")),
    (IDENTIFIER, _compile_ascii(r"://([^\s/:@]+):[^\s/@]+@")),
    (
        SECRET,
        _compile_ascii(
            rf"(?i)(?:(?<![a-z]){_PASSWORD_KEY_PATTERN}|secret|token|key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}"
        ),
    ),
    (SECRET, _compile_ascii(r"://[^\s/:@]+:([^\s/@]+)@")),
    (ENDPOINT, _compile_ascii(r"://[^\s/:@]+:[^\s/@]+@([\w.-]+(?::\d+)?)")),
    (
        ENDPOINT,
        _compile_ascii(rf"\b({_SERVICE_SCHEME_PATTERN}://[\w./-]++)(?!:[^\s/@]+@)"),
    ),
    (
        ENDPOINT,
        _compile_ascii(
            rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint|ur[li]){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}"
        ),
    ),
)
_OPAQUE_TOKEN_PATTERN = _compile_ascii(r"[A-Za-z0-9+/_-]{24,}={0,2}")
_MIN_ENTROPY_BITS = 4.0
_PLACEHOLDER_PATTERN = _compile_ascii(
    r"(?i)[<{$%].*|\*+|x+|\.+|none|null|true|false|your[_-].*|changeme"
)

# A scope ends at a blank line, a section header, a horizontal rule or a code fence.
_SCOPE_BREAK_PATTERN = _compile_ascii(r"\n[ \t\r]*(?=\n|\[[\w .-]+\]|---|```)")
# Any text with a reportable span matches this, so one fast pass filters out most texts.
_PREFILTER_PATTERN = r"[:=]|AKIA|[A-Za-z0-9+/_-]{24}"


def find_secrets(docs: DataFrame, reach: int = 300) -> DataFrame:
    """Add ``secrets``, the spans found in ``text``: ``kind``, ``start`` and ``end`` in code points.

    The kinds ``assign`` (a value of 8 or more characters assigned to a password, secret, token or
    API key), ``access`` (an access key id) and ``hex`` (32 or more hex digits) are always reported.
    The kinds ``secret``, ``identifier`` and ``endpoint`` are weak: a secret requires one of the
    other two, and those require a secret, within ``reach`` characters in the same scope.

    Spans are sorted by start, then by kind in the order listed above. Spans of different base kinds
    may overlap.

    Each row, including duplicates, is scanned independently on its full text. Null or empty text
    has no spans. Empty input gives empty output. Other columns pass through unless their names
    collide with an output column.
    """
    scan_udf = make_text_udf(partial(_scan_batch, reach=reach), rows.SPANS_SCHEMA)
    return docs.withColumn("secrets", scan_udf(rows.sanitize_text()))


def _scan_batch(texts: pa.Array, reach: int) -> list[list[tuple]]:
    candidate_texts = blank_non_matching(texts, _PREFILTER_PATTERN)
    return [find_secret_spans(text, reach) if text else [] for text in candidate_texts]


def find_secret_spans(text: str, reach: int) -> list[tuple[str, int, int]]:
    """Return the spans that :func:`find_secrets` reports for a single text."""
    base_parts = [
        CredentialPart(*match.span(), kind, role)
        for kind, role, pattern, min_length in _BASE_DETECTORS
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    keyword_parts = _drop_overlapping(set(_find_keyword_candidates(text)), base_parts)
    weak_parts = keyword_parts + _drop_overlapping(
        set(_find_high_entropy_candidates(text)), base_parts + keyword_parts
    )

    scope_bounds = [
        0,
        *(match.end() for match in _SCOPE_BREAK_PATTERN.finditer(text)),
        len(text),
    ]
    secrets = _IntervalIndex(
        [part for part in base_parts + weak_parts if part.role == SECRET]
    )
    non_secrets = _IntervalIndex(
        [part for part in base_parts + weak_parts if part.role != SECRET]
    )

    def has_nearby_complement(part: CredentialPart) -> bool:
        scope_idx = bisect_right(scope_bounds, part.start)
        start = max(part.start - reach - 1, scope_bounds[scope_idx - 1])
        end = min(part.end + reach + 1, scope_bounds[scope_idx])
        return (non_secrets if part.role == SECRET else secrets).touch(start, end)

    kind_order = (*BASE_KINDS, SECRET, IDENTIFIER, ENDPOINT)
    findings = [*base_parts, *filter(has_nearby_complement, weak_parts)]
    findings.sort(key=lambda part: (part.start, kind_order.index(part.kind), part.end))
    return [(part.kind, part.start, part.end) for part in findings]


class _IntervalIndex:
    """The sorted build side of an interval join. Binary search probes avoid enumerating pairs."""

    def __init__(self, parts: list[CredentialPart]):
        sorted_parts = sorted(parts)
        self.starts = [part.start for part in sorted_parts]
        self.furthest_end = [0, *accumulate((part.end for part in sorted_parts), max)]

    def touch(self, start: int, end: int) -> bool:
        """Return whether any interval overlaps ``[start, end)``."""
        return self.furthest_end[bisect_right(self.starts, end - 1)] > start


def _drop_overlapping(
    candidates: set[CredentialPart], existing_parts: list[CredentialPart]
) -> list[CredentialPart]:
    """Return the candidates that do not overlap any existing part."""
    index = _IntervalIndex(existing_parts)
    return [part for part in candidates if not index.touch(part.start, part.end)]


def _find_keyword_candidates(text: str) -> Iterator[CredentialPart]:
    for role, pattern in _WEAK_DETECTORS:
        for match in pattern.finditer(text):
            if not _PLACEHOLDER_PATTERN.fullmatch(match[1]):
                yield CredentialPart(*match.span(1), role, role)


def _find_high_entropy_candidates(text: str) -> Iterator[CredentialPart]:
    """Yield long tokens with high Shannon entropy that mix digits, lowercase and uppercase."""
    for match in _OPAQUE_TOKEN_PATTERN.finditer(text):
        char_counts = Counter(match[0])
        probabilities = [count / len(match[0]) for count in char_counts.values()]
        has_mixed_chars = all(
            any(map(predicate, char_counts))
            for predicate in (str.isdigit, str.islower, str.isupper)
        )
        if (
            has_mixed_chars
            and -sum(p * math.log2(p) for p in probabilities) >= _MIN_ENTROPY_BITS
        ):
            yield CredentialPart(*match.span(), SECRET, SECRET)
