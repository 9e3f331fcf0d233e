"""Tag person names, street addresses and personal numbers with a skip-chain CRF.

The first pass creates a node for each token that is capitalised or contains a digit; other tokens
only provide context. Tokens with the same stem (ignoring case and a trailing "s") are linked to
their first mention by skip edges. This keeps the edge count linear in the token count and any two
mentions within two hops, so one "Dr. Okafor" disambiguates every "Okafor" in the document.

Lower-case and very short tokens mostly repeat by chance, so they are only linked in a second pass.
Its nodes are all tokens that share a stem with an entity detected in the same document. It scores
each using its context and the corpus vocabulary, adding mentions like "okafor" or a standalone "Li".
"""

import random
from dataclasses import dataclass, replace
from itertools import cycle, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from marketflow.llm.crf import Graph, SkipChainCrf
from marketflow.llm.pii_examples import (
    GIVEN_NAMES,
    LABELS,
    SURNAMES,
    TITLES,
    generate_labelled_text,
)
from marketflow.llm.words import ALPHANUMERIC_BYTE_TABLE, SPACE, Words, splitmix64

_LOWER, _CAPITALISED, _CAPITALS, _MIXED, _DIGITS = range(5)
_LONG_NUMBER_DIGITS = 12
_PADDING_VALUE = 99
_MIN_DOC_FREQUENCY = 6
_SHORT_TOKEN_BYTES = 2
# Translation table that preserves separators and maps every word byte to "a".
_PUNCTUATION_BYTE_TABLE = bytes(
    byte if ALPHANUMERIC_BYTE_TABLE[byte] == SPACE else ord("a") for byte in range(256)
)
# Lookup table for whether a UTF-8 byte pair starts with an upper-case letter.
_IS_CAPITAL = np.zeros((256, 256), bool)
_IS_CAPITAL[ord("A") : ord("Z") + 1] = True
_IS_CAPITAL[
    tuple(zip(*[c.encode() for c in map(chr, range(0x80, 0x800)) if c.isupper()]))
] = True
# Maps a two-byte UTF-8 letter to its lower-case form, if that is also two bytes long.
_CASE_FOLD_TABLE = np.stack(np.indices((256, 256), np.uint8), axis=-1)
for _letter in map(chr, range(0x80, 0x800)):
    if len(_letter.lower().encode()) == 2:
        _CASE_FOLD_TABLE[tuple(_letter.encode())] = list(_letter.lower().encode())


@dataclass(frozen=True)
class TokenGraph:
    """A graph over selected tokens, with each node's token index, document index and byte range."""

    graph: Graph
    numbers: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch of texts. Tokens with the same document and stem share a ``mentions`` key."""

    texts: pa.Array
    words: Words
    shapes: np.ndarray
    stems: np.ndarray
    mentions: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        # Replace Unicode punctuation with ASCII of the same byte length to preserve offsets.
        texts = pc.replace_substring_regex(texts, r"[\x{2000}-\x{206F}]", "'''")
        texts = pc.replace_substring_regex(texts, r"[\x{A0}-\x{BF}]", "''")
        words = Words.split(texts, ALPHANUMERIC_BYTE_TABLE)
        stems = _hash_stems(words)
        return cls(
            texts, words, _word_shapes(words), stems, stems + splitmix64(words.owners)
        )

    def conspicuous(self, common_stems: np.ndarray) -> TokenGraph:
        """Build the first-pass graph from tokens that are capitalised or contain a digit."""
        nodes = np.flatnonzero(self.shapes != _LOWER)
        # A lower-case occurrence is evidence against a name only if it is a common word.
        has_lowercase_match = pd.Series(self.mentions[nodes]).isin(
            self.mentions[self.shapes == _LOWER]
        )
        is_common = (
            has_lowercase_match & pd.Series(self.stems[nodes]).isin(common_stems)
        ).to_numpy()
        is_long = self.words.lengths()[nodes] > _SHORT_TOKEN_BYTES
        return self._linked(nodes, is_long, (self.shapes[nodes], is_common))

    def namesakes(self, labels: np.ndarray, common_stems: np.ndarray) -> TokenGraph:
        """Build the second-pass graph from entity tokens and those with the same document and stem."""
        nodes = np.flatnonzero(pd.Series(self.mentions).isin(self.mentions[labels > 0]))
        label, shape = labels[nodes], self.shapes[nodes]
        kind = (
            pd.Series(label).groupby(self.mentions[nodes]).transform("max").to_numpy()
        )
        is_common = pd.Series(self.stems[nodes]).isin(common_stems).to_numpy()
        extra_templates = (
            (label,),
            (label, kind, shape),
            (label, kind, is_common),
            (label, kind, shape, is_common),
        )
        return self._linked(nodes, label > 0, *extra_templates)

    def _linked(
        self,
        nodes: np.ndarray,
        is_anchor: np.ndarray,
        *extra_templates: tuple[np.ndarray, ...]
    ) -> TokenGraph:
        """Build chain edges between neighbours and skip edges to each stem's first anchor mention."""
        doc_indices = self.words.owners[nodes]
        ends = self.words.ends_in_text[nodes]
        starts = ends - self.words.lengths()[nodes]
        before, after = _punctuation_around(self.texts, doc_indices, starts, ends)

        gaps = starts[1:] - ends[:-1]
        separators = after[:-1]
        is_adjacent = ((gaps == 1) & np.isin(separators, list(b" -'"))) | (
            (gaps == 2) & (separators == ord(")"))
        )
        chain_sources = np.flatnonzero(is_adjacent & (np.diff(doc_indices) == 0))
        order = np.argsort(~is_anchor, kind="stable")
        mentions = self.mentions[nodes[order]]
        _, first_indices, inverse = np.unique(
            mentions, return_index=True, return_inverse=True
        )
        heads = order[first_indices[inverse]]
        skip_edges = np.stack([heads, order])[:, (heads != order) & is_anchor[heads]]
        features = _extract_features(self, nodes, before, after, extra_templates)
        graph = Graph(
            features, (np.stack([chain_sources, chain_sources + 1]), skip_edges)
        )
        return TokenGraph(graph, nodes, doc_indices, starts, ends)


@dataclass(frozen=True)
class EntityTagger:
    """A two-pass tagger with one CRF per pass, common word stems and a confidence threshold."""

    field: SkipChainCrf
    namesake_field: SkipChainCrf
    ordinary: np.ndarray
    least_belief: float = 0.8

    @classmethod
    def fit(
        cls, prose: list[str], num_examples: int = 800, seed: int = 0
    ) -> "EntityTagger":
        """Train on synthetic entities inserted into ``prose``, which is assumed to contain no PII."""
        rng = random.Random(seed)
        base_texts = list(islice(cycle(prose or [""]), num_examples))
        tokens, true_labels = _tokenize_with_labels(
            [generate_labelled_text(text, rng) for text in base_texts]
        )
        common_stems = np.unique(tokens.stems[tokens.shapes == _LOWER])
        crf = _fit_crf(tokens.conspicuous(common_stems), true_labels)
        texts = [generate_labelled_text(text, rng, casual=True) for text in base_texts]
        tokens, true_labels = _tokenize_with_labels(texts)
        predicted_labels = _predict_labels(
            crf, tokens, tokens.conspicuous(common_stems), cls.least_belief
        )
        return cls(
            crf,
            _fit_crf(tokens.namesakes(predicted_labels, common_stems), true_labels),
            common_stems,
        )

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return ordered ``(kind, start, end)`` entity spans per text, with code point offsets."""
        tokens = Tokens.of(texts)
        first_pass = _predict_labels(
            self.field, tokens, tokens.conspicuous(self.ordinary), self.least_belief
        )
        nodes = tokens.namesakes(first_pass, self.ordinary)
        second_pass = _predict_labels(
            self.namesake_field, tokens, nodes, self.least_belief
        )
        is_lower_or_short = (tokens.shapes == _LOWER) | (
            tokens.words.lengths() <= _SHORT_TOKEN_BYTES
        )
        labels = np.where(
            is_lower_or_short & (first_pass == 0), second_pass, first_pass
        )[nodes.numbers]
        left, right = nodes.graph.edges[0]
        is_start, is_end = labels > 0, labels > 0
        same_label = labels[left] == labels[right]
        is_start[right[same_label]] = is_end[left[same_label]] = False

        spans_by_doc: list[list] = [[] for _ in range(len(texts))]
        doc_indices = nodes.owners[is_start]
        byte_offsets = np.stack([nodes.starts[is_start], nodes.ends[is_end]])
        kinds = np.array(LABELS)[labels[is_start]]
        for doc_index in np.unique(doc_indices).tolist():
            doc_slice = slice(*np.searchsorted(doc_indices, [doc_index, doc_index + 1]))
            is_continuation = (
                np.frombuffer(texts[doc_index].as_buffer(), np.uint8) >> 6 == 2
            )
            char_offsets = byte_offsets[:, doc_slice] - np.searchsorted(
                np.flatnonzero(is_continuation), byte_offsets[:, doc_slice]
            )
            spans_by_doc[doc_index] = list(
                zip(kinds[doc_slice].tolist(), *char_offsets.tolist())
            )
        return spans_by_doc


def _tokenize_with_labels(
    texts: list[list[tuple[str, str]]],
) -> tuple[Tokens, np.ndarray]:
    """Tokenize texts given as ``(segment, label)`` pairs and return the tokens and their labels."""
    tokens = Tokens.of(
        pa.array(["".join(segment for segment, _ in text) for text in texts])
    )
    byte_lengths = [[len(segment.encode()) for segment, _ in text] for text in texts]
    labels = np.array([LABELS.index(label) for text in texts for _, label in text])
    doc_offsets = np.cumsum([0, *map(sum, byte_lengths)])
    ends = doc_offsets[tokens.words.owners] + tokens.words.ends_in_text
    return (
        tokens,
        labels[np.searchsorted(np.cumsum(np.concatenate(byte_lengths)), ends)],
    )


def _fit_crf(nodes: TokenGraph, true_labels: np.ndarray) -> SkipChainCrf:
    # Drop features with low document frequency so the CRF does not overfit to synthetic names.
    features = nodes.graph.features
    _, first_per_doc = np.unique(features + splitmix64(nodes.owners), return_index=True)
    unique_features, doc_frequencies = np.unique(
        features.flat[first_per_doc], return_counts=True
    )
    vocabulary = unique_features[doc_frequencies >= _MIN_DOC_FREQUENCY]
    return SkipChainCrf.fit(
        nodes.graph, vocabulary, true_labels[nodes.numbers], len(LABELS)
    )


def _predict_labels(
    crf: SkipChainCrf, tokens: Tokens, nodes: TokenGraph, min_confidence: float
) -> np.ndarray:
    """Predict token labels, using ``outside`` for low-confidence tokens and those not in the graph."""
    marginals = crf.beliefs(nodes.graph)
    labels = np.zeros(len(tokens.stems), np.int64)
    labels[nodes.numbers] = marginals.argmax(axis=0) * (
        marginals.max(axis=0) >= min_confidence
    )
    return labels


def _extract_features(
    tokens: Tokens,
    nodes: np.ndarray,
    before: np.ndarray,
    after: np.ndarray,
    extra_templates: tuple[tuple[np.ndarray, ...], ...],
) -> np.ndarray:
    """Compute hashed features from each node's token, two tokens on either side and punctuation."""
    words = tokens.words
    shapes = tokens.shapes
    stems = tokens.stems
    doc_indices = words.owners[nodes]

    def get_at_offset(values: np.ndarray, offset: int) -> np.ndarray:
        indices = nodes + offset
        in_bounds = (indices >= words.bounds[doc_indices]) & (
            indices < words.bounds[doc_indices + 1]
        )
        return np.where(in_bounds, values.take(indices, mode="clip"), _PADDING_VALUE)

    def is_in_lexicon(values: np.ndarray, lexicon: list[str]) -> np.ndarray:
        return np.isin(
            values, _hash_stems(Words.split(pa.array(lexicon), ALPHANUMERIC_BYTE_TABLE))
        )

    shape, stem = (
        {offset: get_at_offset(values, offset) for offset in range(-2, 3)}
        for values in (shapes, stems)
    )
    templates = (
        (shape[0],),
        (stem[0],),
        (is_in_lexicon(stem[0], GIVEN_NAMES + SURNAMES),),
        (is_in_lexicon(stem[-1], TITLES), before),
        ((stem[0] == stem[-1]) | (stem[0] == stem[1]),),
        (shape[0], before),
        (shape[0], stem[-1], before),
        (shape[0], stem[-2], stem[-1]),
        (shape[0], stem[-2], shape[-1], before),
        (shape[0], stem[1], after),
        (shape[0], shape[1], stem[2]),
        (shape[0], shape[-1], before),
        (shape[0], shape[1], after),
        (shape[0], shape[-1], shape[1]),
        tuple(shape.values()),
        *extra_templates,
    )
    return np.stack(
        [
            _hash_feature_cross(template_id, features)
            for template_id, features in enumerate(templates)
        ]
    )


def _punctuation_around(
    texts: pa.Array, doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the two bytes before and one byte after each range, padding texts with newlines."""
    padded = b"\n\n".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b""])
    punctuation = np.frombuffer(padded.translate(_PUNCTUATION_BYTE_TABLE), np.uint8)
    doc_offsets = np.cumsum(np.append(2, pc.binary_length(texts).to_numpy() + 2))[
        doc_indices
    ]
    abs_starts = doc_offsets + starts
    return (
        punctuation[abs_starts - 2].astype(np.int64) << 8 | punctuation[abs_starts - 1],
        punctuation[doc_offsets + ends],
    )


def _hash_stems(words: Words) -> np.ndarray:
    """Hash each lower-cased word, stripping a trailing "s" from words longer than three bytes."""
    word_bytes = np.frombuffer(words.data.lower(), np.uint8).copy()
    lead_indices = np.flatnonzero(word_bytes >> 5 == 0b110)
    word_bytes[lead_indices], word_bytes[lead_indices + 1] = _CASE_FOLD_TABLE[
        word_bytes[lead_indices], word_bytes[lead_indices + 1]
    ].T
    lowercased = replace(words, data=word_bytes.tobytes())
    last_bytes = word_bytes[words.starts[1:] - 2]
    return lowercased.hashes(trim=(words.lengths() > 3) & (last_bytes == ord("s")))


def _word_shapes(words: Words) -> np.ndarray:
    """Return each word's shape code. Codes from ``_DIGITS`` upward also encode the digit count."""
    word_bytes = np.frombuffer(words.data + b" ", np.uint8)
    starts = words.starts[:-1]
    second_char_starts = starts + 1 + (word_bytes[starts] > 127)
    first_is_upper, second_is_upper = (
        _IS_CAPITAL[word_bytes[pos], word_bytes[pos + 1]]
        for pos in (starts, second_char_starts)
    )
    shapes = first_is_upper * np.where(second_is_upper, _CAPITALS, _CAPITALISED)
    digit_offsets = np.flatnonzero((word_bytes >= ord("0")) & (word_bytes <= ord("9")))
    word_indices, digit_counts = np.unique(
        np.searchsorted(starts, digit_offsets, "right") - 1, return_counts=True
    )
    is_numeric = digit_counts == words.lengths()[word_indices]
    shapes[word_indices] = np.where(
        is_numeric, _DIGITS + np.minimum(digit_counts, _LONG_NUMBER_DIGITS), _MIXED
    )
    return shapes


def _hash_feature_cross(
    template_id: int, features: tuple[np.ndarray, ...]
) -> np.ndarray:
    combined = splitmix64(np.array([template_id]))
    for feature in features:
        combined = splitmix64(combined + feature.astype(np.uint64))
    return combined
