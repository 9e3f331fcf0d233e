"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of leaf blocks. Each block is encoded from its tag path, hashed words and a few
numeric features, and a bidirectional LSTM classifies it using the whole page as context (based on
Leonhardt, Anand and Khosla, "Boilerplate removal using a neural sequence labeling model", 2020).

No manual labels are needed. The labeller is trained on sampled pages whose markup identifies the
main content, and on synthetic pages built from sampled paragraphs. Inference requires no shuffle.
"""

import math
import random
from collections import Counter
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketflow.llm import rows
from marketflow.llm.batches import make_text_udf
from marketflow.llm.html_blocks import Block, blocks_of
from marketflow.llm.lstm import Bags, BiLstm, Sequences
from marketflow.llm.page_layouts import generate_synthetic_page
from marketflow.llm.words import ALPHANUMERIC_BYTE_TABLE, Words

_WORD_HASH_BUCKETS = 1 << 12
_NUM_NUMERIC_FEATURES = 6
_BATCH_PAGES, _EPOCHS, _RATE = 32, 5, 0.03
_MAX_SAMPLE_CHARS = 200_000
# Fallback article text for samples that contain no prose.
_PLACEHOLDER_TEXT = " ".join(
    ["This sentence stands in for the text of an article."] * 8
)


@dataclass(frozen=True)
class BlockLabeller:
    """A trained network and its vocabulary, which maps path tokens to row indices."""

    tokens: dict[str, int]
    network: BiLstm

    @classmethod
    def fit(
        cls, pages: list[str], layouts: int = 1500, seed: int = 0
    ) -> "BlockLabeller":
        """Train on pages with main-content markup, plus ``layouts`` synthetic pages."""
        parsed = [blocks_of(page) for page in pages]
        labelled = [
            [(block, _is_marked_as_main(block)) for block in page] for page in parsed
        ]
        examples = [page for page in labelled if any(is_main for _, is_main in page)]
        paragraphs = [
            block.text for block in chain(*parsed) if not block.in_furniture()
        ]
        rng = random.Random(seed)
        examples += [
            generate_synthetic_page(paragraphs or [_PLACEHOLDER_TEXT], rng)
            for _ in range(layouts)
        ]
        rng.shuffle(examples)

        blocks = [[block for block, _ in page] for page in examples]
        vocab = sorted(
            {
                token
                for page in blocks
                for path in _extract_path_tokens(page)
                for token in path
            }
        )
        network = BiLstm(len(vocab), _WORD_HASH_BUCKETS, _NUM_NUMERIC_FEATURES, seed)
        labeller = cls({token: index for index, token in enumerate(vocab)}, network)
        batches = []
        for start in range(0, len(examples), _BATCH_PAGES):
            batch = slice(start, start + _BATCH_PAGES)
            labels = np.array(
                [is_main for _, is_main in chain(*examples[batch])], np.float32
            )
            batches.append((labeller.encode(blocks[batch]), labels))
        network.fit(batches, _EPOCHS, _RATE)
        return labeller

    def main_texts(self, pages: pa.Array) -> list[str]:
        """Return the blocks classified as main content for each page, joined by newlines."""
        parsed = [blocks_of(page) for page in pages.to_pylist()]
        batch = self.encode(parsed)
        predictions = np.split(self.network.scores(batch) > 0, batch.bounds[1:-1])
        return [
            "\n".join(b.text for b in compress(*pair))
            for pair in zip(parsed, predictions)
        ]

    def encode(self, pages: list[list[Block]]) -> Sequences:
        """Encode pages as network input, dropping out-of-vocabulary path tokens."""
        vocab = self.tokens
        tokens = chain(*map(_extract_path_tokens, pages))
        paths = [
            sorted(vocab[token] for token in path if token in vocab) for path in tokens
        ]
        texts = pa.array([block.text for block in chain(*pages)], pa.large_string())
        words = Words.split(texts, ALPHANUMERIC_BYTE_TABLE.lower())
        return Sequences(
            Bags(
                np.fromiter(chain(*paths), np.int64), np.cumsum([0, *map(len, paths)])
            ),
            Bags(
                (words.hashes() % np.uint64(_WORD_HASH_BUCKETS)).view(np.int64),
                words.bounds,
            ),
            np.array(
                [*chain(*map(_extract_numeric_features, pages))], np.float32
            ).reshape(-1, _NUM_NUMERIC_FEATURES),
            np.cumsum([0, *map(len, pages)]),
        )


def fit_labeller(
    pages: DataFrame, sample_pages: int = 200, seed: int = 0
) -> BlockLabeller:
    """Fit a labeller on at most ``sample_pages`` pages, of at most 200,000 characters each."""
    sample = rows.bounded_sample(pages, "html", sample_pages, _MAX_SAMPLE_CHARS)
    return BlockLabeller.fit(sample, seed=seed)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add a ``text`` column with the main content extracted from the full ``html``.

    Menus, adverts, comments and other boilerplate are removed. Character references are decoded,
    whitespace within a block is collapsed, and blocks are joined by newlines in page order.

    Each row, including duplicates, is processed on its HTML alone. A page that is null, empty or has
    no main content yields an empty string; malformed markup is parsed on a best-effort basis.
    Empty input produces empty output. Other columns pass through; an existing ``text`` is replaced.
    """
    main_text_udf = make_text_udf(labeller.main_texts, "string")
    return pages.withColumn("text", main_text_udf(rows.sanitize_text("html")))


def _is_marked_as_main(block: Block) -> bool:
    return not block.path.isdisjoint(("article", "main")) and not block.in_furniture()


def _extract_path_tokens(page: list[Block]) -> list[list[str]]:
    """Return tokens for each block's ancestors, tag and position relative to the previous block."""
    paths = []
    for previous, block in zip([*page[:1], *page], page):
        depth_delta = max(-2, min(block.depth - previous.depth, 2))
        step = "beside" if previous.parent == block.parent else depth_delta
        paths.append([*block.path, f"<{block.tag}>", f"step {step}"])
    return paths


def _extract_numeric_features(page: list[Block]) -> list[tuple[float, ...]]:
    """Return per-block features for length, link density, punctuation and parent text share."""
    non_link_chars: Counter = Counter()
    for block in page:
        non_link_chars[block.parent] += len(block.text) * (1 - block.linked_share)
    total_chars = non_link_chars.total() + 1
    max_chars = max(non_link_chars.values(), default=0)
    return [
        (
            min(math.log(len(block.text)), 6) / 2 - 2,
            3 * block.linked_share,
            "©" in block.text,
            block.text[-1] in ".!?",
            non_link_chars[block.parent] / total_chars,
            non_link_chars[block.parent] == max_chars,
        )
        for block in page
    ]
