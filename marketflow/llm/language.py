"""Language identification by Bayesian fusion of text and metadata signals.

The posterior of a language is proportional to the product of three terms:

- the likelihood of the text, under a naive Bayes model of the byte trigrams in its words;
- the likelihood of the language declared in the markup, estimated from how often declarations
  agree with the text across the corpus;
- the host prior, with hierarchical smoothing: host counts are smoothed towards the domain, the
  domain towards the top-level domain (TLD), and the TLD towards the corpus distribution and its
  country's language. A document's own count is excluded at every level (leave-one-out).

The text likelihood dominates for long texts; short or ambiguous ones rely on the other terms. Texts
are read once and never shuffled, and all counts are grouped sums over every row.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    element_at,
    expr,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    substring_index,
    transform,
    try_divide,
    when,
    zip_with,
)

from marketflow.llm import rows
from marketflow.llm.batches import iter_chunk_slices, make_text_udf
from marketflow.llm.html_blocks import blocks_of
from marketflow.llm.words import ALPHANUMERIC_BYTE_TABLE, SPACE, Words, group_sums
from marketflow.plans.staging import stage

# Language code for text that has no letters or matches none of the model's languages.
UNDETERMINED = "und"

# Country-code TLDs in which each language is predominant.
_COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr mc sn",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}

_LETTER_BYTE_TABLE = bytes(
    SPACE if chr(byte) in "0123456789" else byte
    for byte in ALPHANUMERIC_BYTE_TABLE.lower()
)
_TRIGRAM_BITS = 16
# Fraction of a text's trigrams that may come from outside its language.
_FOREIGN_SHARE = 0.05
# Pseudo-count (in documents) of the parent level, and prior mass spread evenly over all classes.
_SMOOTHING = 10.0
_PRIOR_FLOOR_MASS = 0.01


@dataclass(frozen=True)
class TextModel:
    """Observed trigram hashes per language, with log-likelihood ratios against random letters."""

    languages: tuple[str, ...]
    seen: tuple[np.ndarray, ...]
    weights: tuple[np.ndarray, ...]

    def evidence(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's normalised likelihoods. The last entry is for any other language."""
        trigrams, bounds = _hash_trigrams(texts)
        language_scores = []
        for seen, weights in zip(self.seen, self.weights):
            weight_table = np.full(
                1 << _TRIGRAM_BITS, np.log(_FOREIGN_SHARE), np.float32
            )
            weight_table[seen] = weights
            language_scores.append(group_sums(weight_table.take(trigrams), bounds))
        # Trigrams overlap, so each letter has been counted three times.
        log_likelihoods = np.stack([*language_scores, np.zeros(len(texts))], axis=1) / 3
        likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        likelihoods *= (np.diff(bounds) > 0)[:, None] / likelihoods.sum(
            axis=1, keepdims=True
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * log_likelihoods.shape[1]
        return pa.ListArray.from_arrays(offsets, likelihoods.ravel())


def fit_text_model(docs: DataFrame, label_col: str = "lang") -> TextModel:
    """Fit a trigram model on all labelled texts, including every language however rare.

    The model is sparse: only trigrams observed in a language are counted and stored, at six bytes
    each.
    """
    labelled = docs.select(
        _parse_language_code(col(label_col)).alias("code"),
        rows.sanitize_text().alias("text"),
    )
    examples = labelled.filter(col("code") != UNDETERMINED)
    languages = sorted(row.code for row in examples.select("code").distinct().collect())

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[chunk_slice] for chunk_slice in iter_chunk_slices(batch["text"])
            ):
                trigrams, bounds = _hash_trigrams(chunk["text"])
                language_offsets = (
                    np.searchsorted(languages, chunk["code"].to_pylist())
                    << _TRIGRAM_BITS
                )
                cells = np.repeat(language_offsets, np.diff(bounds)) + trigrams
                yield pa.record_batch(
                    list(np.unique(cells, return_counts=True)), ["cell", "count"]
                )

    partial_counts = examples.mapInArrow(count_trigrams, "cell long, count long")
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("cell")
    )
    cells = totals["cell"].to_numpy()
    counts = totals["count"].to_numpy()
    language_bounds = np.searchsorted(
        cells, np.arange(len(languages) + 1) << _TRIGRAM_BITS
    )
    seen, weights = [], []
    for language_slice in map(slice, language_bounds, language_bounds[1:]):
        ratios = (
            counts[language_slice] / counts[language_slice].sum() * (1 << _TRIGRAM_BITS)
        )
        seen.append((cells[language_slice] % (1 << _TRIGRAM_BITS)).astype(np.uint16))
        weights.append(
            np.log((1 - _FOREIGN_SHARE) * ratios + _FOREIGN_SHARE).astype(np.float32)
        )
    return TextModel(tuple(languages), tuple(seen), tuple(weights))


def extract_language_signals(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with its non-boilerplate ``text``, ``declared`` language and ``host``.

    ``declared`` is null if the page declares no language. ``host`` is null if ``url`` is null or
    malformed.
    """

    def extract_main_text(htmls: pa.Array) -> list[str]:
        parsed = map(blocks_of, htmls.to_pylist())
        return [
            "\n".join(b.text for b in blocks if not b.in_furniture())
            for blocks in parsed
        ]

    html = rows.sanitize_text("html")
    declaration_patterns = (
        r"""(?i)<html\s[^<>]*?\blang\s*=\s*["']?([a-z]+)""",
        r"""(?i)<meta\s[^<>]*?content-language[^<>]*?\bcontent\s*=\s*["']?([a-z]+)""",
    )
    declared = coalesce(
        *[
            _parse_language_code(regexp_extract(html, p, 1))
            for p in declaration_patterns
        ]
    )
    host = regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)", 1
    )
    signals = {"declared": declared, "host": nullif(host, lit(""))}
    return pages.withColumns(
        {"text": make_text_udf(extract_main_text, "string")(html), **signals}
    ).drop("html")


def identify_language(docs: DataFrame, model: TextModel) -> DataFrame:
    """Replace ``text`` with its predicted ``language`` and ``confidence`` (posterior probability).

    ``declared`` is a language tag and ``host`` is a host name or any other source identifier. Either
    is ignored when null. Text in none of the model's languages is labelled ``und``. Null text and
    text without letters are also ``und``, with confidence 0. Ties are broken by language code.
    Texts are not truncated, and duplicate rows each count towards their host's prior.
    Empty input gives empty output. Other columns pass through unless they share an output's name.
    """
    classes = [*model.languages, UNDETERMINED]
    (
        evidence_col,
        host_col,
        counts_col,
        declared_col,
        declared_likelihood_col,
        posterior_col,
    ) = (rows.unique_column_name() for _ in range(6))
    evidence = make_text_udf(model.evidence, "array<double>")(rows.sanitize_text())
    host = lower(col("host").cast("string"))
    scored = stage(
        docs.withColumns({evidence_col: evidence, host_col: host}).drop("text")
    )

    code = _parse_language_code(col("declared"))
    declared_class = when(code.isin(classes), code).when(code.isNotNull(), UNDETERMINED)
    votes = scored.groupBy(col(host_col).alias("host"), declared_class.alias("claim"))
    votes = stage(votes.agg(_vector_sum(evidence_col, classes).alias("votes")))
    votes_by_declared = dict(
        votes.groupBy("claim").agg(_vector_sum("votes", classes)).collect()
    )
    level_votes = _aggregate_votes_by_host_level(votes, classes).toDF(
        host_col, counts_col
    )
    joined = scored.join(rows.broadcast_if_small(stage(level_votes)), host_col, "left")
    declared_likelihoods = docs.sparkSession.createDataFrame(
        _declared_language_likelihoods(votes_by_declared, classes)
    )
    declared_likelihoods = broadcast(
        declared_likelihoods.toDF(declared_col, declared_likelihood_col)
    )
    joined = joined.join(
        declared_likelihoods, declared_class.eqNullSafe(col(declared_col)), "left"
    )

    corpus_counts = sum(
        map(np.array, votes_by_declared.values()), np.ones(len(classes))
    )
    prior = _host_prior(
        col(host_col),
        col(counts_col),
        col(evidence_col),
        classes,
        corpus_counts / corpus_counts.sum(),
    )
    joint = _multiply_elementwise(
        _multiply_elementwise(col(evidence_col), prior), col(declared_likelihood_col)
    )
    best_score = array_max(posterior_col)
    best_language = element_at(
        lit(classes), array_position(posterior_col, best_score).cast("int")
    )
    output_columns = {
        "language": when(best_score > 0, best_language).otherwise(UNDETERMINED),
        "confidence": coalesce(
            try_divide(best_score, _sum_elements(col(posterior_col))), lit(0.0)
        ),
    }
    predictions = joined.withColumn(posterior_col, joint).withColumns(output_columns)
    return predictions.drop(
        evidence_col,
        host_col,
        counts_col,
        declared_col,
        declared_likelihood_col,
        posterior_col,
    )


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    accepted: Collection[str] | None = None,
    min_confidence: float = 0.8,
    host_col: str = "source",
    declared_col: str | None = None,
) -> DataFrame:
    """Keep the rows that :func:`identify_language` confidently assigns to an accepted language.

    Rows are returned unchanged. By default all of the model's languages are accepted. Texts without
    letters are always dropped. A model fitted without labels has no languages to distinguish, and
    keeps all other texts.
    """
    declared = col(declared_col) if declared_col else lit(None).cast("string")
    signals = {"host": col(host_col), "declared": declared}
    key = rows.row_key(*signals.values())
    keyed = docs.select(
        key.alias("key"), "text", *[c.alias(name) for name, c in signals.items()]
    )
    accepted_languages = list(
        model.languages or [UNDETERMINED] if accepted is None else accepted
    )
    is_accepted = col("language").isin(accepted_languages) & (
        col("confidence") >= max(min_confidence, 1e-9)
    )
    return rows.anti_join_keys(
        docs, key, identify_language(keyed, model).filter(~is_accepted)
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram centred on each byte of each word, and per-text offsets."""
    words = Words.split(texts, _LETTER_BYTE_TABLE)
    padded = np.frombuffer(b" " + words.data + b" ", np.uint8).astype(np.uint32)
    packed = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[padded[1:-1] != SPACE]
    hashed = packed * np.uint32(0x9E3779B1) >> (32 - _TRIGRAM_BITS)
    return hashed.astype(np.int64), words.starts[words.bounds] - words.bounds


def _parse_language_code(tag: Column) -> Column:
    """Extract the primary subtag (``en`` from ``en-GB`` or ``EN_us``), or null if null or blank."""
    return nullif(lower(regexp_extract(tag.cast("string"), r"[^\s_-]+", 0)), lit(""))


def _aggregate_votes_by_host_level(votes: DataFrame, classes: list[str]) -> DataFrame:
    """Return each host with its vote totals at the TLD, domain and host levels."""

    def sum_votes_by(df: DataFrame, group_key: Column) -> DataFrame:
        return df.groupBy(group_key.alias("name")).agg(
            _vector_sum("votes", classes).alias("votes")
        )

    hosts = sum_votes_by(votes.filter("host IS NOT NULL"), col("host"))
    domains = sum_votes_by(hosts, substring_index("name", ".", -2))
    suffixes = sum_votes_by(domains, substring_index("name", ".", -1))
    return (
        hosts.alias("host")
        .join(
            domains.alias("domain"),
            expr("substring_index(host.name, '.', -2) = domain.name"),
        )
        .join(
            suffixes.alias("suffix"),
            expr("substring_index(host.name, '.', -1) = suffix.name"),
        )
        .selectExpr(
            "host.name", "array(suffix.votes, domain.votes, host.votes) AS levels"
        )
    )


def _host_prior(
    host: Column,
    level_votes: Column,
    doc_votes: Column,
    classes: list[str],
    corpus_prior: np.ndarray,
) -> Column:
    tld_priors = {
        suffix: (corpus_prior + np.equal(classes, language)) / 2
        for language in classes
        for suffix in _COUNTRY_SUFFIXES.get(language, "").split()
    }

    def smooth_level(parent_prior: Column, votes: Column) -> Column:
        other_votes = zip_with(
            votes,
            doc_votes,
            lambda total, doc_vote: greatest(total - doc_vote, lit(0.0)),
        )
        denominator = _sum_elements(votes) - _sum_elements(doc_votes) + _SMOOTHING
        return zip_with(
            other_votes,
            parent_prior,
            lambda count, prob: (count + _SMOOTHING * prob) / denominator,
        )

    base_prior = _lookup_vector(
        substring_index(host, ".", -1), tld_priors, corpus_prior
    )
    # Deduplicate levels: one that is identical to its child would count the same documents twice.
    prior = aggregate(
        array_distinct(coalesce(level_votes, array())), base_prior, smooth_level
    )
    return transform(prior, lambda prob: prob + _PRIOR_FLOOR_MASS / len(classes))


def _declared_language_likelihoods(
    votes_by_declared: dict, classes: list[str]
) -> pa.Table:
    """Estimate P(declaration | language), with a prior that 90% of declarations are correct.

    Returns one row per observed declaration, plus one for a missing declaration. A table is used
    because literals in the query plan would grow quadratically with the number of languages.
    """
    declared_codes = [code for code in classes if code in votes_by_declared]
    denominator = (
        sum(np.array(votes_by_declared[code]) for code in declared_codes) + _SMOOTHING
    )
    likelihoods = [np.ones(len(classes))]
    for code in declared_codes:
        pseudo_counts = _SMOOTHING * (
            0.9 * np.equal(classes, code) + 0.1 / len(classes)
        )
        likelihoods.append(
            (pseudo_counts + votes_by_declared[code]) / denominator
            + _PRIOR_FLOOR_MASS / len(classes)
        )
    return pa.table(
        {
            "claim": pa.array([None, *declared_codes], pa.string()),
            "likelihoods": likelihoods,
        }
    )


def _lookup_vector(
    key: Column, vectors: dict[str, np.ndarray], default: np.ndarray
) -> Column:
    cases = [
        when(key == name, lit(vector.tolist())) for name, vector in vectors.items()
    ]
    return coalesce(*cases, lit(default.tolist()))


def _vector_sum(column: str, classes: list[str]) -> Column:
    return array(*[F.sum(col(column)[i]) for i in range(len(classes))])


def _multiply_elementwise(a: Column, b: Column) -> Column:
    return zip_with(a, b, lambda x, y: x * y)


def _sum_elements(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)
