"""Detection of license texts and notices in documents, using diagonal voting.

Each document's word n-grams are joined by hash to the templates' n-grams. A hit at word *p* of the
document and word *q* of a template votes for the diagonal *p - q*. A verbatim match puts all its
votes on one diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent
one, so nearby diagonals are merged (as in Pearson and Lipman's FASTA, 1988). Each candidate span is
then verified against its words: it must cover enough of the template with few extra words.

Only DataFrame functions are used. N-grams are joined map-side, and only hits are shuffled.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    get,
    lag,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from marketflow.llm import rows
from marketflow.llm.license_texts import TEMPLATES, Template

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NGRAM_SIZE = 3
# Diagonals merge across gaps of up to a quarter of the template length, capped at this many words.
_MAX_DIAGONAL_DRIFT = 12
# Shorter templates are treated as license names and must match exactly.
_MIN_FUZZY_MATCH_WORDS = 10
_MAX_BROADCAST_WORDS = 500_000


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.75
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the spans of ``text`` that match a template.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A span has
    ``start`` and ``end`` (0-based word offsets, end exclusive), ``label``, ``base`` and ``score``:
    the number of matched template words divided by the greater of the template and span lengths.

    All base template matches are returned. Among other overlapping spans only the best is kept, with
    ties broken by label. Each row is scanned on its own text, even if its id is null or duplicated.
    Null or empty text gives zero words and an empty list.
    Empty input gives empty output. Other columns pass through unless they share an output's name.
    """
    lengths = [
        len(re.findall(_WORD_PATTERN, template.text.lower())) for template in templates
    ]
    if not lengths or not all(lengths):
        raise ValueError("There must be templates, and each must have a word.")
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates)
    if sum(lengths) <= _MAX_BROADCAST_WORDS:
        template_ngrams = broadcast(template_ngrams)

    tokenized = docs.select(
        rows.row_key().alias("key"), _tokenize(rows.sanitize_text()).alias("words")
    )
    ngram_sizes = explode(lit(sorted({min(length, _NGRAM_SIZE) for length in lengths})))
    hits = (
        _explode_ngrams(tokenized.withColumn("size", ngram_sizes))
        .drop("words")
        .join(template_ngrams, "hash")
    )
    spans = _resolve_overlaps(
        _verify_candidates(_merge_diagonals(_aggregate_diagonal_hits(hits)), min_score)
    )

    span = struct("start", "end", "label", "base", "score")
    matches = spans.groupBy("key").agg(sort_array(collect_list(span)).alias("licenses"))
    n_words = regexp_count(
        rows.sanitize_text(), lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")
    ).cast("long")
    scanned = rows.join_results(docs.withColumn("n_words", n_words), matches)
    return scanned.withColumn("licenses", coalesce("licenses", array()))


def _tokenize(text: Column) -> Column:
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _explode_ngrams(tokenized: DataFrame) -> DataFrame:
    """Explode ``words``, adding the ``gram`` of ``size`` words at each position and its ``hash``."""
    # posexplode_outer stops Spark from tokenizing each text again to filter out empty arrays.
    exploded = tokenized.select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    next_words = [
        when(col("size") > step, get("words", col("position") + step))
        for step in range(1, _NGRAM_SIZE)
    ]
    # The hash does not depend on the n-gram array, so Spark only builds it for the few join hits.
    ngram = F.slice("words", col("position") + 1, col("size"))
    return exploded.withColumns(
        {"hash": xxhash64("size", "word", *next_words), "gram": ngram}
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    columns = zip(Template._fields, zip(*templates))
    fields = [lit(list(values)).alias(name) for name, values in columns]
    templates_df = spark.range(0, 1, 1, 1).select(
        posexplode(arrays_zip(*fields)).alias("id", "t")
    )
    tokenized = templates_df.select(
        "id", "t.label", "t.base", _tokenize(col("t.text")).alias("words")
    )
    ngrams = _explode_ngrams(
        tokenized.withColumn("size", least(size("words"), lit(_NGRAM_SIZE)))
    )
    return ngrams.filter("position + size <= size(words)").select(
        "hash",
        struct("id", "label", "base", size("words").alias("length")).alias("template"),
        col("position").alias("offset"),
        col("gram").alias("wording"),
    )


def _aggregate_diagonal_hits(hits: DataFrame) -> DataFrame:
    """Return each diagonal's span and the template words it covers. Hash collisions cover none."""
    is_exact_match = col("gram") == col("wording")
    covered = when(is_exact_match, expr("sequence(offset, offset + size - 1)"))
    votes = hits.select(
        "key", "template", "position", "offset", "size", covered.alias("covered")
    )
    return votes.groupBy("key", "template", expr("position - offset AS diagonal")).agg(
        F.min("position").cast("long").alias("start"),
        F.max(col("position") + col("size")).cast("long").alias("end"),
        array_distinct(flatten(collect_set("covered"))).alias("covered"),
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge nearby diagonals into candidate spans for each document and template."""
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    max_drift = expr(
        f"if(template.length < {_MIN_FUZZY_MATCH_WORDS}, 0, least(template.length DIV 4, {_MAX_DIAGONAL_DRIFT}))"
    )
    is_chain_start = coalesce(
        col("diagonal") - lag("diagonal").over(window) > max_drift, lit(True)
    )
    chained = diagonals.repartition("key").withColumn(
        "chain", count_if(is_chain_start).over(window)
    )
    return chained.groupBy("key", "template", "chain").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        size(array_distinct(flatten(collect_list("covered")))).alias("matched"),
    )


def _verify_candidates(candidates: DataFrame, min_score: float) -> DataFrame:
    score = expr("matched / greatest(template.length, end - start) AS score")
    scored = candidates.select("key", "template.*", "start", "end", "matched", score)
    threshold = when(col("length") < _MIN_FUZZY_MATCH_WORDS, 1.0).otherwise(min_score)
    return scored.filter(col("score") >= threshold)


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    """Keep the closest, longest match per overlap, since related licenses share most words."""
    window = Window.partitionBy("key", "base").orderBy("start", "id")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_group_start = col("base") | coalesce(col("start") >= prev_max_end, lit(True))
    weighted_score_desc = expr("matched * score").desc()
    rank_window = Window.partitionBy("key", "base", "stretch").orderBy(
        weighted_score_desc, "label", "start"
    )
    return (
        spans.withColumn("stretch", count_if(is_group_start).over(window))
        .withColumn("rank", row_number().over(rank_window))
        .filter("rank = 1")
    )
