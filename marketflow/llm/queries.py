"""Report queries for the corpus operators. Each takes a SparkSession and a folder of tables.

Each report runs its operator over a full table and summarises large outputs as counts and digests,
making it easy to compare runs or corpus versions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from marketflow.llm import (
    decontamination,
    extraction,
    jaccard,
    language,
    licenses,
    mixing,
    pii,
    secrets,
    substrings,
)
from marketflow.llm.batches import limit_arrow_batch_size

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet: ``documents``, ``pages`` or ``benchmark``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each document and page. Each row has a ``doc_id`` or a ``page_id``.

    The document labels train the text model, so they are not treated as declared languages.
    """
    docs = read_table(spark, folder, "documents")
    pages = language.extract_language_signals(read_table(spark, folder, "pages"))
    combined_df = docs.selectExpr("doc_id", "text", "source AS host").unionByName(
        pages.select("page_id", "text", "host", "declared"), allowMissingColumns=True
    )
    predictions_df = language.identify_language(
        combined_df, language.fit_text_model(docs)
    )
    return predictions_df.select(
        "doc_id", "page_id", "host", "declared", "language", "confidence"
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page."""
    pages = read_table(spark, folder, "pages")
    extracted_df = extraction.extract_main_text(pages, extraction.fit_labeller(pages))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing 50-word passages that occur in earlier documents."""
    deduplicated_df = substrings.deduplicate_substrings(
        read_table(spark, folder, "documents"), window=50
    )
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix, capped at three epochs."""
    docs = read_table(spark, folder, "documents")
    plan_df = mixing.plan_mix(
        docs, mixing.cyclic_weights(SOURCE_WEIGHTS), share=1.0, most_epochs=3
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by 13-grams that also occur in benchmark items."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.measure_contamination(
        docs, benchmark, window=13, least_percent=5
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII detected in each document."""
    docs = read_table(spark, folder, "documents")
    return _build_span_report(
        pii.find_pii(docs, pii.fit_tagger(docs)), "pii", pii.BASE_KINDS
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets and linked credential parts detected in each document."""
    findings_df = secrets.find_secrets(read_table(spark, folder, "documents"))
    return _build_span_report(findings_df, "secrets", secrets.BASE_KINDS)


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses each document names or quotes, and the positions of base license matches."""

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    findings_df = licenses.scan_licenses(read_table(spark, folder, "documents"))
    return findings_df.withColumn(
        "base", F.filter("licenses", lambda match: match["base"])
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("licenses").alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    limit_arrow_batch_size(spark)
    docs = read_table(spark, folder, "documents")
    return jaccard.find_jaccard_groups(docs, shingle=4, threshold=0.85)


def _build_span_report(
    findings_df: DataFrame, spans_col: str, base_kinds: tuple[str, ...]
) -> DataFrame:
    """Report counts and a digest of each document's base-kind spans, plus a list of all its spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return findings_df.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col(spans_col)).alias("spans"),
    )
