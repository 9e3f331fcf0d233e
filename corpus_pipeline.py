"""Five-stage pipeline that builds a training mix from raw documents.

Run it as ``spark-submit corpus_pipeline.py INPUT OUTPUT``, where INPUT holds ``documents.parquet``
and ``benchmark.parquet``. Each stage reads the full output of the previous stage and writes to the
shared checkpoint directory, so losing an executor recomputes at most part of one stage.

Every stage passes extra columns through unchanged and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from marketflow import build_session
from marketflow.llm import decontamination, jaccard, language, mixing, pii
from marketflow.llm.batches import limit_arrow_batch_size
from marketflow.llm.queries import SOURCE_WEIGHTS, read_table
from marketflow.plans.staging import create_scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    Null and empty texts are dropped. The filter ignores a document's own label, even if missing.
    """
    limit_arrow_batch_size(spark)
    return language.filter_by_language(docs, language.fit_text_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents sharing 80% of their 5-word shingles, keeping each group's lowest id.

    Duplicate rows are kept once. Rows with a null id and texts without words are never grouped.
    """
    limit_arrow_batch_size(spark)
    return jaccard.drop_near_duplicates(docs, shingle=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark passages. Null texts are kept."""
    limit_arrow_batch_size(spark)
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    limit_arrow_batch_size(spark)
    redacted_df = pii.redact_pii(docs, pii.fit_tagger(docs))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, numbered by ``copy``, to match the source weights.

    A null source sorts last, and a null text counts as zero words.
    """
    return mixing.mix(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        stage_dir = create_scratch_folder(spark, stage_name)
        with scratch_scope():
            stage_fn(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Make a training mix of raw documents."
    )
    parser.add_argument(
        "input", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session("corpus-pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
