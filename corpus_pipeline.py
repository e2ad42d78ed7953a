"""Build a training mix from raw documents: language filtering, deduplication, decontamination, secret masking, mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. Columns that a stage does not use pass through unchanged, regardless of their names.
Texts are evaluated in full, without truncation. Empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rolebook import session
from rolebook.llm import decontamination, plans, secrets, simhash
from rolebook.workspace import delete_scratch_folders, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not mostly in a language listed in the ``lang`` column.

    A script that appears in no labelled text is treated as an unknown language. A row's own ``lang`` may be null. If
    all labels are null, only texts without letters are dropped. Duplicate rows are preserved.
    """
    return plans.language_model(docs).keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping exactly one row per cluster: the one with the lowest id.

    Null ids sort last. Null and empty texts are treated as duplicates of each other.
    """
    return simhash.drop_near_duplicates(docs, **plans.NEAR_COPIES)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain an item from the ``benchmark`` table. Null and empty texts are kept; ids are ignored."""
    return decontamination.drop_contaminated(
        docs, plans.read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask likely live credentials, skipping widely copied examples, and recompute ``n_chars``. No rows are dropped."""
    masked_df = secrets.mask_live_secrets(docs, plans.DOCUMENT_OWNERSHIP)
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the mix weights, numbering each row's repetitions in ``epoch``.

    A null source is treated as a separate source, and a null text counts as zero words.
    """
    return plans.training_mix(docs).apply(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = plans.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    with session.create_session_builder("corpus-pipeline").getOrCreate() as spark:
        try:
            run(spark, args.corpus).write.parquet(args.output)
        finally:
            delete_scratch_folders(spark)


if __name__ == "__main__":
    main()
