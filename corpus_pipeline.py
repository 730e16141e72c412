"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and processes
the full output of the previous stage. All but the last return the ``documents`` columns and pass any
extra columns through unchanged. Every stage processes text of any length without truncation, treats
null text as empty, and returns an empty DataFrame for empty input.

Usage: ``spark-submit corpus_pipeline.py run <data folder> <output folder>``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.cli import main
from spendlens.llm.corpus import read_corpus, stored
from spendlens.llm.decontamination import drop_contaminated
from spendlens.llm.language import drop_unidentified, train_language_model
from spendlens.llm.near_duplicates import drop_near_duplicates
from spendlens.llm.packing import pack_documents
from spendlens.llm.queries import is_held_out
from spendlens.llm.secret_scan import redact_secrets


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that cannot be confidently classified as one of the corpus languages.

    A document is dropped if its text is null or has no letters, if no language has a probability above 0.5,
    or if it is closer to random characters than to its most likely language (e.g. an unknown script or encoded
    bytes). Duplicate rows are kept or dropped together. A null ``lang`` only excludes a row from training.
    """
    return drop_unidentified(docs, train_language_model(docs.filter(~is_held_out())))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Duplicate rows collapse to one, all texts with no words form a single cluster, and null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that contain a ``benchmark`` item. Null texts and duplicate rows are preserved."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` on the affected rows. No rows are dropped, and null text stays null."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids, their checksum and its position in a 2048-token sequence.

    Only longer documents are split. Null text yields just the end token, and duplicate rows are packed separately.
    """
    return pack_documents(docs, capacity=2048, end_id=0).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to the shared directory as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
