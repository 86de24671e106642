"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is
the corpus directory, which also contains ``labels`` and ``benchmark``. Any model a stage needs is fitted on
that stage's input. All stages except the last are filters: retained rows are unchanged and keep every input
column, regardless of its name. Empty input produces empty output, and texts are never truncated.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.llm import corpus
from climalake.llm.decontamination import find_contamination
from climalake.llm.packing import chunk_documents, pack_chunks
from climalake.llm.simhash import drop_near_duplicates
from climalake.llm.tokenizing import get_tokenizer_path
from climalake.session import get_session
from climalake.sources.scratch import scratch_folder

# Set above 0.5 to reject ambiguous texts that score about equally for two languages.
MIN_LANGUAGE_SCORE = 0.65


def _apply_filter(
    docs: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    condition: Column,
    *input_cols: str,
) -> DataFrame:
    """Filter rows on a transform's output, preserving the originals in a struct to avoid column name collisions."""
    return (
        transform(
            docs.select("doc_id", "text", *input_cols, F.struct("*").alias("row"))
        )
        .filter(condition)
        .select("row.*")
    )


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or cannot be confidently assigned to a labelled language.

    A document's own ``lang`` may be null and does not determine whether it is kept. Duplicate rows are kept or
    dropped together. If there are no labelled documents to train on, all rows are dropped.
    """
    return _apply_filter(
        docs, corpus.with_languages, F.col("score") >= MIN_LANGUAGE_SCORE, "lang"
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or dissimilar to the trusted documents.

    Duplicate rows are kept or dropped together. Without trusted documents, only the length and repetition rules apply.
    """
    labels = corpus.read_table(spark, sf_dir, "labels")
    return _apply_filter(
        docs, lambda df: corpus.with_quality(df, labels), F.col("kept")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest ID. Null and empty texts are treated as equal."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts containing a benchmark passage. Null texts are kept; duplicate rows are kept or dropped together."""
    benchmark = corpus.read_table(spark, sf_dir, "benchmark")
    return _apply_filter(
        docs, lambda df: find_contamination(df, benchmark), ~F.col("contaminated")
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, their checksum and its position in a sequence.

    All rows are packed, including duplicates. A null or empty text yields only the end-of-text token.
    Other input columns are dropped.
    """
    tokenizer_path = get_tokenizer_path(corpus.PACKING_TOKENIZER)
    chunks = chunk_documents(
        docs, tokenizer_path, corpus.PACKING_END_ID, corpus.SEQUENCE_LENGTH
    )
    return pack_chunks(chunks, corpus.SEQUENCE_LENGTH).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", filter_by_language),
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table and return the packed chunks.

    Each stage's output is written as Parquet under the stage name and read back by the next stage. Outputs go to
    ``output_dir``, which must not already contain them. It defaults to a shared scratch directory that lasts for
    the lifetime of the application.
    """
    output_dir = output_dir or scratch_folder(spark)
    docs = corpus.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "corpus_dir", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder, for the result of each stage")
    parser.add_argument(
        "--master",
        help="the Spark master, such as local[8] (default: as spark-submit says)",
    )
    args = parser.parse_args()
    spark = get_session(args.master)
    run(spark, args.corpus_dir, args.output_dir)
    for name, _ in STAGES:
        print(f"{name}: {spark.read.parquet(f'{args.output_dir}/{name}').count()} rows")


if __name__ == "__main__":
    main()
