"""Corpus directory access and the operator settings shared by the corpus queries and pipeline.

The directory contains these Parquet tables: ``documents`` (doc_id, text, lang), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``conversations`` (conv_id,
turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.llm.language import fit_language_model, identify_languages, read_pieces
from climalake.llm.quality import fit_quality_model, score_quality
from climalake.llm.tokenizing import get_tokenizer_path
from climalake.llm.urls import ALLOW, BLOCK, Rule

# Vocabulary files in TOKENIZER_DIR, and the end-of-document token ids for token files and packed sequences.
BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
LANGUAGE_PIECES = "piece_bpe_32k.model"
FILE_END_ID = 0
PACKING_END_ID = 1

SEQUENCE_LENGTH = 2048

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the language model's test split: about 20% of documents, plus any with a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def with_languages(documents: DataFrame) -> DataFrame:
    """Predict every document's language using a model fitted on the documents that are not held out."""
    pieces = read_pieces(get_tokenizer_path(LANGUAGE_PIECES))
    return identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out()), pieces)
    )


def with_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document's quality, using those labelled high quality and not flagged toxic as the trusted set."""
    trusted_labels = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    return score_quality(documents, fit_quality_model(documents, trusted_labels))
