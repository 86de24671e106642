"""Predefined queries that each run one operator over a full table and return a compact per-row summary.

Most take ``(spark, corpus_dir)``; see :mod:`climalake.llm.corpus` for the directory layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.llm import corpus
from climalake.llm.chat_trees import build_chat_trees, read_chat_trees
from climalake.llm.corpus import read_table
from climalake.llm.decontamination import find_contamination
from climalake.llm.licenses import build_license_index, scan_licenses
from climalake.llm.packing import chunk_documents, pack_chunks
from climalake.llm.simhash import find_near_duplicates
from climalake.llm.token_counts import TITLE_AND_PARAGRAPHS, count_section_tokens
from climalake.llm.token_files import read_token_files, write_token_files
from climalake.llm.tokenizing import ID_TYPE, get_tokenizer_path
from climalake.llm.urls import fit_url_classifier, classify_urls
from climalake.sources.scratch import scratch_folder


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Round-trip conversations through prefix trees and return sizes and digests of their turns and loss text."""
    tokenizer_path = get_tokenizer_path(corpus.BYTE_TOKENIZER)
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return read_chat_trees(
        build_chat_trees(conversations, tokenizer_path), tokenizer_path
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_tokens",
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, quality score and filter results."""
    scored = corpus.with_quality(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "labels"),
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "log_ratio")


def section_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the tokens in each document's title line and in each of its paragraphs."""
    documents = read_table(spark, corpus_dir, "documents")
    tokenizer_path = get_tokenizer_path(corpus.BYTE_TOKENIZER)
    return count_section_tokens(
        documents, tokenizer_path, F.col("text"), TITLE_AND_PARAGRAPHS
    )


def simhash_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum ID in its near-duplicate cluster."""
    clustered = find_near_duplicates(read_table(spark, corpus_dir, "documents"))
    return clustered.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_file_checksums(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write documents to token files, read them back, and return each one's offset, token count and checksum."""
    documents = read_table(spark, corpus_dir, "documents")
    output_dir = scratch_folder(spark)
    write_token_files(
        documents,
        output_dir,
        get_tokenizer_path(corpus.BYTE_TOKENIZER),
        corpus.FILE_END_ID,
    )
    n_tokens = (F.length("ids") / ID_TYPE.itemsize).cast("long")
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    predictions = corpus.with_languages(read_table(spark, corpus_dir, "documents"))
    return predictions.select(
        "doc_id", corpus.is_held_out().alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(pages: DataFrame, labeled_urls: DataFrame) -> DataFrame:
    """Allow or block each page using the corpus URL rules, falling back to a classifier trained on labeled URLs."""
    classified = classify_urls(
        pages.select("page_id", "url"),
        corpus.URL_RULES,
        fit_url_classifier(labeled_urls),
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def license_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's license labels from mentions and notices, and its top notice score (0 if none)."""
    documents = read_table(spark, corpus_dir, "documents")

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(documents, build_license_index(documents)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages and a digest of the matched item IDs."""
    documents, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum in place of its token IDs."""
    documents = read_table(spark, corpus_dir, "documents")
    tokenizer_path = get_tokenizer_path(corpus.PACKING_TOKENIZER)
    chunks = chunk_documents(
        documents, tokenizer_path, corpus.PACKING_END_ID, corpus.SEQUENCE_LENGTH
    )
    chunk_checksums = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(chunk_checksums, corpus.SEQUENCE_LENGTH)
