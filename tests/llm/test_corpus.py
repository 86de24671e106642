"""Tests for the built-in queries and the pipeline, on a full corpus and on edge-case rows."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from climalake.llm import queries
from climalake.llm.corpus import BYTE_TOKENIZER, PACKING_TOKENIZER, read_table
from tests.llm.test_decontamination import brute_force_contamination
from tests.llm.test_packing import collect_validated_sequences
from tests.llm.test_quality import STATISTICS, reference_statistics
from tests.llm.test_simhash import ALL_BITS, group_fingerprints, simhash
from tests.llm.texts import (
    edge_case_rows,
    encode,
    generate_prose,
    table,
    with_conflicting_columns,
)

DOCUMENTS = "doc_id long, text string, lang string"
INTERNAL_COLUMN_NAMES = (
    "row",
    "score",
    "lang_pred",
    "kept",
    "n_words",
    "identity",
    "fingerprint",
    "contaminated",
    "length",
)


def checksum(ids):
    return crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def documents(spark, medium_archive):
    return {
        row.doc_id: row
        for row in read_table(spark, medium_archive, "documents").collect()
    }


@pytest.fixture
def run(spark, medium_archive, documents):
    def run_query(query):
        rows = sorted(
            query(spark, medium_archive).collect(), key=lambda row: row.doc_id
        )
        assert {row.doc_id for row in rows} == documents.keys()
        return rows

    return run_query


def test_quality_predictions_match_labels(spark, medium_archive, documents, run):
    rows = {row.doc_id: row for row in run(queries.quality_verdicts)}
    for doc_id, row in rows.items():
        assert tuple(row[name] for name in STATISTICS) == reference_statistics(
            documents[doc_id].text
        )
    labels = read_table(spark, medium_archive, "labels").collect()
    outcomes = [
        (label.quality, rows[label.doc_id].kept)
        for label in labels
        if not rows[label.doc_id].base_failed
    ]
    assert (1, False) not in outcomes and outcomes.count(
        (0, True)
    ) <= 0.1 * outcomes.count((0, False))


def test_language_predictions_are_accurate_on_held_out_set(documents, run):
    rows = run(queries.language_predictions)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == documents[row.doc_id].lang
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )


def test_simhash_components_match_brute_force(documents, run):
    hashes = {doc_id: simhash(row.text) for doc_id, row in documents.items()}
    components = group_fingerprints(set(hashes.values()), 3)
    min_ids = {
        components[hashes[doc_id]]: doc_id for doc_id in sorted(hashes, reverse=True)
    }
    expected = [
        (
            doc_id,
            f"{hashes[doc_id] & ALL_BITS:016x}",
            min_ids[components[hashes[doc_id]]],
        )
        for doc_id in sorted(hashes)
    ]
    assert list(map(tuple, run(queries.simhash_components))) == expected


def test_token_files_and_section_counts_match_tokenizer(documents, run):
    ids = {
        doc_id: [*encode(BYTE_TOKENIZER, documents[doc_id].text), 0]
        for doc_id in sorted(documents)
    }
    offsets = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (doc_id, next(offsets), len(tokens), checksum(tokens))
        for doc_id, tokens in ids.items()
    ]
    assert list(map(tuple, run(queries.token_file_checksums))) == expected
    assert sum(row.n_tokens for row in run(queries.section_token_counts)) == sum(
        len(tokens) - 1 for tokens in ids.values()
    )


def test_packing_preserves_all_tokens_with_minimal_padding(documents, run):
    ids = {
        doc_id: [*encode(PACKING_TOKENIZER, row.text), 1]
        for doc_id, row in documents.items()
    }
    chunks = run(queries.packed_pieces)
    assert all(
        chunk.ids_crc32
        == checksum(ids[chunk.doc_id][chunk.start : chunk.start + chunk.length])
        for chunk in chunks
    )
    assert sum(chunk.length for chunk in chunks) == (
        n_tokens := sum(map(len, ids.values()))
    )
    assert len(collect_validated_sequences(chunks, 2048)) <= math.ceil(
        1.002 * n_tokens / 2048
    )


def test_benchmark_overlap_matches_brute_force(spark, small_archive):
    items = read_table(spark, small_archive, "benchmark").collect()
    texts = dict(
        read_table(spark, small_archive, "documents").select("doc_id", "text").collect()
    )
    rows = queries.benchmark_overlap(spark, small_archive).collect()
    assert len(rows) == len(texts) and any(row.contaminated for row in rows)
    for row in rows:
        n_words, hit_positions, matched_ids, _ = brute_force_contamination(
            texts[row.doc_id], items
        )
        assert (row.n_words, row.n_hit, row.n_items) == (
            n_words,
            len(hit_positions),
            len(matched_ids),
        )


def test_license_labels_include_name_mentions_and_notices(documents, run):
    for row in run(queries.license_labels):
        text = documents[row.doc_id].text
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert ("apache-2.0" in row.labels) == ("Apache License, Version 2.0" in text)
        assert (row.first_word is None) == (row.n_base == 0) == (row.base_labels == "")


def test_each_stage_drops_expected_rows(spark, tmp_path):
    # All injected rows are synthetic: digits, junk text, duplicates and a leaked benchmark question.
    question = generate_prose(999, 20)
    clean_rows = [
        (doc_id, generate_prose(doc_id, 400, lang), lang)
        for doc_id, lang in enumerate(["en", "de", "es"] * 20)
    ]
    bad_rows_by_stage = {
        "language_id": [(100, "12345 " * 50, "en"), (101, None, None)],
        "quality_rules": [
            (110, "the ing", "en"),
            *(
                (n, generate_prose(n, 300).replace(" ", " | "), "en")
                for n in (111, 112)
            ),
        ],
        "simhash_near_dedup": [
            (120, clean_rows[0][1], "en"),
            (121, clean_rows[3][1].replace(" ", "  ") + "ly", None),
        ],
        "benchmark_decontamination": [
            (130, generate_prose(130, 100) + question + generate_prose(131, 100), "en")
        ],
    }
    rows = clean_rows + [
        row for bad_rows in bad_rows_by_stage.values() for row in bad_rows
    ]
    tables = {
        "documents": table(spark, rows, DOCUMENTS),
        "labels": table(
            spark,
            [(doc_id, 1, None) for doc_id in range(30)],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": table(spark, [(1, question)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    chunks = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    for stage, bad_rows in bad_rows_by_stage.items():
        rows = [row for row in rows if row not in bad_rows]
        assert (
            sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out/{stage}").collect()))
            == rows
        )
    collect_validated_sequences(chunks, 2048)
    expected = [
        (doc_id, checksum([*encode(PACKING_TOKENIZER, text), 1]))
        for doc_id, text, _ in clean_rows
    ]
    assert sorted((chunk.doc_id, chunk.ids_crc32) for chunk in chunks) == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, small_archive, name, stage):
    rows = [
        (doc_id, text, "en" if doc_id == 9009 else None)
        for doc_id, text in edge_case_rows()
    ]
    rows += [
        (1, generate_prose(1, 100), "en"),
        (2, generate_prose(2, 100), "en"),
        (None, None, None),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, DOCUMENTS), *INTERNAL_COLUMN_NAMES
    )
    docs = docs.withColumn("tags", F.create_map(F.lit(1), "lang"))
    result = stage(spark, docs, small_archive)
    if name == "packing":
        assert result.filter("start = 0").count() == len(rows)
    else:
        output_rows = result.drop("tags").collect()
        assert result.dtypes == docs.dtypes and Counter(output_rows) <= Counter(
            docs.drop("tags").collect()
        )
        assert {1, 2, 9009} <= {row.doc_id for row in output_rows}
    empty_result = stage(spark, docs.limit(0), small_archive)
    assert empty_result.columns == result.columns and empty_result.count() == 0
