from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException

from climalake.llm.corpus import BYTE_TOKENIZER
from climalake.llm.token_files import (
    Layout,
    ShardReader,
    ShardWriter,
    read_token_files,
    write_token_files,
)
from climalake.llm.tokenizing import get_tokenizer_path
from tests.llm.texts import (
    edge_case_rows,
    encode,
    generate_prose,
    table,
    unpack_token_ids,
    with_conflicting_columns,
)


def serialize_shard(ids, layout):
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, layout, level=3)
    for chunk in np.array_split(np.array(ids, "<u4"), 7):
        writer.append(chunk)
    writer.finish()
    return stream.getvalue().to_pybytes()


def write(documents_df, output_dir, **options):
    write_token_files(
        documents_df, str(output_dir), get_tokenizer_path(BYTE_TOKENIZER), 0, **options
    )


@pytest.mark.parametrize(
    "layout",
    [Layout(100, 8, 4), Layout(13, 1, 32), Layout(1, 8, 4), Layout(5000, 1, 32)],
)
def test_shard_supports_random_access_reads(layout):
    rng = np.random.default_rng(0)
    ids = rng.integers(0, 1 << 32, 1000)
    reader = ShardReader(pa.BufferReader(serialize_shard(ids, layout)))
    for start, end in [
        (0, 1000),
        (999, 1000),
        *(sorted(rng.choice(1001, 2, replace=False)) for _ in range(30)),
    ]:
        assert reader.read(start, end - start).tolist() == ids[start:end].tolist()
    with pytest.raises(IndexError):
        reader.read(999, 2)


def test_layout_splits_ids_into_byte_or_bit_planes():
    ids = np.array([0x0102, 0x0304, 0x0507], "<u4")
    assert [plane.tolist() for plane in Layout(3, 8, 2).to_planes(ids)] == [
        [2, 4, 7],
        [1, 3, 5],
    ]
    assert [plane.tolist() for plane in Layout(3, 1, 2).to_planes(ids)] == [
        [0b0010_0000],
        [0b1010_0000],
    ]


def test_shard_compresses_below_two_bytes_per_token_and_detects_corruption():
    ids = encode(BYTE_TOKENIZER, generate_prose(1, 20_000))
    shard_bytes = serialize_shard(ids, Layout(1 << 16, 8, 2))
    assert len(shard_bytes) < 1.6 * len(ids)
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(shard_bytes[:-1]))
    with pytest.raises(zstandard.ZstdError):
        ShardReader(
            pa.BufferReader(shard_bytes[:500] + b"\0\0\0\0" + shard_bytes[504:])
        ).read(0, 1)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path, plane_bits):
    rows = [*edge_case_rows(), *((-i, generate_prose(i, i)) for i in range(60))]
    output_dir = tmp_path / "token ids 100%"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write(
            with_conflicting_columns(table(spark, rows), "file", "start", "ids"),
            output_dir,
            block_size=64,
            plane_bits=plane_bits,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(output_dir.glob("ids/*.planes"))) > 1
    # Simulate a partial file left by a task attempt on a lost executor.
    (output_dir / "ids" / "00000000-unfinished.planes").write_bytes(b"half a file")
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = Counter(
        (doc_id, (*encode(BYTE_TOKENIZER, text), 0)) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, tuple(unpack_token_ids(row.ids))) for row in stored_rows)
        == expected
    )
    assert [row.doc_id for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((len(row.ids) // 4 for row in stored_rows[:-1]), initial=0)
    )


def test_empty_input_round_trips_and_existing_output_is_rejected(spark, tmp_path):
    write(table(spark, []), tmp_path)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="exists"):
        write(table(spark, [(1, "more")]), tmp_path)
