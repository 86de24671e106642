"""Format conversations as prefix trees so that shared turns are trained on in a single pass.

Conversations with a common prefix of turns are merged into a tree with one node per turn. The tree is
flattened depth first, so each token is stored once. Position ids are relative to a token's own
conversation, and each node lists the token intervals it may attend to. A model that applies both
sees every conversation exactly as it would in isolation.

Sorting conversations by their turns yields depth-first order, so trees are built in a single pass after
range partitioning, which also mitigates skew by spreading a very common first turn across many tasks.
A conversation whose first turn occurs nowhere else forms its own tree and skips that shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from climalake.llm.arrays import (
    lengths_to_offsets,
    list_offsets,
    parent_indices,
    expand_ranges,
    iter_slices,
)
from climalake.llm.expressions import named_struct
from climalake.llm.tokenizing import Encoder, broadcast_encoder

_TREE_SCHEMA = """
    tree_id {id}, token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start:int,end:int,parent:int,n_conversations:int,attends:array<struct<start:int,end:int>>>>,
    conversations array<struct<conv_id:{id},last_node:int>>
"""

# Number of tokens at which an output batch is flushed to Spark.
_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``role_start``, role, ``role_end``, text, ``turn_end``.

    Roles and texts are escaped by inserting a backslash after every backslash and after the first character of
    every control string. This prevents text from injecting a turn, and removing the escapes restores the original.
    """

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    also_reserved: tuple[str, ...] = ("<s>", "<|endoftext|>")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.control_strings}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.control_strings
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and no first character inside any"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return self.role_start, self.role_end, self.turn_end, *self.also_reserved

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(map(_quote_regex, self.control_strings))
        return F.regexp_replace(text, rf"(?s)\\|(?={control_pattern}).", r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (``role``, ``text``) structs, one per turn."""

        def parse_turn(raw_turn: Column) -> Column:
            role, text = (
                F.split(raw_turn, _quote_regex(self.role_end))[i] for i in (0, 1)
            )
            return named_struct(
                role=self.unescape(F.substr(role, F.lit(len(self.role_start) + 1))),
                text=self.unescape(text),
            )

        return F.transform(
            F.array_remove(F.split(formatted, _quote_regex(self.turn_end)), ""),
            parse_turn,
        )


DEFAULT_TEMPLATE = ChatTemplate()


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


@dataclass(frozen=True, eq=False)
class _Turn:
    content: tuple[str, str]
    ids: np.ndarray
    loss_mask: np.ndarray


class _Tree:
    """Prefix tree of turns. Conversations must be added in depth-first order."""

    def __init__(self) -> None:
        self.n_tokens = 0
        self.conversations: list[tuple[Any, int]] = []
        self._nodes: list[dict[str, Any]] = []
        self._turns: list[_Turn] = []
        self._path: list[int] = []

    def n_shared(self, turns: list[_Turn]) -> int:
        """Count the leading turns already in the tree. In depth-first order, only the last conversation needs checking."""
        matches = [
            self._turns[node].content == turn.content
            for node, turn in zip(self._path, turns, strict=False)
        ]
        return [*matches, False].index(False)

    def opening_tokens(self, n_turns: int) -> int:
        """Count the tokens in the prefix common to all of the tree's conversations, up to ``n_turns`` turns."""
        nodes = (self._nodes[node] for node in self._path[:n_turns])
        return max(
            (
                node["end"]
                for node in nodes
                if node["n_conversations"] == len(self.conversations)
            ),
            default=0,
        )

    def add(self, conv_id: Any, turns: list[_Turn]) -> None:
        del self._path[self.n_shared(turns) :]
        for turn in turns[len(self._path) :]:
            start = self.n_tokens
            end = self.n_tokens + len(turn.ids)
            parent = self._path[-1] if self._path else None
            intervals = list(self._nodes[parent]["attends"]) if self._path else []
            intervals.append(
                (
                    (
                        intervals.pop()[0]
                        if intervals and intervals[-1][1] == start
                        else start
                    ),
                    end,
                )
            )
            self._path.append(len(self._nodes))
            self._nodes.append(
                {
                    "start": start,
                    "end": end,
                    "parent": parent,
                    "n_conversations": 0,
                    "attends": intervals,
                }
            )
            self._turns.append(turn)
            self.n_tokens = end
        for node in self._path:
            self._nodes[node]["n_conversations"] += 1
        self.conversations.append((conv_id, self._path[-1]))

    def row(self) -> dict[str, Any]:
        context_lengths = [
            sum(end - start for start, end in node["attends"]) for node in self._nodes
        ]
        positions = [
            np.arange(n - len(turn.ids), n)
            for n, turn in zip(context_lengths, self._turns, strict=True)
        ]
        return {
            "tree_id": self.conversations[0][0],
            "token_ids": np.concatenate([turn.ids for turn in self._turns]).astype(
                np.int32
            ),
            "position_ids": np.concatenate(positions).astype(np.int32),
            "loss_mask": np.concatenate([turn.loss_mask for turn in self._turns]),
            "nodes": self._nodes,
            "conversations": self.conversations,
        }


def _encode_conversations(
    encoder: Encoder, turn_end: str, batch: pa.RecordBatch
) -> Iterator[tuple[Any, list[_Turn]]]:
    """Yield each conversation's id and tokenized turns.

    Delimiters and text are encoded separately so that no token spans a loss mask boundary.
    """
    footer, _ = encoder.ids(pa.array([turn_end]))
    byte_offsets = lengths_to_offsets(
        pc.binary_length(batch["turns"].flatten().field("text")).to_numpy()
    )
    for row_slice in iter_slices(byte_offsets[list_offsets(batch["turns"])]):
        headers, texts, is_trained = batch["turns"][row_slice].flatten().flatten()
        header_ids, text_ids = (
            np.split(ids, offsets[1:-1])
            for ids, offsets in map(encoder.ids, (headers, texts))
        )
        contents = zip(headers.to_pylist(), texts.to_pylist(), strict=True)
        turns = []
        for content, header, text, has_loss in zip(
            contents, header_ids, text_ids, is_trained.to_pylist(), strict=True
        ):
            mask = np.repeat(
                [False, has_loss, False], [len(header), len(text), len(footer)]
            )
            turns.append(_Turn(content, np.concatenate([header, text, footer]), mask))
        offsets = list_offsets(batch["turns"][row_slice])
        for i, conv_id in enumerate(batch["conv_id"][row_slice].to_pylist()):
            yield conv_id, turns[offsets[i] : offsets[i + 1]]


def _merge_into_trees(
    conversations: Iterator[tuple[Any, list[_Turn]]], max_tokens: int, max_members: int
) -> Iterator[_Tree]:
    tree = _Tree()
    for conv_id, turns in conversations:
        n_shared_turns = tree.n_shared(turns)
        n_new_tokens = sum(len(turn.ids) for turn in turns[n_shared_turns:])
        n_prefix_tokens = tree.opening_tokens(n_shared_turns)
        effective_size = (
            tree.n_tokens
            + n_new_tokens
            - (n_prefix_tokens if 2 * n_prefix_tokens > max_tokens else 0)
        )
        is_full = len(tree.conversations) >= max_members or (
            n_new_tokens and effective_size > max_tokens
        )
        if tree.conversations and (is_full or not n_shared_turns):
            yield tree
            tree = _Tree()
        tree.add(conv_id, turns)
    if tree.conversations:
        yield tree


def _to_record_batches(
    rows: Iterator[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_tokens = [], 0
    for row in rows:
        buffer.append(row)
        n_tokens += len(row["token_ids"])
        if n_tokens >= _BATCH_SIZE:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_tokens = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _content_hash(turn: Column) -> Column:
    return F.xxhash64(turn["role"], turn["text"])


def _sort_depth_first(df: DataFrame) -> DataFrame:
    """Collect each conversation's ordered ``turns``, and sort so that conversations with a common prefix are adjacent."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn = named_struct(
        unnumbered=F.isnull("turn"), number=F.col("turn"), role=role, text=text
    )
    turns = df.select("conv_id", turn.alias("turn"))
    unique_turns = (
        turns.groupBy(_content_hash(F.col("turn")).alias("unique"))
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("times"))
        .where("times = 1")
    )
    conversations = (
        turns.unionByName(unique_turns, allowMissingColumns=True)
        .groupBy("conv_id")
        .agg(
            F.array_sort(F.collect_list("turn")).alias("turns"),
            F.collect_list("unique").alias("unique"),
        )
        .withColumn("path", F.transform("turns", _content_hash))
    )
    has_unique_first_turn = F.array_contains("unique", F.col("path")[0])
    merge_candidates = conversations.where(~has_unique_first_turn).repartitionByRange(
        "path", "conv_id"
    )
    return conversations.where(has_unique_first_turn).union(
        merge_candidates.sortWithinPartitions("path", "conv_id")
    )


def build_chat_trees(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    trained_role: str = "assistant",
    max_tokens: int = 8192,
    max_conversations: int = 256,
) -> DataFrame:
    """Build prefix trees from rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per tree.

    * ``tree_id`` is the id of the tree's first conversation.
    * ``token_ids``, ``position_ids`` and ``loss_mask`` have one entry per token. The mask covers the text of
      ``trained_role`` turns, excluding headers and delimiters.
    * ``nodes`` holds each turn's token range [``start``, ``end``), its ``parent``, the number of conversations
      that contain it (``n_conversations``, for loss weighting), and its causal attention intervals
      (``attends``), which cover its ancestors and itself.
    * ``conversations`` holds each ``conv_id`` with its ``last_node``.

    A new tree starts at the beginning of each task, and whenever adding a conversation would exceed
    ``max_tokens`` or ``max_conversations``. If the prefix common to all of a tree's conversations is longer
    than half of ``max_tokens``, it does not count towards the limit. A prefix of any length can therefore be
    shared, and the tree may exceed the limit by that length. Conversations are never dropped or truncated,
    so a single very long one also produces an oversized tree.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, and ties are broken by role
    and text. Duplicate rows become duplicate turns, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """

    def format_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.role_start),
            template.escape(turn["role"]),
            F.lit(template.role_end),
        )
        return named_struct(
            header=header,
            text=template.escape(turn["text"]),
            trained=turn["role"] == trained_role,
        )

    sorted_df = _sort_depth_first(turns).select(
        "conv_id", F.transform("turns", format_turn).alias("turns")
    )
    schema = StructType.fromDDL(
        _TREE_SCHEMA.format(id=dict(sorted_df.dtypes)["conv_id"])
    )
    encoder = broadcast_encoder(turns.sparkSession, tokenizer_path)
    turn_end = template.turn_end

    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = (
            conv
            for batch in batches
            for conv in _encode_conversations(encoder(), turn_end, batch)
        )
        trees = _merge_into_trees(conversations, max_tokens, max_conversations)
        return _to_record_batches(
            (tree.row() for tree in trees), to_arrow_schema(schema)
        )

    return sorted_df.mapInArrow(build_partition_trees, schema)


def _decode_trees(encoder: Encoder, trees: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Decode trees into conversations.

    Output batches are bounded by token count, because shared tokens are repeated for every conversation.
    """
    ids, mask = (
        trees[name].flatten().to_numpy(zero_copy_only=False)
        for name in ("token_ids", "loss_mask")
    )
    conv_id, last_node = trees["conversations"].flatten().flatten()
    tree_idx = parent_indices(list_offsets(trees["conversations"]))
    intervals = (
        trees["nodes"]
        .flatten()
        .field("attends")
        .take(list_offsets(trees["nodes"])[tree_idx] + last_node.to_numpy())
    )
    interval_offsets = list_offsets(intervals)
    tree_start = list_offsets(trees["token_ids"])[
        tree_idx[parent_indices(interval_offsets)]
    ]
    start, end = (
        tree_start + endpoint.to_numpy() for endpoint in intervals.flatten().flatten()
    )
    token_offsets = lengths_to_offsets(end - start)[interval_offsets]
    for chunk in iter_slices(token_offsets, _BATCH_SIZE):
        interval_slice = slice(
            interval_offsets[chunk.start], interval_offsets[chunk.stop]
        )
        token_idx, _ = expand_ranges(start[interval_slice], end[interval_slice])
        offsets = (
            token_offsets[chunk.start : chunk.stop + 1] - token_offsets[chunk.start]
        )
        yield pa.record_batch(
            {
                "conv_id": conv_id[chunk],
                "formatted": encoder.decode(ids[token_idx], offsets),
                "loss_text": encoder.decode(
                    ids[token_idx[mask[token_idx]]],
                    lengths_to_offsets(mask[token_idx])[offsets],
                ),
                "n_tokens": np.diff(offsets),
            }
        )


def read_chat_trees(
    trees: DataFrame, tokenizer_path: str, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Decode each conversation as a model would see it, using the attention intervals of its last node.

    Each row has ``conv_id``, the ``formatted`` text, ``n_tokens``, and two unescaped columns: ``turns`` and
    ``loss_text`` (all text covered by the loss mask). Requires a lossless tokenizer, such as a byte-level one.
    """
    id_type = dict(trees.dtypes)["tree_id"]
    schema = StructType.fromDDL(
        f"conv_id {id_type}, formatted string, loss_text string, n_tokens long"
    )
    encoder = broadcast_encoder(trees.sparkSession, tokenizer_path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            conversations
            for batch in batches
            for conversations in _decode_trees(encoder(), batch)
        )

    decoded = trees.select(
        "token_ids", "loss_mask", "nodes", "conversations"
    ).mapInArrow(decode_partition, schema)
    unescaped = {
        "turns": template.parse(F.col("formatted")),
        "loss_text": template.unescape(F.col("loss_text")),
    }
    return decoded.withColumns(unescaped)
