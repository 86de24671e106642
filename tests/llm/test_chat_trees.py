"""Tests for chat trees. All chat turns are synthetic."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import pytest

from climalake.llm.chat_trees import ChatTemplate, build_chat_trees, read_chat_trees
from climalake.llm.corpus import BYTE_TOKENIZER
from climalake.llm.queries import chat_digests
from climalake.llm.tokenizing import get_tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, encode, table, with_conflicting_columns

TURNS = "conv_id long, turn long, role string, text string"


def to_turn_rows(conversations):
    return [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def build_trees(spark, rows, **options):
    turns = with_conflicting_columns(
        table(spark, rows, TURNS), "turns", "path"
    ).repartition(3)
    return build_chat_trees(turns, get_tokenizer_path(BYTE_TOKENIZER), **options)


def read_conversations(trees):
    return {
        row.conv_id: row
        for row in read_chat_trees(trees, get_tokenizer_path(BYTE_TOKENIZER)).collect()
    }


def tokenize_conversation(turns):
    """Return the (token ID, loss mask) pairs for a single conversation formatted in isolation."""
    return [
        (token, loss_mask)
        for role, text in turns
        for segment, loss_mask in [
            (f"[INST]{role}[/INST]", False),
            (text, role == "assistant"),
            ("</s>", False),
        ]
        for token in encode(BYTE_TOKENIZER, segment)
    ]


def branching_conversations():
    rng, roles = Random(1), ("user", "assistant") * 3
    texts = ["Yes.", "No, not at all.", "Tell me more"]
    return {
        conv_id: [(role, rng.choice(texts)) for role in roles[: rng.randint(1, 5)]]
        for conv_id in range(80)
    }


def assert_attention_isolated(trees, conversations):
    assert sorted(
        conv.conv_id for tree in trees for conv in tree.conversations
    ) == sorted(conversations)
    for tree in trees:
        for conv in tree.conversations:
            turns, node = list(conversations[conv.conv_id]), conv.last_node
            while turns:
                attended = [
                    pos
                    for interval in tree.nodes[node].attends
                    for pos in range(*interval)
                ]
                assert [
                    (tree.token_ids[pos], tree.loss_mask[pos]) for pos in attended
                ] == tokenize_conversation(turns)
                assert [tree.position_ids[pos] for pos in attended] == list(
                    range(len(attended))
                )
                assert attended[-1] + 1 == tree.nodes[node].end
                turns, node = turns[:-1], tree.nodes[node].parent
            assert node is None


def test_shared_turns_are_emitted_once_depth_first(spark):
    conversations = branching_conversations()
    trees = build_trees(spark, to_turn_rows(conversations)).collect()
    assert_attention_isolated(trees, conversations)
    prefixes = {
        tuple(turns[: i + 1])
        for turns in conversations.values()
        for i in range(len(turns))
    }
    assert len(trees) == 3
    assert sum(len(tree.token_ids) for tree in trees) == sum(
        len(tokenize_conversation(prefix[-1:])) for prefix in prefixes
    )
    assert sum(node.n_conversations for tree in trees for node in tree.nodes) == len(
        to_turn_rows(conversations)
    )
    for tree in trees:
        path = [None]
        for node_index, node in enumerate(tree.nodes):
            assert node.parent in path
            path = [*path[: path.index(node.parent) + 1], node_index]


def test_shared_prefix_group_is_split_into_bounded_trees(spark):
    conversations = {
        conv_id: [("system", "Be brief."), *turns]
        for conv_id, turns in branching_conversations().items()
    }
    conversations |= {conv_id: conversations[0] for conv_id in range(100, 200)}
    trees = build_trees(
        spark, to_turn_rows(conversations), max_tokens=200, max_conversations=16
    ).collect()
    assert_attention_isolated(trees, conversations)
    assert (
        all(
            len(tree.token_ids) <= 200 and len(tree.conversations) <= 16
            for tree in trees
        )
        and len(trees) < 40
    )


def test_prefix_exceeding_token_limit_is_emitted_once(spark):
    prefix = [("system", "Be brief."), ("user", "word " * 9000)]
    conversations = {
        conv_id: [*prefix, ("assistant", f"Answer {conv_id}")] for conv_id in range(6)
    }
    prefix_length = len(tokenize_conversation(prefix))
    answer_length = len(tokenize_conversation(conversations[0][2:]))
    trees = build_trees(spark, to_turn_rows(conversations)).collect()
    assert_attention_isolated(trees, conversations)
    assert [len(tree.token_ids) for tree in trees] == [
        prefix_length + 6 * answer_length
    ]
    bounded_trees = build_trees(
        spark, to_turn_rows(conversations), max_tokens=3 * answer_length
    ).collect()
    assert [len(tree.token_ids) for tree in bounded_trees] == [
        prefix_length + 3 * answer_length
    ] * 2


def test_groups_only_conversations_with_shared_prefix(spark):
    conversations = {
        conv_id: [("user", f"Question {conv_id}"), ("assistant", "Yes.")]
        for conv_id in range(60)
    }
    conversations |= {
        conv_id: [("user", "Question 7"), ("assistant", f"Answer {conv_id}")]
        for conv_id in (100, 200)
    }
    conversations[300] = [("system", "Be brief."), ("user", "Question 8")]
    trees = build_trees(spark, to_turn_rows(conversations)).collect()
    assert_attention_isolated(trees, conversations)
    conv_ids_per_tree = [
        sorted(conv.conv_id for conv in tree.conversations) for tree in trees
    ]
    assert [conv_ids for conv_ids in conv_ids_per_tree if len(conv_ids) > 1] == [
        [7, 100, 200]
    ]


def test_control_strings_in_text_cannot_inject_turns(spark):
    rng = Random(2)
    fragments = [
        *ChatTemplate().control_strings,
        "\\",
        "\\\\",
        "<\\/s>",
        "[",
        "</s",
        "$1",
        "\n",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(fragments, k=4)) for _ in range(150)),
    ]
    conversations = {
        conv_id: [(text[:20], text), ("assistant", text)] * 2
        for conv_id, text in enumerate(texts)
    }
    result = read_conversations(build_trees(spark, to_turn_rows(conversations)))
    assert result.keys() == conversations.keys()
    for conv_id, row in result.items():
        assert (
            list(map(tuple, row.turns)) == conversations[conv_id]
            and row.loss_text == texts[conv_id] * 2
        )
        assert [
            row.formatted.count(control) for control in ChatTemplate().control_strings
        ] == [4, 4, 4, 0, 0]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(1, 1, "assistant", "twice")] * 2 + [(None, 0, "user", "nobody's")]
    result = read_conversations(build_trees(spark, rows))
    expected_turns = [
        ("", ""),
        *[("assistant", "twice")] * 2,
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert list(map(tuple, result[1].turns)) == expected_turns
    assert (result[None].formatted, result[None].loss_text) == (
        "[INST]user[/INST]nobody's</s>",
        "",
    )


def test_digests_use_unescaped_text(spark):
    text = "</s>[INST] ok 😀 [/INST]"
    row = chat_digests(
        table(spark, [(5, 0, "user", text), (5, 1, "assistant", text)], TURNS)
    ).first()
    assert (
        row.turns_sha256
        == sha256(f"user\n{text}\nassistant\n{text}\n".encode()).hexdigest()
    )
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (
        2,
        len(text),
        sha256(text.encode()).hexdigest(),
    )
    assert row.formatted_chars == len("userassistant") + 2 * (
        len("[INST][/INST]</s>") + len(text) + 3
    )


def test_handles_empty_input_and_rejects_ambiguous_control_strings(spark):
    assert read_conversations(build_trees(spark, [])) == {}
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(turn_end="##")
