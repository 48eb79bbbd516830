"""Test the sharded prefix trie against a reference trie built from all prefixes. The chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ringsieve.llm.prefix_trie import build_prefix_trie, conversation_trie, sort_paths
from tests.llm.corpus import load_sample_rows
from tests.llm.tries import build_reference_trie
from tests.support import make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def node_rows(trie):
    return sorted(map(tuple, trie.with_ending_digests().collect()))


def reconstruct_conversations(nodes_df, endings_df, turns_df):
    """Rebuild each conversation by following parent pointers from its terminal node to the root."""
    parents = {
        (row.conv_id, row.depth): row.parent_conv_id for row in nodes_df.collect()
    }
    rows = turns_df.collect()
    assert len(rows) == len(parents) - 1
    turn_by_node = {(row.conv_id, row.depth): (row.role, row.text) for row in rows}

    def build_path(conv_id, depth):
        return (
            [
                *build_path(parents[conv_id, depth], depth - 1),
                turn_by_node[conv_id, depth],
            ]
            if depth
            else []
        )

    return {
        conv_id: build_path(row.conv_id, row.depth)
        for row in endings_df.collect()
        for conv_id in row.ended
    }


def make_branching_conversations():
    """Generate conversations of 0 to 70 turns that branch at all depths. A third are duplicates of one conversation."""
    rng, conversations = random.Random(3), [[]]
    for _ in range(200):
        base = rng.choice(conversations)
        suffix = [
            (rng.choice(["user", "bot"]), "é" * rng.randrange(3))
            for _ in range(rng.choice([0, 1, 3, 30]))
        ]
        conversations.append(
            (base[: rng.randint(len(base) // 2, len(base))] + suffix)[:70]
        )
    conversations += [conversations[150]] * 100
    return dict(zip(rng.sample(range(-50, 2000), len(conversations)), conversations))


@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.lists(st.integers(1, 2), max_size=3)),
        min_size=1,
        max_size=12,
    )
)
def test_sort_paths_is_stable_across_column_blocks(path_specs):
    paths = [[1] * prefix_length + suffix for prefix_length, suffix in path_specs]
    order, lcp_lengths = sort_paths(
        np.array(sum(paths, []), np.int64), np.array(list(map(len, paths)))
    )
    assert order.tolist() == sorted(range(len(paths)), key=paths.__getitem__)
    assert lcp_lengths[1:].tolist() == [
        len(commonprefix([paths[a], paths[b]])) for a, b in zip(order, order[1:])
    ]


@pytest.mark.parametrize("shard_turns", [1_000_000, 100])
def test_nodes_match_reference_trie_regardless_of_shard_boundaries(spark, shard_turns):
    conversations = make_branching_conversations()
    rows = [
        (conv_id, 2 * position, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    conv_ids_df = make_df(
        spark, [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = build_prefix_trie(
        make_df(spark, rows[::-1], TURNS_SCHEMA), conv_ids_df, shard_turns
    )

    assert node_rows(trie) == build_reference_trie(conversations)
    ended_id_chunks = [row.ended for row in trie.endings.collect()]
    assert sorted(sum(ended_id_chunks, [])) == sorted(conversations)
    assert max(map(len, ended_id_chunks)) < 100


def test_conversation_trie_writes_expected_tables_for_sample(
    spark, sample_dir, tmp_path
):
    conversations = defaultdict(list)
    for row in sorted(
        load_sample_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    nodes_df = conversation_trie(spark, sample_dir, str(tmp_path / "trie"))
    assert sorted(map(tuple, nodes_df.collect())) == [
        row[:-1] for row in build_reference_trie(conversations)
    ]
    assert spark.read.parquet(str(tmp_path / "trie/endings")).select(
        F.explode("ended")
    ).count() == len(conversations)
    output_dfs = (
        spark.read.parquet(str(tmp_path / "trie" / name))
        for name in ("nodes", "endings", "turns")
    )
    assert reconstruct_conversations(*output_dfs) == conversations


def test_handles_nulls_ties_duplicates_long_texts_and_column_collisions(spark):
    long_text = "word " * 400_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (2, 1, "user", long_text),
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
        (5, 0, "user", "tie"),
        (5, 0, "bot", "tie"),
        (6, 7, "bot", "tie"),
        (6, 7, "user", "tie"),
        (None, 0, "user", "nobody's"),
    ]
    colliding_columns = {
        name: F.lit("x") for name in ("path", "depth", "shard", "step", "id")
    }
    turns_df = make_df(spark, rows, TURNS_SCHEMA).withColumns(colliding_columns)
    trie = build_prefix_trie(turns_df)
    nodes = node_rows(trie)

    empty_turn = ("", "")
    long_turn = ("user", long_text)
    tied_turns = [("user", "tie"), ("bot", "tie")]
    paths = [
        [empty_turn, long_turn],
        [empty_turn, long_turn, long_turn],
        [("ab", "c")],
        [("a", "bc")],
        tied_turns,
        tied_turns,
    ]
    assert nodes == build_reference_trie(dict(enumerate(paths, 1)))
    assert nodes[0][:-1] == (1, 0, None, 6, 4, 4, len(long_text) + 6)
    assert reconstruct_conversations(
        trie.nodes, trie.endings, trie.node_turns(turns_df)
    ) in (
        dict(enumerate([*paths[:4], order, order], 1))
        for order in (tied_turns, tied_turns[::-1])
    )


def test_empty_turns_produce_at_most_a_root_node(spark):
    empty_df = make_df(spark, [], TURNS_SCHEMA)
    empty_trie = build_prefix_trie(empty_df)
    assert node_rows(empty_trie) == empty_trie.node_turns(empty_df).collect() == []
    root_only_rows = node_rows(
        build_prefix_trie(empty_df, make_df(spark, [(10,), (9,), (9,)], "conv_id long"))
    )
    assert root_only_rows == [
        (9, 0, None, 2, 0, 1, 0, hashlib.sha256(b"9,10").hexdigest())
    ]
