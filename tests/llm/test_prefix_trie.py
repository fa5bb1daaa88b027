"""Compare the conversation trie with brute-force prefix enumeration. All chat turns are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from cellweave.llm.prefix_trie import PrefixTrie
from cellweave.llm.sparse_table import SparseTable
from cellweave.operators.skew import SALT_BUCKET_ROWS_KEY
from cellweave.runtime import MAX_BROADCAST_BYTES_KEY
from tests.compare import rows
from tests.llm import brute_force, made_up


def _make_turns_df(spark, turn_rows):
    return spark.createDataFrame(made_up.table("conversations", turn_rows))


def _collect_nodes(trie):
    return Counter(rows(trie.nodes().drop("first_position")))


def _make_conversations(seed):
    """Generate conversations: a third identical, a third with a common opening, and the rest mostly random.

    Turns are drawn from a small set so that many prefixes are shared.
    """
    rng = random.Random(seed)
    prompt = [("system", "be brief and kind"), ("user", "hello there")]
    turns = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("", "yes", "no\tnot  at all ")
    ]
    conversations = [prompt] * 200 + [
        prompt[: rng.randint(1, 2)] + rng.choices(turns, k=3) for _ in range(200)
    ]
    conversations += [rng.choices(turns, k=rng.randint(0, 5)) for _ in range(198)] + [
        [turns[1]] * n for n in (90, 99)
    ]
    return dict(
        zip(rng.sample(range(-(2**40), 2**40), len(conversations)), conversations)
    )


@pytest.mark.parametrize("size", [0, 1, 2, 7, 64, 100])
def test_sparse_table_matches_linear_scan(size):
    values = np.random.default_rng(size).integers(0, 9, size)
    table = SparseTable(values)
    positions = np.arange(size + 1)
    starts, ends = np.triu_indices(size + 1, 1)
    assert list(table.minimum(starts, ends)) == [
        values[start:end].min() for start, end in zip(starts, ends)
    ]
    for threshold in range(10):
        boundaries = [-1, *np.flatnonzero(values < threshold), size]
        assert list(table.extend_right(positions, threshold)) == [
            min(i for i in boundaries if i >= pos) for pos in positions
        ]
        assert list(table.extend_left(positions, threshold)) == [
            max(i for i in boundaries if i < pos) + 1 for pos in positions
        ]


@pytest.mark.parametrize(
    "block_turns, broadcast_bytes", [(1, 10**6), (40, -1), (10**6, 10**6)]
)
def test_trie_matches_brute_force_for_any_block_size(
    spark, block_turns, broadcast_bytes
):
    session = spark.newSession()
    conversations = _make_conversations(block_turns)
    session.conf.set(MAX_BROADCAST_BYTES_KEY, broadcast_bytes)
    session.conf.set(SALT_BUCKET_ROWS_KEY, 50)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", block_turns > 40)
    turn_rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(turn_rows)
    conv_ids_df = _make_turns_df(session, [(conv_id,) for conv_id in conversations])
    trie = PrefixTrie.build(
        _make_turns_df(session, turn_rows), conv_ids_df, block_turns
    )
    assert _collect_nodes(trie) == Counter(brute_force.trie_nodes(conversations))
    assert rows(trie.pieces.selectExpr("max(n_convs)")) <= [(2 * block_turns,)]

    members = rows(trie.members(), "position", "conv_id", "n_turns")
    assert [pos for pos, *_ in members] == list(range(len(conversations)))
    assert all(
        len(conversations[conv_id]) == n_turns for _, conv_id, n_turns in members
    )
    for conv_id, depth, start, n_convs in rows(
        trie.nodes(), "conv_id", "depth", "first_position", "n_convs"
    ):
        prefixes = {
            tuple(conversations[member_id][:depth])
            for _, member_id, _ in members[start : start + n_convs]
        }
        assert prefixes == {tuple(conversations[conv_id][:depth])}


def test_handles_nulls_duplicate_turns_and_long_texts(spark):
    long_text = made_up.generate_prose(0, 200_000)
    turn_rows = [
        *[(1, 5, "user", long_text), (1, None, None, None)],
        *[(2, 0, "", ""), (2, 1, "user", long_text), (2, 1, "user", long_text)],
        *[(3, 0, "", None), (3, 1, "user", long_text + ".")],
        *[(4, 0, "a:b", "c"), (5, 0, "a", "b:c"), (None, 0, "user", "nobody's")],
    ]
    expected = {
        1: [("", ""), ("user", long_text)],
        2: [("", ""), ("user", long_text), ("user", long_text)],
        3: [("", ""), ("user", long_text + ".")],
        4: [("a:b", "c")],
        5: [("a", "b:c")],
    }
    assert _collect_nodes(
        PrefixTrie.build(_make_turns_df(spark, turn_rows))
    ) == Counter(brute_force.trie_nodes(expected))


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    turn_rows = [
        (1, 0, "user", "one"),
        (1, 0, "user", "two"),
        (2, 7, "user", "two"),
        (2, 7, "user", "one"),
    ]
    assert rows(
        PrefixTrie.build(_make_turns_df(spark, turn_rows)).nodes(), "depth", "n_convs"
    ) == [(0, 2), (1, 2), (2, 2)]


def test_single_empty_conversation_yields_root_only_trie(spark):
    trie = PrefixTrie.build(
        _make_turns_df(spark, []), _make_turns_df(spark, [(7,), (7,)])
    )
    assert _collect_nodes(trie) == {
        (7, 0, None, 1, 0, 1, 0, brute_force.sha256("7")): 1
    }
