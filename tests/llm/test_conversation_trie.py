"""The conversation trie against a dictionary of all prefixes. Every chat turn here is made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from seisframe.llm import queries, zfast_trie
from seisframe.llm.conversation_trie import (
    TrieSettings,
    build_trie,
    compute_terminal_digests,
)
from seisframe.llm.tables import read_corpus_table
from seisframe.session import create_local_df
from tests.helpers import collect_sorted

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
REPORT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_chars",
)


def reference_trie_report(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Compute the expected ``trie_report`` rows by brute force, in sorted order."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    rows = {}
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_rows = ids_by_prefix[prefix], [
            rows[child] for child in children[prefix]
        ]
        saved_chars = sum(row[6] for row in child_rows) + (
            (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        n_leaves = sum(row[5] for row in child_rows) or 1
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows[prefix] = (
            ids[0],
            len(prefix),
            parent,
            len(ids),
            len(child_rows),
            n_leaves,
            saved_chars,
            digest,
        )
        children[prefix[:-1]].append(prefix)
    return sorted(rows.values())


def generate_branching_conversations(
    seed: int, count: int
) -> dict[int, list[tuple[str, str]]]:
    """Generate each conversation from a prefix of an earlier one, giving duplicates, prefixes and long shared paths."""
    rng, conversations = random.Random(seed), [[]]
    for _ in range(count):
        base = rng.choice(conversations)
        prefix = base[: rng.randint(0, len(base) + 3)]
        n_new_turns = rng.choice([0, 1, 2, 9]) or int(not prefix)
        roles = rng.choices(["user", "bot"], k=n_new_turns)
        texts = rng.choices(["", "hi", "🙂 ok"], k=n_new_turns)
        conversations.append([*prefix, *zip(roles, texts)])
    return dict(zip(rng.sample(range(-50, 10**12), count), conversations[1:]))


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return create_local_df(
        spark, random.Random(1).sample(rows, len(rows)), TURNS_SCHEMA
    )


@pytest.mark.parametrize(
    "settings",
    [TrieSettings(batch_growth=4), TrieSettings(batch_growth=20, page_turns=5)],
)
def test_nodes_match_reference_across_batch_and_page_sizes(
    spark, many_partitions, settings
):
    conversations = generate_branching_conversations(settings.batch_growth, 250)
    trie = build_trie(make_turns_df(spark, conversations), settings)
    assert collect_sorted(trie.nodes.select(*REPORT_COLUMNS)) == [
        row[:-1] for row in reference_trie_report(conversations)
    ]

    parents = dict(trie.nodes.select("node_id", "parent_id").collect())
    turn_by_node = {row.node_id: (row.role, row.text) for row in trie.texts.collect()}

    def get_path(node_id):
        return (
            [*get_path(parents[node_id]), turn_by_node[node_id]]
            if parents[node_id]
            else []
        )

    assert {
        row.conv_id: get_path(row.node_id) for row in trie.ends.collect()
    } == conversations


def test_search_stops_at_deepest_inner_node_of_each_path(spark, many_partitions):
    rng = random.Random(5)
    words = [
        "".join(rng.choices("ab", [9, 1], k=rng.randint(1, 40))) for _ in range(400)
    ]
    rows = [
        (i, b"", 0, [w[: n + 1].encode() for n in range(len(w))], [1] * len(w))
        for i, w in enumerate(words)
    ]
    paths = create_local_df(
        spark,
        rows,
        "draw long, parent binary, top long, path array<binary>, sizes array<int>",
    )
    edges = zfast_trie.build_edges(
        paths.filter("draw < 60"), batch_growth=8, max_steps=64
    )

    next_letters = defaultdict(set)
    for word in words[:60]:
        for n in range(1, len(word) + 1):
            next_letters[word[:n]].add(word[n : n + 1])
    inner_nodes = {
        prefix for prefix, letters in next_letters.items() if len(letters) > 1
    }
    nodes = sorted((edge.path[-1].decode(), edge.inner) for edge in edges.collect())
    assert nodes == sorted(
        (node, node in inner_nodes) for node in inner_nodes.union(words[:60])
    )

    deepest = [
        max(
            (prefix for prefix in ["", *inner_nodes] if word.startswith(prefix)),
            key=len,
        )
        for word in words
    ]
    actual = [
        (row.parent.decode(), len(row.path))
        for row in zfast_trie.find_exit_nodes(paths, edges, 64).collect()
    ]
    assert sorted(actual) == sorted(
        (prefix, len(word) - len(prefix)) for prefix, word in zip(deepest, words)
    )


def test_two_fattest_numbers(spark):
    ranges = [
        (low, high)
        for base in (0, 2**40)
        for high in range(base, base + 40)
        for low in range(base, high)
    ]
    actual = create_local_df(spark, ranges, "a long, b long").select(
        zfast_trie.two_fattest(col("a"), col("b"))
    )
    assert [row[0] for row in actual.collect()] == [
        max(range(a + 1, b + 1), key=lambda n: n & -n) for a, b in ranges
    ]


def test_skewed_node_digest_covers_all_partitions(spark, many_partitions):
    terminals = spark.range(-7, 20_000).selectExpr(
        "binary(if(id = 5, 'rare', 'common')) AS node_id", "id AS conv_id"
    )
    ids_by_node = {
        b"rare": "5",
        b"common": ",".join(str(i) for i in range(-7, 20_000) if i != 5),
    }
    assert dict(compute_terminal_digests(terminals).collect()) == {
        k: hashlib.sha256(v.encode()).hexdigest() for k, v in ids_by_node.items()
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "é" * 300_000
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, -5, "", ""),
        (2, 9, "user", long_text),
    ]
    rows += [
        (3, 0, "user", "again"),
        (3, 0, "user", "again"),
        (None, 0, "user", "stray"),
    ]
    rows += [(4, 0, "a:", "b"), (5, 0, "a", ":b"), (2**63 - 1, 0, "user", "again")]
    turns = create_local_df(spark, rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["digest", "size", "top", "a.b"], lit("mine"))
    )
    expected = {
        1: [("", ""), ("user", long_text)],
        3: [("user", "again")] * 2,
        4: [("a:", "b")],
        5: [("a", ":b")],
    }
    expected |= {2: expected[1], 2**63 - 1: [("user", "again")], -8: []}
    conv_ids = create_local_df(spark, [(-8,), (-8,), (1,), (None,)], "conv_id int")
    assert collect_sorted(
        queries.trie_report(turns, conv_ids)
    ) == reference_trie_report(expected)
    assert queries.trie_report(turns.limit(0)).collect() == []


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
        (2, None, "user", "y"),
        (2, None, "user", "x"),
    ]
    nodes = build_trie(create_local_df(spark, rows, TURNS_SCHEMA)).nodes
    assert collect_sorted(nodes.select("depth", "n_convs")) == [(0, 2), (1, 2), (2, 2)]


def test_conversation_prefixes_query_matches_reference(spark, small_tables):
    conversations = defaultdict(list)
    for row in (
        read_corpus_table(spark, small_tables, "conversations")
        .orderBy("turn")
        .collect()
    ):
        conversations[row.conv_id].append((row.role, row.text))
    assert collect_sorted(
        queries.conversation_prefixes(spark, small_tables)
    ) == reference_trie_report(conversations)
