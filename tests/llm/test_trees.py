"""Digest trees and prefix tries against plain-Python versions, on rows made up for the tests."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from diamondwx.llm import components
from diamondwx.llm.conversation_trie import prefix_trie
from diamondwx.llm.merkle import manifest, row_digest
from diamondwx.llm.numbering import numbered


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_places_count_within_groups_over_all_tasks(spark):
    rows = spark.range(5000).select((F.col("id") % 7 * 0 + F.when(F.col("id") % 3 == 0, 1)).alias("g"), (-F.col("id")).alias("x"))
    found = numbered(rows.repartition(6), "g", ["x"], "test").collect()
    for group in (None, 1):
        own = sorted((r for r in found if r.g == group), key=lambda r: r.x)
        assert [r.place for r in own] == list(range(len(own))) and {r.members for r in own} == {len(own)}


def level_up(nodes):
    return [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]


def climb(nodes, place):
    """Each level's siblings left and right of a node."""
    while len(nodes) > 1:
        first = place // 3 * 3
        yield nodes[first:place], nodes[place + 1 : first + 3]
        nodes, place = level_up(nodes), place // 3


def top(nodes):
    while len(nodes) > 1:
        nodes = level_up(nodes)
    return nodes[0]


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "b": 3, "é": 4}, {"a": 2000, "b": 730, "Z": 729, "": 1}])
def test_manifest_equals_plain_trees(spark, sizes):
    leaves = {group: [sha(str(group), str(i)) for i in range(size)] for group, size in sizes.items()}
    rows = [(g, i, leaf, sha(leaf) if i % 5 == 1 else None, "x") for g, own in leaves.items() for i, leaf in enumerate(own)]
    frame = spark.createDataFrame(rows, "source string, doc_id long, leaf string, replacement string, place string")
    found = {(r.source, r.doc_id): r for r in manifest(frame.repartition(5), "source", "doc_id").collect()}
    assert len(found) == len(rows)
    groups = sorted(leaves, key=lambda g: (g is not None, (g or "").encode()))
    tops = [top(leaves[g]) for g in groups]
    for group, i, leaf, replacement, _ in rows:
        path = [*climb(leaves[group], i), *climb(tops, groups.index(group))]
        folded = replacement or leaf
        for left, right in path:
            folded = sha(*left, folded, *right)
        row = found[group, i]
        assert (row.subroot, row.root) == (top(leaves[group]), top(tops))
        assert (row.proof, row.folded_root) == ("".join(x for left, right in path for x in left + right), folded)
        assert (folded == row.root) == (replacement is None)
    assert manifest(frame.where("false"), "source", "doc_id").count() == 0


def test_row_digests_tell_nulls_and_neighbouring_values_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("é", "")], "x string, y string")
    digests = [row[0] for row in rows.select(row_digest("x", "y")).collect()]
    assert len(set(digests)) == 5 and digests[4] == sha("2:é", "0:")


def plain_trie(conversations):
    members, ends, last = defaultdict(list), defaultdict(list), {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            last[tuple(turns[:depth])] = turns[depth - 1][1] if depth else ""
        ends[tuple(turns)].append(conv_id)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(last[node])
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    for node, own in members.items():
        parent = members[node[:-1]][0] if node else None
        digest = sha(",".join(map(str, ends[node])))
        yield own[0], len(node), parent, len(own), children[node], leaves[node], saved[node], digest


def test_trie_equals_a_plain_one(spark):
    # Made-up chats: copies, a common first turn, forks at many depths, and one of over a thousand turns.
    long = [("user" if i % 2 == 0 else "bot", f"turn {i}") for i in range(1100)]
    conversations = {i: long[: i % 9] for i in range(700)}
    conversations |= {1000 + i: long[: 30 + i] + [("user", "fork")] for i in range(5)} | {2000: long, 2001: long[:1030], 3000: [("", "")]}
    rows = [(c, t, role, text or None, 0) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "lost", 0))
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int").repartition(4)
    listed = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(map(tuple, prefix_trie(frame, listed).collect())) == sorted(plain_trie(conversations))
    assert prefix_trie(frame.where("false")).count() == 0


@pytest.mark.parametrize("links_of_a_task", [10, 1_000_000])
def test_components_reach_along_chains_in_any_number_of_tasks(spark, monkeypatch, links_of_a_task):
    monkeypatch.setattr(components, "TASK_LINKS", links_of_a_task)
    links = [(i, i + 3) for i in range(60)] + [(200, 100), (100, 300), (7, 7)]
    frame = spark.createDataFrame(links, "node long, label long").repartition(8)
    found = {row.node: row.label for row in components.connected_components(frame).collect()}
    assert found == {i: i % 3 for i in range(3, 63)} | {200: 100, 300: 100}
    assert components.connected_components(frame.where("false")).count() == 0
