import hashlib
import random

import pytest

from tonkm.llm.prefix_trie import NODE_COLUMNS, TrieConfig, as_conversations, prefix_trie


def slow_trie(conversations):
    """Every node by the definition, from a list of (id, turns)."""
    members = {}
    for c, turns in conversations:
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append((c, len(turns)))
    out = []
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        parents = {p[:-1] for p in members if p}
        ends = sorted(c for c, n in own if n == len(path))
        out.append((min(c for c, _ in own), len(path), min(c for c, _ in members[path[:-1]]) if path else None, len(own),
                    sum(len(p) == len(path) + 1 for p in below), sum(p not in parents for p in below),
                    sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=repr)


def invented(seed, count=150):
    """Made-up conversations that share openings; a third of them are the same one."""
    rng = random.Random(seed)
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "no é", "well, " * 3]))
    common = [("system", "You help."), ("user", "hello"), ("assistant", "hi")]
    out = []
    for c in range(count):
        turns = common if c % 3 == 0 else common[:rng.randrange(4)] + [say() for _ in range(rng.randrange(4))]
        out.append((c * 7 % 1000, turns))
    return out + [(5000, []), (5001, common + [("user", "more")] * 90), (5002, common + [("user", "more")] * 91), (12, common)]


@pytest.mark.parametrize("config", [TrieConfig(), TrieConfig(turns_per_shard=60), TrieConfig(turns_per_shard=60, samples_per_shard=2, splitter_turns=2)])
def test_nodes_equal_the_definition(spark, config):
    rows = invented(1)
    df = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>").selectExpr("*", "1 as path", "2 as depth")
    got = prefix_trie(df.repartition(3), config)
    assert got.columns == list(NODE_COLUMNS)
    assert sorted(map(tuple, got.collect()), key=repr) == slow_trie(rows)


def test_turns_are_ordered_and_nulls_are_empty(spark):
    rows = [(1, 2, "b", "x"), (1, None, "a", None), (1, 1, None, "y"), (1, 2, "a", "z"), (2, None, None, None), (1, 2, "b", "x")]
    got = as_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got.collect()} == {
        1: [("a", ""), ("", "y"), ("a", "z"), ("b", "x"), ("b", "x")], 2: [("", "")]}


def test_missing_ids_missing_turns_and_an_empty_table(spark):
    schema = "conv_id long, turns array<struct<role:string,text:string>>"
    df = spark.createDataFrame([(None, None), (None, [(None, "ab")]), (4, []), (None, [("", "ab")])], schema)
    nothing = hashlib.sha256(b"").hexdigest()
    root = (4, 0, None, 4, 1, 1, 2, hashlib.sha256(b"4").hexdigest())
    assert sorted(map(tuple, prefix_trie(df).collect()), key=lambda r: r[1]) == [root, (None, 1, 4, 2, 0, 1, 2, nothing)]
    assert prefix_trie(df.limit(0)).count() == 0
