import random
import re
from collections import Counter

import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tonkm.llm.components import connected_components
from tonkm.llm.simhash import fingerprint, joining_links, near_duplicates, near_links, one_of_each


def slow_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    bits = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s.encode(), 42) >> b & 1)
    return sum(1 << b for b in range(64) if 2 * bits[b] > len(shingles))


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="aAbÉ \n\t\x1c\xa0z", max_size=80))
def test_fingerprints_equal_the_definition(text):
    assert fingerprint(text) == slow_fingerprint(text)


def groups_of(values, radius, links):
    out = list(range(len(values)))
    find = lambda x: x if out[x] == x else find(out[x])
    for a, b in links:
        out[max(find(a), find(b))] = min(find(a), find(b))
    return [find(i) for i in range(len(values))]


def clusters(seed, count=300):
    """Made-up fingerprints: chains and dense balls of values a few bits apart."""
    rng, values = random.Random(seed), {0}
    while len(values) < count:
        base = rng.choice(sorted(values)) if rng.random() < 0.8 else rng.getrandbits(64)
        values.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    return sorted(values, key=lambda v: rng.random())


def all_pairs(values, radius=4):
    return [(i, j) for j in range(len(values)) for i in range(j) if (values[i] ^ values[j]).bit_count() <= radius]


def test_tree_links_connect_what_all_pairs_connect():
    for seed in range(8):
        values = clusters(seed)
        links = joining_links(values, 4)
        assert len(links) < len(values)
        assert all((values[a] ^ values[b]).bit_count() <= 4 for a, b in links)
        assert groups_of(values, 4, links) == groups_of(values, 4, all_pairs(values))


def test_sharded_links_and_components_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("tonkm.llm.simhash.SHARD_MOST", 40)  # large shards are searched in parts
    values = clusters(99, 600)
    rows = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)], "id long, fp long")
    found = {r.node: r.component for r in connected_components(near_links(rows)).collect()}
    assert [found.get(i, i) for i in range(len(values))] == groups_of(values, 4, all_pairs(values))


def test_odd_rows_and_the_one_that_stays(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(9, text, "x"), (3, text.upper(), "x"), (4, None, "x"), (5, " \n", "x"), (7, "short", "x"), (7, "short", "x"), (8, "w" * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted((r.doc_id, r.component_id) for r in near_duplicates(docs).collect())
    assert got == [(3, 3), (4, 4), (5, 4), (7, 7), (7, 7), (8, 8), (9, 3)]
    assert sorted(r.doc_id for r in one_of_each(docs).collect()) == [3, 4, 7, 7, 8]
    assert one_of_each(docs).columns == docs.columns
    assert near_duplicates(docs.limit(0)).count() == 0


def test_rows_without_an_id(spark):
    """Unlike any other they stay, once; next to a row with an id they are its duplicates."""
    rows = [(3, "one two three four five six"), (None, "ONE two three four five six"), (None, "red stone on green moss"),
            (None, "seven birds"), (None, "seven birds"), (None, "Seven birds"), (8, "grey")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text.lower()) for r in one_of_each(docs).collect())
    assert got == [(0, "red stone on green moss"), (0, "seven birds"), (3, rows[0][1]), (8, "grey")]
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect()) == [(0, 0)] * 4 + [(0, 3), (3, 3), (8, 8)]


def test_a_row_without_an_id_links_its_neighbours(spark, monkeypatch):
    prints = {"a": 0, "b": 0b1111, "c": 0b11111111}
    monkeypatch.setattr("tonkm.llm.simhash.fingerprints", lambda docs, *_: docs.replace({k: str(v) for k, v in prints.items()}, subset="text")
                        .selectExpr("doc_id as id", "cast(text as long) as fp", "if(doc_id is null, 1L, null) as text_key"))
    docs = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c")], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates(docs).collect()] == [1, 1, 1]
