import random
from hashlib import sha256

import pytest

from tonkm.llm.manifest import fold, levels_over, manifest, sweep_down, sweep_up


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def slow_tree(digests):
    """The digest over all, and for each leaf its siblings (before, after) level by level."""
    proofs, owners = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [digests[i:i + 8] for i in range(0, len(digests), 8)]
        for n, run in enumerate(runs):
            for i in range(len(run)):
                for leaf in owners[n * 8 + i]:
                    proofs[leaf].append(("".join(run[:i]), "".join(run[i + 1:])))
        owners = [sum(owners[i:i + 8], []) for i in range(0, len(owners), 8)]
        digests = [h(*run) for run in runs]
    return digests[0], proofs


@pytest.mark.parametrize("count", [1, 2, 8, 9, 64, 65, 600])
def test_sweeps_over_a_block(count):
    leaves = [h(str(i)) for i in range(count)]
    top, received = sweep_up(leaves, levels_over(count))
    want, proofs = slow_tree(leaves)
    assert top == want
    assert sweep_down(received, [("x", "y")]) == [p + [("x", "y")] for p in proofs]


def slow_manifest(rows):
    """(id, text) by language to (leaf, proof, subroot, root), by the definition."""
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: h(*[value(v) for v in r])
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for lang in langs]
    trees = [slow_tree([leaf(r) for r in g]) for g in groups]
    root, tops = slow_tree([t[0] for t in trees])
    return sorted(((r[0], r[1], leaf(r), p + top, subroot, root) for g, (subroot, proofs), top in zip(groups, trees, tops)
                   for r, p in zip(g, proofs)), key=repr)


def test_a_manifest_equals_the_definition_and_finds_changes(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["en"] * 60 + ["é", "", None]), "Text é " * rng.randrange(4)) for i in range(5200)]
    rows += [(None, "en", None), (7, "en", "twice"), (7, "en", "twice"), (9, "solo", "x" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").selectExpr("*", "1 as tree", "'a' as digest", "2 as total")
    got = manifest(docs.repartition(5), ("doc_id", "lang", "text"), carried=("tree", "digest")).cache()
    assert got.columns == ["doc_id", "lang", "tree", "digest", "leaf", "proof", "subroot", "root"]
    as_row = lambda r: (r.doc_id, r.lang, r.leaf, [tuple(s) for s in r.proof], r.subroot, r.root)
    assert sorted(map(as_row, got.collect()), key=repr) == slow_manifest(rows)
    assert got.where(fold("leaf") != got.root).count() == 0
    altered = got.where("lang <> 'solo'").withColumn("leaf", got.subroot)
    assert altered.count() > 5000 and altered.where(fold("leaf") == altered.root).count() == 0


def test_small_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, None)], "doc_id long, lang string, text string")
    only = manifest(docs, ("doc_id", "text")).first()
    assert only.leaf == only.subroot == only.root == h("1:1-") and only.proof == []
    assert manifest(docs.limit(0), ("doc_id",)).count() == 0
