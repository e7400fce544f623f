import random
import re

import pyarrow as pa
import pytest

from tonkm.llm.line_dedup import LineConfig, drop_common_lines, keep_bitmaps, shared_lines


def slow_result(rows, least_chars=20, least_docs=3):
    """Lines left of every row, and how many went, by the definition."""
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        stays = []
        for line in lines:
            docs = holders[key(line)]
            top = max((d for d in docs if d is not None), default=None)
            if len(key(line)) < least_chars or len(docs) < least_docs or doc == top:
                stays.append(line)
        out.append((doc, len(lines), len(lines) - len(stays), "\n".join(stays)))
    return out


def result(df):
    return [(r.doc_id, r.n_lines, r.n_dropped, r.lines_left if r.n_dropped else None) for r in df.collect()]


def expected(rows, **kw):
    return [(d, n, k, left if k else None) for d, n, k, left in slow_result(rows, **kw)]


def order(rows):
    return sorted(rows, key=repr)


def invented_rows():
    """Made-up texts from few lines, so that many documents share them."""
    rng = random.Random(3)
    pool = [f"Line number {i} that is long enough" for i in range(12)] + ["short", "", "  É long line with accents é  "]
    rows = [(i, "\n".join(rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str])(rng.choice(pool)) for _ in range(rng.randrange(9))))
            for i in range(120)]
    common = "The very same line stands in nearly all of them"
    rows += [(200 + i, f"{common}\nown line of document {i} only\n{common.upper()}") for i in range(150)]
    return rows + [(400, None), (401, ""), (None, common), (None, pool[1]), rows[5], rows[5], (7, common),
                   (500, "\n".join([common] * 5000)), (501, "x" * 50_000), (-3, pool[0])]


@pytest.mark.parametrize("parts", [1, 7])
def test_lines_left_equal_the_definition(spark, parts):
    rows = invented_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as id", "1 as keep", "2 as n_lines", "3 as tag")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        got = drop_common_lines(docs.repartition(3))
        assert got.columns == ["doc_id", "text", "id", "keep", "tag", "n_lines", "n_dropped", "lines_left"]
        assert order(result(got)) == order(expected(rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_other_thresholds_text_ids_and_an_empty_table(spark):
    rows = [(str(i), f"same\nown {i}") for i in range(4)] + [("9", "same"), ("a", "own 2")]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    got = drop_common_lines(docs, LineConfig(least_chars=1, least_docs=2))
    assert order(result(got)) == order(expected(rows, least_chars=1, least_docs=2))
    assert keep_bitmaps(docs.limit(0)).count() == 0 and drop_common_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5, 1000])
@pytest.mark.parametrize("cuts", [[], [7], [3, 4, 11, 30]])
def test_ranges_cut_anywhere_drop_the_same_lines(size, cuts):
    rng = random.Random(size + len(cuts))
    rows = sorted({(rng.choice([1, 2, 2, 2, 3, 9]), 0, -rng.randrange(6), 0, rng.randrange(4)) for _ in range(60)})
    rows = [(a, b, -d, t, at) for a, b, d, t, at in rows]
    sure, handed_on = set(), []
    for start, end in zip([0, *cuts], [*cuts, len(rows)]):
        part = rows[start:end]
        batches = [pa.record_batch(dict(zip(("a", "b", "id", "tag", "at"), map(pa.array, zip(*part[i:i + size]))))) for i in range(0, len(part), size)]
        for r in (r for batch in shared_lines(3)(iter(batches)) for r in batch.to_pylist()):
            if r["a"] is None:
                sure.add((r["id"], r["at"]))
            else:
                handed_on.append(r)
    for key in {r["a"] for r in handed_on}:
        own = [r for r in handed_on if r["a"] == key]
        docs = {r["id"] for r in own}
        if len(docs) >= 3 or any(r["many"] for r in own):
            sure |= {(r["id"], r["at"]) for r in own if r["id"] != max(docs)}
    holders = {}
    for a, _, doc, _, _ in rows:
        holders.setdefault(a, set()).add(doc)
    assert sure == {(d, at) for a, _, d, _, at in rows if len(holders[a]) >= 3 and d != max(holders[a])}
