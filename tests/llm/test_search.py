import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tonkm.llm import search
from tonkm.llm.search import UNIT, SearchConfig, ShardIndex, similar_to


def test_pruned_search_equals_scoring_everything():
    rng = random.Random(7)
    for _ in range(60):
        ids = np.array(rng.sample(range(5000), 900))
        rows = {(t, d): rng.choice((1, 2, 3, 50, 1000)) for t in range(8) for d in rng.sample(range(900), rng.choice((1, 5, 80, 700)))}
        index = ShardIndex(ids, 10, *(np.array(x) for x in zip(*((t, d, s) for (t, d), s in rows.items()))))
        terms, k, out, bar = rng.sample(range(10), rng.randint(1, 6)), rng.choice((1, 3, 10, 100)), int(rng.choice(ids)), rng.choice((0, 0, 60))
        weights = [rng.choice((1, 1, 7)) for _ in terms]
        scores = Counter()
        for (t, d), s in rows.items():
            if t in terms and ids[d] != out:
                scores[int(ids[d])] += s * weights[terms.index(t)]
        want = sorted(((d, s) for d, s in scores.items() if s > bar), key=lambda x: (-x[1], x[0]))[:k]
        assert list(zip(*(x.tolist() for x in index.search(np.array(terms), np.array(weights), k, bar, out)))) == want


def brute(rows, config):
    """Every document scored for every query, in plain Python."""
    texts = {i: re.findall(r"[^\W_]+", (t or "").lower()) for i, t in rows}
    mean, df = sum(map(len, texts.values())) / len(texts), Counter(w for ws in texts.values() for w in set(ws))
    out = {}
    for q in (i for i in texts if i % 20 == 0):
        known = {w: (1 + math.log(n)) * math.log((len(texts) + 1) / df[w]) for w, n in Counter(texts[q]).items() if df[w] >= 2}
        cut = sorted(known.values(), reverse=True)[: config.query_words]
        assert len(known) <= config.query_words or sorted(known.values(), reverse=True)[config.query_words] < cut[-1], "made-up texts must have no tie here"
        query, scores = [w for w, v in known.items() if v >= cut[-1]], Counter()
        for i, ws in texts.items():
            for w, tf in Counter(ws).items():
                if w in query and i != q:
                    idf = math.log1p((len(texts) - df[w] + 0.5) / (df[w] + 0.5))
                    scores[i] += round(UNIT * idf * tf * (config.k1 + 1) / (tf + config.k1 * (1 - config.b + config.b * len(ws) / mean)))
        out[q] = sorted(scores.values(), reverse=True)[: config.k]
    return out


def test_hits_equal_a_brute_force_search(spark):
    rng = random.Random(3)
    config = SearchConfig(k=5, query_words=400, shard_documents=30, query_block=4, first_share=3)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.7)) % 300}" + rng.choice(["", ",", "."]) for _ in range(rng.randrange(60)))) for i in range(200)]
    rows[20], rows[40], rows[61] = (20, None), (40, "alone"), (61, rows[60][1])
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as term", "2 as score")
    got = {}
    for r in similar_to(docs, docs.doc_id % 20 == 0, config).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    want = brute(rows, config)
    for q, scores in want.items():
        assert np.allclose([r.score * UNIT for r in got.get(q, [])], scores, atol=len(scores) + 60), q
    assert got[60][0].doc_id == 61 and 20 not in got and 40 not in got
    assert similar_to(docs.limit(0), docs.doc_id % 20 == 0).count() == 0


def test_rows_with_equal_ids_and_without_an_id(spark):
    rows = [(20, "red stone"), (20, "blue stone"), (1, "red moss"), (1, "red moss"), (2, "blue"), (None, "red"), (3, "grey")]
    got = similar_to(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 20 == 0).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.doc_id) for r in got] == [(20, 1, 2), (20, 2, 1), (20, 3, 1)]


def test_all_words_of_a_text_ask(spark):
    """Thirty rare words shared with one document each do not hide what shares many common ones."""
    rare, common = [f"rare{k}" for k in range(30)], [f"common{k}" for k in range(40)]
    rows = [(20, " ".join(rare + common))] + [(100 * k + 1, w) for k, w in enumerate(rare)] + [(100 * k + 7, " ".join(common)) for k in range(12)]
    got = similar_to(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") == 20).orderBy("rank").collect()
    assert [r.doc_id for r in got] == [100 * k + 7 for k in range(10)]


def test_shards_give_few_hits_however_many_there_are(spark, monkeypatch):
    rng, found, hits = random.Random(5), [], search.hits
    monkeypatch.setattr(search, "hits", lambda *args: found.append(hits(*args)) or found[-1])
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.7)) % 500}" for _ in range(40))) for i in range(2000)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")   # each file is a shard
    try:
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(40)
        assert similar_to(docs, F.col("doc_id") % 20 == 0).count() == 100 * 10
        assert sum(f.count() for f in found) < 100 * 10 * 15
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
