import random

import numpy as np
import pytest

from tonkm.llm.recompression import drop_repeats, stretches


def brute(rows, window=20):
    """Words left of each text, judged window by window in order of ids."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for p in range(len(words) - window + 1):
            key = tuple(words[p:p + window])
            if key in seen:
                gone.update(range(p, p + window))
            seen.add(key)
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return out


def made_up_texts(seed, vocabulary=60, count=150):
    """Invented texts with copied passages, runs of one word and periodic parts."""
    rng = random.Random(seed)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % vocabulary}"
    passages = [[word() for _ in range(rng.choice((19, 20, 21, 35, 80)))] for _ in range(12)]
    texts = []
    for _ in range(count):
        parts = []
        for _ in range(rng.randrange(6)):
            kind = rng.random()
            parts += (rng.choice(passages) if kind < 0.4 else [word()] * rng.randrange(50) if kind < 0.5 else
                      [word(), word(), word()] * rng.randrange(14) if kind < 0.6 else [word() for _ in range(rng.randrange(60))])
        texts.append(" ".join(parts))
    return texts + [texts[3], texts[5], texts[5] + " end", None, "", " \t\n"]


@pytest.mark.parametrize("seed", range(3))
def test_removed_words_equal_a_brute_force_search(spark, seed):
    rows = [(i * 3, t) for i, t in enumerate(made_up_texts(seed))]
    random.Random(seed).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    want = brute(rows)
    for r in drop_repeats(docs).collect():
        total, removed, left = want[r.doc_id]
        assert (r.n_words, r.n_removed) == (total, removed), r.doc_id
        assert r.words_left == left if removed else r.words_left in (None, left)


def test_equal_windows_are_filed_under_equal_names():
    rng, names = np.random.default_rng(5), {}
    for vocabulary in (2, 3, 50):
        words = rng.integers(1, vocabulary + 1, 6000).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        counts = np.array([1000, 0, 7, 1993, 3000])
        name, first, n = stretches(words, counts, 9)
        assert n.sum() == sum(max(0, c - 8) for c in counts)
        for key, start, size in zip(name.tolist(), first, n):
            for p in range(start, start + size):
                assert names.setdefault(words[p:p + 9].tobytes(), key) == key


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    text = " ".join(f"a{k}" for k in range(30))
    rows = [(1, text, "x"), (1, text, "x"), (1, "b " + text, "x"), (None, None, None), (4, text + " c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in drop_repeats(docs).collect())
    assert got[:1] == [(0, 0, 0)] and got[-1] == (4, 31, 30)
    assert sorted(g[2] for g in got[1:4]) in ([0, 0, 30], [0, 30, 30])
    assert drop_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("parts", (1, 2))
def test_repeated_rows_alone_keep_all_words(spark, parts):
    """Whether they are read by one task or by two."""
    text = " ".join(f"a{k}" for k in range(30))
    rows = [(1, text), (None, text + " b"), (1, text), (None, text + " b")]
    for some in (rows[::2], rows[1::2]):
        docs = spark.createDataFrame(spark.sparkContext.parallelize(some, parts), "doc_id long, text string")
        assert [(r.n_removed, r.words_left) for r in drop_repeats(docs).collect()] == [(0, None)] * 2
    # A passage that stands twice in the text goes once, from both rows.
    docs = spark.createDataFrame([(1, f"{text} - {text}")] * 2, "doc_id long, text string").repartition(parts)
    assert [r.words_left for r in drop_repeats(docs).collect()] == [f"{text} -"] * 2
