import random
from collections import Counter

import numpy as np
import pytest

from tonkm.llm.suffix_dedup import drop_repeated_bytes, repeated_parts


def brute(rows, window):
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(d[p:p + window] for d in data for p in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for p in range(len(d) - window + 1):
            if seen[d[p:p + window]] > 1:
                gone[p:p + window] = True
        out.append((len(d), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0]), bytes(b for b, g in zip(d, gone) if not g)))
    return out


def made_up_texts(seed, count=80):
    """Invented texts with copied, slightly changed and periodic passages."""
    rng = random.Random(seed)
    noise = lambda n: "".join(rng.choice("abé ") for _ in range(n))
    passages = [noise(rng.choice((150, 199, 200, 201, 320, 900))) for _ in range(8)]
    texts = []
    for _ in range(count):
        parts = []
        for _ in range(rng.randrange(5)):
            kind, passage = rng.random(), rng.choice(passages)
            cut = rng.randrange(len(passage))
            parts.append(passage if kind < 0.3 else passage[:cut] + "#" + passage[cut + 1:] if kind < 0.5 else passage[cut:] if kind < 0.6
                         else "xy" * rng.randrange(300) if kind < 0.65 else noise(rng.randrange(400)))
        texts.append("".join(parts))
    return texts + [None, "", "é" * 700, texts[3], "z" * 199]


@pytest.mark.parametrize("seed", range(3))
def test_removed_bytes_equal_a_brute_force_search(spark, seed):
    rows = list(enumerate(made_up_texts(seed)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.bytes_left)) for r in drop_repeated_bytes(docs).collect()}
    assert got == dict(enumerate(brute(rows, 200)))


@pytest.mark.parametrize("most", (0, 4, 30))
def test_frequent_anchors_give_the_same_when_cut_into_parts(spark, monkeypatch, most):
    monkeypatch.setattr("tonkm.llm.suffix_dedup.PIECES_AT_ONCE", most)
    rng = random.Random(most)
    phrase = "".join(rng.choice("abcdefgh ") for _ in range(120))
    noise = lambda: "".join(rng.choice("abcdefgh ") for _ in range(150))
    rows = list(enumerate(made_up_texts(most + 5) + [noise() + phrase + noise() for _ in range(60)]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.bytes_left)) for r in drop_repeated_bytes(docs).collect()}
    assert got == dict(enumerate(brute(rows, 200)))


def test_columns_find_the_common_parts_of_aligned_pieces():
    rng = random.Random(2)
    texts, owners, anchors = [], [], []
    for owner in range(40):
        core = bytes(rng.choice(b"ab") for _ in range(30))
        for _ in range(rng.randint(1, 6)):
            left, right = (bytes(rng.choice(b"ab") for _ in range(rng.randrange(12))) for _ in range(2))
            texts.append(left + core[:4] + right)
            owners.append(owner)
            anchors.append(len(left))
    low, high = repeated_parts(np.array(owners), texts, np.array(anchors), 9)
    for i, (text, at) in enumerate(zip(texts, anchors)):
        hits = [p for p in range(len(text) - 8) for j in range(len(texts)) if j != i and owners[j] == owners[i]
                and (q := p - at + anchors[j]) >= 0 and texts[j][q:q + 9] == text[p:p + 9]]
        assert (low[i], high[i]) == ((min(hits), max(hits) + 9) if hits else (0, 0))


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    text = "".join(chr(97 + k * k % 23) + str(k) for k in range(120))
    rows = [(1, text, "x"), (1, text, "x"), (2, text[:100], "x"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_spans string")
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans) for r in drop_repeated_bytes(docs).collect()) == [
        (0, 0, 0, 0), (1, len(text), len(text), 1), (1, len(text), len(text), 1), (2, 100, 0, 0)]
    assert drop_repeated_bytes(docs.limit(0)).count() == 0
