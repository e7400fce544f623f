"""The queries' columns and digests on whole tables, against plain-Python versions."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from tests.conftest import data_root
from tonkm.llm import queries as Q
from tonkm.llm.bpe import read_tokenizer

# Made-up texts with what real ones seldom have: no text, only spaces, rare separators, passages that overlap
# themselves or sit at a text's end, characters of several bytes, and repeated lines that differ in case and margins.
PASSAGE = " ".join(f"p{i}" for i in range(26))
LINE = "This made-up footer stands below several texts"
ODD_TEXTS = [
    None, "", " \t\n ", "a\x0bb\x0cc\x1cd e f", PASSAGE, f"before {PASSAGE}", f"{PASSAGE}\tafter", PASSAGE.replace(" ", "\n\n"),
    "la " * 300, "ñandú→" * 120, "x" + "ñandú→" * 60, f"{LINE}\none", f"two\n  {LINE.upper()} \r\n\n", f"{LINE}\n{LINE}\t\nthree", LINE[:19] + "\n" + LINE[:19],
    "ÀÉ ÀÉ ÀÉ ÀÉ ÀÉ", "àé àé àé àé àé", "# * $ % & | < > ##\n# * $ % & | < > ##\n\n\n",
]


def words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("tables")
    docs = pq.read_table(os.path.join(data_root(), "sf0.001", "documents.parquet"))
    first = max(docs.column("doc_id").to_pylist()) + 1
    odd = [{"doc_id": first + i, "text": t, "source": None if i % 4 == 0 else "odd", "lang": None, "n_chars": None} for i, t in enumerate(ODD_TEXTS)]
    pq.write_table(pa.concat_tables([docs, pa.Table.from_pylist(odd, docs.schema)]), folder / "documents.parquet")
    for name in ("pages", "labels"):
        pq.write_table(pq.read_table(os.path.join(data_root(), "sf0.001", f"{name}.parquet")), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str | None]:
    docs = pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text"])
    return dict(sorted(zip(*(c.to_pylist() for c in docs.columns))))


def rows(df, *columns: str) -> dict[int, tuple]:
    """The first column's value to the others', each key once."""
    got = [tuple(r) for r in df.select(*columns).collect()]
    assert len({r[0] for r in got}) == len(got)
    return {r[0]: r[1:] for r in got}


def covered(starts: list[int], width: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of ``width`` from one of ``starts``."""
    steps = np.zeros(size + 1, int)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.array(starts, int) + width, -1)
    return np.cumsum(steps)[:-1] > 0


def test_repeated_words(spark, tables, texts):
    seen, want = set(), {}
    for i, text in texts.items():
        own, repeated = words(text), []
        for start in range(len(own) - 19):
            window = tuple(own[start:start + 20])
            repeated += [start] * (window in seen)
            seen.add(window)
        gone = covered(repeated, 20, len(own))
        want[i] = len(own), int(gone.sum()), sha(" ".join(w for w, g in zip(own, gone) if not g))
    assert any(n for _, n, _ in want.values())
    assert rows(Q.repeated_words(spark, tables), "doc_id", "n_words", "n_removed", "kept_sha256") == want


def test_repeated_bytes(spark, tables, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    counts = Counter(hash(d[s:s + 200]) for d in data.values() for s in range(len(d) - 199))
    want = {}
    for i, d in data.items():
        gone = covered([s for s in range(len(d) - 199) if counts[hash(d[s:s + 200])] > 1], 200, len(d))
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        want[i] = len(d), int(gone.sum()), spans, sha(np.frombuffer(d, np.uint8)[~gone].tobytes())
    assert any(n for _, n, _, _ in want.values())
    assert rows(Q.repeated_bytes(spark, tables), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_common_lines(spark, tables, texts):
    key = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        want[i] = len(lines), len(lines) - len(kept), sha("\n".join(kept))
    assert any(n for _, n, _ in want.values())
    assert rows(Q.common_lines(spark, tables), "doc_id", "n_lines", "n_dropped", "kept_sha256") == want


def test_quality_columns(spark, tables, texts):
    want = {}
    for i, text in texts.items():
        own = words(text)
        windows = Counter(tuple(own[s:s + 8]) for s in range(len(own) - 7))
        repeat = int(covered([s for s in range(len(own) - 7) if windows[tuple(own[s:s + 8])] > 1], 8, len(own)).sum())
        lines = [x for x in (text or "").split("\n") if words(x)]
        want[i] = (len(own), sum(map(len, own)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeat,
                   len(own) < 20 or 100 * repeat > 30 * len(own))
    got = rows(Q.quality_verdicts(spark, tables), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert {i: r[:-1] for i, r in got.items()} == want
    assert {r[-1] for r in got.values()} == {True, False} and not any(r[-1] for r in got.values() if r[-2])


def test_near_duplicates(spark, tables, texts):
    def fingerprint(text: str | None) -> int:
        own = words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(own[s:s + 4]) for s in range(max(1, len(own) - 3))] if own else []
        digests = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        return sum(1 << b for b in range(64) if 2 * int((digests >> np.uint64(b) & np.uint64(1)).sum()) > len(shingles))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    values = np.array(list(prints.values()), np.uint64)
    component = np.array(list(prints))
    linked = [np.bitwise_count(values ^ v) <= 4 for v in values]
    while True:
        lower = np.array([component[near].min() for near in linked])
        if (lower == component).all():
            break
        component = lower
    want = {i: (f"{p:016x}", int(c)) for (i, p), c in zip(prints.items(), component)}
    assert rows(Q.near_duplicate_documents(spark, tables), "doc_id", "fingerprint", "component_id") == want


def test_token_digests(spark, tables, texts):
    library = Tokenizer.from_str(read_tokenizer())
    library.no_truncation()
    library.no_padding()
    want = {}
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[i] = len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids, skip_special_tokens=False))
    assert rows(Q.bpe_digests(spark, tables), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_source_mix(spark, tables, texts):
    docs = pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "source"])
    source = dict(zip(*(c.to_pylist() for c in docs.columns)))
    size = Counter()
    for i, text in texts.items():
        size[source[i]] += len(words(text))
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(order)}
    full, left = set(), float(sum(size.values()))
    while True:
        rest = left - sum(3 * size[s] for s in full)
        share = sum(weight[s] for s in order if s not in full)
        target = {s: 3.0 * size[s] if s in full else rest * weight[s] / share for s in order}
        over = {s for s in order if s not in full and target[s] > 3 * size[s]}
        if not over:
            break
        full |= over
    got, taken = rows(Q.source_mix(spark, tables), "doc_id", "size", "source_size", "target", "taken"), Counter()
    assert set(got) == set(texts)
    for i, (own, of_source, aim, took) in got.items():
        assert (own, of_source) == (len(words(texts[i])), size[source[i]]) and math.isclose(aim, target[source[i]], rel_tol=1e-9)
        assert 0 <= took <= 3 * own
        taken[source[i]] += took
    assert all(abs(taken[s] - target[s]) <= 64 + 0.01 * target[s] for s in order), (taken, target)


def test_url_columns(spark, tables):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    pages = pq.read_table(f"{tables}/pages.parquet", columns=["page_id", "url"])
    got = rows(Q.url_verdicts(spark, tables), "page_id", "host", "path", "rule", "verdict")
    assert len(got) == len(pages)
    for i, url in zip(*(c.to_pylist() for c in pages.columns)):
        host, path = re.match("([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups() if url and "://" in url else ("", "")
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        fits = [r for r in rules if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        rule = max(fits, key=len, default=None)
        assert got[i][:3] == (host, path, rule)
        assert got[i][3] in ("allow", "block") if rule is None else got[i][3] == rules[rule]


def test_page_archive(spark, tables):
    pages = pq.read_table(f"{tables}/pages.parquet", columns=["page_id", "html"])
    payload = {i: h if isinstance(h, bytes) else (h or "").encode() for i, h in zip(*(c.to_pylist() for c in pages.columns))}
    last = {p: i for i, p in sorted(payload.items())}
    want = {}
    for i, p in payload.items():
        revisit = len(p) >= 1000 and last[p] != i
        want[i] = len(p), hashlib.sha1(p).hexdigest(), "revisit" if revisit else "response", last[p] if revisit else None
    assert rows(Q.page_archive(spark, tables), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == want
