"""BPE encoding and decoding with a public tokenizer file, merged in batched numpy rounds.

The tokenizers library normalizes and splits; the merges happen here. The symbols
of many words stand in one flat array. Each round finds the rank of every
neighbouring pair by binary search over the sorted pair keys and merges each
word's lowest-ranked pair, until no word has a pair left.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tonkm.llm.shared_names import spread

NO_RANK = np.iinfo(np.int64).max
PIECES_KEPT = 500_000   # pieces a worker remembers; it starts afresh beyond that
CHARS_AT_ONCE = 1 << 21
WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")  # white space outside ASCII


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for U+0100 onwards.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class Codec:
    """Encodes and decodes texts as the tokenizer file says, without adding special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if model["type"] != "BPE" or spec["decoder"] or model.get("ignore_merges") or model.get("continuing_subword_prefix"):
            raise ValueError("only byte-level BPE files without a decoder are supported")
        split, _ = spec["pre_tokenizer"]["pretokenizers"]
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.library = Tokenizer.from_str(tokenizer_json)
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        self.parts = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        letters = byte_letters()
        self.inner, self.last = (np.array([vocab[t + e] for t in letters], np.int64) for e in ("", end))
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.forget()

    def forget(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def rank_pairs(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ranks of the pairs that begin at these places; a pair never leaves its word."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at] << 32 | symbols[after]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[found] == key) & (word[at] == word[after]) & (after > at), self.ranks[found], NO_RANK)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words in UTF-8, flat, and how many each word has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer(b"".join(words), np.uint8)
        symbols, word = self.inner[letters], np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes)[sizes > 0] - 1
        symbols[ends] = self.last[letters[ends]]
        rank = self.rank_pairs(symbols, word, np.arange(len(symbols)))
        done_words, done_ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(word)]))
            over = best == NO_RANK
            done_words.append(word[over])
            done_ids.append(symbols[over])
            hit = (rank == best) & ~over
            # In a run like "aaa" pairs overlap: every second one counts, from the left.
            place = np.arange(len(hit))
            hit &= (place - np.maximum.accumulate(np.where(hit, -1, place))) % 2 == 1
            symbols[hit] = self.merged[rank[hit]]
            stay = ~over
            stay[1:] &= ~hit[:-1]
            symbols, word, rank, hit = symbols[stay], word[stay], rank[stay], hit[stay]
            changed = hit.copy()
            changed[:-1] |= hit[1:]
            changed = np.flatnonzero(changed)
            rank[changed] = self.rank_pairs(symbols, word, changed)
        owner, ids = np.concatenate(done_words), np.concatenate(done_ids)
        return ids[np.argsort(owner, kind="stable")].astype(np.uint32), np.bincount(owner, minlength=len(words))

    def words_in(self, piece: str) -> list[str]:
        """The words of a normalized piece. The library splits what newer Unicode versions may class anew."""
        if max(piece, default="") < "\u0250":
            return self.pattern.findall(piece)
        return [piece[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(piece)]

    def learn(self, pieces: list[bytes]) -> None:
        """Encode pieces without ASCII white space and remember their ids."""
        texts = b" ".join(pieces).decode().split(" ")
        # Other white space and special tokens part a piece further; such pieces are rare.
        parts = [[x for x in self.parts.split(t) if x] if self.parts and "<" in t else [t] for t in texts]
        plain = [x for p in parts for x in p if x not in self.special]
        line, normalize = " ".join(plain), self.library.normalizer.normalize_str
        normal = [normalize(x) for x in plain] if WIDE_SPACE.search(line) else normalize(line).split(" ") if plain else []
        numbers: dict[str, int] = {}
        number = lambda w: numbers.setdefault(w, len(numbers))
        own, counts, rest = [], [], iter(normal)
        for part in parts:
            before = len(own)
            for x in part:
                if x in self.special:
                    own.append(number(x))
                else:
                    own += map(number, self.words_in(next(rest)))
            counts.append(len(own) - before)
        own = np.array(own, np.int64)
        ids, sizes = self.merge_words(list(numbers))
        lengths = sizes[own]
        flat = ids[spread((np.cumsum(sizes) - sizes)[own], lengths)]
        edges = np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum(counts)].astype(np.int64)]
        self.slots.update(zip(pieces, range(len(self.slots), len(self.slots) + len(pieces))))
        self.starts = np.r_[self.starts, len(self.ids) + edges[:-1]]
        self.lengths, self.ids = np.r_[self.lengths, np.diff(edges)], np.r_[self.ids, flat]

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``merge``, where special tokens count as words with their one id."""
        special = [i for i, w in enumerate(words) if w in self.special]
        ids, sizes = self.merge([b"" if w in self.special else w.encode() for w in words])
        if special:
            ids = np.insert(ids, (np.cumsum(sizes) - sizes)[special], [self.special[words[i]] for i in special])
            sizes[special] = 1
        return ids, sizes

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text as unsigned 32-bit integers; none for a null text.

        No rule of the tokenizer reaches across white space, so texts are taken apart
        at ASCII white space and each different piece is encoded once.
        """
        split = [(t or "").encode().split() for t in texts]
        if len(self.slots) > PIECES_KEPT:
            self.forget()
        if new := list(set().union(*split).difference(self.slots)):
            self.learn(new)
        counts = np.fromiter(map(len, split), np.int64, len(split))
        at = np.fromiter(map(self.slots.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
        lengths = self.lengths[at]
        ids = self.ids[spread(self.starts[at], lengths)]
        edges = np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum(counts)]].tolist()
        return [ids[a:b] for a, b in zip(edges, edges[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts with a space between, special tokens included."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def codec(tokenizer_json: str) -> Codec:
    return Codec(tokenizer_json)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text; by default word_bpe_49k.json in the folder TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


def _in_portions(column: pa.Array, size) -> Iterator[tuple[int, list]]:
    """Parts of a column of about ``CHARS_AT_ONCE``, with their first row."""
    start, part, held = 0, [], 0
    for i, value in enumerate(column):
        part.append(value.as_py())
        held += size(part[-1])
        if held >= CHARS_AT_ONCE:
            yield start, part
            start, part, held = i + 1, [], 0
    if part:
        yield start, part


def encode(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the text replaced by ``ids``, packed little-endian unsigned 32-bit integers.

    A null or empty text has empty ids; every row gets its row. A column of ``docs``
    named ids is replaced.
    """
    rest = [c for c in docs.columns if c not in (text_col, "ids")]
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # one vocabulary file

    def run(batches):
        own = codec(model.value)
        for batch in batches:
            for start, texts in _in_portions(batch.column(len(rest)), lambda t: len(t or "")):
                ids = pa.array([x.astype("<u4").tobytes() for x in own.encode(texts)], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.slice(start, len(texts)).columns[:-1], ids], [*rest, "ids"])

    source = docs.select(*rest, text_col)
    schema = docs.select(*rest, F.lit(b"").alias("ids")).schema
    return source.mapInArrow(run, schema)


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text its ids stand for."""
    rest = [c for c in encoded.columns if c not in ("ids", "decoded")]
    model = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches):
        own = codec(model.value)
        for batch in batches:
            for start, packed in _in_portions(batch.column(len(rest)), len):
                texts = pa.array([own.decode(np.frombuffer(x, "<u4")) for x in packed], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(start, len(packed)).columns, texts], [*rest, "ids", "decoded"])

    return encoded.select(*rest, "ids").mapInArrow(run, encoded.select(*rest, "ids", F.lit("").alias("decoded")).schema)
