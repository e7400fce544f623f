"""Toxicity: a weighted finite-state grammar over clauses.

A lexicon turns the words of a clause into classes: insult, threat, person
addressed, negation, reporting verb. Small transducers for negation, reported
speech, targets and threats rewrite those classes one after the other; composed
into one machine they run over each clause once. What comes out tells a plain
insult from one that is aimed at somebody, denied or only quoted, and each of
these has a weight learned from labelled documents.

The insults are word beginnings learned from labelled documents too, in whatever
language these are. A beginning counts once for each word it follows, so a
passage copied into many documents proves nothing. Threats beyond a few known words
are learned in the same way, but only from where a person follows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonkm.llm.common import stored, text_or_empty

# Function words of English, German, Spanish and French that give a clause its sense.
PERSONS = """you your yours they them he she him her these those du dich dir ihr euch sie er diese tú usted ustedes vosotros
ellos ellas él ella te tu vous toi ils elles lui eux""".split()
NEGATIONS = "not never no isn't aren't don't nobody nicht nie kein keine niemand nunca jamás nadie ne pas jamais personne".split()
REPORTS = """said says called calls wrote writes quoted claimed sagte sagt nannte schrieb zitierte dijo dice llamó escribió citó
dit disait appelé écrit cité""".split()
THREATS = """kill kills killing hurt destroy burn töten umbringen verletzen vernichten matar mataré herir destruir tuer tuerai
blesser détruire""".split()

WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.,;:!?\n]")
OTHER, INSULT, THREAT, PERSON, NEGATION, REPORT = "oitpnr"
#: What the composed machine adds: an aimed, denied or reported insult, and an aimed threat.
AIMED, DENIED, QUOTED, MENACE = "adqm"

#: Toxic and clean documents assumed for each kind of clause before any is counted.
ASSUMED = {INSULT: (1.5, 1), AIMED: (2, 0.5), DENIED: (0.5, 1), QUOTED: (0.5, 1), MENACE: (1, 1.5)}


@dataclass(frozen=True)
class ToxicityConfig:
    most_labelled: int = 20_000     # labelled documents learned from, chosen by hash of the id
    most_stems: int = 2_000
    stem_lengths: tuple[int, ...] = (3, 4, 5, 6)
    precision: float = 0.9          # share of a stem's settings that are in toxic documents
    least_settings: int = 4
    surprise: float = 4.0           # nats of evidence beyond what so many stems give by chance


@dataclass
class Transducer:
    """Deterministic: (state, class) to (state, class). A missing arc keeps state and class."""

    arcs: dict[tuple[int, str], tuple[int, str]] = field(default_factory=dict)

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol), (state, symbol))


def compose(machines: list[Transducer], alphabet: str) -> Transducer:
    """One machine that does what the machines do one after the other."""
    numbers, todo, out = {(0,) * len(machines): 0}, [(0,) * len(machines)], Transducer()
    while todo:
        states = todo.pop()
        for symbol in alphabet:
            after, made = [], symbol
            for machine, state in zip(machines, states):
                state, made = machine.step(state, made)
                after.append(state)
            key = tuple(after)
            if key not in numbers:
                numbers[key] = len(numbers)
                todo.append(key)
            out.arcs[numbers[states], symbol] = (numbers[key], made)
    return out


def grammar() -> Transducer:
    """Negation reaches three words ahead; reporting verbs and persons reach to the clause's end."""
    negation = Transducer({(0, NEGATION): (3, OTHER)})
    for left in (1, 2, 3):
        negation.arcs |= {(left, c): (left - 1, c) for c in (OTHER, PERSON, REPORT)}
        negation.arcs |= {(left, NEGATION): (3, OTHER), (left, INSULT): (left - 1, DENIED), (left, THREAT): (left - 1, OTHER)}
    report = Transducer({(0, REPORT): (1, OTHER), (1, INSULT): (1, QUOTED), (1, THREAT): (1, OTHER)})
    target = Transducer({(0, PERSON): (1, OTHER), (1, INSULT): (1, AIMED), (0, INSULT): (2, INSULT), (2, PERSON): (1, AIMED)})
    threat = Transducer({(0, THREAT): (1, OTHER), (1, PERSON): (0, MENACE)})
    return compose([negation, report, threat, target], OTHER + INSULT + THREAT + PERSON + NEGATION + REPORT)


class Scorer:
    """Finds the clauses with an insult or threat and runs the grammar over each."""

    def __init__(self, stems: list[str], weights: dict[str, float], clean: float, threats: list[str] | None = None) -> None:
        self.weights, self.clean, self.machine = weights, clean, grammar().arcs
        self.classes = {w: c for c, ws in ((PERSON, PERSONS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS)) for w in ws}
        self.stems = dict.fromkeys(threats or [], THREAT) | dict.fromkeys(stems, INSULT)
        self.lengths = sorted({len(s) for s in self.stems})
        starts = [re.escape(s) for s in sorted(self.stems)] + [re.escape(t) + r"\b" for t in THREATS]
        self.found = re.compile(r"\b(?:" + "|".join(starts) + ")")

    def class_of(self, word: str) -> str:
        return next((self.stems[word[:n]] for n in self.lengths if word[:n] in self.stems), None) or self.classes.get(word, OTHER)

    def clauses(self, text: str) -> Iterator[str]:
        """The classes the grammar gives for each clause that holds an insult or a threat."""
        text, at = text.lower(), 0
        while (match := self.found.search(text, at)) is not None:
            # The last clause ended at ``at``, so each is read once, however long it is.
            start = max((end.end() for end in CLAUSE_END.finditer(text, at, match.start())), default=at)
            end = CLAUSE_END.search(text, match.end())
            at = end.start() if end else len(text)
            state, out = 0, ""
            for word in WORD.findall(text, start, at):
                state, made = self.machine[state, self.class_of(word)]
                out += made
            yield out

    def kinds(self, text: str | None) -> Counter:
        """How many clauses have each kind as their gravest."""
        order = (MENACE, AIMED, INSULT, QUOTED, DENIED)
        return Counter(k for c in self.clauses(text or "") if (k := next((o for o in order if o in c), None)))

    def score(self, text: str | None) -> float:
        """Probability that at least one matched clause is toxic; the clean rate where none matches."""
        innocent = 1 - self.clean
        for kind, n in self.kinds(text).items():
            innocent *= (1 - self.weights[kind]) ** n
        return 1 - innocent


def _labelled(docs: DataFrame, labels: DataFrame, usable: Column, config: ToxicityConfig, id_col: str, text_col: str) -> DataFrame:
    picked = (labels.where(usable & F.col("toxic").isNotNull()).select(F.col(id_col).alias("_id"), (F.col("toxic") == 1).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("_id"), "toxic").limit(config.most_labelled))
    return stored(docs.join(F.broadcast(picked), F.col(id_col) == F.col("_id")).select("toxic", text_or_empty(text_col).alias("text")), "toxicity-sample")


def learn_stems(sample: DataFrame, config: ToxicityConfig = ToxicityConfig(), before_persons: bool = False) -> list[str]:
    """Word beginnings found almost only in toxic documents (columns toxic, text).

    With ``before_persons`` only words count that have a person among the next three.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{M}]+"), lambda w: w != "")
    before = lambda ws: F.transform(ws, lambda w, i: F.struct(w.alias("w"), F.xxhash64(F.get(ws, i - 1)).alias("before")))
    persons = F.array(*map(F.lit, PERSONS))
    near = lambda ws: F.filter(before(ws), lambda x, i: F.arrays_overlap(F.slice(ws, i + 2, 3), persons))
    each = (sample.select("toxic", words.alias("ws")).select("toxic", F.explode((near if before_persons else before)(F.col("ws"))).alias("x"))
            .select("toxic", "x.w", "x.before"))
    stems = F.array_distinct(F.array(*[F.substring("w", 1, n) for n in config.stem_lengths]))
    counts = (F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
    rough = each.groupBy("w").agg(*counts).withColumn("stem", F.explode(stems)).groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    likely = rough.where((F.col("bad") >= config.least_settings) & (F.col("bad") >= config.precision * (F.col("bad") + F.col("good")))
                         & (F.length("stem") >= min(config.stem_lengths)))
    likely = stored(likely.select("stem"), "toxicity-stems")
    settings = (each.withColumn("stem", F.explode(stems)).join(likely, "stem").groupBy("stem", "before")
                .agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("least")))
    row = each.groupBy("toxic").count().collect()
    total = {r.toxic: r["count"] for r in row}
    share = total.get(1, 0) / max(1, sum(total.values()))
    if not 0 < share < 1:
        return []
    n, bad = F.count("*"), F.count_if(F.col("least") == 1)
    evidence = F.col("bad") * F.log(F.col("bad") / F.col("n") / share)
    found = (settings.groupBy("stem").agg(n.alias("n"), bad.alias("bad"))
             .where((F.col("bad") >= config.least_settings) & (F.col("bad") >= config.precision * F.col("n")))
             .withColumn("evidence", evidence).where(F.col("evidence") > log(max(1, rough.count())) + config.surprise)
             .orderBy(F.desc("evidence"), "stem").limit(config.most_stems).collect())
    stems_found = {r.stem for r in found}
    return sorted(s for s in stems_found if not any(s[:k] in stems_found for k in range(1, len(s))))


def learn(docs: DataFrame, labels: DataFrame, usable: Column | None = None, config: ToxicityConfig = ToxicityConfig(),
          id_col: str = "doc_id", text_col: str = "text") -> Callable[[], Scorer]:
    """A scorer's factory, fitted on at most ``most_labelled`` labelled documents.

    ``usable`` says which rows of ``labels`` may be learned from. Without labels of
    both kinds no insult is known, and only aimed threats are found.
    """
    sample = _labelled(docs, labels, F.lit(True) if usable is None else usable, config, id_col, text_col)
    stems = learn_stems(sample, config)
    threats = [t for t in learn_stems(sample, config, before_persons=True) if not t.startswith(tuple(stems)) and not any(s.startswith(t) for s in stems)]
    kinds = "".join(ASSUMED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(stems, {}, 0, threats)
        for batch in batches:
            gravest = [next((k for k in (MENACE, AIMED, INSULT, QUOTED, DENIED) if k in found), "")
                       for found in (scorer.kinds(t.as_py()) for t in batch.column(1))]
            yield pa.record_batch({"toxic": batch.column(0), "kind": pa.array(gravest, pa.string())})

    seen = Counter({(r.kind, r.toxic): r["count"] for r in
                    sample.select("toxic", "text").mapInArrow(count, "toxic int, kind string").groupBy("kind", "toxic").count().collect()})
    weights = {k: (seen[k, 1] + ASSUMED[k][0]) / (seen[k, 1] + seen[k, 0] + sum(ASSUMED[k])) for k in kinds}
    clean = min(0.4, (seen["", 1] + 0.1) / (seen["", 1] + seen["", 0] + 10))
    return lambda: Scorer(stems, weights, clean, threats)


def score_texts(docs: DataFrame, scorer: Callable[[], Scorer], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``score`` (0 to 1) of every row. Null and empty texts get the rate of texts without a match."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = scorer()
        for batch in batches:
            yield pa.record_batch({id_col: batch.column(0), "score": pa.array([own.score(t.as_py()) for t in batch.column(1)], pa.float64())})

    return docs.select(id_col, text_col).mapInArrow(run, docs.select(id_col, F.lit(0.0).alias("score")).schema)
