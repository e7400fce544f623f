"""Quality rules: a decision list learned by sequential covering.

Every text gets a few statistics. From labelled documents, sequential covering
grows one conjunction of thresholds after another, each on the bad documents that
the earlier ones miss, prunes it on documents held back for that, and stops when
no precise rule is left. The list becomes one ordered Spark conditional.

The statistics are built-in column functions only.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonkm.llm.common import stored, words_of

WINDOW = 8  # words of a repeated passage

#: What rules may test; every one is a rate, so that long and short texts compare.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_rate": "n_symbols / greatest(n_words, 1)",
    "repeat_rate": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_rate": "n_dup_lines / greatest(n_lines, 1)",
    "mark_rate": "n_marks / greatest(n_words, 1)",
    "capital_rate": "n_capitals / greatest(word_chars, 1)",
}


@dataclass(frozen=True)
class RuleConfig:
    most_labelled: int = 20_000   # labelled documents learned from, chosen by hash of the id
    bins: int = 24                # thresholds tried per feature
    most_rules: int = 12
    most_conditions: int = 4
    precision: float = 0.97       # of a rule, on the documents held back
    least_hits: int = 5
    min_words: int = 20           # fewer words fail without a rule
    most_repeated: int = 30       # as do texts with more than this percentage of repeated words


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Id, the columns in ``keep`` and the counts of each text; null and empty texts have zeros.

    ``n_repeat_words`` counts words inside windows of eight words that occur at
    least twice in the text, the first time included. Repeated rows each get
    their row. Columns of ``docs`` outside ``keep`` are not read.
    """
    h, win, dup, at = (F.col(c) for c in ("_h", "_win", "_dup", "_at"))
    none = F.array().cast("array<int>")
    text = F.coalesce(F.col(text_col), F.lit(""))
    has = lambda pattern: F.length("_t") - F.length(F.regexp_replace("_t", pattern, ""))
    windows = F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[h[i + k] for k in range(WINDOW)]))
    numbered = F.array_sort(F.transform(win, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    twice = F.filter(dup, lambda x, i: ((i > 0) & (F.get(dup, i - 1)["w"] == x["w"])) | (F.get(dup, i + 1)["w"] == x["w"]))
    covered = F.aggregate(
        F.transform(at, lambda s, i: F.coalesce(F.least(F.lit(WINDOW), F.get(at, i + 1) - s), F.lit(WINDOW))),
        F.lit(0).cast("long"), lambda a, x: a + x)
    return (
        docs.select(id_col, *keep, text.alias("_t"))
        .withColumn("_w", words_of(F.col("_t")))
        .withColumn("_lines", F.filter(F.split("_t", "\n"), lambda x: x.rlike(r"\S")))
        .select(id_col, *keep, F.size("_w").cast("long").alias("n_words"),
                F.length(F.array_join("_w", "")).cast("long").alias("word_chars"),
                has(r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
                has(r"[!?]+").cast("long").alias("n_marks"), has(r"\p{Lu}+").cast("long").alias("n_capitals"),
                F.size("_lines").cast("long").alias("n_lines"),
                (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                F.transform("_w", lambda w: F.xxhash64(w)).alias("_h"))
        .withColumn("_win", F.when(F.size(h) > WINDOW, windows).otherwise(F.array().cast("array<bigint>")))
        .drop("_h")
        .withColumn("_dup", F.when(F.size(F.array_distinct(win)) < F.size(win), numbered))
        .drop("_win")
        .withColumn("_at", F.when(dup.isNotNull(), F.array_sort(F.transform(twice, lambda x: x["i"]))).otherwise(none))
        .drop("_dup")
        .withColumn("n_repeat_words", F.when(F.size(at) > 0, covered).otherwise(0).cast("long"))
        .drop("_at")
    )


def _best(rows, bins: int):
    """The threshold with the highest FOIL gain over weighted rows (bins, bad, count)."""
    bad = sum(n for _, b, n in rows if b)
    base = log2(bad / sum(n for _, _, n in rows))
    best = (0.0, None)
    for f in range(len(FEATURES)):
        hits = Counter()
        for x, b, n in rows:
            hits[x[f], b] += n
        low = [0, 0]
        for t in range(bins):
            low = [low[b] + hits[t, b] for b in (0, 1)]
            for above in (False, True):
                good_in, bad_in = [(sum(hits[k, b] for k in range(bins + 1)) - low[b]) if above else low[b] for b in (0, 1)]
                if bad_in and (gain := bad_in * (log2(bad_in / (bad_in + good_in)) - base)) > best[0] + 1e-9:
                    best = (gain, (f, above, t))
    return best[1]


def _covers(rule, x) -> bool:
    return all((x[f] > t) == above for f, above, t in rule)


def _hits(rule, rows) -> tuple[int, int]:
    """Good and bad documents that a rule covers."""
    return tuple(sum(n for x, b, n in rows if b == kind and _covers(rule, x)) for kind in (0, 1))


def cover(grow: list, prune: list, config: RuleConfig) -> list[list[tuple[int, bool, int]]]:
    """Sequential covering over rows (feature bins, bad 0/1, count); an ordered list of rules."""
    rules: list = []
    while len(rules) < config.most_rules and any(b for _, b, _ in grow):
        rule, rows = [], grow
        while len(rule) < config.most_conditions and any(not b for _, b, _ in rows):
            if (found := _best(rows, config.bins)) is None:
                break
            rule.append(found)
            rows = [r for r in rows if _covers([found], r[0])]
        worth = lambda r: (lambda good, bad: (bad - good) / max(bad + good, 1))(*_hits(r, prune))
        if not rule:
            break
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: (worth(r), -len(r)))
        good, bad = _hits(rule, prune)
        if bad < config.least_hits or bad < config.precision * (bad + good):
            break
        rules.append(rule)
        grow, prune = ([r for r in rows if not _covers(rule, r[0])] for rows in (grow, prune))
    return rules


def learn_rules(statistics: DataFrame, labels: DataFrame, config: RuleConfig = RuleConfig(),
                id_col: str = "doc_id", label_col: str = "quality") -> list[list[Condition]]:
    """Rules that find documents labelled 0. Without labels of both kinds there are none.

    At most ``most_labelled`` documents reach the Spark driver, as counts of equal
    feature bins. Rows without a label are left out.
    """
    known = (statistics.join(labels.select(id_col, F.col(label_col).alias("_label")).where("_label is not null"), id_col)
             .select(F.xxhash64(id_col).alias("_pick"), (F.col("_label") == 0).cast("int").alias("bad"),
                     *[F.expr(e).cast("double").alias(f) for f, e in FEATURES.items()])
             .orderBy("_pick", *FEATURES).limit(config.most_labelled))
    known = stored(known, "quality-sample")
    cuts = [i / (config.bins + 1) for i in range(1, config.bins + 1)]
    row = known.agg(*[F.percentile_approx(f, cuts, 10_000).alias(f) for f in FEATURES],
                    *[F.percentile_approx(F.when(F.col("bad") == 1, F.col(f)), cuts, 10_000).alias(f"bad_{f}") for f in FEATURES]).first()
    if row[0] is None:
        return []
    edges = {f: sorted({*row[f], *(row[f"bad_{f}"] or [])})[:: 2 if len({*row[f], *(row[f"bad_{f}"] or [])}) > config.bins else 1][: config.bins]
             for f in FEATURES}
    bin_of = lambda f: sum(((F.col(f) > t).cast("int") for t in edges[f]), F.lit(0))
    counts = (known.groupBy((F.pmod("_pick", F.lit(3)) == 0).alias("held"), "bad", F.array(*map(bin_of, FEATURES)).alias("x"))
              .count().orderBy("x", "bad").collect())
    rows = lambda held: [(tuple(r.x), r.bad, r["count"]) for r in counts if r.held == held]
    names = list(FEATURES)
    return [[Condition(names[f], above, edges[names[f]][t]) for f, above, t in rule if t < len(edges[names[f]])]
            for rule in cover(rows(False), rows(True), config)]


def rejected_by(rules: list[list[Condition]]) -> Column:
    """The number (from 1) of the first rule that fits, or null."""
    out = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        fits = F.lit(True)
        for c in rule:
            fits = fits & c.column()
        out = F.when(fits, k).otherwise(out)
    return out


def judge_quality(docs: DataFrame, labels: DataFrame, config: RuleConfig = RuleConfig(), id_col: str = "doc_id",
                  text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The statistics of each text, base_failed, rule (first that fits) and kept.

    Texts fail at once with too few words or too many repeated ones; null and empty
    texts therefore do. An empty table gives no rows.
    """
    counts = stored(text_statistics(docs, id_col, text_col, keep), "quality-counts")
    rules = learn_rules(counts, labels, config, id_col)
    failed = (F.col("n_words") < config.min_words) | (100 * F.col("n_repeat_words") > config.most_repeated * F.col("n_words"))
    return (counts.withColumn("base_failed", failed).withColumn("rule", rejected_by(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def keep_good(docs: DataFrame, labels: DataFrame, config: RuleConfig = RuleConfig(), id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text is kept, all their columns as they are.

    The verdict is joined by id and text hash, so repeated ids with other texts keep
    their own verdicts.
    """
    marked = docs.withColumn("_text_hash", F.xxhash64(text_col))
    verdicts = judge_quality(marked, labels, config, id_col, text_col, ("_text_hash",))
    good = verdicts.where("kept").select(F.col(id_col).alias("_id"), F.col("_text_hash").alias("_hash")).distinct()
    return (marked.join(good, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left_semi")
            .drop("_text_hash"))
