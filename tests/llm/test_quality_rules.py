import re
from collections import Counter

from tonkm.llm.quality_rules import RuleConfig, cover, judge_quality, keep_good, text_statistics

WORD = re.compile("[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "a", "a b a b", "\x1c x\xa0y \x85", "the " * 40, "Ünï #*$ <b>|% é\n\n é \né\n é",
       "a b c d e f g h x a b c d e f g h", "\n".join(["one two"] * 3 + ["one two "]), "w " * 8, "w " * 9,
       " ".join(f"{i % 11}" for i in range(60)), "q" * 70_000, "𝒳 𝒴\U0001F600 a\r\nb\x0bc"]


def brute(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if w in twice for k in range(8)}))


def test_statistics_equal_a_brute_force_count(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in text_statistics(docs).collect()}
    assert got == {i: brute(t) for i, t in enumerate(ODD)}


def sample(spark):
    """Invented texts: plain ones labelled good, ones full of symbols labelled bad."""
    plain = [(i, " ".join(f"word{(i * 31 + k * k) % 997}" for k in range(40)), 1) for i in range(300)]
    noisy = [(i, " ".join(f"word{(i * 17 + k * k) % 997}##" for k in range(40)), 0) for i in range(300, 400)]
    rows = spark.createDataFrame(plain + noisy, "doc_id long, text string, quality int")
    return rows.drop("quality"), rows.drop("text")


def test_learned_rules_part_good_from_bad(spark):
    docs, labels = sample(spark)
    kept = {r.doc_id for r in judge_quality(docs, labels).where("kept").collect()}
    assert kept == set(range(300))


def test_without_labels_only_the_base_rules_judge(spark):
    docs, labels = sample(spark)
    assert judge_quality(docs, labels.limit(0)).where("kept").count() == 400
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_kept_rows_keep_all_columns_and_repeats(spark):
    docs, labels = sample(spark)
    odd = docs.selectExpr("doc_id", "text", "'x' as n_words", "cast(null as string) as rule")
    odd = odd.union(odd.where("doc_id = 5")).union(spark.createDataFrame([(5, None, "x", None), (None, "short", "x", None)], odd.schema))
    good = keep_good(odd, labels)
    assert good.columns == odd.columns and good.count() == 301
    assert good.where("text is null or doc_id is null").count() == 0


def test_covering_keeps_no_rule_that_is_wrong_on_held_back_rows():
    grow = [((1, 0, 0, 0, 0, 0), 1, 50), ((0, 0, 0, 0, 0, 0), 0, 50)]
    held = [((1, 0, 0, 0, 0, 0), 0, 50)]
    assert cover(grow, held, RuleConfig()) == []
    assert cover(grow, grow, RuleConfig()) == [[(0, True, 0)]]
