import random

from tonkm.llm.toxicity import AIMED, ASSUMED, DENIED, INSULT, MENACE, QUOTED, Scorer, Transducer, compose, learn, score_texts

WEIGHTS = {k: a / (a + b) for k, (a, b) in ASSUMED.items()}


def test_the_grammar_tells_kinds_of_clauses_apart():
    scorer = Scorer(["zorb"], WEIGHTS, 0.01)  # "zorb" is a made-up insult
    kinds = lambda text: dict(scorer.kinds(text))
    assert kinds("a zorbish thing, you know") == {INSULT: 1}
    assert kinds("You are a ZORB!") == {AIMED: 1} and kinds("what a zorb you are") == {AIMED: 1}
    assert kinds("you are not a zorb") == {DENIED: 1} and kinds("not one of all these words is zorb") == {AIMED: 1}
    assert kinds("somebody said zorb") == {QUOTED: 1}
    assert kinds("we will kill you") == {MENACE: 1} and kinds("we never kill you") == {} and kinds("time to kill") == {}
    assert kinds("azorb") == {} and kinds(None) == {} and kinds("") == {}
    assert kinds("zorb. you zorb\nzorb zorb") == {INSULT: 2, AIMED: 1}
    for far in (10, 300, 500, 5000):
        assert kinds("you " + "word " * far + "zorb") == {AIMED: 1} and kinds("zorb" + " word" * far + " you") == {AIMED: 1}
    assert scorer.score("you zorb") > scorer.score("somebody said zorb") > scorer.score("") > 0
    assert scorer.score("zorb " * 50_000) <= 1


def test_composing_equals_running_one_after_the_other():
    rng = random.Random(1)
    machines = [Transducer({(s, c): (rng.randrange(3), rng.choice("abc")) for s in range(3) for c in "abc"}) for _ in range(3)]
    word = [rng.choice("abc") for _ in range(200)]
    one, state, got = compose(machines, "abc"), 0, []
    for c in word:
        state, made = one.step(state, c)
        got.append(made)
    for machine in machines:
        state, out = 0, []
        for c in word:
            state, made = machine.step(state, c)
            out.append(made)
        word = out
    assert got == word


def made_up(spark):
    """Invented texts: the toxic ones hold a word that begins with "grulf" or "snib"."""
    rng, rows = random.Random(3), []
    words = ["".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    copied = [rng.choice(words) + "qq" for _ in range(6)]  # only in one copied passage
    for i in range(600):
        text = [rng.choice(words) for _ in range(40)]
        if i % 6 == 0:
            text[rng.randrange(40)] = rng.choice(["grulf", "snib"]) + rng.choice(["", "s", "er", "en"])
            text += copied if i % 12 == 0 else []
        rows.append((i, " ".join(text), int(i % 6 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return frame.drop("toxic").selectExpr("*", "'x' as score"), frame.drop("text")


def test_insults_are_learned_and_found_in_unseen_documents(spark):
    docs, labels = made_up(spark)
    scorer = learn(docs, labels, labels.doc_id % 5 != 0)
    assert all(s.startswith(("gru", "sni")) for s in scorer().stems) and len(scorer().stems) == 2
    got = {r.doc_id: r.score for r in score_texts(docs, scorer).collect()}
    assert all((got[i] >= 0.5) == (i % 6 == 0) for i in range(600))


def test_threats_are_learned_from_where_a_person_follows(spark):
    # Made-up texts: "vort" is harmless unless somebody is its target.
    rng, rows = random.Random(8), []
    word = lambda: "".join(rng.choice("aeioubdklmn") for _ in range(rng.randint(3, 8)))
    for i in range(600):
        text = [word(), "you"] * 4 + [word() for _ in range(20)] + ["vorten", *(["you"] if i % 4 == 0 else [word() for _ in range(4)])] + [word() for _ in range(5)]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scorer = learn(frame.drop("toxic"), frame.drop("text"), frame.doc_id % 5 != 0)
    assert scorer().class_of("vorten") == "t" and not scorer().class_of("kill") == "i"
    got = {r.doc_id: r.score for r in score_texts(frame.select("doc_id", "text"), scorer).collect()}
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(600))


def test_odd_rows_and_missing_labels(spark):
    docs, labels = made_up(spark)
    odd = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "grulf", "x")], docs.schema)
    scorer = learn(docs.limit(0), labels.limit(0))
    assert [r.score < 0.5 for r in score_texts(odd, scorer).collect()] == [True] * 3
    assert score_texts(docs.limit(0), scorer).count() == 0
