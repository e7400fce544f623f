import heapq

from hypothesis import given, settings
from hypothesis import strategies as st

from tonkm.llm.mixing import MixConfig, mix_plan, mixed, sainte_lague, targets


@settings(max_examples=80, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 500), st.integers(0, 9)), min_size=1, max_size=8), st.integers(0, 60))
def test_seats_go_to_the_highest_quotients(parties, seats):
    votes, most = [v for v, _ in parties], [m for _, m in parties]
    heap, want = [(-v, i, 0) for i, v in enumerate(votes) if v and most[i]], [0] * len(votes)
    heapq.heapify(heap)
    for _ in range(seats):
        if heap:
            _, i, k = heapq.heappop(heap)
            want[i] += 1
            if k + 1 < most[i]:
                heapq.heappush(heap, (-votes[i] / (2 * k + 3), i, k + 1))
    got = sainte_lague(votes, seats, most).tolist()
    quotients = lambda seats_of: sorted(votes[i] / (2 * k + 1) for i, n in enumerate(seats_of) for k in range(n))
    assert quotients(got) == quotients(want)


def test_targets_share_what_small_sources_cannot_give():
    assert targets([100, 100, 100], MixConfig(weights=(1, 1, 1))) == [100, 100, 100]
    assert targets([10, 1000, 190], MixConfig()) == [30.0, 780.0, 390.0]
    assert targets([0, 0], MixConfig()) == [0, 0] and targets([], MixConfig()) == []


def documents(spark):
    """Invented texts from sources of different sizes, one of them without a name."""
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(20 + i % 50)), s) for i, s in
            enumerate(["a"] * 300 + ["b"] * 40 + ["é"] * 90 + [None] * 60)]
    rows += [(1000, None, "a"), (1001, " ", "b"), (5, rows[5][1], "a"), (1002, "x " * 30_000, "b")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as size", "2 as target")


def test_taken_words_meet_targets_and_reruns_agree(spark):
    plan = mix_plan(documents(spark), MixConfig(shard_words=3000))
    rows = plan.collect()
    for source in ("a", "b", "é", None):
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(64, 0.03 * own[0].target)
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    key = lambda rs: sorted((r.doc_id, r.taken) for r in rs)
    again = mix_plan(documents(spark).repartition(5), MixConfig(shard_words=3000))
    assert key(rows) == key(again.collect())


def test_tiny_sources_get_their_words(spark):
    rows = [(i, "word " * 50, "big") for i in range(400)] + [(900, "a few words that are all there is of it", "small"), (901, "one", "tiny"), (902, None, "void")]
    plan = mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string"), MixConfig(weights=(1,))).collect()
    taken = {s: (sum(r.taken for r in plan if r.source == s), next(r.target for r in plan if r.source == s)) for s in ("big", "small", "tiny", "void")}
    assert taken["small"] == (30, 30.0) and taken["tiny"] == (3, 3.0) and taken["void"] == (0, 0.0)
    assert abs(taken["big"][0] - taken["big"][1]) <= 1


def test_the_mix_holds_the_taken_words_as_they_were(spark):
    docs = documents(spark)
    taken = {}
    for r in mix_plan(docs).collect():
        taken[r.doc_id] = taken.get(r.doc_id, 0) + r.taken
    out = mixed(docs)
    assert out.columns == docs.columns
    texts, got = {r.doc_id: r.text for r in docs.collect()}, {}
    for r in out.collect():
        assert texts[r.doc_id].startswith(r.text)
        got[r.doc_id] = got.get(r.doc_id, 0) + len(r.text.split())
    assert got == {k: n for k, n in taken.items() if n}
    assert mixed(docs.limit(0)).count() == 0
