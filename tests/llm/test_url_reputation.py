import random
import re

import pytest

from tonkm.llm.url_reputation import UrlRule, host_reputation, judge_urls

RULES = [UrlRule("allow", "com/"), UrlRule("block", "example.com/en/"), UrlRule("allow", "www.example.com/en/"),
         UrlRule("block", "net/es/")]


def judged(spark, urls, rules=RULES):
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.page_id: r for r in judge_urls(rows, rules).collect()}


def test_hosts_paths_and_the_longest_rule(spark):
    urls = ["HTTP://WWW.Example.COM/en/a?x#y", "http://m.example.com/en/", "http://example.com/EN/", "http://notexample.com/en/",
            "http://a.net/es/1", "http://com?x=/en/", "no scheme", None, "", "a://b://c/d", "http://É.com/\nnew"]
    got = judged(spark, urls)
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(urls))] == [
        ("www.example.com", "/en/a", "www.example.com/en/"), ("m.example.com", "/en/", "example.com/en/"),
        ("example.com", "/EN/", "com/"), ("notexample.com", "/en/", "com/"), ("a.net", "/es/1", "net/es/"),
        ("com", "", None), ("", "", None), ("", "", None), ("", "", None), ("b:", "//c/d", None), ("É.com", "/\nnew", "com/")]
    assert got[1].verdict == "block" and got[0].verdict == "allow"


def test_a_blocked_domain_taints_its_new_host_but_no_unknown_one(spark):
    urls = [f"http://h{i % 9}.bad.net/es/{i}" for i in range(90)] + [f"http://h{i % 9}.good.com/{i}" for i in range(90)]
    got = judged(spark, [*urls, "http://new.bad.net/de/", "http://new.other.org/de/"])
    assert got[180].rule is None and got[180].verdict == "block"
    assert got[181].verdict == "allow"


def test_more_evidence_raises_the_bound(spark):
    rows = [("few.a.net", True)] * 2 + [("many.a.net", True)] * 200 + [("x.a.com", False)] * 50 + [("y.a.com", None)]
    got = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, blocked boolean")).collect()}
    assert got["many.a.net"].blocked_at_least >= got["few.a.net"].blocked_at_least > got["x.a.com"].blocked_at_least
    assert got["y.a.com"].labelled == 0 and got["y.a.com"].blocked_rate < 0.5


def test_empty_table_no_rules_and_clashing_columns(spark):
    assert judged(spark, []) == {}
    rows = spark.createDataFrame([(1, "http://a.com/", "x"), (1, "http://a.com/", "x")], "page_id long, url string, host string")
    assert [(r.host, r.rule, r.verdict) for r in judge_urls(rows, []).collect()] == [("a.com", None, "allow")] * 2


def test_a_suffix_without_labels_is_allowed_though_most_labelled_pages_are_blocked(spark):
    urls = [f"http://h{i % 9}.s{i % 30}.net/es/{i}" for i in range(900)] + ["http://some.place.org/x", "http://a.com/"]
    got = judged(spark, urls)
    assert got[900].verdict == "allow" and got[900].blocked_at_least == 0 and got[899].verdict == "block"


def slow_reputation(pages, z=1.645):
    """Posterior bound per host from (host, blocked) pages of plain three-part hosts, level by level."""
    keys = [lambda h: h.split(".")[-1], lambda h: ".".join(h.split(".")[-2:]), lambda h: h]
    labelled = [(h, b) for h, b in pages if b is not None]
    n, bad = len(labelled) + 2, sum(b for _, b in labelled) + 1
    above = {None: (bad / n, bad / n * (1 - bad / n) / (n + 1))}
    for depth, key in enumerate(keys):
        parent = keys[depth - 1] if depth else lambda h: None
        groups = {}
        for h, b in pages:
            g = groups.setdefault(key(h), [0, 0, *above[parent(h)]])
            if b is not None:
                g[0] += 1
                g[1] += b
        spread = sum((b - n * m) ** 2 / (m * (1 - m)) for n, b, m, _ in groups.values() if n)
        total, pairs = sum(g[0] for g in groups.values()), sum(g[0] * (g[0] - 1) for g in groups.values())
        alike = (spread - total) / pairs if pairs else 1
        k = 1000 if alike <= 1 / 1001 else max(1, 1 / alike - 1)
        above = {}
        for name, (n, b, m, doubt) in groups.items():
            s = max(m * (1 - m) / (doubt + m * (1 - m) / (k + 1)) - 1, 0.1)
            a, c = b + s * m, n - b + s * (1 - m)
            above[name] = a / (a + c), a * c / ((a + c + 1) * (a + c) ** 2)
    known = {keys[0](h) for h, _ in labelled}
    return {h: (m, m - z * v ** 0.5 if keys[0](h) in known else 0) for h, (m, v) in above.items()}


def test_posteriors_equal_a_plain_version(spark):
    rng = random.Random(4)
    pages = []
    for d in range(25):
        suffix, rate = rng.choice([("net", 0.8), ("com", 0.1), ("org", None)])
        for _ in range(rng.randrange(1, 40)):
            blocked = None if rate is None or rng.random() < 0.2 else rng.random() < rate
            pages.append((f"h{rng.randrange(4)}.d{d}.{suffix}", blocked))
    got = host_reputation(spark.createDataFrame(pages, "host string, blocked boolean")).collect()
    want = slow_reputation(pages)
    assert len(got) == len(want)
    for r in got:
        assert (r.blocked_rate, r.blocked_at_least) == pytest.approx(want[r.host])


def test_every_page_gets_its_host_path_and_rule(spark):
    rng = random.Random(6)
    hosts = ["www.example.com", "example.com", "a.b.net", "net", "xnet", "org.org", "Éx.COM", "com", ""]
    urls = [None, "x", "http:/a.com", *(rng.choice(["http", "a b"]) + "://" + rng.choice(hosts) + rng.choice(["", "/en/", "/es/x", "/fr", "/en", "?/en/", "#x", "/es/?y"])
                                       for _ in range(150))]
    lower = lambda s: "".join(c.lower() if "A" <= c <= "Z" else c for c in s)
    for i, r in judged(spark, urls).items():
        rest = (urls[i] or "").partition("://")[2]
        cut = min((p for c in "/?#" if (p := rest.find(c)) >= 0), default=len(rest))
        host, path = lower(rest[:cut]), re.split("[?#]", rest[cut:])[0]
        fits = [u for u in RULES if ("." + host).endswith("." + u.pattern.split("/")[0]) and path.startswith("/" + u.pattern.partition("/")[2])]
        best = max(fits, key=lambda u: len(u.pattern), default=None)
        assert (r.host, r.path, r.rule) == (host, path, best and best.pattern)
        assert best is None or r.verdict == best.verdict
