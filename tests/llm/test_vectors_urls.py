"""Vector and URL operators against plain versions.  All rows are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest

from tickerlens.llm import embedding_dedup, neighbours, urls
from tickerlens.llm.staging import staged


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    x = np.repeat(centres, 20, axis=0) + rng.normal(size=(600, 16)) * 0.15
    rows = [(k, [float(v) for v in row]) for k, row in enumerate(x)]
    rows += [(600 + k, rows[k][1]) for k in range(5)]
    rows += [(700, None), (701, [0.0] * 16), (702, [None] * 16), (703, [float("nan")] * 16), (704, [1.0])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>"), rows


def test_near_duplicates_equal_brute_force(table):
    df, rows = table
    good = [(k, np.array(v)) for k, v in rows[:605]]
    unit = np.stack([v / np.linalg.norm(v) for _, v in good])
    near = unit @ unit.T >= 0.95
    ids = np.array([k for k, _ in good])
    root = ids.copy()
    while True:
        new = np.array([root[n].min() for n in near])
        if (new == root).all():
            break
        root = new
    wanted = {(int(k), int(n.sum()) - 1, int(r), bool(k == r)) for k, n, r in zip(ids, near, root, strict=True)}
    wanted |= {(k, 0, k, True) for k in range(700, 705)}
    assert {tuple(r) for r in embedding_dedup.near_duplicates(df).collect()} == wanted
    assert embedding_dedup.near_duplicates(df.limit(0)).count() == 0


def test_nearest_neighbours_reach_nine_tenths(table, monkeypatch):
    df, rows = table
    monkeypatch.setattr(neighbours, "PART", 80)
    found: dict = {}
    for r in neighbours.nearest(df, df.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    x = np.array([v for _, v in rows[:605]])
    ids, hits = np.array([k for k, _ in rows[:605]]), 0
    queries = [k for k in range(605) if ids[k] % 20 == 0]
    assert set(found) == {int(ids[k]) for k in queries}
    for q in queries:
        score = x @ x[q]
        score[q] = -np.inf
        best = set(ids[np.argsort(-score, kind="stable")[:10]].tolist())
        got = found[int(ids[q])]
        assert [r.rank for r in got] == list(range(1, 11))
        hits += len(best & {r.vec_id for r in got})
    assert hits >= 9 * len(queries)


def test_vectors_of_each_length_are_compared(spark):
    rows = [(k, [1.0, float(k % 3 * 9), 0.0]) for k in range(6)] + [(k, [float(k % 2), 1.0 - k % 2]) for k in range(10, 14)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    links = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(df).collect()}
    assert {k: links[k] for k in (0, 3, 10, 11, 12, 13)} == {0: (1, 0), 3: (1, 0), 10: (1, 10), 11: (1, 11), 12: (1, 10), 13: (1, 11)}
    first = {r.query_id: r.vec_id for r in neighbours.nearest(df, df.where("vec_id in (2, 12, 13)"), 1).collect()}
    assert first == {2: 5, 12: 10, 13: 11}


def test_urls_split_and_match_the_longest_rule(spark):
    rules = [urls.Rule("org", "/", True), urls.Rule("a.org", "/es/", False)]
    rows = {
        None: ("", "", None), "no scheme": ("", "", None), "http://A.org/es/1?x#y": ("a.org", "/es/1", "a.org/es/"),
        "http://b.a.org/es/": ("b.a.org", "/es/", "a.org/es/"), "http://ba.org/es/": ("ba.org", "/es/", "org/"),
        "http://a.org?q": ("a.org", "", None), "x://É.ORG/": ("É.org", "/", "org/"),
    }
    judged = urls.judge(spark.createDataFrame([(u, "left") for u in rows], "url string, host string"), rules).collect()
    assert {r.url: (r.host, r.path, r.rule) for r in judged} == rows
    assert all(r.verdict == ("block" if r.rule == "a.org/es/" else "allow") for r in judged if r.rule)


def test_models_learn_from_ruled_urls(spark):
    rows = [(f"http://s{k}.{'org' if k % 2 else 'bad'}/{'good-news' if k % 2 else 'casino-win'}/{k}",) for k in range(400)]
    rows += [(f"http://s{k}.net/{'good-news' if k % 2 else 'casino-win'}/{k}",) for k in range(50)]
    rules = [urls.Rule("org", "/", True), urls.Rule("bad", "/", False)]
    judged = urls.judge(spark.createDataFrame(rows, "url string"), rules).where("rule is null").collect()
    assert all((r.verdict == "allow") == ("good" in r.url) for r in judged)


def test_models_tell_digits_and_long_words_apart(spark):
    # The sections differ in a digit, or only far before the place where their pages differ.
    rows = [(f"http://s.{end}/{n}{k:03d}/x",) for k in range(300) for end, n in (("org", 1), ("bad", 7))]
    rows += [(f"http://s.net/{n}{k:03d}/x",) for k in range(300, 340) for n in (1, 7)]
    rules = [urls.Rule("org", "/", True), urls.Rule("bad", "/", False)]
    judged = urls.judge(spark.createDataFrame(rows, "url string"), rules).where("rule is null").collect()
    least = min(r.url_score for r in judged if r.path.startswith("/1"))
    assert least > max(r.url_score for r in judged if r.path.startswith("/7"))


def test_very_small_and_large_vectors_link(spark):
    rows = [(1, [1e-200, 0.0]), (2, [3e-200, 1e-205]), (3, [0.0, 1e200]), (4, [0.0, 2e200]), (5, [1.0, -1.0])]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.component_id) for r in found) == [(1, 1), (2, 1), (3, 3), (4, 3), (5, 5)]


def test_tied_neighbours_come_by_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART", 50)
    # The second component does not matter to the query, so all scores are equal.
    rows = [(0, [1.0, 0.0])] + [(k, [1.0, k / 7]) for k in range(1, 200)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    monkeypatch.setattr(neighbours, "LEAST", 100)
    found = neighbours.nearest(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, 21))


def test_equal_contexts_have_equal_hashes_in_long_urls():
    texts = ["http://a.b/" + "xy1" * 40, "http://q/" + "xy1" * 40, None, "", "z" * 100_000]
    chars, place, _ = urls._texts(pa.array(texts))
    lengths = [0, 1, 2, 3, 5, 8, 13, 21]
    for size, (at, hashes) in zip(lengths, urls._contexts(chars, place)):
        known = {}
        for i, h in zip(at[:300], hashes[:300]):
            assert known.setdefault(tuple(chars[i - size : i]), h) == h
        assert len(set(known.values())) == len(known)


def test_contexts_are_not_sent_through_the_driver(spark, monkeypatch):
    plans = {}

    def watched(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return staged(df, name)

    monkeypatch.setattr(urls, "staged", watched)
    # Made-up URLs.
    pages = spark.createDataFrame([(i, f"http://a.{'org' if i % 2 else 'com'}/{i}") for i in range(40)], "page_id long, url string")
    assert urls.judge(pages, [urls.Rule("org", "/", True), urls.Rule("com", "/", False)]).count() == 40
    assert "SortMergeJoin" in plans["url-scores"]
    assert "Broadcast" not in plans["url-scores"]
