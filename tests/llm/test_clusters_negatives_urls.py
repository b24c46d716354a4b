"""Clustering, hard negatives and URL verdicts against brute-force versions and hand-worked rows, made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from covermap.llm import centroids, hard_negatives, jobs, url_filter
from covermap.llm.url_filter import Rule

# After the operators' own columns come names that they use themselves.
VECTORS = "vec_id long, embedding array<float>, label int, v int, size string, cluster int, distance string, rank int, block int"
EXTRA = (1, "x", 1, "x", 1, 1)
ODD = [(None, [1.0] * 6, 1), (900, None, 1), (901, [None] * 6, 1), (902, [float("inf")] * 6, 1), (903, [], 1), (904, [0.5] * 5, 1)]


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=6).astype(np.float32)], int(rng.integers(3))) for i in range(260)]
    copies = [(300 + i, rows[10][1], i % 3) for i in range(40)]
    return rows + copies + [rows[7]]


def whole(vector):
    return np.floor(256 * np.array(vector, dtype=np.float64)).astype(np.int64)


def test_clusters_equal_brute_force(spark, points):
    frame = spark.createDataFrame([(*row, *EXTRA) for row in points + ODD], VECTORS)
    found = centroids.clustered(frame, size=6, clusters=9, rounds=4).collect()
    vectors = [(i, [int(x) for x in whole(v)]) for i, v, _ in points]
    starts = sorted(vectors, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:9]
    places = [v for _, v in starts]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(places))

    for _ in range(4):
        groups = [[v for _, v in vectors if nearest(v)[1] == k] for k in range(9)]
        places = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, places, strict=True)]
    want = [(i, nearest(v)[1], nearest(v)[0]) for i, v in vectors]
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found) == sorted(want)
    for r in found:
        assert r["inertia"] == sum(d for _, _, d in want)
        assert r["cluster_inertia"] == sum(d for _, k, d in want if k == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, places[r["cluster"]])).encode()).hexdigest()


def test_clusters_of_few_and_no_vectors(spark, points):
    frame = spark.createDataFrame([(*row, *EXTRA) for row in points[:3]], VECTORS)
    assert [r["distance"] for r in centroids.clustered(frame, size=6).collect()] == [0, 0, 0]
    assert centroids.clustered(frame.limit(0), size=6).collect() == []


def test_products_by_residues_are_exact():
    rng = random.Random(1)
    for size, largest in ((1, 3), (64, 300), (64, 2**24), (700, 90_000), (5, 2**29)):
        left, right = (np.array([[rng.randint(-largest, largest) for _ in range(size)] for _ in range(9)]) for _ in range(2))
        left[0], right[0] = largest, -largest
        assert (hard_negatives.exact_products(left, right) == left @ right.T).all()
    with pytest.raises(ValueError, match="long"):
        hard_negatives.exact_products(np.array([[2**40]]), np.array([[2**40]]))


def test_hard_negatives_equal_brute_force(spark, points, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 10)
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 64)
    frame = spark.createDataFrame([(*row, *EXTRA) for row in [*points, *ODD, (905, [1.0] * 6, None)]], VECTORS)
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 5 == 0, positives=3, negatives=4).collect()
    rows = {i: (whole(v), label) for i, v, label in points}
    want = []
    for anchor, (vector, label) in rows.items():
        if anchor % 5:
            continue
        scored = sorted((-int(vector @ v), i) for i, (v, _) in rows.items() if i != anchor)
        for positive_score, positive in [(-s, i) for s, i in scored if rows[i][1] == label][:3]:
            near = [(-s, i) for s, i in scored if rows[i][1] != label and 30 * positive_score <= -100 * s <= 90 * positive_score][:4]
            want += [(anchor, positive, n, i, positive_score, s) for n, (s, i) in enumerate(near, 1)]
    assert len(want) > 100 and sorted(tuple(r) for r in found) == sorted(want)
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("vec_id") % 5 == 0).collect() == []


def page(number, url):
    return (number, url, "x", 1.0, "x", 1)


PAGES = "page_id long, url string, host string, rate double, verdict string, n int"
RULES = (Rule("net", "/", "block"), Rule("a.net", "/en/", "allow"), Rule("b.com", "/de", "block"))


def test_url_parts_and_rules(spark):
    urls = {
        "http://X.A.Net/en/1?q": ("x.a.net", "/en/1", "a.net/en/", "allow"),
        "http://xa.net/en/1": ("xa.net", "/en/1", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "//a.net/en/": ("", "", None, "allow"),
        "http://b.com/de#/x": ("b.com", "/de", "b.com/de", "block"),
        "x://É.b.com?u=http://a.net/en/": ("É.b.com", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([page(k, url) for k, url in enumerate(urls)] + [page(None, "http://b.com/de"), page(0, "http://X.A.Net/en/1?q")], PAGES)
    outcomes = spark.createDataFrame([], "page_id long, good boolean")
    found = [tuple(r)[:5] for r in url_filter.judged_urls(pages, outcomes, RULES).collect()]
    want = [(k, *parts) for k, parts in enumerate(urls.values())] + [(None, "b.com", "/de", "b.com/de", "block"), (0, "x.a.net", "/en/1", "a.net/en/", "allow")]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert url_filter.judged_urls(pages.limit(0), outcomes, RULES).collect() == []


def test_registered_domains(spark):
    hosts = {"a.b.example.com": ("example.com", "com"), "x.shop.co.uk": ("shop.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"), "host": ("host", "host"), "": ("", "")}
    frame = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert {r[0]: (r[1], r[2]) for r in frame.select("host", url_filter.domain_of(F.col("host")), url_filter.suffix_of(F.col("host"))).collect()} == hosts


def test_bad_hosts_are_blocked_and_their_new_neighbours_doubted(spark):
    """Every host of bad.com disappoints, every other does well; one host of each domain has no known outcome."""
    rng = random.Random(3)
    pages, outcomes = [], []
    for domain, share in (("bad.com", 0.05), ("good.com", 0.95), ("fine.org", 0.9)):
        for host in range(8):
            for _ in range(30 if host else 3):
                pages.append((len(pages), f"http://h{host}.{domain}/"))
                if host:
                    outcomes.append((len(pages) - 1, rng.random() < share))
    pages.append((len(pages), "http://new.fine.org/"))
    outcomes.append((len(pages) - 1, False))
    found = url_filter.judged_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(outcomes, "page_id long, good boolean")).collect()
    by_host = {r["host"]: r for r in found}
    assert len(found) == len(pages)
    assert all(by_host[f"h{k}.bad.com"]["verdict"] == "block" for k in range(1, 8))
    assert all(r["verdict"] == "allow" for host, r in by_host.items() if not host.endswith("bad.com"))
    assert by_host["h0.bad.com"]["host_rate"] < 0.3 < 0.7 < by_host["h0.good.com"]["host_rate"]
    assert by_host["new.fine.org"]["host_rate"] > 0.5  # one bad page outweighs no domain


def test_posterior_follows_the_formula(spark):
    children = spark.createDataFrame([("a", "p", 10, 10), ("b", "p", 10, 0), ("c", "p", 4, 2)], "host string, domain string, n long, good long")
    parents = spark.createDataFrame([("p", 0.5)], "domain string, rate double")
    found = {r["host"]: r for r in url_filter._shrunk(children, parents, "host", "domain").collect()}
    likeness = ((25 - 2.5) * 2 + (0 - 1)) / ((90 + 90 + 12) * 0.25)
    weight = 1 / min(likeness, 0.5) - 1
    assert math.isclose(found["a"]["a"], 10 + weight / 2) and math.isclose(found["b"]["rate"], weight / 2 / (10 + weight))


def test_outcomes_come_from_the_shown_document(spark):
    urls = ["http://a/en/7?x=1", "http://a/8.html", "http://a/9/", "http://a/", None, "http://a/en/99999999999999999999"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(7, 1, 0), (8, 0, None), (9, 1, 1)], "doc_id long, quality int, toxic int")
    assert {tuple(r) for r in jobs.page_outcomes(pages, labels).collect()} == {(0, True), (1, False), (2, False)}
