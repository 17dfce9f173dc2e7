"""URL rules: parts and written rules against plain Python, mined rules on made-up sites."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from reelspark.llm import url_rules


def parts(url):
    _, found, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0] if found else ""
    path = re.split("[?#]", rest[len(host):])[0] if found else ""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


def written(host, path):
    fits = [(len(h + p), h + p, v) for v, h, p in url_rules.WRITTEN_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else (None, None)


def test_sample_pages(spark, sf001, odd):
    for folder in (sf001, odd):
        urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
        out = url_rules.page_verdicts(spark, folder).collect()
        assert len(out) == len(urls)
        for r in out:
            host, path = parts(urls[r.page_id])
            rule, verdict = written(host, path)
            assert (r.host, r.path, r.rule) == (host, path, rule)
            assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_mined_rules_hold_on_other_pages_of_the_sites(spark):
    rng = random.Random(2)

    def site():
        bad = rng.random() < 0.3
        name = rng.choice(["pills", "bets"]) + ".shop" if bad else rng.choice(["news", "wiki", "pills"]) + ".info"
        return f"https://{rng.choice(['www', 'm'])}.{name}/{rng.choice(['en', 'de'])}/{rng.randrange(10**6)}", bad

    labelled = spark.createDataFrame([site() for _ in range(2000)], "url string, bad boolean")
    pages = spark.createDataFrame([site() for _ in range(500)], "url string, bad boolean").withColumn("host", F.lit("x"))
    out = url_rules.judged_urls(pages, labelled, rules=())
    assert out.columns == ["url", "bad", "host", "path", "rule", "verdict"]
    assert all((r.verdict == "block") == r.bad and r.rule is None for r in out.collect())


def test_a_small_site_among_many_labelled_urls(spark):
    other = spark.range(20_000).select(F.format_string("https://site%d.org/%d", F.col("id") % 5000, "id").alias("url"), (F.col("id") % 7 == 0).alias("bad"))
    site = spark.range(20).select(F.format_string("https://pills.shop/%d", "id").alias("url"), F.lit(True).alias("bad"))
    pages = spark.createDataFrame([("https://pills.shop/buy/77",), ("https://site1.org/77",)], "url string")
    out = url_rules.judged_urls(pages, other.union(site), rules=())
    assert {r.host: r.verdict for r in out.collect()} == {"pills.shop": "block", "site1.org": "allow"}


def test_repeated_long_urls_give_few_rules(spark):
    # Made-up URLs: 40 words each, copied as they are, with one word missing in turn, or with mixed labels.
    words = [f"w{i}" for i in range(40)]
    same = [("https://a.shop/" + "/".join(words), True)] * 12
    near = [("https://b.shop/" + "/".join("n" + w for j, w in enumerate(words) if j != i % 40), True) for i in range(80)]
    mixed = [("https://c.org/" + "/".join("m" + w for w in words), i % 3 > 0) for i in range(30)]
    labelled = spark.createDataFrame(same + near + mixed, "url string, bad boolean")
    assert url_rules.mined_rules(labelled).count() < 200
    pages = spark.createDataFrame([("https://x.org/w7",), ("https://x.org/nw3/new",), ("https://c.org/mw1/mw2",)], "url string")
    assert [r.verdict for r in url_rules.judged_urls(pages, labelled).orderBy(F.desc("url")).collect()] == ["block", "block", "allow"]


def blocked_by_brute_force(labelled, urls, tokens):
    """URLs that hold any combination of tokens with enough bad URLs and confidence."""
    found = set()
    for url in urls:
        for size in range(1, len(tokens[url]) + 1):
            for combination in itertools.combinations(sorted(tokens[url]), size):
                labels = [bad for u, bad in labelled if tokens[u] >= set(combination)]
                if sum(labels) >= url_rules.LEAST_URLS and sum(labels) / len(labels) >= url_rules.LEAST_CONFIDENCE:
                    found.add(url)
    return found


def test_mined_rules_block_what_all_combinations_would(spark):
    rng = random.Random(5)

    def url():
        return f"x://{rng.choice('ab')}.{rng.choice('cd')}/" + "/".join(sorted(rng.sample("pqrs", rng.randrange(4))))

    def bad(u):  # mostly bad where a, p and q meet, or r and d
        return rng.random() < (0.97 if ("a." in u and "/p/q" in u) or (".d" in u and "r" in u) else 0.3)

    labelled = [(u, bad(u)) for u in (url() for _ in range(600))]
    urls = sorted({u for u, _ in labelled})
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    tokens = {r.url: set(r.t) for r in pages.select("url", url_rules.url_tokens(F.col("url")).alias("t")).collect()}
    out = url_rules.judged_urls(pages, spark.createDataFrame(labelled, "url string, bad boolean"), rules=()).collect()
    expected = blocked_by_brute_force(labelled, urls, tokens)
    assert 0 < len(expected) < len(urls)
    assert {r.url for r in out if r.verdict == "block"} == expected


def test_odd_rows(spark):
    urls = [None, "", "://", "no scheme/en/", "http://COM/", "x://a.Example.com/en/?://", "http://É.net/es/\n#q", "http://net/es", "a" * 100_000 + "://net/fr/x", "http://com/", "http://com/"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    empty = spark.createDataFrame([], "url string, bad boolean")
    out = url_rules.judged_urls(pages, empty).collect()
    assert sorted((r.host, r.path, r.rule or "") for r in out) == sorted((*parts(u), written(*parts(u))[0] or "") for u in urls)
    assert url_rules.judged_urls(pages.limit(0), empty).count() == 0
