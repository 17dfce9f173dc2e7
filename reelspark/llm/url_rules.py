"""Judging URLs by host and path rules, and by rules mined from labelled URLs.

Written rules come first: the longest that fits decides. For all other URLs, frequent
combinations of URL tokens (parts of the host, words of the path, file endings, names
of parameters) that nearly always come with a bad label block. Spark's FP-growth mines
them; a rule is filed under its rarest part, so that few rules are tried per URL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.frames import read, settled, with_columns

LEAST_URLS = 10  # bad labelled URLs that a rule needs, however many are labelled
LEAST_CONFIDENCE = 0.9
BAD = "label=bad"

ALLOW, BLOCK = "allow", "block"
WRITTEN_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first :// up to a slash, ?, # or the end, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def written_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest of `rules` (verdict, host, path) that fits, as text, and its verdict.

    A rule fits its host and all subdomains where the path starts with the rule's."""
    rule = verdict = F.lit(None).cast("string")
    for judged, on, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == on) | host.endswith("." + on)) & path.startswith(start)
        rule, verdict = F.when(fits, on + start).otherwise(rule), F.when(fits, judged).otherwise(verdict)
    return rule, verdict


def url_tokens(url: Column) -> Column:
    """The distinct tokens of a URL; numbers in its path all count as one."""
    def named(kind: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(kind), p))

    host, path = host_of(url), F.regexp_replace(F.lower(path_of(url)), "[0-9]+", "0")
    return F.array_distinct(F.concat(
        named("host=", F.split(host, r"[.:@]")),
        named("path=", F.split(path, r"[/._-]+")),
        named("with=", F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1))),
    ))


def mined_rules(labelled: DataFrame, least_urls: int = LEAST_URLS, least_confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Token combinations that mean a bad URL, from `labelled` (`url`, `bad` boolean).

    A rule has `items`, each a list of tokens of which any one will do, and is `filed`
    under each token of its rarest item. Rows without a URL or label are left out; without
    labelled rows there are no rules.

    Only the shortest combinations are looked for: what holds a telling token is blocked by
    that token already. Tokens that always occur in the same URLs are one item. Without
    either, each further word of a repeated URL would double the number of rules."""
    usable = labelled.where("url is not null and bad is not null")
    rows = settled(usable.select(F.monotonically_increasing_id().alias("row"), url_tokens(F.col("url")).alias("tokens"), "bad"))
    each = rows.select("row", "bad", F.explode("tokens").alias("token"))
    where = [F.bit_xor(F.xxhash64("row", F.lit(i))).alias(f"where{i}") for i in range(2)]  # tells sets of URLs apart
    # A token of fewer bad URLs is in no rule.
    frequent = settled(each.groupBy("token").agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad"), *where).where(F.col("n_bad") >= least_urls))
    telling = F.col("n_bad") / F.col("n") >= least_confidence
    alone = frequent.where(telling).select(F.array(F.array("token")).alias("items"), F.col("token").alias("filed"))

    items = settled(frequent.where(~telling).groupBy("n", "n_bad", "where0", "where1").agg(F.min("token").alias("token"), F.collect_list("token").alias("any_of")))
    kept = settled(each.join(items.select("token"), "token").groupBy("row", "bad").agg(F.collect_list("token").alias("tokens")))
    n = kept.count()
    if n == 0:
        return alone
    baskets = kept.select(F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD))).otherwise(F.col("tokens")).alias("items"))
    share = (least_urls - 0.5) / n  # the miner rounds up to a whole number of URLs
    model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=least_confidence).fit(baskets)
    together = (
        model.associationRules.where(F.array_contains("consequent", BAD))
        .select("antecedent", F.explode("antecedent").alias("token")).join(items, "token")
        .groupBy("antecedent").agg(F.collect_list("any_of").alias("items"), F.min_by("any_of", F.struct("n", "token")).alias("rarest"))
    )
    return alone.union(together.select("items", F.explode("rarest").alias("filed")))


def judged_urls(
    pages: DataFrame, labelled: DataFrame, url: str = "url", rules: Sequence[tuple[str, str, str]] = WRITTEN_RULES,
) -> DataFrame:
    """`pages` with `host`, `path`, `rule` (the written rule that decides, or null) and
    `verdict` (allow or block).

    Where no written rule fits, a URL is blocked if it has all items of a mined rule.
    Null URLs, and those without ://, have an empty host and path and are allowed.
    Rows stand for themselves; columns of the input with these names are replaced."""
    mined = settled(mined_rules(labelled)).toDF("_items", "_filed")
    host, path = host_of(F.col(url)), path_of(F.col(url))
    rule, verdict = written_rule(host, path, rules)
    rows = pages.withColumn("_tokens", url_tokens(F.col(url)))
    # Pages of one site mostly have the same tokens: each combination is tried once. The
    # result is stored, so that adaptive skew handling can split the join with it.
    blocked = settled(
        rows.select("_tokens").distinct().withColumn("_token", F.explode("_tokens"))
        .join(mined, F.col("_token") == F.col("_filed"))
        .where(F.forall("_items", lambda any_of: F.arrays_overlap(any_of, "_tokens")))
        .select(F.col("_tokens").alias("_blocked")).distinct()
    )
    found = rows.join(blocked, F.col("_tokens") == F.col("_blocked"), "left")
    method = F.when(F.col("_blocked").isNotNull(), BLOCK).otherwise(ALLOW)
    return with_columns(found, {"host": host, "path": path, "rule": rule, "verdict": F.coalesce(verdict, method)}).drop("_tokens", "_blocked")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged. A page is labelled bad if the label of its id says
    toxic or of low quality."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    labels = read(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    return judged_urls(pages, pages.join(labels, "page_id").select("url", "bad")).drop("url")
