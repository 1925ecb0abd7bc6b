"""Verdicts on URLs by rules, and by what the rules say about similar paths of the same host."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.llm.storage import join_groups, saved

#: A segment that fewer of its siblings' URLs have is generalised.
LEAST_SHARE = 0.05
#: Weight of the overall share of blocked URLs in a template's own.
PRIOR_WEIGHT = 10
#: A template is rejected when so much of it is blocked.
REJECTED = 0.8
#: Standard errors within which two branches count as similar.
SIMILAR = 2.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with small ASCII letters, and path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), letters, letters.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits the host or a parent domain and the path."""
    choice = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        choice = F.when(fits, rule).otherwise(choice)
    return choice


def _templates(paths: DataFrame) -> DataFrame:
    """``_key``, ``host`` and ``template`` of rows with ``_key``, ``host``, ``segments`` and ``n``.

    A path's template has a wildcard for every segment that few of the URLs below the same branch of the
    host's tree have.  All levels are judged at once: each path gives a row for each of its segments.
    """
    below = F.array_join(F.slice("segments", F.lit(1), F.col("level")), "/")
    steps = paths.select("_key", "host", "n", "segments", F.posexplode("segments").alias("level", "segment"))
    steps = steps.select("_key", "host", "n", "level", "segment", below.alias("branch"))
    node = ["host", "level", "branch"]
    nodes = steps.groupBy(*node, "segment").agg(F.sum("n").alias("here"))
    kept = nodes.join(steps.groupBy(*node).agg(F.sum("n").alias("all")), node).where(
        F.col("here") >= LEAST_SHARE * F.col("all")).select(*node, "segment", F.lit(True).alias("kept"))
    named = steps.join(kept, [*node, "segment"], "left").groupBy("_key", "host").agg(F.array_sort(F.collect_list(
        F.struct("level", F.when(F.col("kept"), F.col("segment")).otherwise("*").alias("name")))).alias("steps"))
    return named.select("_key", "host", F.col("steps.name").alias("template"))


def _purity(own: DataFrame, prior: float) -> DataFrame:
    """``share``, the smoothed share of blocked URLs, for rows of ``host``, ``template``, ``l`` (labelled
    URLs) and ``b`` (blocked ones).

    At every level, templates that differ in that segment alone form a family.  A template whose share is
    statistically like that of a family is merged into it, and into the one with most labels if several
    fit; templates without labels go by their family's.
    """
    def smoothed(b: str, labelled: str) -> Column:
        return (F.col(b) + PRIOR_WEIGHT * prior) / (F.col(labelled) + PRIOR_WEIGHT)

    def opened(template: Column, level: Column) -> Column:
        return F.transform(template, lambda name, i: F.when(i == level, "*").otherwise(name))

    levels = own.select("*", F.posexplode("template").alias("level", "name"))
    members = levels.select("*", opened(F.col("template"), F.col("level")).alias("family"))
    pooled = members.groupBy("host", "level", "family").agg(F.sum("l").alias("fl"), F.sum("b").alias("fb"))
    share = smoothed("fb", "fl")
    error = F.sqrt(share * (1 - share) / (F.col("l") + 1))
    similar = members.join(pooled.where("fl > 0"), ["host", "level", "family"]).where(
        F.abs(smoothed("b", "l") - share) <= SIMILAR * error)
    merged = similar.groupBy("host", "template").agg(
        F.max(F.struct("fl", "level", share.alias("share")))["share"].alias("pooled"))
    return own.join(merged, ["host", "template"], "left").select(
        "host", "template", F.coalesce("pooled", smoothed("b", "l")).alias("share"))


def judge_urls(pages: DataFrame, allow: list[str], block: list[str]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to rows with a ``url``.

    The longest rule that fits decides.  Other URLs are judged by their host's tree of path
    templates: URLs that rules decide are its labels, branches that differ in one segment at any level
    and whose labels are statistically alike are merged, and a template is rejected when its share of
    blocked URLs, smoothed by the overall share, is ``REJECTED`` or more.  Without labels of its own or
    of its branches a template goes by the overall share.  A URL that is null or has no ``://`` has an empty host and path.  Rows and other
    columns stay; columns named like the added ones are replaced.
    """
    verdicts = dict.fromkeys(allow, "allow") | dict.fromkeys(block, "block")
    host, path = url_parts(F.col("url"))
    ruled = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    ruled = ruled.withColumn("rule", longest_rule(F.col("host"), F.col("path"), verdicts))
    blocked = reduce(lambda a, r: a | (F.col("rule") == r), block, F.lit(False))
    segments = F.split(F.regexp_replace("path", r"^/|/$", ""), "/")
    # Segments with digits are variable in any tree, so paths that differ only there are one.
    segments = F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    keyed = ruled.withColumn("_key", F.struct("host", segments.alias("segments")))
    paths = saved(keyed.groupBy("_key").agg(
        F.count("*").alias("n"), F.count("rule").alias("labelled"),
        F.count(F.when(blocked, 1)).alias("blocked")).select("_key", "_key.*", "n", "labelled", "blocked"), "paths")
    total = paths.agg(F.sum("n"), F.sum("labelled"), F.sum("blocked")).first()
    prior = (total[2] or 0) / max(1, total[1] or 0)

    tree = saved(_templates(paths), "templates")
    own = saved(paths.drop("host").join(tree, "_key").groupBy("host", "template").agg(
        F.sum("labelled").alias("l"), F.sum("blocked").alias("b")), "branches")
    judged = saved(tree.join(_purity(own, prior), ["host", "template"]).join(paths.select("_key", "n"), "_key").select(
        "_key", "n", F.when(F.col("share") >= REJECTED, "block").otherwise("allow").alias("_judged")), "judged")

    by_rule = F.when(F.col("rule").isNotNull(), F.when(blocked, "block").otherwise("allow"))
    return join_groups(keyed, judged, "_key", "n", total[0] or 0).withColumn(
        "verdict", F.coalesce(by_rule, "_judged")).drop("_key", "n", "_judged")
