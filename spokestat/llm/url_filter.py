"""Judging urls by host rules and, where none fits, by a tree of path templates.

A host's paths are read as a tree of segments.  Segments with digits become patterns, and
where a branch splits into too many different segments for its size, they become one
wildcard, so that a few templates describe a large site.  Urls that a rule decides label
the templates they belong to.  Sibling branches whose labelled shares do not differ
significantly are judged together; a template is rejected when its smoothed share of
blocked urls is high.  Shares are smoothed towards those of the branches around, so a
template without labels is rejected where several other branches of its site agree on it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A node with more distinct segments than this, which rarely repeat, has variable segments.
MAX_BRANCHES = 20
MIN_REPEATS = 5
REJECTED_SHARE = 0.8
# How many labels the share expected from elsewhere in the tree weighs as much as.
PRIOR = 2
# Two shares closer than this many standard errors count as alike.
SIGNIFICANT = 1.96


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is a host, which stands for its subdomains too, and the start of a path."""

    pattern: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        domain, _, start = self.pattern.partition("/")
        return ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit("/" + start))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both are empty without a "://"."""
    has_host = F.coalesce(F.contains(url, F.lit("://")), F.lit(False))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(has_host, lower).otherwise(""), F.when(has_host, path).otherwise("")


def matching_rule(rules: list[UrlRule], host: Column, path: Column) -> Column:
    """The longest pattern that fits, or null."""
    ordered = sorted(rules, key=lambda rule: (-len(rule.pattern), rule.pattern))
    return F.coalesce(*[F.when(rule.fits(host, path), F.lit(rule.pattern)) for rule in ordered], F.lit(None).cast("string"))


def _generalised(paths: DataFrame) -> DataFrame:
    """``paths`` (host, segments, urls, blocked, labelled) with segments of crowded nodes replaced by "*".

    Goes down the tree level by level.  A node with few paths below it cannot be crowded, nor
    can those inside it, so its paths are finished; the rest are followed to their last segment.
    """
    finished, level = [], 0
    while True:
        node = F.concat_ws("/", F.slice("segments", 1, level)) if level else F.lit("")
        paths = paths.withColumns({"node": node, "segment": F.get("segments", F.lit(level))})
        branches = (paths.where("segment is not null").groupBy("host", "node", "segment")
                    .agg(F.sum("urls").alias("urls"), F.count("*").alias("paths")))
        branching = (branches.groupBy("host", "node")
                     .agg(F.count("*").alias("branches"), F.sum("urls").alias("all_urls"), F.sum("paths").alias("paths"))
                     .where(F.col("paths") > MAX_BRANCHES)
                     .select("host", "node", ((F.col("branches") > MAX_BRANCHES) & (F.col("all_urls") < MIN_REPEATS * F.col("branches")))
                             .alias("crowded")))
        general = F.concat(F.slice("segments", 1, level), F.array(F.lit("*")),
                           F.slice("segments", level + 2, F.greatest(F.size("segments"), F.lit(1))))
        step = (paths.join(branching, ["host", "node"], "left")
                .withColumn("goes_on", F.col("crowded").isNotNull() & F.col("segment").isNotNull())
                .withColumn("segments", F.when(F.col("goes_on") & F.col("crowded"), general).otherwise(F.col("segments")))
                .drop("node", "segment", "crowded").checkpoint())
        finished.append(step.where("not goes_on").drop("goes_on"))
        paths, level = step.where("goes_on").drop("goes_on"), level + 1
        if paths.isEmpty():
            return reduce(DataFrame.unionByName, finished)


def _expected_shares(own: DataFrame) -> DataFrame:
    """The blocked share to expect of every template from the other branches of its host's tree.

    It starts at one half and is drawn, at every node on the way down to the template, towards
    the shares of the branches that part there.  A branch counts once however many urls it has,
    as they mostly owe their labels to the same rule.  ``outside`` leaves out the last node,
    where the template's siblings part.
    """
    depth, level = F.size("segments"), F.col("level")
    steps = (own.withColumns({"depth": depth, "level": F.explode(F.sequence(F.lit(1), depth + 1))})
             .withColumns({"node": F.concat_ws("/", F.slice("segments", F.lit(1), level - 1)),
                           "branch": F.concat_ws("/", F.slice("segments", F.lit(1), level))}))
    branches = steps.groupBy("host", "level", "node", "branch").agg(
        F.try_divide(F.sum("blocked"), F.sum("labelled")).alias("share"))
    nodes = branches.groupBy("host", "level", "node").agg(F.sum("share").alias("shares"), F.count("share").alias("known"))
    others = branches.join(nodes.where("known > 0"), ["host", "level", "node"]).select(
        "host", "level", "branch", (F.col("known") - F.col("share").isNotNull().cast("int")).alias("known"),
        (F.col("shares") - F.coalesce("share", F.lit(0.0))).alias("shares"))
    passed = F.array_sort(F.collect_list(F.when(F.col("known") > 0, F.struct("level", "known", "shares"))))

    def drawn(nodes_passed: Column) -> Column:
        return F.aggregate(nodes_passed, F.lit(0.5), lambda share, at: (at["shares"] + PRIOR * share) / (at["known"] + PRIOR))

    return (steps.join(others, ["host", "level", "branch"], "left")
            .groupBy("host", "template", "depth").agg(passed.alias("passed"))
            .select("host", "template", drawn(F.col("passed")).alias("expected"),
                    drawn(F.filter("passed", lambda at: at["level"] != F.col("depth"))).alias("outside")))


def _template_verdicts(paths: DataFrame) -> DataFrame:
    """``paths`` with the verdict of the template that each belongs to."""
    templates = (paths.withColumn("template", F.concat_ws("/", "segments"))
                 .withColumn("parent", F.concat_ws("/", F.slice("segments", F.lit(1), F.size("segments") - 1))))
    own = templates.groupBy("host", "parent", "template", "segments").agg(
        F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled"))
    family = own.groupBy("host", "parent").agg(F.sum("blocked").alias("all_blocked"), F.sum("labelled").alias("all_labelled"))
    share, pooled = F.try_divide("blocked", "labelled"), F.try_divide("all_blocked", "all_labelled")
    error = F.sqrt(F.try_divide(pooled * (1 - pooled), F.col("labelled")))
    alike = F.abs(share - pooled) <= SIGNIFICANT * error
    smoothed = (F.when(alike, (F.col("all_blocked") + PRIOR * F.col("outside")) / (F.col("all_labelled") + PRIOR))
                .otherwise((F.col("blocked") + PRIOR * F.col("expected")) / (F.col("labelled") + PRIOR)))
    verdicts = own.join(family, ["host", "parent"]).join(_expected_shares(own), ["host", "template"]).select(
        "host", "template", F.when(smoothed >= REJECTED_SHARE, "block").otherwise("allow").alias("template_verdict"))
    return templates.join(verdicts, ["host", "template"]).select("host", "shape", "template", "template_verdict")


def judge_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule (the pattern that decided, or null), template and verdict.

    Input columns of these names are replaced.  Null and malformed urls share an empty host.
    """
    host, path = url_parts(F.col(url))
    added = ("host", "path", "rule", "verdict", "template", "shape", "template_verdict")
    kept = pages.select(*[c for c in pages.columns if c.lower() not in added or c == url])
    judged = kept.withColumns({"host": host, "path": path})
    judged = judged.withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
    outcome = reduce(lambda rest, rule: F.when(F.col("rule") == rule.pattern, rule.verdict).otherwise(rest), rules,
                     F.lit(None).cast("string"))
    judged = judged.withColumns({"shape": F.regexp_replace("path", "[0-9]+", "#"), "verdict": outcome})
    paths = judged.groupBy("host", "shape").agg(
        F.count("*").alias("urls"), F.count("verdict").alias("labelled"),
        F.count(F.when(F.col("verdict") == "block", 1)).alias("blocked"))
    paths = paths.withColumn("segments", F.split(F.regexp_replace("shape", "^/", ""), "/"))
    verdicts = _template_verdicts(_generalised(paths))
    return (judged.join(verdicts, ["host", "shape"])
            .withColumn("verdict", F.coalesce("verdict", "template_verdict"))
            .select(*kept.columns, "host", "path", "rule", "template", "verdict"))
