"""URL filters: rules for hosts and paths, and trust that spreads over links between hosts.

Rules decide the urls that they fit.  Every other url is judged by its host.  Hosts with
allowed pages pass trust on along their links, since good sites seldom link to bad ones.
Hosts with blocked pages pass distrust on against the links, since who links to bad sites is
rarely good.  Both are personalised PageRanks, and a host is blocked if distrust prevails.
All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.session import ensure_checkpointing

#: Rules as verdict, and host with the start of the path.  A rule fits all subdomains, too.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Part of a host's trust or distrust that its links pass on.
PASSED_ON = 0.8
#: After so many steps, under 4 % of all trust would still move.
STEPS = 15
#: Share of distrust in what reaches a host from which on it is blocked.
MOST_DISTRUST = 0.5
#: An absolute link in a page; the group is its address.
LINK = r"""(?i)\bhref\s*=\s*["']?\s*((?:https?:)?//[^\s"'<>]+)"""

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """``rule, verdict`` of the longest rule that fits, null if none does."""
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)

    fitting = [F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
               for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1]))]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def page_links(pages: DataFrame) -> DataFrame:
    """``url, target_url``: the absolute links in the ``html`` of each page."""
    return pages.select("url", F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("target")).select(
        "url", F.when(F.col("target").startswith("//"), F.concat(F.lit("http:"), "target"))
        .otherwise(F.col("target")).alias("target_url"))


def host_distrust(hosts: DataFrame, links: DataFrame, steps: int = STEPS,
                  passed_on: float = PASSED_ON) -> DataFrame:
    """``host, distrust``: the share of distrust in what reaches each host, from 0 to 1.

    ``hosts`` has ``host, allowed, blocked``, the pages that rules allow and block there;
    ``links`` has ``url, target_url``.  Trust and distrust both start with a sum of one, in
    proportion to these pages.  A host splits what it passes on evenly between the hosts that
    it links to (for distrust, that link to it), however many links there are.  Hosts that
    nothing reaches have no row.
    """
    ensure_checkpointing(hosts.sparkSession)
    pairs = (links.select(url_host(F.col("url")).alias("source"), url_host(F.col("target_url")).alias("target"))
             .filter("source != target AND source != '' AND target != ''").distinct())
    ways = pairs.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("source").alias("giver"), F.col("target").alias("taker")),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("giver"), F.col("source").alias("taker"))
    )).alias("way")).select("way.*").checkpoint()
    takers = ways.groupBy("kind", "giver").agg((passed_on / F.count(F.lit(1))).alias("share"))

    hosts = hosts.checkpoint()
    allowed, blocked = hosts.agg(F.sum("allowed"), F.sum("blocked")).first()
    seeds = hosts.select("host", F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), (F.col("allowed") / F.lit(allowed or 1)).alias("part")),
        F.struct(F.lit("distrust").alias("kind"), (F.col("blocked") / F.lit(blocked or 1)).alias("part"))
    )).alias("seed")).filter("seed.part > 0").select(
        "seed.kind", "host", ((1 - passed_on) * F.col("seed.part")).alias("score"))

    scores = seeds
    for step in range(1, steps + 1):
        # What a host gives each taker is worked out once for the host.
        given = scores.withColumnRenamed("host", "giver").join(takers, ["kind", "giver"]).select(
            "kind", "giver", (F.col("score") * F.col("share")).alias("score"))
        scores = (ways.join(given, ["kind", "giver"]).select("kind", F.col("taker").alias("host"), "score")
                  .unionByName(seeds).groupBy("kind", "host").agg(F.sum("score").alias("score")))
        if step % 5 == 0 or step == steps:
            scores = scores.checkpoint()
    distrust = F.sum(F.when(F.col("kind") == "distrust", F.col("score")).otherwise(0.0))
    return scores.groupBy("host").agg((distrust / F.sum("score")).alias("distrust"))


def judge_urls(pages: DataFrame, links: DataFrame | None = None, rules: Sequence[tuple[str, str]] = RULES,
               most_distrust: float = MOST_DISTRUST) -> DataFrame:
    """``page_id, host, path, rule, verdict, distrust`` of every row of ``pages``.

    The longest rule that fits a url decides (``allow`` or ``block``).  Without one, ``rule``
    is null and the host's share of distrust decides; hosts that neither trust nor distrust
    reaches are allowed, and so are null urls and those without ``://``, whose host and path are
    empty.  ``links`` (``url, target_url``) default to the absolute links in the pages' ``html``.
    Repeated rows are each judged; other columns are left out.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "found.rule", F.col("found.verdict").alias("ruled"))
    hosts = ruled.filter("ruled IS NOT NULL").groupBy("host").agg(
        F.count_if(F.col("ruled") == "allow").alias("allowed"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    distrust = host_distrust(hosts, page_links(pages) if links is None else links)
    by_host = F.when(F.col("distrust") >= most_distrust, "block").otherwise("allow")
    return ruled.join(distrust, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"), "distrust")
