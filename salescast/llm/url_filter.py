"""URL filtering by rules, and by the link graph where no rule speaks.

Trust starts at hosts of which rules allow something and follows the links;
distrust starts at hosts that rules block as a whole and follows the links
backwards, to those that link to them.  Both are personalised PageRank over
host edges.  A host with more distrust than trust is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.storage import saved

#: Share of the rank that follows the links in a round.
FOLLOWED = 0.85
#: Ranks are final when none changes by more over the rounds between two stores.
TOLERANCE, STORED_ROUNDS = 1e-6, 5
#: A host needs this much distrust, relative to the average seed, to be blocked.
LEAST_DISTRUST = 0.05


class Rule(NamedTuple):
    """Blocks or allows urls of a host and its subdomains below a path."""

    host: str
    path: str
    verdict: str


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path; both are empty for null and for text without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return _lower_ascii(part(1)), part(2)


def best_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``host/path`` and verdict; null if none does."""
    longest_first = sorted(rules, key=lambda rule: (-len(rule.host + rule.path), rule))
    choices = [F.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
                      F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
               for rule in longest_first]
    return F.coalesce(*choices) if choices else F.lit(None).cast("struct<rule:string,verdict:string>")


def host_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """``source``, ``target`` and ``share`` of a host's links for each pair of hosts.

    ``pages`` has ``host``.  Links without a host stay on their own.
    """
    links = F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(r"(?i)<a\s[^>]*?href\s*=\s*[\"']?((?:https?:)?//[^\s\"'>]+|[^\s\"'>]+)"), 1)
    target = F.regexp_extract("link", r"(?i)^(?:https?:)?//([^/?#]+)", 1)
    pairs = (pages.select("host", F.explode(links).alias("link"))
             .select(F.col("host").alias("source"), F.when(target == "", F.col("host")).otherwise(_lower_ascii(target)).alias("target"))
             .groupBy("source", "target").count())
    totals = pairs.groupBy("source").agg(F.sum("count").alias("total"))
    return pairs.join(totals, "source").select("source", "target", (F.col("count") / F.col("total")).alias("share"))


def propagate(edges: DataFrame, seeds: DataFrame, rounds: int | None = None) -> DataFrame:
    """``host`` and ``rank``: personalised PageRank from ``seeds`` along ``edges``.

    ``edges`` has ``source``, ``target`` and ``share``, ``seeds`` has ``host``.
    A seed's own part is 1, so ranks compare to a single seed's.  The ranks
    are stored every few rounds.  Without ``rounds`` they go on until the ranks
    no longer change.  What a host passes to itself is summed up at once, as
    most links stay on their host and would take many rounds.
    """
    gains = (edges.filter("source = target")
             .select(F.col("source").alias("owner"), (1 / (1 - FOLLOWED * F.col("share"))).alias("gain")))
    gain = F.coalesce("gain", F.lit(1.0))
    edges = saved(edges.filter("source != target").join(gains, F.col("target") == F.col("owner"), "left")
                  .select("source", "target", (F.col("share") * gain).alias("share")), "outer-links")
    base = saved(seeds.join(gains, F.col("host") == F.col("owner"), "left")
                 .select("host", ((1 - FOLLOWED) * gain).alias("rank")), "host-seeds")
    ranks = stored = base
    for number in count(1) if rounds is None else range(1, rounds + 1):
        passed = (edges.join(ranks, F.col("source") == F.col("host"))
                  .groupBy("target").agg(F.sum(F.col("rank") * F.col("share") * FOLLOWED).alias("rank")))
        ranks = base.union(passed.select("target", "rank")).groupBy("host").agg(F.sum("rank").alias("rank"))
        if number % STORED_ROUNDS == 0:
            ranks = saved(ranks, "host-ranks")
            if rounds is None:
                changes = ranks.union(stored.select("host", -F.col("rank"))).groupBy("host").agg(F.abs(F.sum("rank")).alias("change"))
                if (changes.agg(F.max("change")).first()[0] or 0) <= TOLERANCE:
                    break
                stored = ranks
    return ranks


def judge_pages(pages: DataFrame, rules: Sequence[Rule], url: str = "url", html: str = "html", rounds: int | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``verdict`` is the rule's, where one fits.  Otherwise the host's ranks
    decide; hosts that neither reaches, and urls without a host, are allowed.
    Repeated rows are judged each; columns of these names are replaced.
    """
    host, path = url_parts(F.col(url))
    parted = pages.withColumns({"host": host, "path": path})
    judged = parted.withColumn("_best", best_rule(F.col("host"), F.col("path"), rules))
    edges = saved(host_links(parted.filter("host != ''"), html), "host-links")
    # a rule for a part of a host says nothing bad about the rest of it
    known = saved(edges.select(F.col("source").alias("host")).union(edges.select("target"))
                  .union(parted.select("host")).filter("host != ''").distinct(), "hosts")
    whole = [rule for rule in rules if rule.path == "/"]
    blocked = known.filter(best_rule(F.col("host"), F.lit("/"), whole)["verdict"] == "block")
    allowed = [rule for rule in rules if rule.verdict == "allow"]
    trusted = known.filter(best_rule(F.col("host"), F.lit("/"), [rule._replace(path="") for rule in allowed]).isNotNull())
    back = edges.select(F.col("target").alias("source"), F.col("source").alias("target"), "share")
    trust = propagate(edges, trusted, rounds).withColumnRenamed("rank", "_trust")
    distrust = propagate(back, blocked, rounds).withColumnRenamed("rank", "_distrust")
    ranks = trust.join(distrust, "host", "full").select(F.col("host").alias("_host"), "_trust", "_distrust")
    zero = F.lit(0.0)
    return (judged.join(ranks, F.col("host") == F.col("_host"), "left")
            .withColumns({"trust": F.coalesce("_trust", zero), "distrust": F.coalesce("_distrust", zero)})
            .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce(
                "_best.verdict", F.when((F.col("distrust") > F.col("trust")) & (F.col("distrust") >= LEAST_DISTRUST), "block").otherwise("allow"))})
            .drop("_best", "_host", "_trust", "_distrust"))
