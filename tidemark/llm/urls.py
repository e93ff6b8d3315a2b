"""URL filtering by rules and, where none fits, by what is known of similar URLs.

The paths of each host form a tree of templates, in which variable segments (numbers,
hashes, long slugs) are wildcards.  URLs are labelled by words: bad with a bad word in their
path, else as bad as their host's name suggests.  A branch whose share of bad URLs does not
differ significantly from that of the branch above is merged into it; a template is blocked
if its branch's smoothed share of bad URLs is high.  Names are compared over all hosts, so
that a host of one page is judged like a large one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# host/path of a rule, and whether it allows.
Rule = tuple[str, bool]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A to Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host's ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule and allow; null if none does.

    A rule fits its host and all subdomains where the path begins with the rule's.
    """
    def fits(text: str) -> Column:
        own, slash, start = text.partition("/")
        return ((host == own) | host.endswith("." + own)) & path.startswith(slash + start)

    longest = sorted(rules, key=lambda rule: -len(rule[0]))
    return F.coalesce(*(F.when(fits(text), F.struct(F.lit(text).alias("rule"), F.lit(allow).alias("allow")))
                        for text, allow in longest), F.lit(None))


def branches(path: Column) -> Column:
    """A path's template and all templates above it, from the host's root down."""
    steps = F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), lambda s: F.when(
        s.rlike(r"^[0-9a-fA-F-]{16,}$|^[^-_]+([-_][^-_]+){3,}$") | (F.length(s) > 40), "*")
        .otherwise(F.regexp_replace(s, "[0-9]+", "*")))
    return F.transform(F.sequence(F.lit(0), F.size(steps)),
                       lambda n: F.concat(F.lit("/"), F.array_join(F.slice(steps, 1, n), "/")))


def _words(text: Column) -> Column:
    """The distinct words between the dots, hyphens, slashes and other marks of a name or path."""
    return F.array_distinct(F.filter(F.split(F.translate(text, _UPPER, _LOWER), "[-._/~+,;:=%]+"), lambda w: w != ""))


def host_shares(hosts: DataFrame, bad_words: Column) -> DataFrame:
    """host and host_share: how surely its name says that it is bad, from 0 to 1.

    That is 1 with a bad word.  Other words count by the share of hosts with a bad word
    among all that have them, smoothed by two good hosts; the highest share decides.
    """
    named = hosts.select("host").distinct().withColumn("words", _words(F.col("host")))
    named = named.withColumn("bad", F.arrays_overlap("words", bad_words).cast("int"))
    words = named.select("host", "bad", F.explode("words").alias("word"))
    shares = (words.groupBy("word").agg((F.sum("bad") / (F.count("*") + 2)).alias("share"))
              .where(F.col("share") > 0))
    learned = words.join(shares, "word").groupBy("host").agg(F.max("share").alias("share"))
    return named.join(learned, "host", "left").select(
        "host", F.greatest(F.col("bad").cast("double"), F.coalesce("share", F.lit(0.0))).alias("host_share"))


def _differs(own: Column, rest: Column, z: float) -> Column:
    """Whether two structs of n and bad have significantly different shares (two-proportion test)."""
    n, bad = own["n"] + rest["n"], own["bad"] + rest["bad"]
    spread = bad / n * (1 - bad / n) * (1 / own["n"] + 1 / rest["n"])
    gap = own["bad"] / own["n"] - rest["bad"] / rest["n"]
    return (own["n"] > 0) & (rest["n"] > 0) & (gap * gap > z * z * spread)


def judge(pages: DataFrame, rules: Sequence[Rule], bad_hosts: Sequence[str] = (),
          most: float = 0.75, z: float = 2.0) -> DataFrame:
    """Allows or blocks every page by its URL.

    Rules decide first, and only for the URLs they fit: they say nothing about other paths
    of a host.  All others are blocked if the bad_share of their template's branch exceeds
    ``most``: (sum of labels + 2 * prior) / (URLs + 2).  The prior is what the host's name
    suggests, see :func:`host_shares`.  A URL's label is 1 with one of ``bad_hosts`` as a
    whole word in its path, else the prior.
    Returns one row per input row: page_id, host, path, rule (null if
    none fits), verdict, template and bad_share.  A URL that is null or without ``://``
    has an empty host and path, and is judged like any other.
    """
    host, path = F.col("host"), F.col("path")
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    bad_words = F.array(*map(F.lit, bad_hosts)).cast("array<string>")
    judged = (split.withColumn("found", rule_for(host, path, rules)).withColumn("branches", branches(path))
              .withColumn("template", F.element_at("branches", -1))
              .withColumn("bad", F.when(F.col("found").isNull(), F.arrays_overlap(_words(path), bad_words))))
    templates = judged.groupBy("host", "template", "branches").agg(
        F.count("bad").alias("n"), F.sum(F.coalesce(F.col("bad").cast("int"), F.lit(0))).alias("bad"))
    names = host_shares(templates, bad_words)
    templates = templates.join(names, "host").withColumn("bad", F.col("bad") + (F.col("n") - F.col("bad")) * F.col("host_share"))
    nodes = templates.select("host", "template", "n", "bad", F.posexplode("branches").alias("depth", "node"))
    sums = nodes.groupBy("host", "node").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    levels = (nodes.select("host", "template", "depth", "node").join(sums, ["host", "node"])
              .groupBy("host", "template")
              .agg(F.sort_array(F.collect_list(F.struct("depth", "n", "bad"))).alias("levels")))
    level = F.transform("levels", lambda v: F.struct(v["n"].alias("n"), v["bad"].alias("bad")))
    merged = F.aggregate(F.slice(level, 2, F.size("levels")), level[0], lambda above, own: F.when(
        _differs(own, F.struct((above["n"] - own["n"]).alias("n"), (above["bad"] - own["bad"]).alias("bad")), z),
        own).otherwise(above))
    shares = levels.withColumn("branch", merged).join(names, "host").select(
        "host", "template", ((F.col("branch.bad") + 2 * F.col("host_share")) / (F.col("branch.n") + 2)).alias("bad_share"))
    allow = F.coalesce("found.allow", F.col("bad_share") <= most)
    return judged.join(shares, ["host", "template"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.when(allow, "allow").otherwise("block").alias("verdict"), "template", "bad_share")
