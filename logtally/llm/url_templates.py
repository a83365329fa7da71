"""Judges urls by rules, and urls that no rule covers by the company they keep on their site.

The paths of a host form a tree. Segments that only few of its urls share are variable and become
wildcards, so each url falls under a template such as ``/en/*``. Templates of one shape whose
labels look alike are merged, and a template is rejected when nearly all of its urls are labelled
bad. Everything is columns, joins and sums; no host, however large, has to fit in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A segment stays in a template if at least this part of its host's urls have it at that depth.
FIXED_SHARE = 0.02
#: A template is rejected from this smoothed part of labelled-bad urls on.
PURITY = 0.8
#: Urls, half of them bad, that are added to every template.
SMOOTHING = 5.0
#: The urls of a host are dealt to so many tasks, so a host may hold any part of all pages.
SALTS = 32
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, with A-Z lower-cased; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that covers a url. A rule ``host/path`` covers its host with all subdomains, and paths that start so."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        covered = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(covered, F.lit(rule)).otherwise(found)
    return found


def judged(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to pages with a ``url``.

    ``rules`` maps a rule to its verdict; it is a short list that becomes part of the query. Urls
    under a rule are the labelled ones from which the templates of the others are judged. An
    unlabelled url counts in its template as half a bad one, so a template falls only if most of
    its urls are labelled bad themselves.

    A null url, or one without ``://``, has an empty host and path and is judged like the others
    of that kind. Columns named like the new ones are replaced.
    """
    new = ("host", "path", "rule", "verdict")
    row = F.struct(*[pages[c] for c in pages.columns if c not in new])
    plain = [pages[c] for c, kind in pages.dtypes if not kind.startswith(("array", "map", "struct"))]
    salt = F.pmod(F.xxhash64(*plain), F.lit(SALTS)).cast("int")
    salted = lambda df: df.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    urls = pages.select(row.alias("row"), salt.alias("salt"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule = rule_for(F.col("host"), F.col("path"), list(rules))
    label = F.lit(None).cast("string")
    for name, verdict in rules.items():
        label = F.when(F.col("rule") == name, verdict).otherwise(label)
    urls = urls.withColumn("rule", rule).withColumn("label", label).withColumn("parts", F.filter(F.split("path", "/"), lambda p: p != ""))

    # at most 1 / FIXED_SHARE segments of a depth can be fixed, so a host's list is short
    slim = urls.select("host", "parts")
    seen = slim.select("host", F.posexplode("parts").alias("depth", "part")).groupBy("host", "depth", "part").agg(F.count(F.lit(1)).alias("n"))
    totals = slim.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    fixed = seen.join(totals, "host").where((F.col("n") >= FIXED_SHARE * F.col("pages")) & (F.col("n") > 1))
    fixed = fixed.groupBy("host").agg(F.collect_list(F.concat_ws("/", F.col("depth").cast("string"), "part")).alias("fixed"))
    known = F.coalesce("fixed", F.array().cast("array<string>"))
    shape = F.transform("parts", lambda part, depth: F.when(F.array_contains(known, F.concat_ws("/", depth.cast("string"), part)), part).otherwise("*"))
    placed = urls.join(salted(fixed), ["host", "salt"], "left").withColumn("template", F.concat_ws("/", shape))

    bad = F.sum((F.coalesce("label", F.lit("")) == "block").cast("double"))
    labelled = F.count("label").cast("double")
    templates = placed.groupBy("host", "template", F.size("parts").alias("depth")).agg(F.count(F.lit(1)).alias("pages"), bad.alias("bad"), labelled.alias("labelled"))
    pools = templates.groupBy("host", "depth").agg(F.try_divide(F.sum("bad"), F.sum("labelled")).alias("usual"))
    # two standard errors; a branch without labels is like any other
    share, spread = F.try_divide("bad", "labelled"), 2 * F.sqrt(F.try_divide(F.col("usual") * (1 - F.col("usual")), F.col("labelled")))
    templates = templates.join(pools, ["host", "depth"]).withColumn("branch", F.when(F.abs(share - F.col("usual")) > spread, F.col("template")).otherwise("*"))
    merged = templates.groupBy("host", "depth", "branch").agg(*[F.sum(c).alias(f"all_{c}") for c in ("pages", "bad", "labelled")])
    unknown = F.col("all_pages") - F.col("all_labelled") + SMOOTHING
    purity = (F.col("all_bad") + unknown * 0.5) / (F.col("all_labelled") + unknown)
    rejected = templates.join(merged, ["host", "depth", "branch"]).where(purity >= PURITY).select("host", "template", F.lit("block").alias("found"))
    done = placed.join(salted(rejected), ["host", "template", "salt"], "left")
    verdict = F.coalesce("label", "found", F.lit("allow"))
    return done.select(*[F.col("row")[c].alias(c) for c in pages.columns if c not in new], "host", "path", "rule", verdict.alias("verdict"))
