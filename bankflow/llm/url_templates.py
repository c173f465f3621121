"""URL filter: explicit rules first, then a tree of path templates learnt per host.

Within a host, path segments that vary become wildcards, branches that behave alike are
merged, and a template is rejected when the labelled URLs in it are bad often enough to
outweigh a prior. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankflow.llm.store import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, in lower case; empty without one or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. A rule such as ``example.com/en/`` fits its host
    and all subdomains where the path starts with the rule's. Rules are configuration: a
    short list, which becomes one expression."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _segments(path: Column) -> Column:
    """Path segments with digits as ``0``, so that counters and dates are alike."""
    return F.filter(F.split(F.regexp_replace(path, "[0-9]+", "0"), "/"), lambda s: s != "")


def path_templates(urls: DataFrame, least_rows: int = 5, least_share: float = 0.02, named: Column | None = None) -> DataFrame:
    """Add ``template``, an array, to rows of ``host, path``.

    A segment stays literal if it holds at least ``least_rows`` URLs and ``least_share`` of
    those at its place below the same parent (so a place has a bounded number of literals);
    others become ``*``. The tree knows a parent by its depth and the segment before. The first
    ``named`` segments of a URL stay as they are, however rare.
    """
    nodes = (urls.select("host", F.posexplode(_segments(F.col("path"))).alias("depth", "segment"),
                         _segments(F.col("path")).alias("all"))
             .select("host", "depth", "segment", F.coalesce(F.get("all", F.col("depth") - 1), F.lit("")).alias("parent"))
             .groupBy("host", "depth", "parent", "segment").agg(F.count(F.lit(1)).alias("n")))
    nodes = written(nodes, "url-nodes")
    places = nodes.groupBy("host", "depth", "parent").agg(F.sum("n").alias("total"))
    kept = (nodes.join(places, ["host", "depth", "parent"])
            .where((F.col("n") >= least_rows) & (F.col("n") >= least_share * F.col("total")))
            .groupBy("host").agg(F.collect_list(F.concat_ws("/", "depth", "parent", "segment")).alias("literals")))
    kept = written(kept, "url-literals")
    known = lambda s, i, a: F.array_contains(F.coalesce("literals", F.array().cast("array<string>")),
                                             F.concat_ws("/", i, F.coalesce(F.get(a, i - 1), F.lit("")), s))
    named = F.lit(0) if named is None else named
    exact = F.filter(F.split("path", "/"), lambda s: s != "")
    template = F.transform(F.array(_segments(F.col("path"))), lambda a: F.transform(
        a, lambda s, i: F.when(i < named, F.get(exact, i)).when(known(s, i, a), s).otherwise("*")))[0]
    return urls.join(kept, "host", "left").withColumn("template", template).drop("literals")


def rejected_templates(labelled: DataFrame, strength: float = 10.0, threshold: float = 0.8,
                       alike: float = 3.84) -> DataFrame:
    """``host, template`` of templates whose URLs are mostly bad.

    ``labelled`` has ``host, template, bad`` (0 or 1) per URL. Sibling branches, which
    differ in their last literal segment only, are merged into one with ``*`` there if a
    chi-square test finds no difference between their rates (``alike`` per degree of
    freedom). Rates are smoothed towards the overall rate with the weight of ``strength``
    URLs. Only labelled branches take part, so a branch without evidence is never rejected.
    """
    leaves = labelled.groupBy("host", "template").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"))
    at = F.size("template") - F.coalesce(F.array_position(F.transform(F.reverse("template"), lambda s: s != "*"), True), F.lit(0))
    leaves = written(leaves.withColumn("at", at).withColumn(
        "family", F.transform("template", lambda s, i: F.when(i == F.col("at"), F.lit("*")).otherwise(s))), "url-leaves")
    rate = F.sum("bad") / F.sum("n")
    spread = F.sum(F.col("bad") * F.col("bad") / F.col("n")) - F.sum("bad") * rate
    families = (leaves.groupBy("host", "family").agg(
        F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"),
        (spread <= alike * F.greatest(F.count(F.lit(1)) - 1, F.lit(1)) * rate * (1 - rate) + 1e-9).alias("merged")))
    overall = leaves.agg(F.coalesce(F.sum("bad") / F.sum("n"), F.lit(0.0)).alias("prior"))
    n, bad = (F.when(F.col("merged"), F.col(f"all_{c}")).otherwise(F.col(c)) for c in ("n", "bad"))
    return (leaves.join(families, ["host", "family"]).join(F.broadcast(overall))  # a single row
            .where((bad + strength * F.col("prior")) / (n + strength) >= threshold).select("host", "template"))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``page_id, url``.

    A matching rule decides (``rules`` maps it to allow or block). URLs that rules decide
    also serve as labels: any other URL is blocked if its template is rejected. Segments that
    a rule names stay in the template, as the rule says nothing of other sections. Null urls
    and ones without ``://`` have an empty host and path and are allowed.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    named = F.size(F.filter(F.split(F.regexp_extract(F.coalesce("rule", F.lit("")), "(?s)^[^/]*(.*)$", 1), "/"), lambda s: s != ""))
    urls = written(path_templates(urls.withColumn("ruled", ruled), named=named), "url-templates")
    bad = rejected_templates(urls.where("ruled is not null")
                             .select("host", "template", (F.col("ruled") == "block").cast("long").alias("bad")))
    return (urls.join(bad.withColumn("rejected", F.lit("block")), ["host", "template"], "left")
            .select("page_id", "host", "path", "rule", F.coalesce("ruled", "rejected", F.lit("allow")).alias("verdict")))
