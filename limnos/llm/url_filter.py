"""URL verdicts from listed rules and, where none fits, from path templates.

The paths of a host form a tree of segments. From the top down, rare
segments (numbers, names of articles) share one wildcard branch. A common
segment joins it too when both hold labelled pages that are blocked at similar
rates. Each template that remains is rejected when the smoothed share of blocked
pages among its labelled ones is high; one without labelled pages is allowed.
Pages that a rule decides are the labelled ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnos.llm.text import fold_ascii
from limnos.session import cut_lineage

ALLOW, BLOCK = "allow", "block"


def url_host(url: Column) -> Column:
    """Lower-cased host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return fold_ascii(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as ``struct<length, rule, verdict>``; NULL when none fits.

    ``rules`` are pairs of a verdict and a pattern such as ``example.com/en/``:
    it fits the host and its subdomains where the path starts with the
    pattern's. Of one pattern listed with both verdicts, ``block`` wins.
    """
    fits = []
    for verdict, pattern in rules:
        name, slash, rest = pattern.partition("/")
        at_host = (host == name) | F.endswith(host, F.lit("." + name))
        rule = F.struct(
            F.lit(len(pattern)).alias("length"), F.lit(pattern).alias("rule"), F.lit(verdict).alias("verdict")
        )
        fits.append(F.when(at_host & F.startswith(path, F.lit(slash + rest)), rule))
    if not fits:
        return F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    return F.array_max(F.array(*fits))


def template_verdicts(
    paths: DataFrame,
    common_pages: int = 5,
    common_share: float = 0.05,
    z_differs: float = 1.96,
    block_from: float = 0.7,
) -> DataFrame:
    """Judge each (``host``, ``path``) by its template.

    ``paths`` holds ``host``, ``path`` and the long counts ``pages``,
    ``labelled`` and ``blocked``. Adds ``template`` and ``verdict``. A segment is
    common from ``common_pages`` pages and ``common_share`` of its siblings' on.
    The share of blocked pages is smoothed by one page of either verdict.

    The tree grows level by level until no template with ``common_pages`` pages
    has a further segment; what follows in smaller ones is all wildcards.
    """
    segments = F.split(F.ltrim(F.col("path"), F.lit("/")), "/")
    rows = cut_lineage(paths.withColumns({"segments": segments, "template": F.lit("")}))
    counts = ["pages", "labelled", "blocked"]
    for level in count():
        deeper = rows.where(F.size("segments") > level).groupBy("host", "template").agg(F.sum("pages").alias("n"))
        if deeper.where(F.col("n") >= common_pages).isEmpty():
            rest = F.greatest(F.size("segments") - level, F.lit(0))
            rows = rows.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), rest)))
            break
        rows = rows.withColumn("segment", F.get("segments", F.lit(level)))
        branches = rows.groupBy("host", "template", "segment").agg(*(F.sum(c).alias(f"own_{c}") for c in counts))
        parents = branches.groupBy("host", "template").agg(*(F.sum(f"own_{c}").alias(f"all_{c}") for c in counts))
        n, k = F.col("own_labelled"), F.col("own_blocked")
        rest_n, rest_k = F.col("all_labelled") - n, F.col("all_blocked") - k
        rate = F.col("all_blocked") / F.col("all_labelled")
        spread = F.sqrt(rate * (1 - rate) * (1 / n + 1 / rest_n))
        similar = F.when((n > 0) & (rest_n > 0), F.abs(k / n - rest_k / rest_n) <= z_differs * spread)
        common = (F.col("own_pages") >= common_pages) & (F.col("own_pages") >= common_share * F.col("all_pages"))
        own_branch = common & ~F.coalesce(similar, F.lit(False))
        kept = (
            branches.join(parents, ["host", "template"])
            .where(own_branch & F.col("segment").isNotNull())
            .select("host", "template", "segment", F.lit(True).alias("own_branch"))
        )
        step = F.when(F.col("own_branch"), F.col("segment")).when(F.col("segment").isNotNull(), F.lit("*"))
        rows = cut_lineage(
            rows.join(kept, ["host", "template", "segment"], "left")
            .withColumn("template", F.concat("template", F.coalesce(F.concat(F.lit("/"), step), F.lit(""))))
            .drop("own_branch", "segment")
        )
    purity = (F.sum("blocked") + 1) / (F.sum("labelled") + 2)
    judged = rows.groupBy("host", "template").agg(F.when(purity >= block_from, BLOCK).otherwise(ALLOW).alias("verdict"))
    return rows.join(judged, ["host", "template"]).select("host", "path", "template", "verdict")


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], page_id: str = "page_id", url: str = "url", **settings
) -> DataFrame:
    """Allow or block every page by its URL.

    Returns one row per input row: the page id (named as in the input),
    ``host``, ``path``, ``rule`` (the longest that fits, else NULL),
    ``template`` and ``verdict`` (the rule's, else the template's).

    A NULL URL, or one without ``://``, has an empty host and path and is judged
    with the others of that kind. Repeated rows are judged alike. An empty table
    gives no rows; other columns are ignored. ``settings`` go to
    `template_verdicts`.
    """
    parts = pages.select(
        F.col(page_id).alias("page"),
        F.coalesce(url_host(F.col(url)), F.lit("")).alias("host"),
        F.coalesce(url_path(F.col(url)), F.lit("")).alias("path"),
    ).withColumn("listed", longest_rule(F.col("host"), F.col("path"), rules))
    verdict = F.col("listed.verdict")
    paths = parts.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(verdict).alias("labelled"),
        F.count_if(verdict == BLOCK).alias("blocked"),
    )
    judged = template_verdicts(paths, **settings).withColumnRenamed("verdict", "by_template")
    return parts.join(judged, ["host", "path"]).select(
        F.col("page").alias(page_id),
        "host",
        "path",
        F.col("listed.rule").alias("rule"),
        "template",
        F.coalesce(verdict, "by_template").alias("verdict"),
    )
