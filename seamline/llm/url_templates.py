"""URL filtering by a tree of path templates for each host.

Hand-kept rules decide the urls that they fit, and label them. All other urls are judged by what those labels say about
their kind: the paths of a host form a tree of segments, in which variable segments become wildcards and branches whose
labels do not differ from their siblings' are merged. A template is rejected if more than half of its own labelled urls
are blocked, after smoothing towards allowed, so that a few labels are not enough. All others are allowed: rules tell
nothing about kinds of pages that they don't name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.llm.common import ASCII_UPPER, stored

#: Segments beyond this depth form one tail.
DEPTH = 4
#: A branch stays apart if its share of blocked urls lies so many standard errors from its siblings', over at least
#: LEAST_LABELS labelled urls.
ERRORS, LEAST_LABELS = 2.0, 5
#: Every template is judged as if it had so many allowed urls besides its own.
ALLOWED_BEFORE = 5
#: Branches with labels are merged with those without only if there are so many of them: a few named sections, such as
#: languages, say nothing about the others.
LEAST_BRANCHES = 5
#: A run of digits, and any segment of merged branches.
WILDCARD, ANY = "*", "**"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: after the first ``://`` up to a slash, question mark, hash or the end, A to Z lower-cased; path: then up
    to a question mark, hash or the end. Both are empty for null, and where there is no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), ASCII_UPPER, ASCII_UPPER.lower()), part(2)


def longest_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits the columns host and path, and its verdict; null where none fits.

    A rule is a host, then the start of a path; it also fits the host's subdomains."""
    def fits(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)

    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return (F.coalesce(F.lit(None).cast("string"), *(F.when(fits(r), F.lit(r)) for r in ordered)),
            F.coalesce(F.lit(None).cast("string"), *(F.when(fits(r), F.lit(rules[r])) for r in ordered)))


def path_templates(paths: DataFrame) -> DataFrame:
    """Add the column template to ``paths`` (host, shape: the path with runs of digits as wildcards; labelled,
    blocked: its labelled urls and those of them that are blocked)."""
    segment = F.split(F.expr("substring(shape, 2)"), "/")
    tail = F.concat_ws("/", F.slice("segments", DEPTH, 1 << 30))
    tree = paths.withColumn("segments", segment).withColumn("segments", F.when(
        F.size("segments") > DEPTH, F.array_append(F.slice("segments", 1, DEPTH - 1), tail)).otherwise(F.col("segments"))
    ).withColumn("template", F.lit(""))

    def deeper(tree: DataFrame, level: int) -> DataFrame:
        here = tree.withColumn("segment", F.get("segments", F.lit(level)))
        branches = here.where("segment is not null").groupBy("host", "template", "segment").agg(
            F.sum("labelled").alias("n"), F.sum("blocked").alias("k")).where("n > 0")
        branches = stored(branches, "labelled-branches")
        whole = branches.groupBy("host", "template").agg(F.sum("n").alias("all_n"), F.sum("k").alias("all_k"))
        rest_n, rest_k = F.col("all_n") - F.col("n"), F.col("all_k") - F.col("k")
        share = (F.col("all_k") + 1) / (F.col("all_n") + 2)
        error = F.sqrt(share * (1 - share) * (1 / F.col("n") + 1 / rest_n))
        differs = F.when((F.col("n") >= LEAST_LABELS) & (rest_n > 0), F.abs(F.col("k") / F.col("n") - rest_k / rest_n) > ERRORS * error)
        branches = branches.join(whole, ["host", "template"]).withColumn("differs", F.coalesce(differs, F.lit(False)))
        alike = branches.groupBy("host", "template").agg(F.count_if(~F.col("differs")).alias("alike"))
        apart = stored(branches.join(alike, ["host", "template"]).where(F.col("differs") | (F.col("alike") < LEAST_BRANCHES)).select(
            "host", "template", "segment", F.col("segment").alias("name")), "separate-branches")
        named = F.concat("template", F.lit("/"), F.coalesce("name", F.lit(ANY)))
        return here.join(apart, ["host", "template", "segment"], "left").withColumn(
            "template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(named)).drop("segment", "name")

    return reduce(deeper, range(DEPTH), tree).drop("segments")


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every url.

    ``rules`` map a host and the start of a path to ``allow`` or ``block``. Null urls and those without a host are
    judged like a host of their own. Repeated rows are judged alike, a null id is carried along, other columns are not
    read. Columns: the id, host, path, rule (null where none fits), template (null where a rule decides), verdict.
    """
    host, path = host_and_path(F.col(url_col))
    rule, verdict = longest_rule(rules)
    urls = stored(pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumns(
        {"rule": rule, "ruled": verdict, "shape": F.regexp_replace("path", "[0-9]+", WILDCARD)}), "urls")
    paths = urls.groupBy("host", "shape").agg(F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    templates = stored(path_templates(paths), "path-templates")
    own = templates.groupBy("host", "template").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("k"))
    impure = own.select("host", "template", (F.col("k") / (F.col("n") + ALLOWED_BEFORE) > 0.5).alias("reject"))
    judged = templates.select("host", "shape", "template").join(impure, ["host", "template"])
    return urls.join(judged, ["host", "shape"]).select(
        F.col("id").alias(id_col), "host", "path", "rule", F.when(F.col("rule").isNull(), F.col("template")).alias("template"),
        F.coalesce("ruled", F.when(F.col("reject"), "block").otherwise("allow")).alias("verdict"))
