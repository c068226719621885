"""URL filter by a tree of path templates for each host.

The paths of a host form a tree of segments. Numbers inside a segment become a
wildcard. Level by level, so do the rare segments of a place with many different ones, and
branches whose labelled shares do not differ significantly are merged. A template
is rejected when the share of blocked urls among its labelled ones, smoothed
towards none, is high enough. Labels are the verdicts of explicit rules, and
these always win where one fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pageflow.llm.tables import Workspace, read_table

#: (host, beginning of the path, verdict). A rule holds for the host and all of its subdomains.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))
#: Levels of the tree of paths; deeper segments count as one.
LEVELS = 8
#: Stand for a number and for merged segments. No path holds these characters, as they end it.
NUMBER, MERGED = "#", "?"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, with A-Z as lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
                     ).otherwise(out)
    return out


def _alike(part: str, place: str, similar: float) -> Column:
    """Whether the blocked share of a labelled part lies within ``similar`` standard errors of its place's."""
    n, k, all_n, all_k = (F.col(c) for c in (f"{part}.n", f"{part}.k", f"{place}.n", f"{place}.k"))
    # One more success and failure keep the error above 0 where all labels agree.
    usual = (all_k + 1) / (all_n + 2)
    return (n > 0) & (F.abs(F.try_divide(k, n) - F.try_divide(all_k, all_n))
                      <= similar * F.sqrt(F.try_divide(usual * (1 - usual), n)))


def _rare(part: str, place: str, most_segments: int) -> Column:
    """Whether a part is one of the many that share a variable place."""
    return (F.col(f"{place}.parts") > most_segments) & (F.col(f"{part}.urls") * most_segments < F.col(f"{place}.urls"))


def _follows(part: str, place: str) -> Column:
    """Whether an unlabelled part may be judged like its place: most parts there are labelled, or none is."""
    labelled = F.col(f"{place}.labelled_parts")
    return (F.col(f"{part}.n") == 0) & ((labelled == 0) | (labelled * 2 > F.col(f"{place}.parts")))


def path_templates(urls: DataFrame, most_segments: int = 50, similar: float = 2.0,
                   levels: int = LEVELS) -> DataFrame:
    """``host``, ``general`` and what they count in: ``template``, ``labelled``, ``blocked``.

    ``urls`` has ``host``, ``general`` (the path, with ``#`` for its numbers) and ``blocked`` (1, 0 or null).
    The tree of each host is built from its root, one level of segments at a time; segments that become one
    wildcard share the levels below. What lies below the last of ``levels`` counts as one segment.

    Labelled segments of a place are merged if their blocked share is like that of the place, within ``similar``
    standard errors. A place with over ``most_segments`` different segments is variable: unlabelled ones with less
    than an even share of its urls are merged too, but join labelled ones only where most are labelled.
    """
    counts = ("urls", "n", "k")
    work = Workspace(urls.sparkSession, "url-templates")
    segments = F.split("general", "/", levels + 1)
    paths = work.store(
        urls.groupBy("host", "general").agg(F.count("*").alias("urls"), F.count("blocked").alias("n"),
                                            F.coalesce(F.sum("blocked"), F.lit(0)).alias("k"))
        .select("*", segments.alias("segments"), F.get(segments, F.lit(0)).alias("node")))
    deepest = paths.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(1, deepest):
        placed = paths.withColumn("segment", F.get("segments", F.lit(level)))
        parts = placed.where("segment is not null").groupBy("host", "node", "segment").agg(
            F.struct(*(F.sum(c).alias(c) for c in counts)).alias("part"))
        places = parts.groupBy("host", "node").agg(F.struct(
            F.count("*").alias("parts"), F.count_if(F.col("part.n") > 0).alias("labelled_parts"),
            *(F.sum(f"part.{c}").alias(c) for c in counts)).alias("place"))
        merged = parts.join(places, ["host", "node"]).where(
            _alike("part", "place", similar) | (_rare("part", "place", most_segments) & _follows("part", "place")))
        step = F.when(F.col("merged"), MERGED).otherwise(F.col("segment"))
        paths = work.store(
            placed.join(merged.select("host", "node", "segment", F.lit(True).alias("merged")),
                        ["host", "node", "segment"], "left")
            .withColumn("node", F.when(F.col("segment").isNull(), F.col("node")).otherwise(
                F.concat("node", F.lit("/"), step))).select(*paths.columns))
    totals = paths.groupBy("host", "node").agg(F.sum("n").alias("labelled"), F.sum("k").alias("blocked"))
    return paths.select("host", "general", "node").join(totals, ["host", "node"]).select(
        "host", "general", F.translate("node", NUMBER + MERGED, "**").alias("template"), "labelled", "blocked")


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: Sequence[tuple[str, str, str]] = RULES, strength: float = 5.0,
               reject_from: float = 0.5) -> DataFrame:
    """The id, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` of each row.

    Where no rule fits, the verdict is ``block`` if the template's purity, blocked / (labelled +
    ``strength``), is ``reject_from`` or more, so a template without labels is allowed. A url
    that is null or has no ``://`` has an empty host and path. Ids may be null or repeat.
    """
    url = F.col(url_col)
    parsed = (pages.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path"))
              .withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
              .withColumn("general", F.regexp_replace("path", "[0-9]+", NUMBER))
              .withColumn("blocked", F.when(F.col("fits").isNotNull(),
                                            (F.col("fits.verdict") == "block").cast("int"))))
    templates = path_templates(parsed.select("host", "general", "blocked")).select(
        "host", "general", "template", (F.col("blocked") / (F.col("labelled") + strength)).alias("purity"))
    learned = F.when(F.col("purity") >= reject_from, "block").otherwise("allow")
    return (parsed.join(templates, ["host", "general"])
            .select(id_col, "host", "path", F.col("fits.rule").alias("rule"),
                    F.coalesce(F.col("fits.verdict"), learned).alias("verdict"), "template", "purity"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every url of ``pages``."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))
