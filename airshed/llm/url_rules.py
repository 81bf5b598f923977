"""URL allow and block rules by a sort-merge range join.

A rule names a host and the beginning of a path, and holds for the host and its
subdomains.  Turned into a key of the reversed host and the path, it covers one
interval of keys, and the intervals of a host are nested or apart.  A sweep over
the sorted rules keeps a stack of those still open, which gives the innermost
rule after every interval's start and end.  URLs are sorted among these bounds,
once for each parent domain that a rule could name, and take the rule of the
last bound before them.

URLs are dealt into shares, each of which gets the bounds, so a host with most
of the URLs is spread over many tasks.

The longest rule (host and path) wins; of equally long ones that with the
longer host, and of rules that differ in their verdict only the one that blocks.
A URL is null or lacks "://": host and path are empty, and no rule fits.
Repeated rows are judged as often as they come; an empty table gives no rows and
an empty rule list the default verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.sources.tables import read_table

SHARES = 64
# Sorts after every continuation of a path: no UTF-8 text holds this byte.
AFTER = b"\xff"

CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_of(url: Column) -> Column:
    """What follows "://" up to the path, query or fragment, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def reversed_host(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def rule_bounds(rules: DataFrame) -> DataFrame:
    """Where the innermost open rule changes: ``host_key``, ``at`` and ``open`` (or null in it)."""
    one = (rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))  # block > allow
           .withColumn("host_key", reversed_host(F.split("host", r"\."))))
    nested = one.groupBy("host_key").agg(F.array_sort(F.collect_list(
        F.struct("path", "host", "verdict"))).alias("sorted"))
    kind = "array<struct<path:string,host:string,verdict:string>>"
    # The stack holds the rules whose interval is open: those whose path begins the current one.
    start = F.struct(F.array().cast(kind).alias("stack"),
                     F.array().cast(f"array<struct<rule:{kind[6:-1]},around:{kind[6:-1]}>>").alias("done"))

    def sweep(a: Column, r: Column) -> Column:
        still_open = F.filter(a["stack"], lambda s: F.startswith(r["path"], s["path"]))
        return F.struct(
            F.concat(still_open, F.array(r)).alias("stack"),
            F.concat(a["done"], F.array(F.struct(
                r.alias("rule"), F.try_element_at(still_open, F.lit(-1)).alias("around")))).alias("done"))

    swept = nested.select("host_key", F.explode(
        F.aggregate("sorted", start, sweep, lambda a: a["done"])).alias("x"))
    begin = F.col("x.rule.path").cast("binary")
    return swept.select("host_key", F.explode(F.array(
        F.struct(begin.alias("at"), F.struct(F.col("x.rule").alias("rule")).alias("open")),
        F.struct(F.concat(begin, F.lit(AFTER)).alias("at"), F.struct(F.col("x.around").alias("rule")).alias("open")),
    )).alias("b")).select("host_key", "b.at", "b.open")


def judge_urls(df: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow", shares: int = SHARES) -> DataFrame:
    """One row per input row: id, ``host``, ``path``, ``rule`` (or null) and ``verdict``.

    ``rules`` has the columns host, path and verdict (allow or block).
    """
    depth = rules.agg(F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(1))).first()[0]
    pages = (df.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"),
                       path_of(F.col(url_col)).alias("path"))
             .groupBy("id", "host", "path").agg(F.count("*").alias("copies")))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth))),
                          lambda n: reversed_host(F.slice(labels, -n, n)))
    share = F.pmod(F.xxhash64("id", "path"), F.lit(shares)).cast("int")
    probes = pages.select("id", "host", "path", "copies", share.alias("share"),
                          F.explode(parents).alias("host_key"), F.col("path").cast("binary").alias("at"))
    bounds = rule_bounds(rules).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    events = probes.withColumn("is_url", F.lit(1)).unionByName(
        bounds.withColumn("is_url", F.lit(0)), allowMissingColumns=True)
    # At the same key a rule opens before the URLs that it covers.
    sweep = (Window.partitionBy("host_key", "share").orderBy("at", "is_url")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fitting = (events.withColumn("rule", F.last("open", ignorenulls=True).over(sweep)["rule"])
               .filter("is_url = 1"))
    length = F.when(F.col("rule").isNotNull(), F.struct(
        F.length("rule.host") + F.length("rule.path"), F.length("rule.host")))
    best = (fitting.groupBy("id", "host", "path", "copies")
            .agg(F.max_by("rule", length).alias("best")))
    return (best.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select(F.col("id").alias(id_col), "host", "path",
                    F.concat("best.host", "best.path").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl rules' verdict on the URL of every page."""
    listed = F.array(*(F.struct(*map(F.lit, rule)) for rule in CRAWL_RULES))
    rules = spark.range(1).select(F.inline(listed)).toDF("host", "path", "verdict")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)
