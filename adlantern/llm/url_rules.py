"""Judge URLs by allow and block rules with a sort-merge range join.

A rule names a host and the start of a path, and fits that host and all its
subdomains. Written backwards (``org,example,``), a host is a prefix of its
subdomains, so each rule covers one interval of the sorted keys and intervals are
either nested or apart. URLs are cut into ranges of keys, each range gets the
rules whose interval meets it, and one sweep over a sorted range keeps the rules
around the current URL on a stack.

The ranges come from a sample of the keys, a fixed number per range, which only
balances the work. A host or URL with very many rows spans several ranges.

The longest fitting rule wins; of rules of one length the one with the longer
host, then a blocking one. Null URLs and those without ``://`` have an empty host
and path and fit no rule. Rules may repeat. Columns that the operator adds to the
URLs are ``host``, ``path``, ``rule`` and ``verdict``; its inputs are cut down to key and
URL, so other columns cannot clash.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Keys sampled to place the border of each range.
SAMPLED_PER_RANGE = 50


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host after ``://`` and the path after it, without query and fragment."""
    start = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def reversed_host(host: Column) -> Column:
    """``www.example.org`` as ``org,example,www,``, so that a host's subdomains follow it in sorted order."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(",")))


def _sweep(batches: Iterator[pd.DataFrame], otherwise: str) -> Iterator[pd.DataFrame]:
    """Judge sorted URLs. A stack entry is a host with the paths of its rules; entries below it are its parents."""
    stack: list[tuple[str, str, dict[str, str]]] = []
    part = None
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            if row.part != part:
                stack, part = [], row.part
            while stack and not row.key.startswith(stack[-1][0]):
                stack.pop()
            if row.is_url:
                found = max(
                    (
                        (len(host) + len(path), len(host), verdict, host + path)
                        for _, host, paths in stack
                        if row.host == host or row.host.endswith("." + host)
                        for path, verdict in ((row.path[:n], paths.get(row.path[:n])) for n in {*map(len, paths)})
                        if verdict
                    ),
                    default=(0, 0, otherwise, None),
                )
                out.append((row.id, row.host, row.path, found[3], found[2]))
            else:
                if not stack or stack[-1][0] != row.key:
                    stack.append((row.key, row.host, {}))
                paths = stack[-1][2]
                paths[row.path] = max(row.verdict, paths.get(row.path, ""))  # "block" sorts after "allow"
        yield pd.DataFrame(out, columns=["id", "host", "path", "rule", "verdict"])


def judge(urls: DataFrame, rules: DataFrame, key: str, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). ``otherwise`` is the verdict where none fits.
    """
    spark = urls.sparkSession
    host, path = host_and_path(F.col(url))
    pages = urls.select(F.col(key).alias("id"), host.alias("host"), path.alias("path"))
    pages = pages.withColumn("key", F.concat(reversed_host(F.col("host")), "path"))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = pages.select("key", F.xxhash64("id", "key").alias("at")).orderBy("at").limit(parts * SAMPLED_PER_RANGE)
    borders = sorted(r.key for r in sample.collect())[SAMPLED_PER_RANGE::SAMPLED_PER_RANGE]

    @F.pandas_udf("struct<low: int, high: int>")
    def ranges(first: pd.Series, last: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"low": [bisect_left(borders, k) for k in first], "high": [bisect_right(borders, k) for k in last]})

    # A key that is a border itself, because very many rows share it, may go to any range that touches it.
    spread = F.col("at.low") + F.pmod(F.xxhash64("id"), F.col("at.high") - F.col("at.low") + 1).cast("int")
    pages = pages.withColumn("at", ranges("key", "key")).select(
        spread.alias("part"), "key", F.lit(True).alias("is_url"), "id", "host", "path", F.lit(None).cast("string").alias("verdict")
    )
    start = reversed_host(F.col("host"))
    # In sorted order, "-" is the next character after ",".
    covers = rules.dropna().withColumn("key", start).withColumn("at", ranges("key", F.regexp_replace("key", ",$", "-")))
    covers = covers.select(
        F.explode(F.sequence("at.low", "at.high")).alias("part"), "key", F.lit(False).alias("is_url"),
        F.lit(None).cast(pages.schema["id"].dataType).alias("id"), "host", "path", "verdict",
    )
    judged = (
        pages.unionByName(covers)
        .repartition("part")
        .sortWithinPartitions("part", "key", "is_url")
        .mapInPandas(lambda b: _sweep(b, otherwise), f"id {pages.schema['id'].dataType.simpleString()}, host string, path string, rule string, verdict string")
    )
    return judged.withColumnRenamed("id", key)
