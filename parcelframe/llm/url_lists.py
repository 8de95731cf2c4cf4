"""Filtering captures by the URL lists that were in force when they were fetched.

List changes are dated: a domain, or a path below it, is put on a list and may be taken off again.
Changes become validity intervals.  Each host gathers the intervals of its own and its parent domains
once, and every capture then looks up those that hold at its fetch time.  All steps are DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column | str) -> Column:
    """Lower-case host name of a URL without user, port and final dot; null if there is none."""
    found = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])", 1)
    return F.nullif(found, F.lit(""))


def intervals(changes: DataFrame) -> DataFrame:
    """``list``, ``domain``, ``path``, ``since`` and ``until`` (not included; null: still listed) of list changes.

    ``changes`` has ``list``, ``pattern`` (a domain, with or without a path), ``changed_at`` and ``listed``.
    Repeated listings extend one another.  If a pattern is listed and removed at the same time, it is
    removed.  Rows with a null in any of these columns say nothing and are left out.
    """
    known = changes.select("list", F.lower("pattern").alias("pattern"), "changed_at", "listed").dropna()
    once = known.groupBy("list", "pattern", "changed_at").agg(F.min("listed").alias("listed"))
    order = Window.partitionBy("list", "pattern").orderBy("changed_at")
    turns = once.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed != before")
    return turns.withColumn("until", F.lead("changed_at").over(order)).where("listed").select(
        "list", F.rtrim(F.substring_index("pattern", "/", 1), F.lit(".")).alias("domain"),
        F.regexp_extract("pattern", "/.*", 0).alias("path"), F.col("changed_at").alias("since"), "until")


def evaluate(captures: DataFrame, changes: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Add ``lists``, the sorted names of all lists that held the capture's URL when it was fetched, and ``blocked``.

    A domain covers its subdomains, and a path all URLs that start with it.  A capture without a host or a fetch
    time is on no list.  Repeated captures give repeated results; columns of the same names are replaced.
    """
    rows = captures.drop("lists", "blocked").withColumn("__host", host(F.col(url_col)))
    labels = F.split("__host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    history = (rows.where("__host IS NOT NULL").select("__host").distinct().select("__host", F.explode(above).alias("domain"))
               .join(intervals(changes), "domain").groupBy("__host")
               .agg(F.collect_list(F.struct("list", "path", "since", "until")).alias("__history")))
    path = F.regexp_extract(F.lower(F.col(url_col)), r"^\s*[a-z][a-z0-9+.-]*://[^/?#]*(.*)", 1)
    at = F.col(time_col)
    holding = F.filter("__history", lambda h: (h.since <= at) & (h.until.isNull() | (at < h.until)) & F.startswith(path, h.path))
    lists = F.coalesce(F.array_sort(F.array_distinct(F.transform(holding, lambda h: h["list"]))), F.array().cast("array<string>"))
    return (rows.join(history, "__host", "left").withColumn("lists", lists).withColumn("blocked", F.size("lists") > 0)
            .drop("__host", "__history"))
