"""Remove the lines that a web site repeats on many of its pages.

Pages are grouped by host.  A line's frequency is the number of the host's pages
that hold it, divided by the host's pages; lines above a ratio are boilerplate
and go from every page of that host.  A line that is common on one site may be
content on another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import session
from ratewise.llm.storage import store

UNSEEN = r"(?is)<!--.*?-->|<(script|style|head)\b.*?</\1\s*>"
LINE_TAGS = r"(?i)</?(p|br|div|li|ul|ol|nav|h[1-6]|article|section|header|footer|table|tr|td|th|blockquote|pre|hr)\b[^>]*>"


def page_host(url: Column) -> Column:
    """The host that a URL names, in lower case and without a port; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def page_lines(html: Column) -> Column:
    """The lines that a reader sees: tags that break lines end one, all others go; empty lines are left out."""
    seen = F.regexp_replace(F.regexp_replace(F.coalesce(html, F.lit("")), UNSEEN, ""), LINE_TAGS, "\n")
    lines = F.split(F.regexp_replace(seen, r"<[^>]*>", ""), r"\s*[\r\n]\s*")
    return F.filter(F.transform(lines, lambda x: F.btrim(x, F.lit(" \t"))), lambda x: x != "")


def drop_site_lines(pages: DataFrame, writer: session.TableWriter, ratio: float = 0.1, least_pages: int = 3) -> DataFrame:
    """Pages (``page_id, url, html``) as text without their host's repeated lines.

    A line goes if more than ``ratio`` of the host's pages hold it, and at least
    ``least_pages`` do, so that a host of few pages keeps its text.  One row per
    page: ``page_id``, ``host``, ``text``, ``lines`` and ``dropped`` (numbers of
    lines).  Pages without a valid URL form one host, the empty one.  A null page
    has no lines.  Repeated pages count as often as they occur.
    """
    read = store(pages.select("page_id", page_host(F.col("url")).alias("host"), page_lines(F.col("html")).alias("seen")),
                 writer, "lines")
    totals = read.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    holding = read.select("host", F.explode(F.array_distinct("seen")).alias("line")).groupBy("host", "line").agg(
        F.count(F.lit(1)).alias("holding"))
    common = holding.where(F.col("holding") >= least_pages).join(totals, "host").where(
        F.col("holding") > ratio * F.col("pages"))
    # A host has at most its mean number of lines a page, divided by the ratio, of such lines.
    by_host = store(common.groupBy("host").agg(F.collect_list("line").alias("common")), writer, "common")
    left = F.filter("seen", lambda x: ~F.array_contains(F.coalesce("common", F.array().cast("array<string>")), x))
    return read.join(by_host, "host", "left").select("page_id", "host", "seen", left.alias("left")).select(
        "page_id", "host", F.array_join("left", "\n").alias("text"), F.size("seen").alias("lines"),
        (F.size("seen") - F.size("left")).alias("dropped"))


def page_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """All web pages as text without the lines their sites repeat."""
    session.prepare(spark)
    return drop_site_lines(session.read_table(spark, table_dir, "pages"), session.TableWriter(spark, "site_lines"))
