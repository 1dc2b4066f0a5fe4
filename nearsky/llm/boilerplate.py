"""Line deduplication by per-host frequency: a line on too many of a host's pages is boilerplate for that host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from nearsky.operators.joins import broadcast_if_small, join_lookup

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 3


def extract_host(url: str | Column) -> Column:
    """Return the lowercase hostname of a URL, or null if the URL is malformed or has no host."""
    return lower(try_parse_url(url, lit("HOST")))


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _line_key(line: Column) -> Column:
    """Return a 64-bit hash of the trimmed line, or null if the line is blank."""
    trimmed = btrim(line, lit(" \t\r\f\v"))
    return when(trimmed != "", xxhash64(trimmed))


def find_boilerplate_lines(
    pages: DataFrame, ratio: float = BOILERPLATE_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Return ``host``, ``line_key``, ``pages`` and ``host_pages`` for each boilerplate line in ``pages`` (host, text).

    Lines are shuffled only as hashes, after map-side aggregation, so a very common host or line
    does not cause skew.
    """
    line_keys = array_distinct(
        array_compact(transform(_split_lines(col("text")), _line_key))
    )
    grouped_lines = pages.select("host", explode(line_keys).alias("line_key")).groupBy(
        "host", "line_key"
    )
    frequent_lines = grouped_lines.agg(count("*").alias("pages")).filter(
        col("pages") >= min_pages
    )
    host_totals = pages.groupBy("host").agg(count("*").alias("host_pages"))
    return join_lookup(frequent_lines, host_totals, ["host"]).filter(
        col("pages") / col("host_pages") > ratio
    )


def remove_boilerplate(
    docs: DataFrame,
    host: str | Column = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``ratio`` of the host's pages.

    All rows are returned, with ``text`` cleaned and ``lines_removed`` added or replaced. Lines are
    trimmed for comparison and counted once per page. Blank lines and lines at exactly the ratio
    are kept. Each row counts as a page, even if it is a duplicate or its id or text is null;
    null text stays null. Rows with a null host are treated as one site.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        host: The column that identifies the site, or an expression such as ``extract_host("url")``.
        ratio: The fraction of a host's pages that a line must exceed.
        min_pages: The minimum number of pages a line must appear on. Prevents small hosts from losing every line.
    """
    host = col(host) if isinstance(host, str) else host
    page_key = struct(col("doc_id"), xxhash64(host, "text").alias("content"))
    pages = docs.select(page_key.alias("page"), host.alias("host"), "text")
    boilerplate_lines = broadcast_if_small(
        find_boilerplate_lines(pages, ratio, min_pages).select("host", "line_key")
    )

    line_keys = transform(_split_lines(col("text")), _line_key)
    page_lines = pages.select(
        "page", "host", posexplode(line_keys).alias("position", "line_key")
    ).dropna(subset="line_key")
    removals = (
        join_lookup(page_lines, boilerplate_lines, ["host", "line_key"])
        .groupBy("page")
        .agg(collect_set("position").alias("cuts"))
    )

    joined = docs.select(page_key.alias("page"), struct("*").alias("row")).join(
        removals, "page", "left"
    )
    with_lines = joined.withColumn(
        "lines", when(col("cuts").isNotNull(), _split_lines(col("row.text")))
    )
    positions_to_keep = array_except(sequence(lit(0), size("lines") - 1), "cuts")
    cleaned_text = array_join(
        transform(positions_to_keep, lambda position: col("lines")[position]), "\n"
    )
    row = col("row").withField(
        "text", when(col("cuts").isNull(), col("row.text")).otherwise(cleaned_text)
    )
    row = row.withField("lines_removed", coalesce(array_size("cuts"), lit(0)))
    return with_lines.select(row.alias("row")).select("row.*")
