"""Boilerplate lines: dropped if too large a share of their site's pages has them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.llm.tables import written

MAX_RATIO = 0.01  # share of a site's pages
MIN_PAGES = 3
FEW_PAGES = 5      # a line on so few pages is boilerplate only if most of the site's pages have it


def line_hash(line: Column) -> Column:
    """Identity of a line, without the white space around it; null for a blank line."""
    bare = F.btrim(line, F.lit(" \t\r"))
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """The boilerplate lines of each site: (site, lines), with lines as an array of hashes.

    A line counts once per page, and pages of a site with the same lines count as
    one, so that an article does not become boilerplate by being copied.  A line
    is boilerplate if at least ``min_pages`` pages and more than ``max_ratio`` of
    all pages of the site have it.  On a small site that ratio is soon reached by a
    sentence that a few pages quote; so lines on ``FEW_PAGES`` pages or fewer must
    also be on more than half of all pages.  A site has fewer such lines than the mean
    number of lines per page divided by ``max_ratio``.  Pages without a site form
    one site.  Passages that are spread over many sites, with few copies on each,
    are not found.
    """
    lines = F.array_distinct(F.transform(F.split("text", "\n", -1), line_hash))
    distinct = written(docs.select(F.col(site).alias("site"), lines.alias("lines")).distinct(), "distinct-pages")
    pages = distinct.groupBy("site").agg(F.count("*").alias("pages"))
    counts = (distinct.select("site", F.explode("lines").alias("line")).where("line IS NOT NULL")
              .groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages))
    same = counts["site"].eqNullSafe(pages["site"])
    frequent = (F.col("n") > max_ratio * F.col("pages")) & ((F.col("n") > FEW_PAGES) | (2 * F.col("n") > F.col("pages")))
    return (counts.join(pages, same).where(frequent)
            .groupBy(counts["site"]).agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """The documents without their site's boilerplate lines, every row and column kept.

    If all lines of a page are boilerplate, the page itself was copied, rather
    than a frame around it, and it stays as it is.  Null and empty texts stay.
    A column n_chars, if there is one, follows the text.
    """
    frequent = written(boilerplate_lines(docs, site, max_ratio, min_pages), "boilerplate-lines")
    pages = docs.select(F.struct("*").alias("page"))
    joined = pages.join(frequent, F.col(f"page.{site}").eqNullSafe(frequent["site"]), "left")
    kept = F.filter(F.split("page.text", "\n", -1),
                    lambda line: ~F.coalesce(F.array_contains("lines", line_hash(line)), F.lit(False)))
    full = F.exists("kept", lambda line: line_hash(line).isNotNull())
    text = F.when(F.col("lines").isNotNull() & full, F.array_join("kept", "\n")).otherwise(F.col("page.text"))
    changed = joined.select("page", "lines", kept.alias("kept")).select("page", text.alias("new"))
    columns = {"text": F.col("new")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length("new").cast(docs.schema["n_chars"].dataType)
    return changed.select(*[columns.get(c, F.col(f"page.`{c}`")).alias(c) for c in docs.columns])
