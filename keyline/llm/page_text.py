"""Main text of web pages, without what a site repeats on its pages.

Each page is cut into text blocks, and every element around a block gets a hash
of its content.  Spark counts in how many different texts of a host each hash
occurs; elements that recur in most of them are the site's template and are
deleted from all its pages.  Copies of a page count once, so a text stays whole
however many addresses it is stored under.  Of the blocks left, those in menus,
adverts and the like go too, and where a page marks its article, all around it.
Nothing inside a marked article is taken for template.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.llm.html_blocks import blocks
from keyline.llm.tables import likely_in, split_by, stored


def url_host(url: Column | str) -> Column:
    """Host of a URL: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1), _UPPER, _UPPER.lower()), F.lit(""))


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def main_text(pages: DataFrame, min_pages: int = 10, min_share: float = 0.5) -> DataFrame:
    """The main text of every page: (page_id, url, text).

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  Text blocks come in page order, joined by line ends.  An element
    is template if it recurs on at least ``min_pages`` pages and ``min_share``
    of all pages of its host, where pages of the same text count as one.  A page without html or text gives an empty text.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [blocks(html) for html in rows["html"]]
            yield pd.DataFrame(
                {
                    "row": rows["row"],
                    "page_id": rows["page_id"],
                    "url": rows["url"],
                    "host": rows["host"],
                    "texts": [[text for text, _, _ in page] for page in found],
                    "marks": [[marks for _, marks, _ in page] for page in found],
                    "main": [[main for _, _, main in page] for page in found],
                }
            )

    cut_pages = stored(
        pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", url_host("url").alias("host"), "html").mapInPandas(
            cut, "row long, page_id long, url string, host string, texts array<string>, marks array<array<long>>, main array<boolean>"
        ),
        "page-blocks",
    )

    def joined(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda b: b["texts"]), "\n")

    main = F.filter(F.arrays_zip("texts", "marks", "main"), lambda b: b["main"])
    same = F.xxhash64(joined(main)).alias("same")
    seen = cut_pages.select("row", "host", same, F.explode(F.array_distinct(F.flatten("marks"))).alias("mark"))
    sizes = cut_pages.select("host", same).distinct().groupBy("host").agg(F.count("*").alias("pages"))
    # Few elements are on enough pages at all; only for those are different texts counted.
    often = seen.groupBy("host", "mark").agg(F.count("*").alias("uses")).where(F.col("uses") >= min_pages)
    often = stored(often.select("host", "mark"), "frequent")
    template = (
        likely_in(seen, "mark", often.select("mark"))
        .join(often, ["host", "mark"])
        .groupBy("host", "mark")
        .agg(F.count_distinct("same").alias("uses"))
        .where(F.col("uses") >= min_pages)
        .join(sizes, "host")
        .where(F.col("uses") >= min_share * F.col("pages"))
        .select("host", "mark")
    )
    dropped = stored(
        seen.join(template, ["host", "mark"]).groupBy("row").agg(F.collect_set("mark").alias("dropped")), "template"
    )
    # Only pages that hold template elements are shuffled to meet them.
    touched, clean = split_by(cut_pages, "row", dropped.select("row"))
    kept = F.filter(main, lambda b: F.col("dropped").isNull() | ~F.arrays_overlap(b["marks"], F.col("dropped")))
    return clean.select("page_id", "url", joined(main).alias("text")).unionByName(
        touched.join(dropped, "row", "left").select("page_id", "url", joined(kept).alias("text"))
    )
