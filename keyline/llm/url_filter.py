"""Allow and block decisions for URLs, shared between addresses of the same page.

Rules name a host and a path prefix.  Redirects and canonical links tie
addresses together; a block decision reaches every address of such a component,
unless one of them is allowed explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.llm.page_text import url_host
from keyline.llm.tables import components


def url_path(url: Column | str) -> Column:
    """Path of a URL: from the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does.

    A rule (verdict, host, path) fits its host and all subdomains where the
    URL's path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, of_host, of_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith(of_path)
        found = F.when(fits, F.struct(F.lit(of_host + of_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def address(url: Column | str) -> Column:
    """A URL without its fragment and with scheme and host in lower case."""
    url = F.col(url) if isinstance(url, str) else url
    head = F.regexp_extract(url, r"^([^/?#]*://[^/?#]*)", 1)
    return F.concat(F.lower(head), F.regexp_replace(url.substr(F.length(head) + 1, F.length(url)), r"#[\s\S]*$", ""))


def _without_dots(target: Column) -> Column:
    """A path, with what follows it, after its ``.`` and ``..`` segments are resolved."""
    path = F.regexp_extract(target, r"^([^?#]*)", 1)
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    kept = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda kept, part: F.when(part == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1))))
        .when(part == ".", kept)
        .otherwise(F.concat(kept, F.array(part))),
    )
    return F.concat(F.array_join(kept, "/"), target.substr(F.length(path) + 1, F.length(target)))


def page_links(pages: DataFrame) -> DataFrame:
    """Addresses that a page names as its own: (url, target) from canonical links and refresh tags.

    Relative targets are resolved against the page's own address.
    """
    tag = F.explode(F.regexp_extract_all("html", F.lit(r"(?i)(<(?:link|meta)\b[^>]*>)"), 1))
    target = F.when(
        F.col("tag").rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b"),
        F.regexp_extract("tag", r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1),
    ).when(
        F.col("tag").rlike(r"(?i)\bhttp-equiv\s*=\s*[\"']?refresh\b"),
        F.regexp_extract("tag", r"(?i)\burl\s*=\s*'?([^\"'\s>]+)", 1),
    )
    found = pages.select("url", tag.alias("tag")).select("url", F.replace(target, F.lit("&amp;"), F.lit("&")).alias("target"))
    site = F.regexp_extract("url", r"^([^/?#]*://[^/?#]*)", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(url_path("url"), r"^/([\s\S]*/)", 1))
    own = F.when(url_path("url") == "", "/").otherwise(url_path("url"))
    full = (
        F.when(F.col("target").startswith("//"), F.concat(F.regexp_extract("url", r"^([^/?#]*:)//", 1), "target"))
        .when(F.col("target").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("target"))
        # Other schemes name no page, and a fragment alone names the page itself.
        .when((site == "") | F.col("target").rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:|#|$)"), None)
        .when(F.col("target").startswith("/"), F.concat(site, _without_dots(F.col("target"))))
        .when(F.col("target").startswith("?"), F.concat(site, own, "target"))
        .otherwise(F.concat(site, _without_dots(F.concat(folder, "target"))))
    )
    return found.select("url", full.alias("target")).where("url is not null and target is not null")


def judge(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A verdict for every page: (page_id, host, path, rule, verdict).

    A page's own rule decides.  Without one, a page whose component over
    ``links`` (url, target) holds a blocked address is blocked too, unless an
    address of the component is allowed by a rule; every other page is allowed.
    A null URL has an empty host and path and is allowed.
    """
    group = components(links.select(address("url").alias("a"), address("target").alias("b")).where("a is not null and b is not null"))
    spread = (
        group.withColumn("found", matching_rule(url_host("node"), url_path("node"), rules))
        .groupBy("component")
        .agg(F.bool_or(F.col("found.verdict") == "block").alias("blocked"), F.bool_or(F.col("found.verdict") == "allow").alias("allowed"))
        .where("blocked and not coalesce(allowed, false)")
    )
    aliases = group.join(spread, "component", "left_semi").select(F.col("node").alias("address"), F.lit("block").alias("shared"))
    return (
        pages.select("page_id", "url", url_host("url").alias("host"), url_path("url").alias("path"))
        .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("address", address("url"))
        .join(aliases, "address", "left")
        .select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", "shared", F.lit("allow")).alias("verdict"))
    )
