"""Records derived from stored web responses: metadata and plain-text conversions.

Each response gives a ``metadata`` record of named fields and a ``conversion``
record of its text.  Both refer to the response by its record id and keep its
address, date, payload digest and source headers, so that a reader can go back
from any derived record to what was fetched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.llm.html_blocks import BLOCK_TAGS

_CRLF = "\r\n"


# What a plain-text reader does not see (without an end, all that follows), and tags that end a line.
_HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|head|noscript|template|iframe|svg|textarea|select)\b.*?(?:</\1\s*>|$)", re.I | re.S)
_LINE = re.compile(r"</?(?:{})\b[^>]*>".format("|".join(sorted(BLOCK_TAGS | {"br"}))), re.I)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
_TITLE = re.compile(r"<title[^<>]*>([^<]*)", re.I)
_LANGUAGE = re.compile(r"<html[^<>]*\slang\s*=\s*[\"']?([\w-]+)", re.I)
_LINK = re.compile(r"<a\s[^<>]*?href", re.I)


def plain_text(html: str) -> str:
    """The text of a page, one line for each block, with single spaces."""
    text = re.sub(r"\s+", " ", _HIDDEN.sub("", html).replace("\0", " "))
    # No tag ends after the last bracket, so none is looked for there.
    last = text.rfind(">") + 1
    text = _TAG.sub("", _LINE.sub("\0", text[:last])) + text[last:]
    lines = (" ".join(line.split()) for line in unescape(text).split("\0"))
    return "\n".join(line for line in lines if line)


def _read_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        pages = [html or "" for html in rows["payload"]]
        title, language = ([m and m[1] for m in map(pattern.search, pages)] for pattern in (_TITLE, _LANGUAGE))
        yield rows.assign(
            payload=pages,
            plain=[plain_text(p) for p in pages],
            title=[t and " ".join(unescape(t).split()) for t in title],
            language=language,
            links=[str(len(_LINK.findall(p))) for p in pages],
        )


def _record_id(kind: str) -> Column:
    """A name-based identifier: the same response always gives the same derived ids."""
    h = F.sha2(F.concat_ws("\n", F.lit(kind), "record_id"), 256)
    parts = [F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("8"), F.substring(h, 14, 3)), F.concat(F.lit("8"), F.substring(h, 18, 3)), F.substring(h, 21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _digest(block: Column | str) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(block, 256))


def _field(name: str, value: Column | str) -> Column:
    """A header line, left out if the value is null; line breaks in values become spaces."""
    value = F.col(value) if isinstance(value, str) else value
    clean = F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), clean, F.lit(_CRLF)))


def derive(responses: DataFrame) -> DataFrame:
    """Two linked records for every response.

    ``responses`` needs ``record_id``, ``target_uri``, ``warc_date``,
    ``http_headers`` and ``payload`` (HTML text); any of them may be null, and a
    null payload counts as empty.  Returns ``record_id``, ``warc_type``,
    ``refers_to``, ``target_uri``, ``warc_date``, ``payload_digest`` (of the
    source), ``block_digest``, ``source_headers``, ``block`` and ``record``, the
    whole record as it stands in a file.
    """
    columns = "record_id", "target_uri", "warc_date", "http_headers", "payload"
    names = ", ".join(f"{c} string" for c in (*columns, "plain", "title", "language", "links"))
    source = responses.select(*(F.col(c).cast("string") for c in columns)).mapInPandas(_read_pages, names)
    source = source.withColumn("payload_digest", _digest("payload"))
    fields = [
        _field("status", F.nullif(F.regexp_extract("http_headers", r"^HTTP/\S+ (\d+)", 1), F.lit(""))),
        _field("content-type", F.nullif(F.regexp_extract("http_headers", r"(?im)^content-type:[ \t]*([^\r\n]*)", 1), F.lit(""))),
        _field("title", F.nullif("title", F.lit(""))),
        _field("language", "language"),
        _field("links", "links"),
        _field("payload-bytes", F.octet_length("payload")),
        _field("text-characters", F.length("plain")),
    ]
    kinds = F.array(
        F.struct(F.lit("metadata").alias("warc_type"), F.lit("application/warc-fields").alias("content_type"), F.concat_ws("", *fields).alias("block")),
        F.struct(F.lit("conversion").alias("warc_type"), F.lit("text/plain; charset=utf-8").alias("content_type"), F.col("plain").alias("block")),
    )
    out = source.withColumn("made", F.explode(kinds)).select("*", "made.*")
    out = out.withColumn("refers_to", F.col("record_id")).withColumn(
        "record_id", F.when(F.col("warc_type") == "metadata", _record_id("metadata")).otherwise(_record_id("conversion"))
    )
    out = out.withColumn("block_digest", _digest("block"))
    header = F.concat_ws(
        "",
        F.lit("WARC/1.1" + _CRLF),
        _field("WARC-Type", "warc_type"),
        _field("WARC-Record-ID", "record_id"),
        _field("WARC-Refers-To", "refers_to"),
        _field("WARC-Target-URI", "target_uri"),
        _field("WARC-Date", "warc_date"),
        _field("WARC-Block-Digest", "block_digest"),
        _field("WARC-Source-Payload-Digest", "payload_digest"),
        _field("Content-Type", "content_type"),
        _field("Content-Length", F.octet_length("block")),
    )
    return out.select(
        "record_id",
        "warc_type",
        "refers_to",
        "target_uri",
        "warc_date",
        "payload_digest",
        "block_digest",
        F.col("http_headers").alias("source_headers"),
        "block",
        F.concat(header, F.lit(_CRLF), "block", F.lit(_CRLF * 2)).alias("record"),
    )
