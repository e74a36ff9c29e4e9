"""Visible text and links of stored HTML pages."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from belay.sources.tables import read_table

_REST = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
# Comments, scripts and styles, to the page's end when unclosed.
HIDDEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(script|style)(?=[\s/>]){_REST}.*?(?:</\1\s*>|\Z)", re.IGNORECASE | re.DOTALL)
TAG = re.compile(rf"<(?=[A-Za-z/!]){_REST}")
LINK = re.compile(r"<(/?)a(?=[\s/>])", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([^\s=/>"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")
SKIPPED_WORDS = ("unsub", "update_profile")  # links that manage a subscription


def visible(markup: str) -> str:
    """Text without tags, with character references decoded once and single spaces."""
    return " ".join(html.unescape(TAG.sub("", markup)).split())


def _href(tag: str) -> str | None:
    for name, *values in ATTRIBUTE.findall(tag[2:]):
        if name.lower() == "href":
            return html.unescape("".join(values))
    return None


def links(markup: str) -> list[dict]:
    """Text and target of each link, in page order, without mail and subscription links."""
    found, href, start = [], None, 0

    def close(end: int) -> None:
        if href is None:
            return
        text = visible(markup[start:end])
        both = (href + "\n" + text).lower()
        if text and not both.startswith("mailto:") and not any(w in both for w in SKIPPED_WORDS):
            found.append({"text": text, "href": href})

    for tag in TAG.finditer(markup):
        kind = LINK.match(tag[0])
        if kind:
            close(tag.start())
            href, start = None if kind[1] else _href(tag[0]), tag.end()
    close(len(markup))
    return found


def page_content(spark: SparkSession, base: str) -> DataFrame:
    """The whole visible text and the links of every page; a page without html has neither."""
    link = pa.list_(pa.struct([("text", pa.string()), ("href", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                shown = [HIDDEN.sub("", page or "") for page in part["html"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"], pa.array([visible(x) for x in shown], pa.string()),
                     pa.array([links(x) for x in shown], link)], names=["page_id", "text", "links"])

    return read_table(spark, base, "pages").select("page_id", "html").mapInArrow(
        read, "page_id bigint, text string, links array<struct<text: string, href: string>>")
