"""Extract archive links from stored HTML directory listings."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from urllib.parse import quote, urljoin, urlsplit, urlunsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadpulse.functions.paths import parse_archive_url_date, is_archive_url

# HTML elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Start tags that implicitly close an open element whose end tag was omitted.
_IMPLIED_END_TAGS = {"a": ("a",), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}
# Punctuation that browsers leave unescaped in a URL.
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]|"


def extract_cell_links(pages: DataFrame) -> DataFrame:
    """Extract the absolute ``url`` of each link that is a direct child of a table cell."""
    pages_with_html = pages.filter(col("html").isNotNull()).select("url", "html")
    return pages_with_html.mapInArrow(_extract_link_batches, "url string")


def build_manifest(pages: DataFrame, year: int) -> DataFrame:
    """Return the distinct archive URLs for ``year`` in ``pages``, with their ``archive_date``."""
    url = col("url")
    # Deduplicate before parsing: pages are fetched repeatedly and rarely change.
    distinct_pages = pages.select("url", "html").distinct()
    archive_urls = (
        extract_cell_links(distinct_pages).filter(is_archive_url(url, year)).distinct()
    )
    return archive_urls.withColumn("archive_date", parse_archive_url_date(url))


def _extract_link_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = []
        for page_url, html in zip(*batch.columns):
            links.extend(_extract_page_links(page_url.as_py(), html.as_py()))
        yield pa.record_batch({"url": pa.array(links, pa.string())})


def _extract_page_links(page_url: str, html: str) -> Iterator[str]:
    parser = _CellLinkFinder()
    # HTMLParser fails on "<![" and on overlong numeric character references, which browsers treat
    # as a comment and a replacement character respectively.
    parser.feed(re.sub(r"&#\d{100,}", "&#0", html.replace("<![", "<!?[")))
    base_url = _resolve_url(page_url, parser.base or "") or page_url
    return filter(None, (_resolve_url(base_url, href) for href in parser.hrefs))


def _resolve_url(base_url: str, href: str) -> str | None:
    """Resolve ``href`` to an absolute URL as a browser would, or return None if it is malformed."""
    href = re.sub(r"[\t\r\n]", "", href).strip(" \f").replace("\\", "/")
    try:
        scheme, host, path, query, fragment = urlsplit(urljoin(base_url, href))
    except ValueError:
        return None
    host = host.lower().removesuffix(_DEFAULT_PORTS.get(scheme, ""))
    if host and "/." in path:
        path = urlsplit(urljoin("http://host/", f".{path}")).path
    return quote(
        urlunsplit((scheme, host, path, query, fragment)), safe=_URL_SAFE_CHARS
    )


class _CellLinkFinder(HTMLParser):
    """Collects the ``href`` of each link whose parent is a data cell of a table row."""

    def __init__(self) -> None:
        super().__init__()
        self.base: str | None = None
        self.hrefs: list[str] = []
        self._open: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._close(_IMPLIED_END_TAGS.get(tag, ()))
        if tag in ("a", "base"):
            href = next((value or "" for name, value in attrs if name == "href"), None)
            if tag == "base" and self.base is None:
                self.base = href
            elif tag == "a" and href is not None and self._open[-2:] == ["tr", "td"]:
                self.hrefs.append(href)
        if tag not in _VOID_TAGS:
            self._open.append(tag)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag: str) -> None:
        self._close((tag,))

    def _close(self, tags: tuple[str, ...]) -> None:
        """Close the innermost open element in ``tags``, searching only within the current table."""
        for depth in reversed(range(len(self._open))):
            if self._open[depth] in tags:
                del self._open[depth:]
                return
            if self._open[depth] == "table":
                return
