"""Structure of saved HTML pages, extracted in Arrow batches on the executors.

Spark has no HTML parser, so one ``mapInArrow`` pass runs Python's standard
``html.parser`` over each page body and emits a small, flat description of
the page that the DataFrame jobs then select from:

* ``article`` rows: every ``<article>`` element in document order, with its
  classes, its ``data-*`` attributes, the text of the ``data-field``
  elements inside it, and its ordinal among the page's articles sharing each
  class (``class_seq``) and each ``data-*`` attribute (``attr_seq``), so
  jobs number their records without regrouping pages, and the page-level
  fields (``page_fields``), so values printed outside the article need no join;
* one ``page`` row: the text of every ``data-field`` element of the page
  (first occurrence), for values printed outside the article;
* ``link`` rows: every ``<a href>``, with its ``rel`` and the URL resolved
  against the page URL.

Entities are decoded by the parser.  A truncated page still yields the
articles whose start tag was read; a field whose element never closed is
absent.  The Python work is per page, and a worker holds the parts of only a
few pages at a time, however many pages its task has; Spark partitions,
schedules and retries it like any other task.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import islice
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_PARTS_SCHEMA = (
    "page_id bigint, part string, seq int, classes array<string>, attrs map<string,string>, "
    "fields map<string,string>, class_seq map<string,int>, attr_seq map<string,int>, "
    "page_fields map<string,string>, href string, rel string, url string"
)
_TEXTS, _COUNTS = pa.map_(pa.string(), pa.string()), pa.map_(pa.string(), pa.int32())
_ARROW_SCHEMA = pa.schema({
    "page_id": pa.int64(), "part": pa.string(), "seq": pa.int32(), "classes": pa.list_(pa.string()), "attrs": _TEXTS,
    "fields": _TEXTS, "class_seq": _COUNTS, "attr_seq": _COUNTS, "page_fields": _TEXTS, "href": pa.string(),
    "rel": pa.string(), "url": pa.string(),
})
# Page parts that a Python worker holds at a time.
BATCH_PARTS = 1000

# Elements that never have content, so they never close a data-field element.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class _PageParser(HTMLParser):
    def __init__(self, base_url: str | None):
        super().__init__(convert_charrefs=True)
        self.base_url = base_url
        self.articles: list[dict] = []
        self.page_fields: dict[str, str] = {}
        self.links: list[tuple[str, str | None, str | None]] = []
        self._article: dict | None = None
        self._open_fields: list[list] = []  # [tag, name, text parts]
        self._class_counts: dict[str, int] = {}
        self._attr_counts: dict[str, int] = {}

    def handle_starttag(self, tag, attrs):
        a = {k: (v if v is not None else "") for k, v in attrs}
        if tag == "article":
            classes = a.get("class", "").split()
            data_attrs = {k: v for k, v in a.items() if k.startswith("data-")}
            for c in set(classes):
                self._class_counts[c] = self._class_counts.get(c, 0) + 1
            for k in data_attrs:
                self._attr_counts[k] = self._attr_counts.get(k, 0) + 1
            self._article = {
                "classes": classes,
                "attrs": data_attrs,
                "fields": {},
                "class_seq": {c: self._class_counts[c] for c in set(classes)},
                "attr_seq": {k: self._attr_counts[k] for k in data_attrs},
            }
            self.articles.append(self._article)
        if tag == "a" and "href" in a:
            href = a["href"]
            try:
                url = urljoin(self.base_url or "", href.strip())
            except ValueError:
                url = None
            self.links.append((href, a.get("rel"), url))
        if "data-field" in a and tag not in _VOID:
            self._open_fields.append([tag, a["data-field"], []])

    def handle_startendtag(self, tag, attrs):
        # A self-closed element holds no text; it still may be an article or a link.
        self.handle_starttag(tag, attrs)
        if self._open_fields and self._open_fields[-1][0] == tag:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self._open_fields) - 1, -1, -1):
            if self._open_fields[i][0] == tag:
                _, name, parts = self._open_fields.pop(i)
                text = "".join(parts).strip()
                self.page_fields.setdefault(name, text)
                if self._article is not None:
                    self._article["fields"].setdefault(name, text)
                break
        if tag == "article":
            self._article = None

    def parse_marked_section(self, i, report=1):
        # Browsers take any "<![...]>" for a comment; the base class would give up on unknown ones.
        return self.parse_bogus_comment(i)

    def handle_data(self, data):
        for field in self._open_fields:
            field[2].append(data)


def parse_page(page_id: int, url: str | None, body: str | None) -> list[dict]:
    """The parts of one page as plain dicts (see the module docstring)."""
    p = _PageParser(url)
    try:
        p.feed(body or "")
    except Exception:
        # A body the parser cannot continue with keeps what was read before the fault.
        pass
    out: list[dict] = []
    for i, art in enumerate(p.articles, start=1):
        out.append({"page_id": page_id, "part": "article", "seq": i, "classes": art["classes"],
                    "attrs": art["attrs"], "fields": art["fields"], "class_seq": art["class_seq"],
                    "attr_seq": art["attr_seq"], "page_fields": p.page_fields, "href": None, "rel": None,
                    "url": None})
    out.append({"page_id": page_id, "part": "page", "seq": 0, "classes": None, "attrs": None,
                "fields": p.page_fields, "class_seq": None, "attr_seq": None, "page_fields": None, "href": None,
                "rel": None, "url": None})
    for i, (href, rel, resolved) in enumerate(p.links, start=1):
        out.append({"page_id": page_id, "part": "link", "seq": i, "classes": None, "attrs": None,
                    "fields": None, "class_seq": None, "attr_seq": None, "page_fields": None, "href": href,
                    "rel": rel, "url": resolved})
    return out


def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of all pages (``page_id, url, body`` in), at most ``BATCH_PARTS`` in a batch."""
    parts = (part for batch in batches for page in zip(*batch.columns)
             for part in parse_page(*(value.as_py() for value in page)))
    while some := list(islice(parts, BATCH_PARTS)):
        yield pa.RecordBatch.from_pylist(some, schema=_ARROW_SCHEMA)


def html_pages(pages: DataFrame) -> DataFrame:
    """Saved pages whose content type is HTML."""
    return pages.filter(F.lower(F.col("content_type")).startswith("text/html"))


def page_parts(pages: DataFrame) -> DataFrame:
    """Articles, page-level fields and links of each page (``page_id, url, body`` in)."""
    return pages.select("page_id", "url", "body").mapInArrow(parse_batches, PAGE_PARTS_SCHEMA)


def articles(parts: DataFrame) -> DataFrame:
    return parts.filter(F.col("part") == "article").select(
        "page_id", F.col("seq").alias("article_no"), "classes", "attrs", "fields", "class_seq", "attr_seq",
        "page_fields",
    )
