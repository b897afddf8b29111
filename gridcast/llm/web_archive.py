"""Derived web-archive records: metadata and plain text for each response.

Each response gives a ``metadata`` record (title, language, links and the headers of
the response) and a ``conversion`` record (its plain text). Both refer to the
response's record id and carry its address, date and payload digest, so either
can be traced back without the other. ``record`` holds the complete bytes in WARC 1.1
form; written one after another they make a valid file.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.common import table

TAG_NAME = re.compile(r"<!--|<(/?[a-zA-Z!?][^\s/>]*)")
# The rest of a tag: to the first ">" outside quotes, or to the first at all.
QUOTED_REST = re.compile(r"""((?:"[^"]*"|'[^']*'|[^'">])*+)>""")
PLAIN_REST = re.compile(r"([^>]*+)>")
HREF = re.compile(r"""\bhref\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s'">]+))""", re.I)
LANGUAGE = re.compile(r"""\blang\s*+=\s*+["']?([\w-]+)""", re.I)
# Elements whose content is no text of the page.
HIDDEN = ("script", "style", "template", "noscript")
CLOSING = {name: re.compile(rf"</{name}\s*+>", re.I) for name in (*HIDDEN, "title")}
# Elements within a line of text; any other tag ends the line.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "em", "i", "kbd", "mark", "q", "s",
          "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "font", "label"}


def digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_page(page: str) -> tuple[str, str | None, str | None, list[str]]:
    """Visible text with one line for each block element, title, language, and link targets as written.

    The page is read once from left to right. After a quote that is never
    closed, quotes no longer protect a ">", and after a tag that never ends, the
    rest is text. So broken pages take no longer than others.
    """
    text, title, language, links = [], None, None, []
    at, rest, title_ends = 0, QUOTED_REST, True
    while found := TAG_NAME.search(page, at):
        text.append(page[at:found.start()])
        name = (found[1] or "").lower()
        if not name:
            end = page.find("-->", found.end())
            at = len(page) if end < 0 else end + 3
            continue
        tag = rest.match(page, found.end())
        if not tag and rest is QUOTED_REST:
            rest = PLAIN_REST
            tag = rest.match(page, found.end())
        if not tag:
            at = found.start()
            break
        at = tag.end()
        if name in HIDDEN:
            end = CLOSING[name].search(page, at)
            at = end.end() if end else len(page)
            continue
        if name == "title" and title_ends:
            if end := CLOSING[name].search(page, at):
                title = page[at:end.start()] if title is None else title
                at = end.end()
                continue
            title_ends = False
        if name == "a" and (href := HREF.search(tag[1])):
            links.append(html.unescape(next(x for x in href.groups() if x is not None)))
        elif name == "html" and language is None and (given := LANGUAGE.search(tag[1])):
            language = given[1]
        if name.strip("/") not in INLINE:
            text.append("\n")
    text.append(page[at:])
    lines = (" ".join(line.split()) for line in html.unescape("".join(text)).split("\n"))
    return ("\n".join(line for line in lines if line),
            None if title is None else " ".join(html.unescape(title).split()), language, links)


def absolute(uri: str, target: str) -> str:
    try:
        return urljoin(uri, target)
    except ValueError:  # an address that can't be parsed stays as written
        return target


def warc_record(fields: dict[str, str], payload: bytes) -> bytes:
    """A record in WARC 1.1 form; line breaks in values become spaces."""
    lines = [f"{name}: {' '.join(value.split())}" for name, value in fields.items()]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(payload)}"])
    return head.encode("utf-8", "replace") + b"\r\n\r\n" + payload + b"\r\n\r\n"


def derived_records(uri: str | None, page: str | None, record_id: str | None = None,
                    date: str | None = None, headers: str | None = None) -> list[dict]:
    """The two records of a response; without an id, one is made from its address and content."""
    uri, page = uri or "", page or ""
    source = digest(page.encode("utf-8", "replace"))
    refers_to = record_id or f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {source}')}>"
    text, title, language, links = read_page(page)
    about = {"title": title, "language": language, "links": [absolute(uri, x) for x in links],
             "headers": headers, "payload_digest": source}
    out = []
    for kind, mime, payload in (
            ("metadata", "application/json", json.dumps(about, ensure_ascii=False).encode("utf-8", "replace")),
            ("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace"))):
        own_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, refers_to + kind)}>"
        fields = {"WARC-Type": kind, "WARC-Record-ID": own_id, "WARC-Refers-To": refers_to,
                  "WARC-Target-URI": uri, "WARC-Date": date or "1970-01-01T00:00:00Z",
                  "WARC-Block-Digest": digest(payload), "WARC-Source-Payload-Digest": source,
                  "Content-Type": mime}
        out.append({"record_type": kind, "record_id": own_id, "refers_to": refers_to, "target_uri": uri,
                    "block_digest": fields["WARC-Block-Digest"], "source_digest": source,
                    "payload": payload.decode(), "record": warc_record(fields, payload)})
    return out


FIELDS = ["record_type", "record_id", "refers_to", "target_uri", "block_digest", "source_digest", "payload"]


def derive_records(responses: DataFrame, id_col: str, uri_col: str = "url", page_col: str = "html") -> DataFrame:
    """Two rows for each response: ``id_col``, the fields of the record, and ``record``.

    ``responses`` may have columns ``record_id``, ``date`` and ``headers``, all text; where they
    are missing or null, the id comes from address and content, so repeated rows give equal
    records. Null addresses and pages are empty.
    """
    given = [F.col(c).cast("string").alias(f"_{c}") if c in responses.columns else F.lit(None).cast("string").alias(f"_{c}")
             for c in ("record_id", "date", "headers")]
    source = responses.select(F.col(id_col).cast("long").alias("_id"), F.col(uri_col).alias("_uri"),
                              F.col(page_col).alias("_page"), *given)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, *rest = (c.to_pylist() for c in batch.slice(at, 500).columns)
                rows = [(key, r) for key, *row in zip(ids, *rest) for r in derived_records(*row)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in rows], pa.int64()), *(pa.array([r[f] for _, r in rows], pa.string()) for f in FIELDS),
                     pa.array([r["record"] for _, r in rows], pa.binary())], names=[id_col, *FIELDS, "record"])
    return source.mapInArrow(run, f"{id_col} long, {', '.join(f'{f} string' for f in FIELDS)}, record binary")


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata and plain-text records of all ``pages``."""
    return derive_records(table(spark, tables_dir, "pages"), "page_id")
