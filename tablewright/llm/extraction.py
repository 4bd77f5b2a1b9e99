"""Main text of web pages, by structure and by comparison with the nearest page.

Markup says what many blocks are: menus, headers, footers, side bars, notices,
adverts, forms, scripts and comments go, whether marked by tag, role, class or
id. Blocks of an article stay. All other blocks are compared with those of the
nearest page: of the next pages in URL order on the same host with other content,
one on either side, the one that shares the longer part of the path. Lines are
aligned by longest common subsequence, and lines that both pages have are
furniture of the site and go. Copies of a page say nothing about furniture, so
they are passed over, however many there are. On a page without an article, a
neighbour that shares most of its text is a near copy and is passed over too.

Article blocks are not compared, because two articles may well quote the same line.

Odd input: NULL or empty pages, and pages without main text, give an empty text.
A tag that breaks off at the end of a page is no text. Pages without a URL have no
neighbour. Repeated rows are each extracted, with the same text; other columns are
ignored.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import stored
from tablewright.llm.ranges import with_other_neighbours
from tablewright.llm.url_rules import url_host, url_path

SKIPPED = frozenset("script style template noscript iframe object svg canvas audio video head title nav footer aside form button select textarea menu dialog".split())
BLOCKS = frozenset("address article aside blockquote body br caption center dd details div dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(("article", "main"))
#: What names a part of a page that is not main text, in a class, an id or a role.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies consent disqus footer "
    "legal login masthead menu nav navbar navigation newsletter notice pager pagination popup promo promoted promotion related replies search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: What such a part may be called after, as in ``share-buttons``, and what makes a name a state of something else, as in ``has-sidebar``.
HOLDERS = frozenset("area bar block box buttons container content form inner item items link links list panel section slot thread unit wrap wrapper".split())
STATES = frozenset("has no with without".split())
#: Share of a page's characters from which on a neighbour is a near copy.
NEAR_COPY = 0.8


@functools.lru_cache(4096)
def names_furniture(name: str) -> bool:
    """Whether a class, id or role is that of furniture: ``site-footer`` is, ``share-price`` is not."""
    parts = [x for x in re.split(r"[_\W\d]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) if x]
    while len(parts) > 1 and parts[-1] in HOLDERS:
        parts.pop()
    return bool(parts) and parts[-1] in FURNITURE and parts[0] not in STATES


class _Blocks(HTMLParser):
    """Collects (inside an article, text) for each block that is not furniture."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = [("", False, False)]  # tag, skipped, inside an article
        self.reasons: list[tuple[str, bool]] = [("", False)]  # for each open tag, whether it is furniture itself
        self.found: list[tuple[bool, str]] = []
        self.parts: list[str] = []

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.found.append((self.open[-1][2], text))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
        if tag in VOID:
            return
        _, skipped, inside = self.open[-1]
        marks = [name for k, v in attrs if v and k in ("class", "id", "role") for name in v.split()]
        hidden = any(k == "hidden" for k, _ in attrs)
        furniture = tag in SKIPPED or (tag == "header" and not inside) or hidden or (tag not in ("html", "body", *MAIN) and any(map(names_furniture, marks)))
        if tag in MAIN and skipped and not inside:  # a form may hold the whole page
            skipped = any(own for name, own in self.reasons if name != "form")
        self.reasons.append((tag, furniture))
        self.open.append((tag, skipped or furniture, inside or tag in MAIN))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:], self.reasons[k:]
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)


def page_blocks(html: str) -> list[tuple[bool, str]]:
    """(inside an article, text) of each block of a page that markup does not rule out."""
    cut = html.rfind("<")
    if cut > html.rfind(">") and re.match(r"<(?:[a-zA-Z/!?]|$)", html[cut:]):
        html = html[:cut]
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.found


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``.

    A row of the usual table is one number with a bit per line of ``own``, 0 where the common length
    grows. Only every so many rows are kept, and those between are worked out again on the way back.
    """
    places: dict[str, int] = {}
    for k, line in enumerate(own):
        places[line] = places.get(line, 0) | 1 << k
    every, full = 1 + int(len(other) ** 0.5), (1 << len(own)) - 1

    def rows(row: int, lines: list[str]) -> Iterator[int]:
        yield row
        for line in lines:
            met = row & places.get(line, 0)
            row = (row + met | row - met) & full
            yield row

    kept = [row for k, row in enumerate(rows(full, other)) if k % every == 0]
    found, j = set(), len(own)
    for low in reversed(range(0, len(other), every)):
        part = list(rows(kept[low // every], other[low : low + every]))
        while len(part) > 1 and j:
            if part[-1] >> (j - 1) & 1:
                j -= 1
            elif not part[-2] >> (j - 1) & 1:
                part.pop()
            else:
                part.pop()
                j -= 1
                found.add(j)
    return found


def _shared_path(a: str, b: str) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def near_pages(page: dict, before: dict | None, after: dict | None) -> list[dict]:
    """The neighbours on the same host, the one with the longer common path first."""
    near = [x for x in (before, after) if x and page["host"] and x["host"] == page["host"]]
    return sorted(near, key=lambda x: -_shared_path(page["path"], x["path"]))


def main_text(blocks: list[tuple[bool, str]], near: list[dict]) -> str:
    """The text without the lines outside articles that the nearest page has too."""
    loose = [k for k, (inside, _) in enumerate(blocks) if not inside]
    size = lambda places: sum(len(blocks[k][1]) for k in places)
    gone: set[int] = set()
    for page in near if loose else []:
        shared = shared_lines([blocks[k][1] for k in loose], [text for inside, text in page["blocks"] if not inside])
        if len(loose) < len(blocks) or size(loose[k] for k in shared) < NEAR_COPY * size(loose):
            gone = {loose[k] for k in shared}
            break
    return " ".join(text for k, (_, text) in enumerate(blocks) if k not in gone)


def _contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``html`` replaced by ``kind``, which names the host and the blocks."""
    for batch in batches:
        kinds = [hashlib.sha256(repr((host.as_py(), page_blocks(html.as_py()))).encode("utf-8", "replace")).hexdigest() for host, html in zip(batch.column("host"), batch.column("html"))]
        yield pa.RecordBatch.from_arrays([batch.column("place"), pa.array(kinds, type=pa.string())], names=["place", "kind"])


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def pages() -> Iterator[dict | None]:
        for batch in batches:
            for k in range(batch.num_rows):  # a page at a time, so that long ones don't add up
                row = {name: column[k].as_py() for name, column in zip(batch.schema.names, batch.columns)}
                yield row | {"blocks": page_blocks(row.pop("html"))}
        yield None

    names, done, size = ["id", "url", "text", "n_chars"], [], 0
    before, page, copies = None, None, []  # copies: the rows that have the page's content
    for after in pages():
        if page and after and (after["host"], after["blocks"]) == (page["host"], page["blocks"]):
            copies.append({k: after[k] for k in ("id", "url", "host", "path", "role")})
            continue
        texts: dict[tuple[int, ...], str] = {}
        for copy in copies:
            if copy["role"]:
                continue
            near = near_pages(copy, before, after)
            order = tuple(map(id, near))
            if order not in texts:
                texts[order] = main_text(page["blocks"], near)
            text = texts[order]
            done.append((copy["id"], copy["url"], text, len(text)))
            size += len(text)
            if size > 8 << 20 or len(done) == 10_000:
                yield _batch(done, names)
                done, size = [], 0
        before, page, copies = page, after, [after]
    if done:
        yield _batch(done, names)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(x, type=t) for x, t in zip(zip(*rows), kinds)], names=names)


def extract_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Per page: id, url, main ``text`` and its length ``n_chars``. Pages are dealt out once, in URL order."""
    html = F.coalesce(html_column, F.lit(""))
    url = F.col(url_column)
    order = F.concat_ws("\x01", url_host(url), url_path(url), F.lpad(F.col(id_column).cast("string"), 20, "0"), F.xxhash64(html).cast("string"))
    rows = pages.select(
        order.alias("place"), F.col(id_column).cast("long").alias("id"), url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"),
        html.alias("html"),
    )
    kinds = stored(rows.select("place", "host", "html").mapInArrow(_contents, "place string, kind string"), "contents")
    dealt = with_other_neighbours(rows, "place", kinds).drop("place")
    return dealt.mapInArrow(_extract, "id long, url string, text string, n_chars long").withColumnRenamed("id", id_column)
