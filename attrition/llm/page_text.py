"""Main text of web pages by differencing pages with near URLs.

Pages of a host are dealt into cells by folder and sorted by path, and each is paired with the
neighbour in its cell whose path has more in common with its own.  Copies of a page are passed over: they would take its
whole text along, and a page with only copies near keeps all lines.  The text lines of the two are aligned by their
longest common subsequence, and lines that both have are deleted: they belong to the site.
What a page itself marks settles the rest: lines inside ``article`` or ``main`` are never
deleted, since copies of an article share all of them, and menus, forms, adverts and the
like go even where no other page repeats them.
"""

from __future__ import annotations

import html
import os
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.url_filter import host_and_path
from attrition.session import materialize
from attrition.sources.tables import read_table

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|template|noscript|svg|iframe)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li dt dd main menu nav ol p pre section table ul".split())
CELLS, ROWS = {"td", "th"}, {"tbody", "thead", "tfoot"}
#: Elements whose end tag may be left out, and the start tags that end them.
ENDED_BY = {
    "p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option", "optgroup"},
    "td": CELLS | ROWS | {"tr"}, "th": CELLS | ROWS | {"tr"}, "tr": ROWS | {"tr"}, **dict.fromkeys(ROWS, ROWS),
}
MAIN = {"article", "main"}
FURNITURE = set("nav aside footer form button select dialog menu".split())
#: Share of text in common from which two pages are copies, not just pages of one site.
COPY = 0.9
#: Words in a class, id or role that mark furniture, and words that only say which part of a page it is.
MARKS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer masthead menu nav navbar"
    " navigation newsletter notice popup promo related share sharing sidebar social sponsored subscribe toolbar".split()
)
PARTS = set(
    "area bar block bottom box btn button buttons center column container content form global group header holder inner item items left"
    " link links list main outer page panel post primary right row secondary section site slot top unit widget wrap wrapper".split()
)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
#: What shows that a form is wrapped around a page, if it comes before the form's end.
WRAPPED = re.compile(r"<(?:article|main|h1)\b|</form\b", re.IGNORECASE)
#: Pages of a host that are sorted and compared together.
CELL = 1000
#: Rows of a table that may be sent to every task.
BROADCAST_ROWS = 100_000


def is_furniture(attributes: str) -> bool:
    """Whether a class, id or role consists of marks and parts only: ``site-nav`` does, ``share-price`` doesn't."""
    for values in NAMES.findall(attributes):
        for name in "".join(values).lower().split():
            words = set(re.findall(r"[^\W\d_]+", name))
            if words & MARKS and words <= MARKS | PARTS:
                return True
    return False


def end_elements(names: list[str], name: str, is_end: bool) -> None:
    """Take the elements that a tag ends, by itself or by implication, off the open ones."""
    if is_end:
        at = len(names) - 1
        while at >= 0 and names[at] != name:
            if names[at] == "table" or (names[at] in CELLS and name not in ("table", "tr", *ROWS)):
                return  # what encloses a table isn't ended inside it
            at -= 1
        if at >= 0:
            del names[at:]
        return
    for at in range(len(names) - 1, -1, -1):
        if name in ENDED_BY.get(names[at], ()):
            del names[at:]
        elif names[at] not in ENDED_BY and names[at] not in ("div", "address"):
            return


def text_lines(page: str | None) -> list[tuple[str, bool]]:
    """Text blocks in page order, without furniture, and whether each lies in an article.

    White space inside a block is one space.  A page without markup is one block.  A form is
    furniture unless it is wrapped around the article or the page's heading.
    """
    lines: list[tuple[str, bool]] = []
    block: list[str] = []
    open_elements: list[str] = []
    skipped, main, at = None, 0, 0  # skipped: how many elements enclose the furniture
    page = page or ""
    ahead = WRAPPED.search(page)

    def close() -> None:
        text = " ".join("".join(block).split())
        if text:
            lines.append((text, main > 0))
        block.clear()

    for tag in TAG.finditer(page):
        if skipped is None and tag.start() > at:
            block.append(html.unescape(page[at : tag.start()]))
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        wraps = False
        if name == "form" and not main:
            while ahead and ahead.start() < at:
                ahead = WRAPPED.search(page, at)
            wraps = ahead is not None and ahead[0][1] != "/"
        if name not in INLINE or skipped is not None:
            end_elements(open_elements, name, bool(tag[2]))
        if skipped is not None:
            if len(open_elements) > skipped:
                if not tag[2] and name not in VOID and (name not in INLINE or name == open_elements[skipped]):
                    open_elements.append(name)
                continue
            skipped = None
        if name not in INLINE:
            close()
        if tag[2]:
            main -= name in MAIN and main > 0
        elif name not in VOID and not wraps and (
            name in FURNITURE or (name == "header" and not main) or (name not in MAIN and name not in ("html", "body") and is_furniture(tag[4]))
        ):
            skipped = len(open_elements)
            open_elements.append(name)
        else:
            main += name in MAIN
            if name not in INLINE and name not in VOID:
                open_elements.append(name)
    if skipped is None:
        block.append(html.unescape(page[at:]))
    close()
    return lines


def common_lines(own: list[str], other: list[str]) -> set[int]:
    """Positions in ``own`` of a longest common subsequence with ``other``; each row of the table is one integer."""
    places: dict[str, int] = {}
    for k, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << k
    full = (1 << len(other)) - 1
    rows = [full]
    for line in own:
        hit = rows[-1] & places.get(line, 0)
        rows.append(((rows[-1] + hit) | (rows[-1] - hit)) & full)
    found, i, j = set(), len(own), len(other)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif not rows[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.add(i)
    return found


def are_copies(a: list[tuple[str, bool]], b: list[tuple[str, bool]]) -> bool:
    """Whether two pages have at least COPY of their characters in common, line by line."""
    if a == b:
        return True
    sizes = [sum(len(x) for x, _ in lines) for lines in (a, b)]
    if min(sizes) < COPY * max(sizes):
        return False
    return sum(len(a[k][0]) for k in common_lines([x for x, _ in a], [x for x, _ in b])) >= COPY * max(sizes)


def main_text(lines: list[tuple[str, bool]], near: list[tuple[str, bool]] | None) -> str:
    """The article of a page, or else its lines that the page ``near`` it lacks."""
    shared = common_lines([x for x, _ in lines], [x for x, _ in near]) if near else set()
    marked = any(main for _, main in lines)
    return " ".join(x for k, (x, main) in enumerate(lines) if main or not (marked or k in shared))


def dealt_by_url(pages: DataFrame) -> DataFrame:
    """Adds ``cell`` to pages with host and path: which pages of a host are compared with each other.

    Folders of a large host are dealt whole, so near URLs meet; the pages of a folder too large for
    one cell are dealt one by one.  Cells depend on the pages alone, not on partitions.
    """
    located = pages.withColumn("folder", F.regexp_extract("path", "^(.*/)", 1))
    folders = materialize(located.groupBy("host", "folder").agg(F.count("*").alias("pages")))
    cells = F.ceil(F.col("pages") / CELL)
    hosts = folders.groupBy("host").agg(F.sum("pages").alias("pages")).filter(F.col("pages") > CELL).select("host", cells.alias("host_cells"))
    crowded = folders.filter(F.col("pages") > CELL).select("host", "folder", cells.alias("folder_cells"))
    for sizes, key in ((hosts, ["host"]), (crowded, ["host", "folder"])):
        located = located.join(F.broadcast(sizes) if sizes.count() <= BROADCAST_ROWS else sizes, key, "left")
    alone = F.xxhash64("folder", F.pmod(F.xxhash64("page_id", "url", "html"), "folder_cells"))
    cell = F.when(F.col("folder_cells").isNotNull(), alone).otherwise(F.pmod(F.xxhash64("folder"), F.coalesce("host_cells", F.lit(1))))
    return located.withColumn("cell", cell).drop("folder", "host_cells", "folder_cells")


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of pages (page_id, url, html); null or empty html has an empty text.

    Repeated rows each get the same text, other columns are left out, and an empty table stays
    empty.  Pages without a host are not paired.
    """
    host, path = host_and_path(F.col("url"))
    located = dealt_by_url(pages.select("page_id", "url", "html", host.alias("host"), path.alias("path")))
    sorted_pages = located.repartition("host", "cell").sortWithinPartitions("host", "cell", "path", "page_id", F.xxhash64("url", "html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict | None]:
            for batch in batches:
                for start in range(0, batch.num_rows, 200):
                    for row in batch.slice(start, 200).to_pylist():
                        yield row | {"lines": text_lines(row.pop("html"))}
            yield None

        def together(a: dict, b: dict) -> bool:
            return a["host"] == b["host"] and a["cell"] == b["cell"]

        def alike(a: dict | None, b: dict | None) -> int:
            return len(os.path.commonprefix([a["path"], b["path"]])) if a and b and a["host"] and together(a, b) else -1

        def texts() -> Iterator[dict]:
            before, copies = None, []
            for after in rows():
                if after and copies and together(copies[0], after) and are_copies(copies[0]["lines"], after["lines"]):
                    if after["lines"] == copies[0]["lines"]:
                        after["lines"] = copies[0]["lines"]  # held once
                    copies.append(after)
                    continue
                for now in copies:
                    near = [x for x in (before, after) if alike(now, x) >= 0 and not are_copies(now["lines"], x["lines"])]
                    text = main_text(now["lines"], max(near, key=lambda x: alike(now, x))["lines"] if near else None)
                    yield {"page_id": now["page_id"], "url": now["url"], "text": text, "n_chars": len(text)}
                before, copies = copies[-1] if copies else None, [after]

        found = texts()
        while done := list(islice(found, 500)):
            yield pa.RecordBatch.from_pylist(done, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])
    return sorted_pages.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
