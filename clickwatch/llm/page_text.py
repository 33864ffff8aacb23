"""The main text of web pages, by their markup and by comparison with the nearest page of the same site.

Markup tells most of what is not the article: menus, footers, forms, adverts.
What it leaves open is decided by page differencing. Pages of one host are
ordered by URL path, the text lines of a page are aligned with those of its
nearest neighbour by longest common subsequence, and shared lines, which
belong to the site and not to the page, are deleted.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from html import unescape
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.llm.ordering import with_neighbours

# Comments, elements whose content is no markup, declarations, and tags; an unclosed one reaches to the end.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|iframe|svg)\b.*?(?:</\1\s*>|\Z)"
                    r"|<[!?][^>]*>?|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.S | re.I)
BLOCKS = frozenset("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table tbody td "
                   "tfoot th thead tr ul".split())
BOILERPLATE = frozenset("nav footer aside form button select menu dialog".split())
ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Names, or first parts of names, that mark an element as no part of the article.
NAMES = re.compile(r"(?:^|[\s\"'_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|masthead|menu|"
                   r"modal|navbar|nav|navigation|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|"
                   r"social|sponsor\w*|subscribe|widget)(?:$|[\s\"'_-])", re.I)
# Elements whose closing tag may be missing, each with the tags that end it when they begin.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
            "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"},
            "tr": {"tr", "tbody", "tfoot"}, "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"}, "tfoot": {"tbody"}}
PARENTS = (BLOCKS | {"html", "body"}) - set(ENDED_BY) | {"tr", "thead", "tbody", "tfoot"}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def _ends(skipped: str, inner: list[str], name: str, closing: bool) -> tuple[bool, bool]:
    """Whether a tag ends the element ``skipped``, and whether the tag itself lies behind that element.

    ``inner`` has the elements that are open inside it, and is kept up to date.
    """
    if not closing:
        if name in ENDED_BY.get(skipped, ()) and all(i in ("div", "address") for i in inner):
            return True, True
        if name == skipped or (skipped in ENDED_BY and name in PARENTS and name not in VOID):
            inner.append(name)
        return False, False
    if name in inner:
        while inner.pop() != name:
            pass
        return False, False
    if name == skipped:
        # Inside a list or table of its own, the tag belongs to an element there.
        return not inner, False
    ended = skipped in ENDED_BY and name in PARENTS
    return ended, ended


def page_lines(html: str) -> list[tuple[str, bool]]:
    """The text blocks of a page that may belong to its article, and whether the markup says that they do.

    If the page has an ``article`` (or else a ``main``) element, only its
    blocks are returned. White space is one blank; empty blocks are left out.
    """
    lines: dict[str, list[str]] = {"article": [], "main": [], "": []}
    open_main = {"article": 0, "main": 0}
    text: list[str] = []
    skipped, inner, at = "", [], 0

    def end_block() -> None:
        line = " ".join(unescape("".join(text)).split())
        text.clear()
        if line:
            inside = next((k for k in ("article", "main") if open_main[k]), "")
            lines[inside].append(line)

    for m in MARKUP.finditer(html):
        if not skipped:
            text.append(html[at:m.start()])
        at = m.end()
        if not m.group(3):
            continue
        name, closing = m.group(3).lower(), bool(m.group(2))
        if skipped:
            ended, behind = _ends(skipped, inner, name, closing)
            if ended:
                skipped = ""
            if not behind:
                continue
        if name in BLOCKS:
            end_block()
        elif name == "br":
            text.append(" ")
        # Names on these tell how the page looks; only an article within another can be a comment or an advert.
        whole = name in ("html", "body") or (name in open_main and not open_main["article"])
        if name in open_main:
            open_main[name] = max(0, open_main[name] + (-1 if closing else 1))
        role = " ".join(ROLE.findall(m.group(4))) if m.group(4) and not closing else ""
        page_header = name == "header" and not any(open_main.values())
        if not closing and name not in VOID and (name in BOILERPLATE or page_header or (role and not whole and NAMES.search(role))):
            if name in open_main:
                open_main[name] -= 1
            skipped, inner = name, []
    if not skipped:
        text.append(html[at:])
    end_block()
    for part in ("article", "main"):
        if lines[part]:
            return [(line, True) for line in lines[part]]
    return [(line, False) for line in lines[""]]


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """The places in ``a`` of a longest common subsequence of both, in time near the number of equal pairs."""
    places: dict[str, list[int]] = {}
    for j, line in enumerate(b):
        places.setdefault(line, []).append(j)
    ends: list[int] = []  # ends[k]: the least place in b where a common subsequence of k + 1 lines ends
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[k], chains[k] = j, chain
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def main_text(lines: list[tuple[str, bool]], neighbour: list[tuple[str, bool]]) -> str:
    """The page's lines without those shared with its neighbour, unless the markup claims them.

    If nothing would remain the pages are copies of each other, and all lines stay.
    """
    if not neighbour or all(sure for _, sure in lines):
        return "\n\n".join(line for line, _ in lines)
    shared = common_lines([line for line, _ in lines], [line for line, _ in neighbour])
    own = [line for i, (line, sure) in enumerate(lines) if sure or i not in shared]
    return "\n\n".join(own or [line for line, _ in lines])


def extract_main_text(pages: DataFrame, ranges: int | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages``.

    The neighbour of a page is the one before or behind it in the order of
    host and path, whichever shares the longer path; a page without other pages
    of its host is only cleaned by its markup. A null html gives an empty text;
    pages without url count as one host.
    """
    ranges = ranges or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://|[?#].*$", "")
    host = F.lower(F.substring_index(address, "/", 1))
    path = F.substring(address, F.length(host) + 1, F.length(address))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.concat_ws(
        "\t", host, path, F.lpad(F.coalesce(F.col("page_id").cast("string"), F.lit("")), 20, "0")).alias("place"))
    ordered = with_neighbours(rows, "place", ranges, "html")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def finish(page: tuple, others: list[tuple]) -> dict:
        near = [(len(commonprefix([page[0], o[0]])), o[1]) for o in others
                if o and o[0].split("\t")[0] == page[0].split("\t")[0] and o[0] != page[0]]
        text = main_text(page[1], max(near, key=lambda n: n[0])[1] if near else [])
        return {"page_id": page[2], "url": page[3], "text": text, "n_chars": len(text)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sorted by side, a range's row from before comes first and the one from behind last.
        number, last, page = None, None, None
        for batch in batches:
            out = []
            columns = [batch.column(c) for c in ("range_no", "side", "place", "html", "page_id", "url")]
            for i in range(batch.num_rows):
                range_no, side, place, html, page_id, url = (c[i].as_py() for c in columns)
                if range_no != number:
                    if page:
                        out.append(finish(page, [last]))
                    number, last, page = range_no, None, None
                current = (place, page_lines(html), page_id, url)
                if page:
                    out.append(finish(page, [last, current]))
                    last = page
                page = None if side else current
                last = current if side < 0 else last
            yield pa.RecordBatch.from_pylist(out, schema=schema)
        if page:
            yield pa.RecordBatch.from_pylist([finish(page, [last])], schema=schema)

    return ordered.mapInArrow(run, "page_id long, url string, text string, n_chars long")
