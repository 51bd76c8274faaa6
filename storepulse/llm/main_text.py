"""Main text of web pages by composite text density.

Every element of a page gets a density: characters outside links for each tag.
The element whose children have the largest sum of densities is the article's
column. What holds it counts as a whole, so that headlines and short sections
stay: the page's article or main element, or else the nearest element that also
has the headline, without its lists of links. The lowest density on the way from
the column to the page's body is the threshold for parts further out.
Parts with a role of their own (menus, notices, forms, comments) don't count.
Many pages wrap everything in a form or in a part named after its menu, so a
part that holds the headline or article and most of the page's text always
counts, as does a section of the article named after its own heading.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th"
    " thead tr ul".split()
)
#: Elements that never hold article text.
DROPPED = frozenset(
    "aside audio button canvas datalist dialog embed footer head iframe input map menu nav noscript object option"
    " progress script select style svg template textarea title video".split()
)
#: Words in a class or id, or roles, that mark a part of the page around the article.
AROUND = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs complementary consent"
    " contentinfo cookie cookies dialog disclaimer footer form gdpr masthead menu modal nav navbar navigation newsletter"
    " notice notices popup promo promotion recommended related search share sharing sidebar social sponsor sponsored"
    " subscribe subscription toolbar widget".split()
)
#: The same for what readers wrote below it.
COMMENTS = frozenset("comment comments commentlist disqus replies respond".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: What a start tag closes if it is still open, and the elements that such a search doesn't leave.
CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = frozenset("ol ul dl table body".split())


def _is_main(tag: str, attrs: dict[str, str | None]) -> bool:
    return tag == "main" or "main" in (attrs.get("role") or "").lower().split()


def _words(name: str) -> set[str]:
    return set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())) if name.strip() else set()


class _Page(HTMLParser):
    """Elements as parallel lists, parents first, and pieces of text with their element and block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.ignored = ["body"], [0], [False]
        self.in_link, self.is_main, self.in_article = [False], [False], [False]
        #: Elements that are left out for their name unless they hold the article, with the words of their id.
        self.named: dict[int, set[str]] = {}
        self.open = [0]
        self.n_open = Counter({"body": 1})
        self.block = 0
        self.pieces: list[tuple[int, int, str]] = []

    def _close(self, names: set[str] | frozenset[str], within: frozenset[str]) -> None:
        if not any(self.n_open[name] for name in names):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in names:
                self.n_open.subtract(self.tags[x] for x in self.open[depth:])
                del self.open[depth:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self.block += 1
            self._close({"p"}, BLOCKS - {"p"})
            if tag in CLOSES:
                self._close(CLOSES[tag], SCOPES)
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        above = self.open[-1]
        self.parents.append(above)
        self.ignored.append(self.ignored[above] or self._ignores(tag, dict(attrs), self.in_article[above]))
        self.in_link.append(self.in_link[above] or tag == "a")
        self.is_main.append(_is_main(tag, dict(attrs)))
        self.in_article.append(self.in_article[above] or tag == "article" or self.is_main[-1])
        self.open.append(len(self.tags))
        self.n_open[tag] += 1
        self.tags.append(tag)

    def _ignores(self, tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
        """Whether the new element never has article text. Those that only look so are remembered in ``named``."""
        if tag in DROPPED or "hidden" in attrs:
            return True
        if tag == "header" and not in_article:
            return True
        words = _words(" ".join(attrs.get(x) or "" for x in ("class", "id", "role")))
        if words & COMMENTS:
            return True
        if tag in HEADINGS or tag == "article" or _is_main(tag, attrs):
            return False
        if tag == "form" or words & AROUND or ("header" in words and not in_article):
            self.named[len(self.tags)] = _words(attrs.get("id") or "")
        return False

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        self._close({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        if not self.ignored[self.open[-1]]:
            self.pieces.append((self.open[-1], self.block, data))


def _leave_out_named(page: _Page) -> None:
    """Ignore the named parts, but for those that hold the article or a section of it."""
    n = len(page.tags)
    chars, holds, titles = [0] * n, [page.in_article[i] or page.tags[i] == "h1" for i in range(n)], {}
    heading = [0] * n
    for i in range(1, n):
        heading[i] = i if page.tags[i] in HEADINGS else heading[page.parents[i]]
    for node, _, text in page.pieces:
        chars[node] += 0 if page.in_link[node] else len(text) - text.count(" ")
        if heading[node]:
            titles[heading[node]] = titles.get(heading[node], "") + text
    for i in range(n - 1, 0, -1):
        above = page.parents[i]
        chars[above] += chars[i]
        holds[above] |= holds[i]
        if i in titles:
            titles[above] = titles[i]  # the first heading within comes last here
    for i in range(1, n):
        own = page.named.get(i)
        around = holds[i] and not page.in_article[i] and 2 * chars[i] > chars[0]
        section = own and page.in_article[i] and own <= _words(titles.get(i, ""))
        page.ignored[i] |= page.ignored[page.parents[i]] or (own is not None and not around and not section)
    page.pieces = [piece for piece in page.pieces if not page.ignored[piece[0]]]


def _with_headline(page: _Page) -> list[bool]:
    """For each element, whether it is or holds a heading of the page's highest level that has text."""
    heading = [0] * len(page.tags)
    for i in range(1, len(page.tags)):
        heading[i] = i if page.tags[i] in HEADINGS else heading[page.parents[i]]
    found = {heading[node] for node, _, text in page.pieces if heading[node] and text.strip()}
    highest = min((page.tags[i] for i in found), default="")
    holds = [i in found and page.tags[i] == highest for i in range(len(page.tags))]
    for i in range(len(page.tags) - 1, 0, -1):
        holds[page.parents[i]] |= holds[i]
    return holds


def _chosen(page: _Page) -> list[bool]:
    """For each element, whether its text belongs to the article."""
    n = len(page.tags)
    chars, tags, sums = [0] * n, [0 if page.ignored[i] else 1 for i in range(n)], [0.0] * n
    linked = [0] * n
    for node, _, text in page.pieces:
        (linked if page.in_link[node] else chars)[node] += len(text) - text.count(" ")
    density = [0.0] * n
    for i in range(n - 1, -1, -1):
        density[i] = chars[i] / tags[i] if tags[i] else 0.0
        if i:
            above = page.parents[i]
            chars[above] += chars[i]
            linked[above] += linked[i]
            tags[above] += tags[i]
            sums[above] += density[i]
    best = max(range(n), key=lambda i: (sums[i], -i))
    path = [best]
    while path[-1]:
        path.append(page.parents[path[-1]])
    article = next((i for i in reversed(path) if page.tags[i] == "article"), None)
    holder = article if article is not None else next((i for i in reversed(path) if page.is_main[i]), None)
    threshold = min(density[i] for i in path)
    taken = [False] * n
    if holder is None:
        headline = _with_headline(page)
        around = path[: next((k for k, i in enumerate(path) if headline[i]), 0) + 1]
        for i in around:
            taken[i] = True
    else:
        headline, around = [], []
        taken[holder] = True
    for i in range(1, n):
        above = page.parents[i]
        if taken[i]:
            continue
        if above in around[1:]:
            taken[i] = headline[i] or linked[i] <= chars[i] or density[i] >= threshold > 0
        else:
            beside = article is None and above in path[1:] and i not in path and density[i] >= threshold > 0
            taken[i] = taken[above] or beside
    return taken


def extract(html: str | None) -> str:
    """The article's blocks in page order with an empty line between them; empty if there is none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    _leave_out_named(page)
    taken = _chosen(page)
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.pieces:
        if taken[node]:
            blocks.setdefault(block, []).append(text)
    texts = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(text for text in texts if text)


def extract_main_text(pages: DataFrame, *, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per row: ``page_id``, ``url``, ``text`` of the whole page's article and ``n_chars``, its code points.

    A null or empty html, or a page without an article, gives an empty text.
    Null and repeated keys stay as they are; other columns are ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(x.as_py()) for x in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.record_batch(columns, names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    return rows.mapInArrow(read, "page_id long, url string, text string, n_chars long")
