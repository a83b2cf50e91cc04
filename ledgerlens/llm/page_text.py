"""Main text of web pages, by deducing each site's template from its pages.

Tokens are elements and pieces of text, each told apart by the elements around it.
Tokens with the same occurrence vector (how often they occur in each page of a
host) form a class. Classes that occur once in nearly all pages of a host are its
template, and as elements nest, so do they. Of the slots between them, the one that
holds the article is kept. Text that is itself part of the template goes.

Spark sums up the vectors as hashes, so no task sees all pages of a host.
"""

from __future__ import annotations

import functools
import html
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from ledgerlens.sources.scratch import stage

#: An element belongs to a host's template if at least this share of pages has it.
COMMON = 0.5
#: Text belongs to the template if this share of pages has it, on hosts with so many pages. Copies of an
#: article are rarely that common.
FIXED_TEXT, FIXED_PAGES = 0.9, 10
#: Without an element that marks the article, the innermost slot with this share of the text holds it.
MOST_TEXT = 0.8

# Elements that stand within a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
NEVER = set("aside button canvas datalist dialog fieldset footer form head iframe menu nav noscript object script select style svg template textarea title video audio".split())
# Words in a class, id or role that name parts of a page beside its article.
BESIDE = set(
    "ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "dialog footer gdpr login menu modal nav navbar navigation newsletter notice notification overlay pager pagination popup promo promoted promotion related replies "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
# The same for the head of a page; an article may have a head of its own.
HEADS = {"header", "masthead", "topbar"}
# Words that tell readers' comments and hints at other pages from the page's own article.
OTHER_ARTICLES = {"comment", "comments", "related", "teaser"}
# Elements whose content isn't markup.
RAW = {"iframe", "script", "style", "textarea", "title"}
# Elements that a start tag ends; all others of a block end a paragraph.
_PARAGRAPH = [{"p"}]
ENDS = {"li": [{"li"}], "dt": [{"dt", "dd"}], "dd": [{"dt", "dd"}], "tr": [{"td", "th"}, {"tr"}], "td": [{"td", "th"}], "th": [{"td", "th"}], "option": [{"option"}]}
# Elements nested deeper than this stand beside each other, as in browsers.
DEEPEST = 512

PLAIN, MAIN, ARTICLE, TEXT = 0, 1, 2, -1
_MASK = (1 << 63) - 1


# A comment, a start or end tag with its attributes, or a declaration.
_MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|[!?/][^>]*>)""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")


@functools.lru_cache(maxsize=1 << 14)
def _meaning(tag: str, attributes: str) -> tuple[int, int, bool, bool, bool]:
    """What a start tag says: a number for its name, its kind, and if it is hidden, beside an article, or a head."""
    told = {k.lower(): html.unescape(a or b or c) for k, a, b, c in _ATTRIBUTE.findall(attributes)}
    names = " ".join(told.get(k, "") for k in ("id", "class", "role"))
    words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))
    kind = PLAIN
    if tag == "article" or "articlebody" in told.get("itemprop", "").lower():
        kind = ARTICLE
    elif tag == "main" or told.get("role") == "main":
        kind = MAIN
    hidden = "hidden" in told or told.get("aria-hidden") == "true" or "display:none" in told.get("style", "").replace(" ", "")
    beside = bool(words & (OTHER_ARTICLES if kind else BESIDE)) and tag not in ("html", "body")
    label = zlib.crc32(f"{tag} {re.sub('[0-9]{2,}', '0', names.lower())}".encode("utf-8", "replace"))
    return label, kind if not beside else PLAIN, hidden or tag in NEVER, beside, tag == "header" or bool(words & HEADS)


class _Element:
    """An open element: ``never`` holds article text, or only its name says so (``beside``)."""

    __slots__ = ("beside", "kind", "never", "place", "tag")

    def __init__(self, tag: str, place: int, kind: int, never: bool, beside: bool):
        self.tag, self.place, self.kind, self.never, self.beside = tag, place, kind, never, beside


class Page:
    """A page's blocks ``(text, elements around it, beside the article)`` and its elements.

    ``elements`` tells for each place how often it occurs, its depth, its kind and its characters outside links.
    """

    def __init__(self, source: str | None):
        self.open = [_Element("", 0, PLAIN, False, False)]
        self.blocks: list[tuple[str, tuple[int, ...], bool]] = []
        self.elements: dict[int, list[int]] = {0: [1, 0, PLAIN, 0]}
        self.text: list[str] = []
        self.in_link, self.linked = False, 0
        self._read(source or "")
        self._end_block()

    def _read(self, source: str) -> None:
        at = 0
        while found := _MARKUP.search(source, at):
            self._add(source[at : found.start()])
            at = found.end()
            if found[2]:
                tag = found[2].lower()
                if found[1]:
                    self._end_tag(tag)
                else:
                    self._start_tag(tag, found[3])
                    if tag in RAW:
                        end = re.compile(f"</{tag}", re.IGNORECASE).search(source, at)
                        at = end.start() if end else len(source)
        self._add(re.split(r"<[a-zA-Z/!?]", source[at:], maxsplit=1)[0])

    def _add(self, text: str) -> None:
        if text:
            self.text.append(html.unescape(text) if "&" in text else text)
            if self.in_link:
                self.linked += len(text)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in INLINE:
            self.in_link |= tag == "a"
            return
        if tag in ("br", "wbr"):
            self.text.append(" " if tag == "br" else "")
            return
        self._end_block()
        if tag in VOID:
            return
        for ended in ENDS.get(tag, _PARAGRAPH):
            self._close(ended)
        if len(self.open) > DEEPEST:
            self.open.pop()
        label, kind, never, beside, head = _meaning(tag, attributes)
        above = self.open[-1]
        if kind:
            for element in self.open:  # what holds an article isn't beside it, whatever its name
                element.beside = False
        elif head and not any(e.kind for e in self.open):
            beside = True
        place = (above.place * 1_000_003 ^ label) & _MASK
        self.open.append(_Element(tag, place, kind, above.never or never, beside))
        self.elements.setdefault(place, [0, len(self.open), kind, 0])[0] += 1

    def _end_tag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link &= tag != "a"
        elif tag not in VOID:
            self._end_block()
            self._close({tag}, within=tag in ("p", "li", "dt", "dd"))

    def _close(self, tags: set[str], within: bool = True) -> None:
        """Close the innermost open element of ``tags`` and all in it; ``within`` looks no further than the nearest container."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                del self.open[at:]
                self.in_link = False
                return
            if within and self.open[at].tag != "p":
                return

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split()) if self.text else ""
        if text:
            aside = self.open[-1].never or any(e.beside for e in self.open)
            self.blocks.append((text, tuple(e.place for e in self.open), aside))
            if not aside:
                plain = max(len(text) - self.linked, 0)
                for element in self.open:
                    self.elements[element.place][3] += plain
        self.text.clear()
        self.linked = 0


def _text_token(text: str, places: tuple[int, ...]) -> int:
    return (places[-1] * 1_000_003 ^ zlib.crc32(text.encode("utf-8", "replace")) ^ len(text) << 32) & _MASK


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["host", "page", "token", "depth", "kind", "count", "chars"]
    for batch in batches:
        for host, number, source in zip(*batch.columns, strict=True):
            page = Page(source.as_py())
            rows = [(token, depth, kind, count, chars) for token, (count, depth, kind, chars) in page.elements.items()]
            texts: dict[int, int] = {}
            for text, places, aside in page.blocks:
                if not aside:
                    token = _text_token(text, places)
                    texts[token] = texts.get(token, 0) + 1
            rows += [(token, 0, TEXT, count, 0) for token, count in texts.items()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()), strict=True)]
            same = [pa.array([v.as_py()] * len(rows), v.type) for v in (host, number)]
            yield pa.RecordBatch.from_arrays([*same, *columns], names=names)


def site_templates(pages: DataFrame) -> DataFrame:
    """``(host, slot, fixed)``: the element that holds each host's articles, and its template's texts, from ``(host, page, html)``."""
    found = pages.select("host", "page", "html").mapInArrow(_tokens, "host string, page long, token long, depth int, kind int, count long, chars long")
    vector = F.bit_xor(F.xxhash64("page", "count")).alias("vector")
    tokens = found.groupBy("host", "token", "depth", "kind").agg(F.count("*").alias("pages"), F.sum("count").alias("total"), F.sum("chars").alias("chars"), vector)
    tokens = stage(tokens, "page-tokens")
    hosts = tokens.where("token = 0 and kind = 0").select("host", F.col("pages").alias("all_pages"), F.col("chars").alias("all_chars"))
    common = F.when(F.col("kind") == TEXT, (F.col("pages") >= FIXED_TEXT * F.col("all_pages")) & (F.col("all_pages") >= FIXED_PAGES))
    common = common.otherwise(F.col("pages") >= COMMON * F.col("all_pages"))
    tokens = tokens.join(hosts, "host").where(common)
    # A class is all tokens of one vector. Those that occur once a page make up the template; articles may come in lists.
    classes = tokens.groupBy("host", "vector", "pages", "total").agg(
        F.max("all_chars").alias("all_chars"), F.collect_list(F.struct("token", "depth", "kind", "chars")).alias("members")
    )
    members = classes.where("total = pages or exists(members, m -> m.kind > 0)").select("host", "all_chars", F.inline("members"))
    marked = (F.col("kind") > 0) & (F.col("chars") > 0)
    filled = (F.col("kind") == PLAIN) & (F.col("chars") >= MOST_TEXT * F.col("all_chars")) & (F.col("chars") > 0)
    slot = F.coalesce(
        F.max(F.when(marked, F.struct("kind", "chars", "token")))["token"], F.max(F.when(filled, F.struct("depth", "chars", "token")))["token"]
    )
    fixed = F.array_sort(F.collect_list(F.when(F.col("kind") == TEXT, F.col("token"))))
    return members.groupBy("host").agg(slot.alias("slot"), fixed.alias("fixed"))


def page_text(source: str | None, slot: int | None, fixed: set[int]) -> str:
    """The blocks of one page in its article's slot; a page without that slot is judged by its own elements."""
    page = Page(source)
    if slot not in page.elements:
        marked = [(kind, chars, place) for place, (_, _, kind, chars) in page.elements.items() if kind and chars]
        slot = max(marked)[2] if marked else 0
    kept = (text for text, places, aside in page.blocks if not aside and slot in places and not (fixed and _text_token(text, places) in fixed))
    return "\n".join(kept)


def main_texts(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """Replace the HTML of each page by ``text``, its article, and ``n_chars``, the characters in it.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and readers'
    comments are left out. Character references are decoded, white space within a block becomes
    one space, and blocks are joined by line feeds in page order.

    A NULL or empty page has an empty text. Pages without a host are judged together; repeated rows
    count as one page. Columns named ``text`` or ``n_chars`` are replaced. An empty table stays empty.
    """
    names = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[^/?#]*//([^/?#]*)", 1)), F.lit(""))
    seen = pages.select(host.alias("host"), F.xxhash64(url_col, html_col).alias("page"), F.col(html_col).alias("html"))
    templates = stage(site_templates(seen), "templates")
    known = pages.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), host.alias("host"), F.col(html_col).alias("html")).join(templates, "host", "left")
    schema = StructType().add("row", known.schema["row"].dataType).add("text", StringType()).add("n_chars", LongType())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 200) for k in range(0, batch.num_rows, 200)):
                texts = [page_text(h.as_py(), s.as_py(), set(f.as_py() or ())) for h, s, f in zip(*part.columns[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], names=schema.names)

    found = known.select("row", "html", "slot", "fixed").mapInArrow(extract, schema)
    return found.select(*[F.col("row")[c].alias(c) for c in names], "text", "n_chars")
