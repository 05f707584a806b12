"""Main text of web pages, with the templates of their sites removed.

What a site repeats around its articles (menus, banners, footers) comes from
templates. Each page is parsed into elements, and the subtree of every block
is hashed. Spark counts on how many different pages of a host each subtree
occurs, and subtrees that recur on many of them are deleted. Within a marked
article that takes most pages, for a few articles may well share a passage.
Elements that HTML itself marks as no part of the article are left out as
well, so pages of hosts with few pages come out clean too.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A block belongs to the template if it is on so many different pages of its host, and on this share of them.
MIN_PAGES, MIN_SHARE = 10, 0.01
# Blocks of fewer characters recur in articles as well, so they must be on more than this share.
SHORT, MOST = 200, 0.5

# What stands in a tag: it ends at the first > that isn't in a quoted value, and at the end of the page at the latest.
INSIDE = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(script|style|textarea|template|noscript|iframe|svg|select)\b{INSIDE}(?:>|\Z).*?(?:</\1\b[^>]*+(?:>|\Z)|\Z)"""
    rf"""|<(/?)([a-z][a-z0-9:-]*+)({INSIDE})(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements within a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that a new one of the same group ends, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("ul ol dl table body article main section div".split())
CONTENT = frozenset(("article", "main"))
ASIDE = frozenset("head title nav footer aside button menu dialog object canvas audio video".split())
# Words in the class, id or role of elements that aren't part of an article.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo banner cookie cookies consent notice popup modal newsletter subscribe "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead share sharing social related recommended comment comments "
    "disqus respond login search skip complementary contentinfo".split())
# Names of what can be longer than the article beside it.
BESIDE = frozenset("comment comments disqus respond related recommended sidebar".split())


def hashed(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


class Element:
    """A node of the page: its parent, what it is to the article, and the hash of its subtree once it has ended.

    ``loose`` marks forms and elements with a telling name, which are aside unless they wrap the article.
    """

    __slots__ = ("tag", "parent", "aside", "loose", "beside", "content", "holds_content", "holds_main", "own_length", "length", "parts", "digest")

    def __init__(self, tag: str, parent: Element | None, attributes: str):
        self.tag, self.parent, self.parts, self.digest = tag, parent, [tag], 0
        self.own_length = self.length = 0
        self.content = tag in CONTENT or bool(parent and parent.content)
        self.holds_content = self.holds_main = self.beside = False
        self.aside = bool(parent and parent.aside) or tag in ASIDE or (tag == "header" and not self.content)
        self.loose = tag == "form"
        if attributes and not self.aside and tag not in ("html", "body") and tag not in CONTENT:
            for name, value in ATTRIBUTE.findall(attributes):
                name, value = name.lower(), value.strip("\"'").lower()
                self.aside = self.aside or name == "hidden" or (name == "aria-hidden" and value == "true")
                if name != "aria-hidden" and not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", value)):
                    self.loose = True
                    self.beside = self.beside or any(re.split(r"[^a-z]+", part)[0] in BESIDE for part in value.split())

    def end(self) -> None:
        self.length += self.own_length
        self.digest = hashed("\x00".join(self.parts))
        if self.parent:
            self.parent.parts.append(str(self.digest))
            self.parent.length += self.length
            self.parent.holds_content |= self.holds_content or self.tag in CONTENT
            self.parent.holds_main |= self.holds_main or self.tag == "main"


def settle_asides(elements: list[Element]) -> None:
    """Decides which loose elements are aside: all but those that hold most of the page's text, or of its article's if one is marked."""
    marked = any(e.tag in CONTENT and not e.aside for e in elements)
    held = {id(e): e.own_length if e.content or not marked else 0 for e in elements}
    wrapper: dict[int, Element] = {}  # by element: the outermost loose one within it that holds most
    for e in reversed(elements[1:]):
        if e.aside:
            continue
        up = id(e.parent)
        held[up] += held[id(e)]
        found = wrapper.get(id(e)) if not e.loose else e if e.holds_main or not e.beside else None
        if found and (up not in wrapper or held[id(found)] > held[id(wrapper[up])]):
            wrapper[up] = found
    e = elements[0]
    while (found := wrapper.get(id(e))) and 2 * held[id(found)] > held[id(e)]:
        found.loose, e = False, found
    for e in elements[1:]:
        e.aside = e.aside or e.loose or e.parent.aside


def parse(page: str | None) -> tuple[list[Element], list[tuple[int, str, Element]]]:
    """Elements of a page in the order they begin, and its text as ``(block, text, element)``."""
    root = Element("html", None, "")
    elements, texts, stack, block, at = [root], [], [root], 0, 0
    page, unended = page or "", Counter()

    def text(upto: int) -> None:
        if upto > at:
            words = html.unescape(page[at:upto])
            texts.append((block, words, stack[-1]))
            if words.strip():
                stack[-1].parts.append(" ".join(words.split()))
                stack[-1].own_length += len(stack[-1].parts[-1])

    def end() -> None:
        unended[stack[-1].tag] -= 1
        stack.pop().end()

    for found in MARKUP.finditer(page):
        text(found.start())
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            block += 1
        if found[2]:
            if unended[tag]:
                while stack[-1].tag != tag:
                    end()
                end()
            continue
        if tag == "br":
            texts.append((block, " ", stack[-1]))
        if tag in VOID or tag in ("html", "body"):
            continue
        ended = ENDS.get(tag, () if tag in INLINE else ("p",))
        for depth in range(len(stack) - 1, 0, -1) if any(unended[t] for t in ended) else ():
            if stack[depth].tag in ended:
                while len(stack) > depth:
                    end()
            elif stack[depth].tag in CONTAINERS:
                break
        element = Element(tag, stack[-1], found[4])
        elements.append(element)
        stack.append(element)
        unended[tag] += 1
    text(len(page))
    while stack:
        stack.pop().end()
    settle_asides(elements)
    return elements, texts


def countable(e: Element) -> bool:
    """Whether an element can belong to a template: blocks within or outside the article, never parts of a line."""
    return e.parent is not None and e.tag not in INLINE and (e.parent.content or not (e.content or e.holds_content))


def main_text(page: str | None, template: Collection[int] = (), common: Collection[int] = ()) -> str:
    """Text of the article: blocks in page order, one a line, without those of the site's template.

    ``template`` has the hashes of subtrees that recur on the host, ``common``
    those on most of its pages; only the latter are deleted when short or
    within the article. If the page marks its article, only that counts; else
    all that is left.
    """
    return text_of(*parse(page), template, common)


def text_of(elements: list[Element], texts: list[tuple[int, str, Element]], template: Collection[int] = (), common: Collection[int] = ()) -> str:
    marked = any(e.tag in CONTENT and not e.aside for e in elements)
    dropped: dict[int, bool] = {}
    for e in elements:
        own = e.aside or (countable(e) and e.digest in (common if e.content or e.length < SHORT else template))
        dropped[id(e)] = own or bool(e.parent and dropped[id(e.parent)])
    blocks: dict[int, list[str]] = {}
    for block, words, e in texts:
        if not dropped[id(e)] and (e.content or not marked):
            blocks.setdefault(block, []).append(words)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, host, page, subtree`` for the blocks of each page; ``page`` is the hash of its text and listed as well.

    Elements that aren't part of an article by their kind are left out whole, so neither they nor what lies within them are listed.
    """
    for batch in batches:
        rows = []
        for key, host, page in zip(*(batch.column(c).to_pylist() for c in ("key", "host", "html"))):
            elements, texts = parse(page)
            whole = hashed(text_of(elements, texts))
            found = {e.digest for e in elements[1:] if countable(e) and not e.aside and len(e.parts) > 1}
            rows += [(key, host, whole, digest) for digest in [whole, *found]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, (pa.int64(), pa.string(), pa.int64(), pa.int64()))], ["key", "host", "page", "subtree"])


def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("html", "template", "common"))
        texts = [main_text(page, set(template or ()), set(common or ())) for page, template, common in zip(*columns)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``, others ignored).

    ``text`` is empty for null and empty pages. Pages without a host in their
    URL count as pages of one host. Pages with the same text count once when subtrees
    are counted, so a page's own text is never taken for a template because
    the page is stored often; repeated rows give repeated results.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    # Pages are told apart by all they hold, since some may lack an id or share one.
    keyed = pages.select("page_id", "url", "html", host.alias("host"), F.xxhash64("page_id", "url", "html").alias("key"))
    found = keyed.select("key", "host", "html").mapInArrow(subtrees, "key long, host string, page long, subtree long")
    totals = found.where("page = subtree").select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    counts = found.where("page != subtree").select("host", "page", "subtree").distinct().groupBy("host", "subtree").agg(F.count("*").alias("on_pages"))
    recurring = counts.where(F.col("on_pages") >= MIN_PAGES).join(totals, "host").where(F.col("on_pages") >= F.col("pages") * MIN_SHARE)
    template = (
        found.select("key", "host", "subtree").join(recurring.select("host", "subtree", (F.col("on_pages") > F.col("pages") * MOST).alias("most")), ["host", "subtree"])
        .groupBy("host", "key")  # at most a page's elements
        .agg(F.collect_set("subtree").alias("template"), F.collect_set(F.when(F.col("most"), F.col("subtree"))).alias("common"))
    )
    joined = keyed.join(template, ["host", "key"], "left")
    return joined.select("page_id", "url", "html", "template", "common").mapInArrow(extracted, "page_id long, url string, text string")
