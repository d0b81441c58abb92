"""The main text of web pages, by template deduction over the pages of a host.

Pages of one host are filled into the same templates. Layout elements and blocks of text stand
for tokens; a token's occurrence vector says how often each page of the host has it. Tokens with
equal vectors form a class. A class that has a layout element is part of a template, and so is
the text in it: notices, adverts and labels that come with the layout. It is dropped, and what is
left are the template's slots. Each layout has classes of its own, so an error page among the
articles changes nothing for them.

The slots that hold the article are returned in page order: those in the elements named as
article or main, else all of the page, in both cases without parts that serve another purpose.

A vector is never built: the sum of a hash of (page, count) over the pages is equal for equal
vectors, and it adds up in the map-side aggregate. A host with very many pages is one row per
token and task.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import quoted
from tabflow.llm.hot_keys import join_dealt

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|noscript|iframe|template|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<rest>(?:[^\"'>]|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|(?P<text>[^<]+|<)",
    re.S | re.I,
)
NAMED = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold article text, and words in class, id or role that say the same.
ASIDE_TAGS = set("head nav aside footer form button select dialog menu object audio video canvas".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs"
    " sidebar footer masthead cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup login"
    " comment comments respond disqus replies related recommended share sharing social widget toolbar search complementary contentinfo".split()
)
# Words that may stand beside them in a name: "site-footer" is a footer, but "has-sidebar" is no sidebar.
PART_WORDS = set("site page top bottom left right primary secondary global area bar block box body container form inner item items links list section slot text unit wrap wrapper".split())
MAIN_NAMES = {"article", "main", "articlebody", "main-content", "maincontent"}
LIMIT = (1 << 61) - 1
SUPPORT = 3  # different pages that show what belongs to a template


def says_aside(name: str) -> bool:
    """Whether a whole class name, id or role names a part beside the article."""
    words = [w for w in re.split(r"[^a-z]+", name) if w]
    return any(w in ASIDE_WORDS for w in words) and all(w in ASIDE_WORDS or w in PART_WORDS for w in words)


class Element:
    """An open or closed element; ``outer`` is the outermost visible element named as main around it, or itself."""

    __slots__ = ("tag", "names", "parent", "aside", "main", "hidden", "outer", "path", "bare")

    def __init__(self, tag: str, names: str, parent: Element | None, aside: bool, main: bool):
        self.tag, self.names, self.parent, self.aside, self.main = tag, names, parent, aside, main
        self.hidden, self.outer, self.path, self.bare = False, None, 0, 0


def parse(page: str) -> tuple[list[Element], list[list[tuple[str, Element]]]]:
    """The elements of a page, parents first, and its blocks of text as pieces with their elements.

    Missing and surplus end tags are forgiven: a paragraph ends where the next one or its
    container ends, and an end tag without a start is dropped.
    """
    stack = [Element("", "", None, False, False)]
    elements, blocks, block = [stack[0]], [], []
    kinds: dict[str, tuple[bool, bool]] = {}
    for m in TOKENS.finditer(page):
        if m["text"] is not None:
            block.append((m["text"], stack[-1]))
        elif m["tag"]:
            tag = m["tag"].lower()
            if tag == "br":
                block.append((" ", stack[-1]))
            elif tag not in INLINE and block:
                blocks.append(block)
                block = []
            if m["end"]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
                if tag in INLINE or tag == "p":  # these never close a container around them
                    depth = depth if all(e.tag in INLINE or e.tag == "p" for e in stack[depth:]) else 0
                if depth:
                    del stack[depth:]
                continue
            if tag not in INLINE:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag not in INLINE), 0)
                if stack[depth].tag == "p" or tag == "li" == stack[depth].tag:
                    del stack[depth:]
            names = " ".join("".join(g) for g in NAMED.findall(m["rest"])).lower() if m["rest"] else ""
            if names not in kinds:
                whole = names.split()
                kinds[names] = any(map(says_aside, whole)), not MAIN_NAMES.isdisjoint(whole)
            named_aside, named_main = kinds[names]
            main = tag in ("article", "main") or named_main and tag not in INLINE and tag not in ("html", "body")
            aside = tag in ASIDE_TAGS or tag == "header" and not any(e.main for e in stack) or tag not in ("html", "body", "main") and named_aside
            element = Element(tag, names, stack[-1], aside, main)
            elements.append(element)
            if tag not in VOID and not (m["rest"].endswith("/") and tag not in INLINE):
                stack.append(element)
    if block:
        blocks.append(block)
    show_article(elements)
    return elements, blocks


def show_article(elements: list[Element]) -> None:
    """Set ``hidden`` and ``outer``. An article is never hidden with its surroundings unless the page shows another one."""

    def settle() -> None:
        for e in elements[1:]:
            e.hidden = e.aside or e.parent.hidden
            e.outer = None if e.hidden else e.parent.outer or (e if e.main else None)

    settle()
    mains = [e for e in elements if e.main]
    covered = [e for e in mains if e.hidden]
    shown = [e for e in mains if not e.hidden]
    if covered and (not shown or len(covered) == 1 and all(e.tag != "article" for e in shown)):
        for e in covered:
            while e is not None:
                e.aside, e = False, e.parent
        settle()


def visible_lines(blocks: list[list[tuple[str, Element]]]) -> Iterator[tuple[str, Element | None]]:
    """Each visible block of text, white space collapsed, with the main element around it."""
    for block in blocks:
        if pieces := [p for p in block if not p[1].hidden]:
            if line := " ".join("".join([text for text, _ in pieces]).split()):
                yield line, pieces[0][1].outer


def page_tokens(page: str) -> tuple[int, Counter, dict[int, int], int]:
    """The layout of a page, counts of its layout elements and texts by hash, the texts' lengths, and their sum.

    The layout is told by the places of the articles. What lies inside them is none of it. A layout element is a token by its place with
    names, where numbers count as equal, and one by its place without names.
    """
    elements, blocks = parse(page)
    counts: Counter = Counter()
    for e in elements[1:]:
        if e.hidden or e.tag in INLINE or e.tag == "p" or e.outer not in (None, e):
            continue
        names = re.sub(r"\d+", "0", e.names)
        e.path = xxhash.xxh64_intdigest(f"{e.parent.path} {e.tag} {names}") & LIMIT
        e.bare = xxhash.xxh64_intdigest(f"{e.parent.bare} {e.tag}") & LIMIT
        counts[False, e.path] += 1
        counts[False, e.bare] += 1
    layout = xxhash.xxh64_intdigest(str(sorted({e.bare for e in elements if e.outer is e}))) & LIMIT
    lengths, total = {}, 0
    for line, _ in visible_lines(blocks):
        key = xxhash.xxh64_intdigest(line) & LIMIT
        counts[True, key] += 1
        lengths[key] = len(line)
        total += len(line)
    return layout, counts, lengths, total


def main_lines(page: str, constant: Collection[int] = ()) -> list[str]:
    """The blocks of article text of a page, in page order, without the ``constant`` texts of its template.

    Several articles side by side are the main text if they hold most of the text; else they are teasers.
    """
    _, blocks = parse(page)
    lines = [(line, outer) for line, outer in visible_lines(blocks) if not constant or xxhash.xxh64_intdigest(line) & LIMIT not in constant]
    inside = [(line, outer) for line, outer in lines if outer is not None]
    size = lambda found: sum(len(line) for line, _ in found)
    if inside and (len({id(outer) for _, outer in inside}) == 1 or 2 * size(inside) > size(lines)):
        lines = inside
    return [text for line, _ in lines if (text := " ".join(html.unescape(line).split()))]


def host_of(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, "^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def template_texts(pages: DataFrame) -> DataFrame:
    """``(host, constant)``: hashes of the texts that belong to the templates of each host.

    ``pages`` has ``host`` and ``html``. A class counts from ``SUPPORT`` different pages on. One
    that holds half of its pages' text or more shows copies of an article, not a template.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple, list] = defaultdict(lambda: [0, 0, 0, 0, 0])
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                of_page = xxhash.xxh64_intdigest(page)
                layout, counts, lengths, total = page_tokens(page)
                for (text, key), count in counts.items():
                    s = sums[host, layout, text, key]
                    s[0] += 1
                    s[1] += (of_page ^ xxhash.xxh64_intdigest(str(count))) & 0xFFFFFFFF
                    s[2] |= 1 << of_page % 63
                    s[3] += count * lengths[key] if text else 0
                    s[4] += total
            rows = [(*k, *s) for k, s in sums.items()]
            kinds = pa.string(), pa.int64(), pa.bool_(), pa.int64(), *[pa.int64()] * 5
            columns = zip(*rows) if rows else [[] for _ in kinds]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

    names = ["host", "layout", "text", "token", "pages", "vector", "seen", "size", "page_size"]
    schema = "host string, layout long, text boolean, token long, pages long, vector long, seen long, size long, page_size long"
    found = pages.select("host", "html").mapInArrow(tokens, schema).groupBy("host", "layout", "text", "token").agg(
        *[F.sum(c).alias(c) for c in ("pages", "vector", "size", "page_size")], F.bit_or("seen").alias("seen")
    )
    same = Window.partitionBy("host", "layout", "pages", "vector")  # the tokens of one class
    classes = found.where(F.bit_count("seen") >= SUPPORT).select(
        "*", F.max(~F.col("text")).over(same).alias("framed"), F.sum("size").over(same).alias("shared")
    )
    constant = classes.where("text AND framed AND shared * 2 < page_size")
    return constant.groupBy("host").agg(F.collect_set("token").alias("constant"))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each page in ``text_col``.

    Character references are decoded, white space inside a block becomes one space, blocks are
    joined by a line feed in page order. Null and empty pages, and pages without text, give an
    empty text. Pages without a host form one group. Repeated pages stay. An existing column
    ``text_col`` is replaced. Pages are read whole, however long. The pages of a large host are
    dealt over many tasks.
    """
    hashable = [quoted(c) for c, kind in pages.dtypes if not any(k in kind for k in ("map<", "variant"))]
    keyed = pages.select(
        F.struct(*[quoted(c) for c in pages.columns if c != text_col]).alias("page"),
        host_of(quoted(url_col)).alias("host"),
        F.coalesce(quoted(html_col), F.lit("")).alias("html"),
        F.xxhash64(*hashable).alias("row_hash"),
    )
    sizes = keyed.groupBy("host").agg(F.count("*").alias("n"))

    @F.arrow_udf("string")
    def text_of(html_pages: pa.Array, constant: pa.Array) -> pa.Array:
        return pa.array(["\n".join(main_lines(h, set(c or ()))) for h, c in zip(html_pages.to_pylist(), constant.to_pylist())], pa.string())

    dealt = join_dealt(keyed, template_texts(keyed), ["host"], sizes, F.col("row_hash"), "left")
    return dealt.select("page.*", text_of("html", "constant").alias(text_col))
