"""Main text of web pages.

A page's own structure says what is article and what is furniture: the text
inside ``article`` or ``main`` counts, or the whole body if a page has neither,
without elements whose name, role, class or id marks them as something else.
Classes and ids count as whole words: "sidebar" is one, "has-sidebar" is not.
Pages without an article are also compared with others of their host.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.common import cut_lineage, small

# An attribute as browsers read it: a stray quote is part of a name or an unquoted value.
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+"""
# Comments, elements whose content isn't markup, tags, and declarations.
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|textarea|title|template|noscript|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[\s/]++|{_ATTRIBUTE})*+)(?:>|\Z)
    |<[!?/][^>]*>""",
    re.S | re.I | re.X,
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo big br button cite code data del dfn em font i img ins kbd label mark q s samp select small span strike strong sub sup time tt u var wbr".split())
# Elements whose end tag may be left out, and which of them a new one ends.
_CELLS = {"p", "td", "th"}
_LEFT_OPEN = {"p": {"p"}, "li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "tr": {*_CELLS, "tr"}, "td": _CELLS, "th": _CELLS, "option": {"option"}}
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_ENDS_P = _HEADINGS | set("address article aside blockquote details dialog div dl fieldset figcaption figure footer form header hgroup hr main menu nav ol pre search section table ul".split())
_FURNITURE = set("nav menu header footer aside form button select fieldset dialog head".split())
_SPLIT = re.compile(_ATTRIBUTE)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(.*))""", re.I | re.S)
_MARK = r"""(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|notice|newsletter|navigation|nav|menu|breadcrumbs?|
    sidebar|footer|header|contentinfo|complementary|search|share|social|related|comments?|replies|disqus|popup|modal)"""
# Also names made of several marks, or of a mark and a word that says nothing else, such as "site-footer" or "comment-list".
# A post's comments are marked as well, but its header is part of the text.
_MARKED = re.compile(
    rf"""(?:(?:site|main|top|bottom|global|primary|secondary|sticky)[-_]+|(?:article|blog|entry|page|post|reader|story|user)[-_]+(?!header|banner|notice|search))?{_MARK}
    (?:[-_]*(?:{_MARK}|area|articles|bar|block|body|box|buttons?|bygoogle|container|content|dialog|form|icons?|inner|items?|links?|list|message|overlay|policy|posts|prompt|section|sign-?up|slot|subscribe|text|thread|toggle|unit|widget|wrap|wrapper|[0-9]+(?:x[0-9]+)?)(?![a-z]))*""",
    re.X,
)
# Fewest pages that can tell what a host repeats.
LEAST_PAGES = 8
_LANGUAGE = re.compile(r"""<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", re.I)


# How text counts: not at all, if there is no article, if the only articles are in or are marked elements, and always.
_DROPPED, _BODY, _SPARE, _ARTICLE = range(4)


def _marks(attributes: str) -> set[str]:
    """Words of class, id and role that mark an element as furniture."""
    if "=" not in attributes:
        return set()
    values = (m[1] or m[2] or m[3] or "" for x in _SPLIT.findall(attributes) if (m := _NAMES.fullmatch(x)))
    return {x for value in values for x in value.lower().split() if _MARKED.fullmatch(x)}


def _kind(name: str, marks: set[str], around: int) -> int:
    """How the text of an element counts that stands in one of kind ``around``."""
    if name == "main":
        return _ARTICLE
    if name == "article":
        return _SPARE if marks or around in (_DROPPED, _SPARE) else _ARTICLE
    if name in ("html", "body"):
        return around
    if around >= _SPARE:  # an article's own header and headings belong to it
        furniture = name not in _HEADINGS and (name in _FURNITURE - {"header"} or bool(marks - {"header"}))
    else:
        furniture = name in _FURNITURE or bool(marks)
    return _DROPPED if furniture else around


def _main_blocks(page: str) -> tuple[bool, list[tuple[str, str]]]:
    """Whether the page marks its article, and the blocks of its text, each with the
    names of the elements around it."""
    blocks: list[list[tuple[str, str]]] = [[], [], [], []]
    piece: list[str] = []
    piece_kind, place = _BODY, ""
    open_: list[tuple[str, int]] = [("", _BODY)]
    at = 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(piece)).split())
        piece.clear()
        if text:
            blocks[piece_kind].append((place, text))

    def add(text: str) -> None:
        """Text of a dropped element leaves the block around it as it is."""
        nonlocal piece_kind, place
        kind = open_[-1][1]
        if kind == _DROPPED or not text:
            return
        if kind != piece_kind:
            close_block()
            piece_kind = kind
        if not piece:
            place = " ".join(x for x, _ in open_)
        piece.append(text)

    for token in _TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        marks = _marks(token["rest"]) if token["rest"] else set()
        if name in _INLINE:
            if not marks and name not in _FURNITURE and open_[-1][0] != name:
                if name == "br":
                    add(" ")
                continue
        elif open_[-1][1] != _DROPPED:
            close_block()
        if token["end"]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == name), 0)
            if depth:
                del open_[depth:]
            continue
        ended = _LEFT_OPEN.get(name) or ({"p"} if name in _ENDS_P else set())
        depth = len(open_)
        while ended and open_[depth - 1][0] in _LEFT_OPEN:
            depth -= 1
            if open_[depth][0] in ended:
                del open_[depth:]
        if name not in _VOID and not token["rest"].endswith("/"):
            open_.append((name, _kind(name, marks, open_[-1][1])))
    add(page[at:])
    close_block()
    article = blocks[_ARTICLE] or blocks[_SPARE]
    return bool(article), article or blocks[_BODY]


def main_text(page: str) -> str:
    """The article's blocks, parted by an empty line."""
    return "\n\n".join(text for _, text in _main_blocks(page)[1])


_BLOCKS = pa.list_(pa.struct([("place", pa.string()), ("text", pa.string())]))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        pages = [x or "" for x in rows.column("html").to_pylist()]
        found = [_main_blocks(x) for x in pages]
        texts = ["\n\n".join(text for _, text in blocks) for _, blocks in found]
        loose = [None if article else [{"place": place, "text": text} for place, text in blocks] for article, blocks in found]
        declared = [m[1].lower() if (m := _LANGUAGE.search(x)) else None for x in pages]
        columns = [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()), pa.array(declared, pa.string()), pa.array(loose, _BLOCKS)]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "declared", "blocks"])


def _read(pages: DataFrame) -> DataFrame:
    schema = "page_id long, url string, text string, declared string, blocks array<struct<place: string, text: string>>"
    return pages.mapInArrow(_extract, schema).withColumn("host", F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)))


def repeated_blocks(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``host, repeated``: hashes of the blocks that stand at the same place on more
    than half of a host's different pages without an article element.

    A host has at most twice as many such blocks as its pages have on average, so
    the arrays stay short. Hosts with fewer than ``least_pages`` such pages are left
    out; so are pages without a host."""
    loose = _read(pages.where(~F.coalesce("html", F.lit("")).rlike(r"(?i)<(article|main)\b"))).where("host <> '' and size(blocks) > 0")
    rows = loose.select("host", F.xxhash64("blocks").alias("page"), F.array_distinct(F.transform("blocks", lambda x: F.xxhash64(x))).alias("keys"))
    totals = rows.groupBy("host").agg(F.count_distinct("page").alias("pages")).where(F.col("pages") >= least_pages)
    counts = rows.select("host", "page", F.explode("keys").alias("key")).groupBy("host", "key").agg(F.count_distinct("page").alias("n"))
    return counts.join(totals, "host").where("2 * n > pages").groupBy("host").agg(F.collect_list("key").alias("repeated"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by an empty line, in page order. On pages without
    an article, blocks that most such pages of the host have at the same place are
    furniture too, whatever their names (see :func:`repeated_blocks`).

    Returns page_id, url, text, n_chars (code points) and declared (the
    language in the markup, or null). A null or empty page has an empty text;
    repeated ids give a row each; other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    found = _read(rows).join(small(cut_lineage(repeated_blocks(rows))), "host", "left")
    own = F.filter("blocks", lambda x: ~F.array_contains("repeated", F.xxhash64(x)))
    text = F.when(F.col("blocks").isNotNull() & F.col("repeated").isNotNull(), F.array_join(F.transform(own, lambda x: x["text"]), "\n\n")).otherwise(F.col("text"))
    return found.select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"), "declared")
