"""The main text of web pages, by deducing the template that pages of a host share.

A page is a sequence of tokens: tags, told apart by the tags they stand in,
and pieces of text. How often a token occurs on each page of a host is its
occurrence vector. Tokens with equal vectors form a class. Classes nest as
their tags do: a text stands in the slot that its element makes. A class on
enough pages belongs to the template if it fills most of its slot's pages, or
if it is large, such as a box with a heading and a notice on part of the pages.
What else the slots hold is the pages' own content.

Of the slots, those for menus, headers, footers, sidebars, notices, adverts,
forms and comments are left out. Their tags tell, or their names if the
template has such a slot; a name on a few pages only is the author's own.

Vectors are never built: two sums over hashes of page and count identify
them, which Spark adds up before shuffling. Pages without text are no evidence
and count for no vector, and pages with equal main text count once, so that
copies of a page do not look like a template.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dedupkit.llm.texts import map_texts, stored
from dedupkit.sources.tables import table

MIN_PAGES = 3  # different pages that a token of a template stands on
MIN_SHARE = 0.01  # and their share of the host's pages
#: A class of so many tokens on so many pages, and this share of them, is template though most pages lack it.
LARGE_CLASS, LARGE_PAGES, LARGE_SHARE = 3, 10, 0.1
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>|<[!?][^>]*>|[^<]+|<", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that never hold main text, and words of which a class, id or role consists that says so.
SKIPPED = frozenset("head nav header footer aside form button iframe menu dialog object".split())
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement advertising banner sponsored promo nav navbar navigation menu breadcrumb breadcrumbs header footer sidebar aside "
    "notice cookie cookies consent alert popup modal newsletter subscribe share sharing social related comment comments disqus complementary contentinfo search".split()
)
#: Words that may stand beside them, as in "site-header".
BESIDE = frozenset("site area widget posts articles buttons left right container wrapper list".split())
#: Elements whose names say nothing about whether they hold main text.
UNNAMED = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
#: Names of articles that accompany the page's text; they count only on a page without other text.
REMARKS = frozenset("comment comments related teaser promo sponsored".split())
#: Elements that do not end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
_SPACE = re.compile(r"\s+")


def is_skipped_name(name: str) -> bool:
    words = set(re.findall(r"[a-z]+", name))
    return bool(words & SKIPPED_NAMES) and words <= SKIPPED_NAMES | BESIDE


def _number(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\n".join(parts).encode("utf-8", "replace")) - (1 << 63)


def _text_number(slot: int, text: str) -> int:
    return _number("text", str(slot), text)


PAGE = _number("page")


class Element(NamedTuple):
    """An element of a page: its place in the list of the one around it, the number of its path, and what is known from its tag and names.

    ``slot``: it is a token of the page. ``named``: its names say that it holds
    no main text. ``out``: its tag, or one around it, says so. The others tell
    whether it stands in an article, in one that is a remark, or in a main part.
    """

    around: int
    number: int
    slot: bool = False
    named: bool = False
    out: bool = False
    article: bool = False
    remark: bool = False
    main: bool = False


def read_page(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The elements of a page, the page itself first, and its blocks of text, each with the place of its element in that list.

    An unclosed element ends with its parent; a closing tag without an opening
    one is ignored. White space within a block becomes one space. Time and
    memory grow with the length of the page, however deep its elements nest.
    """
    elements, blocks, piece = [Element(0, PAGE)], [], []
    stack: list[tuple[str, int, int]] = []  # name, element, position of the innermost element here that is not inline
    opened: Counter[str] = Counter()

    def end_block() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(piece))).strip()
        if text:
            at = stack[-1][2] if stack else -1
            blocks.append((stack[at][1] if at >= 0 else 0, text))
        piece.clear()

    def close(at: int) -> None:
        opened.subtract(name for name, *_ in stack[at:])
        del stack[at:]

    for m in _TOKEN.finditer(page):
        name = (m[3] or "").lower()
        if not name:
            if m[0][0] != "<" or m[0] == "<":
                piece.append(m[0])
            continue
        if name == "br":
            piece.append(" ")
        if name not in INLINE:
            end_block()
        if m[2]:
            if opened[name] > 0:
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name))
            continue
        if name in CLOSES_ITSELF and stack and (at := stack[-1][2]) >= 0 and stack[at][0] == name:
            # A new paragraph or item ends an open one, and inline elements left open in it.
            close(at)
        names = {w for found in _NAMES.findall(m[4]) for w in "".join(found).lower().split()}
        skipped = [] if name in UNNAMED else sorted(n for n in names if is_skipped_name(n))
        around = stack[-1][1] if stack else 0
        outer = elements[around]
        remark = name == "article" and bool(names & REMARKS)
        elements.append(Element(
            around, _number("tag", str(outer.number), name, "?" if remark else "", *skipped), name not in INLINE or bool(skipped), bool(skipped),
            outer.out or (name in SKIPPED and not (name == "header" and outer.article)), outer.article or name == "article", outer.remark or remark, outer.main or name == "main",
        ))
        if name not in VOID and not m[4].rstrip().endswith("/"):
            stack.append((name, len(elements) - 1, (stack[-1][2] if stack else -1) if name in INLINE else len(stack)))
            opened[name] += 1
    end_block()
    return elements, blocks


def page_tokens(texts: list[bytes]) -> list:
    """Hash of each page's main text (NULL without), its distinct tokens, the slot each stands in and how often it occurs."""
    rows = []
    for text in texts:
        elements, blocks = read_page(text.decode("utf-8", "replace"))
        main = choose_text(elements, blocks)
        seen = {PAGE: [PAGE, 1]}
        texts_in = ((elements[at].number, t) for at, t in blocks)
        for token, slot in [*((e.number, e.number) for e in elements if e.slot), *((_text_number(slot, t), slot) for slot, t in texts_in)]:
            seen.setdefault(token, [slot, 0])[1] += 1
        rows.append((_number("main", main) if main else None, list(seen), [slot for slot, _ in seen.values()], [n for _, n in seen.values()]))
    return list(zip(*rows))


def host_of(url: str):
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def host_templates(pages: DataFrame, url: str = "url", body: str = "html", min_pages: int = MIN_PAGES) -> DataFrame:
    """``host`` and ``template``, the tokens of its template.

    Hosts with fewer than ``min_pages`` pages of different main text have none.
    """
    found = map_texts(pages.select(host_of(url).alias("host"), F.col(body).alias("text")), page_tokens, "page bigint, tokens array<bigint>, slots array<bigint>, counts array<bigint>", keep=["host"])
    once = found.where("page is not null").groupBy("host", "page").agg(F.min(F.struct("tokens", "slots", "counts")).alias("p"))
    each = once.select("host", "page", F.explode(F.arrays_zip("p.tokens", "p.slots", "p.counts")).alias("t")).select("host", "page", F.col("t.tokens").alias("token"), F.col("t.slots").alias("slot"), F.col("t.counts").alias("n"))
    half = lambda seed: F.sum(F.shiftrightunsigned(F.xxhash64(F.lit(seed), "page", "n"), 32))
    tokens = each.groupBy("host", "token").agg(half(1).alias("v1"), half(2).alias("v2"), F.count("*").alias("pages"), F.min("slot").alias("slot"))
    tokens = stored(tokens.where(F.col("pages") >= min_pages), "templates")
    hosts = tokens.where(F.col("token") == PAGE).select("host", F.col("pages").alias("all_pages"))
    tokens = tokens.join(hosts, "host").where(F.col("pages") >= MIN_SHARE * F.col("all_pages"))
    classes = tokens.groupBy("host", "v1", "v2").agg(F.count("*").alias("size"))
    slots = tokens.select("host", F.col("token").alias("slot"), F.col("pages").alias("slot_pages"))
    large = (F.col("size") >= LARGE_CLASS) & (F.col("pages") >= F.greatest(F.lit(LARGE_PAGES), LARGE_SHARE * F.col("all_pages")))
    template = tokens.join(classes, ["host", "v1", "v2"]).join(slots, ["host", "slot"]).where((2 * F.col("pages") > F.col("slot_pages")) | large)
    return template.groupBy("host").agg(F.collect_set("token").alias("template"))


def extract_text(pages: DataFrame, url: str = "url", body: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Append ``text``, the main text of each page: its blocks in order, with an empty line between them.

    A page without main text, or NULL, gets an empty text. If an article or a
    main part holds main text, only text in there counts. An input column named
    ``text`` is replaced.
    """
    joined = pages.withColumn("host of page", host_of(url)).join(host_templates(pages, url, body).toDF("host of page", "template of host"), "host of page", "left")

    def extract(texts: list[bytes], templates: list) -> list:
        return [[main_text(t.decode("utf-8", "replace"), frozenset(k or ())) for t, k in zip(texts, templates)]]

    return map_texts(joined, extract, "text string", body, pages.columns if keep is None else keep, also=["template of host"])


def choose_text(elements: list[Element], blocks: list[tuple[int, str]], template: frozenset[int] = frozenset()) -> str:
    """The blocks that are main text: in an article, else in a main part, else anywhere, and remarks if there is nothing else.

    Elements whose names say that they hold none are left out if they are slots
    of the template. Text of the template itself is left out only outside of
    articles: headings that all articles of a host share belong to them.
    """
    left_out: list[bool] = []
    for e in elements:
        left_out.append(e.out or (e.named and e.number in template) or (bool(left_out) and left_out[e.around]))
    own = [
        (e, t) for at, t in blocks
        if not left_out[at] and (((e := elements[at]).article and not e.remark) or _text_number(e.number, t) not in template)
    ]
    for group in ([(e, t) for e, t in own if not e.remark], own):
        for inside in ([t for e, t in group if e.article], [t for e, t in group if e.main], [t for _, t in group]):
            if inside:
                return "\n\n".join(inside)
    return ""


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """What the slots of the template hold, without those that are not main text."""
    return choose_text(*read_page(page), template)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each of ``pages``, with its length."""
    return extract_text(table(spark, data_dir, "pages"), keep=["page_id", "url"]).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
