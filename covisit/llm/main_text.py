"""Main text of web pages by site template removal.

Every page is read into a small element tree and its subtrees are hashed. Spark counts with how many
different contents of a host each subtree stands; one that recurs with many of them belongs to the
site's template and is deleted, as are elements that say themselves that they are menus, adverts and
the like. Copies of an article count once, whatever menus surround them. Plain paragraphs and headings
of an article stay even if other pages repeat them, and so does a subtree with most of a page's text.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.llm.storage import read_corpus, stored, unused_name

# Different contents of one host with which a subtree must stand to count as template, and their share of all.
MIN_PAGES = 5
MIN_SHARE = 0.02
# A page's longest blocks, which tell its content from others.
CONTENT_BLOCKS = 3

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp noframes".split())
DROPPED_TAGS = frozenset("nav aside footer form script style noscript iframe template svg button select "
                         "textarea input head title object canvas dialog menu".split())
DROPPED_NAMES = frozenset("ad ads adv advert adverts advertisement sponsor sponsored promo promotion banner "
                          "cookie cookies consent notice notices alert newsletter subscribe signup popup modal "
                          "nav navbar navigation menu breadcrumb breadcrumbs pagination pager "
                          "sidebar aside widget widgets related recommended share sharing social "
                          "footer comment comments respond disqus reply replies login search".split())
# Names that begin or end so describe a state of the page, as in no-sidebar or comments-open.
STATE_STARTS = frozenset("no not has with without is hide show".split())
STATE_ENDS = frozenset("open closed enabled disabled on off".split())
# Words behind the one that says what an element is, as in sidebar-left or comment-list.
LAYOUT_WORDS = frozenset("left right top bottom list box wrap wrapper container area section block bar inner outer "
                         "links items icons buttons slot unit main primary secondary".split())
COMMENT_NAMES = frozenset(("comment", "comments", "reply", "replies", "respond", "disqus"))
PAGE_HEADERS = frozenset("header masthead topbar".split())
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table "
                   "tbody td tfoot th thead tr ul".split())
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dd dt td th tr blockquote pre figcaption".split())
# An opening tag ends these open elements.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
        "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
                     r"|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^<>]*(?:>|\Z)", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _meanings(attributes: str) -> frozenset[str]:
    """The last telling word of every class, id and role; names of a state say nothing."""
    found = set()
    for match in _NAMES.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").split():
            words = [w.lower() for w in _PART.findall(name) if len(w) > 1]
            if len(words) > 1 and (words[0] in STATE_STARTS or words[-1] in STATE_ENDS):
                continue
            while len(words) > 1 and words[-1] in LAYOUT_WORDS:
                words.pop()
            found.update(words[-1:])
    return frozenset(found)


class Element:
    """One element: its tag, what its class, id and role say, and its children in order."""

    __slots__ = ("children", "holds_article", "names", "tag")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        self.names = _meanings(attributes) if attributes.strip() else frozenset()
        self.holds_article = False
        self.children: list[Element | str] = []


def parse(html: str) -> Element:
    """A forgiving reader: unclosed and stray tags are allowed anywhere."""
    root = Element("html")
    stack, at = [root], 0

    def close(tags, stop=()):
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                del stack[depth:]
                return
            if stack[depth].tag in stop:
                return

    while markup := _MARKUP.search(html, at):
        if markup.start() > at:
            stack[-1].children.append(html[at:markup.start()])
        at = markup.end()
        if not markup[2]:
            continue
        tag = markup[2].lower()
        if markup[1]:
            close((tag,))
            continue
        if tag in BLOCKS:
            close(("p",), stop=("div", "article", "section", "td", "li", "blockquote", "body"))
        if tag in ENDS:
            close(ENDS[tag], stop=("ul", "ol", "dl", "table", "select"))
        element = Element(tag, markup[3])
        stack[-1].children.append(element)
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and not markup[3].endswith("/"):
            stack.append(element)
    stack[-1].children.append(html[at:])
    _mark_article(root)
    return root


def _mark_article(root: Element) -> None:
    """Mark the elements around an article that would be dropped although it is longer than all that stays."""
    nodes, sizes, kept, lost_articles = [(root, -1, False, False, False)], [], 0, []
    for at, (element, _, in_article, lost, comment) in enumerate(nodes):  # grows on the way
        inside = in_article or element.tag in ("article", "main")
        sizes.append(sum(len(c.strip()) for c in element.children if isinstance(c, str)))
        kept += 0 if lost else sizes[at]
        parts = [c for c in element.children if isinstance(c, Element)]
        if lost and not comment and (element.tag in ("article", "main") or any(c.tag == "h1" for c in parts)):
            lost_articles.append(at)
        nodes += [(c, at, inside, lost or _says_boilerplate(c, inside),
                   comment or not c.names.isdisjoint(COMMENT_NAMES)) for c in parts]
    if not lost_articles:
        return
    for at in range(len(nodes) - 1, 0, -1):
        sizes[nodes[at][1]] += sizes[at]
    at = max(lost_articles, key=sizes.__getitem__)
    while at >= 0 and sizes[at] > kept:
        nodes[at][0].holds_article = True
        at = nodes[at][1]


def _says_boilerplate(element: Element, in_article: bool) -> bool:
    if element.holds_article:
        return False
    if element.tag in DROPPED_TAGS:
        return True
    if element.tag in ("html", "body", "main"):
        return False
    names = element.names
    if element.tag == "article":
        return not names.isdisjoint(("comment", "comments", "reply"))
    if not names.isdisjoint(DROPPED_NAMES):
        return True
    return not in_article and (element.tag == "header" or not names.isdisjoint(PAGE_HEADERS))


def _template_candidates(root: Element) -> dict[int, int]:
    """Hash of each subtree that may be template, by the element's identity.

    These are all subtrees with text but for the page's frame, an article's plain text blocks, and
    subtrees with most of the text outside links that the page's articles, or else the page, hold.
    """
    sizes: dict[int, int] = {}
    articles = 0
    found: dict[int, int] = {}
    done: dict[int, int] = {}
    # Depth first without recursion, as pages may nest deeply.
    stack: list[tuple[Element, bool, bool]] = [(root, False, False)]
    while stack:
        element, in_article, ready = stack.pop()
        if not ready:
            inside = in_article or element.tag in ("article", "main")
            stack.append((element, in_article, True))
            stack += [(c, inside, False) for c in element.children
                      if isinstance(c, Element) and not _says_boilerplate(c, inside)]
            continue
        digest, filled, size = xxhash.xxh64(element.tag), False, 0
        for child in element.children:
            part = " ".join(child.split()) if isinstance(child, str) else str(done.get(id(child), ""))
            filled |= bool(part)
            size += len(part) if isinstance(child, str) else sizes.get(id(child), 0)
            digest.update(part + "\0")
        sizes[id(element)] = 0 if element.tag == "a" else size
        if element.tag in ("article", "main") and not in_article:
            articles += size
        if filled:
            done[id(element)] = digest.intdigest() - (1 << 63)
            frame = element.tag in ("html", "body", "article", "main")
            if not frame and not (in_article and (element.tag in TEXT_BLOCKS or element.tag not in BLOCKS)):
                found[id(element)] = done[id(element)]
    most = (articles or sizes[id(root)]) / 2
    return {element: part for element, part in found.items() if sizes[element] <= most}


def _content(html: str) -> int:
    """Identity of a page's content, whatever short menus and adverts stand around it."""
    blocks = sorted(main_text(html).split("\n"), key=lambda b: (len(b), b))[-CONTENT_BLOCKS:]
    return xxhash.xxh64_intdigest("\n".join(blocks)) - (1 << 63)


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """Blocks of a page's article, one per line, without the subtrees in ``template``."""
    root = parse(html or "")
    hashed = _template_candidates(root) if template else {}

    def dropped(element, in_article):
        return _says_boilerplate(element, in_article) or hashed.get(id(element)) in template

    roots = _tops(root, dropped, "article") or _tops(root, dropped, "main") or [root]
    blocks, current = [], []

    def end_block():
        line = " ".join(unescape("".join(current)).split())
        current.clear()
        if line:
            blocks.append(line)

    for top in roots:
        stack: list[Element | str | None] = [top]
        while stack:
            node = stack.pop()
            if node is None:
                end_block()
            elif isinstance(node, str):
                current.append(node)
            elif node is top or not dropped(node, top is not root):
                if node.tag == "br":
                    current.append(" ")
                elif node.tag in BLOCKS:
                    end_block()
                    stack.append(None)
                stack += reversed(node.children)
        end_block()
    return "\n".join(blocks)


def _tops(root: Element, dropped, tag: str) -> list[Element]:
    """Outermost elements of ``tag`` that are not inside dropped ones, in page order."""
    found, stack = [], [root]
    while stack:
        element = stack.pop()
        if element.tag == tag:
            found.append(element)
        else:
            stack += [c for c in reversed(element.children) if isinstance(c, Element) and not dropped(c, False)]
    return found


def with_main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Add ``text``, the main text of ``html``, to every row of ``pages(url, html, ...)``.

    A page without html has an empty text. Pages without a url share one unnamed host.
    Repeated pages and contents keep their rows and count once for the template.
    """

    @F.pandas_udf("content bigint, parts array<bigint>")
    def subtrees(htmls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"content": [_content(h or "") for h in htmls],
                             "parts": [sorted(set(_template_candidates(parse(h or "")).values())) for h in htmls]})

    @F.pandas_udf("string")
    def text(htmls: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, frozenset(() if t is None else t))
                          for h, t in zip(htmls, templates, strict=True)], dtype=object)

    # Names that the caller's own columns don't have.
    host_name, page_name, template_name = (unused_name(pages, n) for n in ("_host", "_page", "_template"))
    host = F.coalesce(F.regexp_extract("url", "^[a-zA-Z]+://([^/?#]+)", 1), F.lit(""))
    page = F.unhex(F.md5(F.coalesce("html", F.lit("")).cast("binary")))
    parts = stored(pages.select(host.alias(host_name), page.alias(page_name), subtrees("html").alias("s"))
                   .select(host_name, page_name, "s.content", F.explode_outer("s.parts").alias("part")).distinct(), "subtrees")
    hosts = parts.groupBy(host_name).agg(F.count_distinct("content").alias("contents"))
    template = stored(parts.where("part IS NOT NULL").groupBy(host_name, "part").agg(F.count_distinct("content").alias("count"))
                      .where(F.col("count") >= min_pages).join(hosts, host_name)
                      .where(F.col("count") >= MIN_SHARE * F.col("contents")).select(host_name, "part"), "templates")
    by_page = stored(parts.join(template, [host_name, "part"]).groupBy(host_name, page_name)
                     .agg(F.collect_set("part").alias(template_name)), "page-templates")
    kept = [c for c in pages.columns if c != "text"]
    return (pages.select(*kept, host.alias(host_name), page.alias(page_name))
            .join(by_page, [host_name, page_name], "left").select(*kept, text("html", template_name).alias("text")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = with_main_text(read_corpus(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
