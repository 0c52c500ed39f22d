"""Main text of web pages, by removing what a site repeats.

Menus, notices and footers are the same markup on many pages of a site. Each element's
source is hashed, hashes are counted by host in Spark, and elements found on many
different pages of their host are deleted. Sites with few pages repeat too little to
tell, so elements that are boilerplate by their tag, role or class go as well. Prose
inside a marked article stays even if other pages quote it, and so does whatever is
around an article.
"""

from __future__ import annotations

import html as entities
import re
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.sources.storage import reliable_checkpoint

#: An element is a site's template from so many different pages on.
LEAST_PAGES = 5
#: Template hashes that are sent to all tasks at most; more are joined to the pages.
BROADCAST_HASHES = 200_000

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>", re.S
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is not markup; none of it is text of the page.
RAW = frozenset("script style title textarea template noscript iframe".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
PROSE = frozenset("article blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li main ol p pre table tbody td th thead tr ul".split())
# Start tags that close an open element of the named kinds.
CLOSES = {tag: ("p", "svg", "select") for tag in BLOCKS} | {"hr": ("p", "svg")} | {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
# An open element is not closed from beyond these.
SCOPES = frozenset("article body div foreignobject html main section table td th ul ol dl".split())
BOILERPLATE_TAGS = frozenset("nav aside footer form menu button dialog search head svg select".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies consent disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo related "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)


@dataclass
class Element:
    """An element: where its source starts and ends, and the element around it."""

    tag: str
    rest: str
    parent: int
    start: int
    end: int = 0
    in_article: bool = False
    in_svg: bool = False
    holds_article: bool = False

    def is_boilerplate(self) -> bool:
        if self.holds_article:
            return False
        if self.tag in BOILERPLATE_TAGS or (self.tag == "header" and not self.in_article):
            return True
        if not self.rest or self.tag in ("html", "body", "article", "main"):
            return False
        return any(self._tells(m[1].lower(), "".join(m.groups("")[1:]).lower()) for m in ATTRIBUTE.finditer(self.rest))

    def _tells(self, attribute: str, value: str) -> bool:
        """Whether an attribute names boilerplate.

        Inside an article, ids name its topics ("related-work") and so may classes of its prose
        and sections; there a name counts only if all of its words are boilerplate, and an id
        of prose or a section never does.
        """
        part = self.in_article and (self.tag in PROSE or self.tag == "section")
        if part and attribute == "id":
            return False
        names = [set(re.findall("[a-z]+", name)) for name in value.split()]
        if part or self.in_article and attribute == "id":
            return any(words and words <= BOILERPLATE_NAMES for words in names)
        return any(words & BOILERPLATE_NAMES for words in names)

    def is_comment(self) -> bool:
        """Whether an article is a reader's comment."""
        return any(re.search(r"\bcomments?\b", m[0], re.I) for m in ATTRIBUTE.finditer(self.rest))


def parse(html: str) -> tuple[list[Element], list[tuple[int, str | None]]]:
    """Elements in page order, and pieces of text with the element they are in; None marks a block's edge.

    Tags may be missing or misnested: a start tag closes what can't hold it, an end tag
    closes everything opened since its start tag, and what is left open ends with the page.
    Drawings and choice lists that are left open end at the next block or with their parent.
    """
    elements, pieces, open_now, at = [Element("", "", 0, 0)], [], [0], 0

    def close(depth: int, end: int) -> None:
        while len(open_now) > depth:
            elements[open_now.pop()].end = end

    while match := TOKEN.search(html, at):
        if match.start() > at:
            pieces.append((open_now[-1], html[at : match.start()]))
        at, tag = match.end(), (match["tag"] or "").lower()
        if tag in BLOCKS:
            pieces.append((open_now[-1], None))
        if not tag:
            continue
        if match["end"]:
            depth = next((i for i in range(len(open_now) - 1, 0, -1) if elements[open_now[i]].tag == tag), 0)
            if depth:
                close(depth, at)
            continue
        for depth in range(len(open_now) - 1, 0, -1):
            around = elements[open_now[depth]].tag
            if around in CLOSES.get(tag, ()):
                close(depth, match.start())
                break
            if around in SCOPES:
                break
        drawing = tag == "svg" or elements[open_now[-1]].in_svg
        if drawing and match["rest"].endswith("/"):
            continue
        if tag == "br":
            pieces.append((open_now[-1], " "))
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID:
            parent = elements[open_now[-1]]
            inside = parent.in_article or parent.tag in ("article", "main")
            elements.append(Element(tag, match["rest"], open_now[-1], match.start(), in_article=inside, in_svg=drawing))
            if tag == "main" or tag == "article" and not elements[-1].is_comment():
                for around in reversed(open_now):
                    if elements[around].holds_article:
                        break
                    elements[around].holds_article = True
            open_now.append(len(elements) - 1)
    if at < len(html):
        pieces.append((open_now[-1], html[at:]))
    close(0, len(html))
    return elements, pieces


def subtree_hashes(html: str, elements: list[Element]) -> list[int | None]:
    """Hash of each block element's source; None for elements that are never a site's template."""
    return [
        xxhash.xxh64_intdigest(html[e.start : e.end]) - (1 << 63)
        if e.tag in BLOCKS and e.tag not in ("html", "body", "main", "article") and not e.holds_article and not (e.in_article and e.tag in PROSE)
        else None
        for e in elements
    ]


def main_text(html: str, templates: set[int]) -> str:
    """The page's text without templates and boilerplate, blocks parted by an empty line.

    A form that holds over half of the text is around the page and stays.
    """
    elements, pieces = parse(html)
    sizes = [0] * len(elements)
    for owner, text in pieces:
        sizes[owner] += len((text or "").strip())
    for i in range(len(elements) - 1, 0, -1):
        sizes[elements[i].parent] += sizes[i]
    gone: list[bool] = []
    for element, hashed, size in zip(elements, subtree_hashes(html, elements), sizes):
        around_page = element.tag == "form" and 2 * size > sizes[0]
        gone.append(bool(gone) and gone[element.parent] or hashed in templates or (element.is_boilerplate() and not around_page))
    blocks, block = [], []
    for owner, text in (*pieces, (0, None)):
        if text is None:
            blocks.append(" ".join(entities.unescape("".join(block)).split()))
            block = []
        elif not gone[owner]:
            block.append(text)
    return "\n\n".join(filter(None, blocks))


def page_elements(pages: DataFrame, html_col: str, host_col: str, page_col: str) -> DataFrame:
    """Distinct hashes of the elements of each page that has a host, as ``host_col, page_col, _hash``."""

    @F.arrow_udf("array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        sources = (t.as_py() or "" for t in texts)
        found = ({h for h in subtree_hashes(s, parse(s)[0]) if h is not None} for s in sources)
        return pa.array((sorted(f) for f in found), pa.list_(pa.int64()))

    rows = pages.filter(f"{host_col} <> ''").select(host_col, page_col, hashes(F.col(html_col)).alias("hashes"))
    return rows.select(host_col, page_col, F.explode("hashes").alias("_hash")).distinct()


def extract(pages: DataFrame, html_col: str = "html", url_col: str = "url", text_col: str = "text") -> DataFrame:
    """``pages`` with ``text_col`` in place of ``html_col``: the whole main text, empty if there is none.

    Character references are decoded; white space within a block becomes one space. A null
    page is empty, a page without a url has no site, repeated rows stay. Equal pages of a
    host count as one when its templates are found.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))
    hosted = pages.withColumn("_host", host).withColumn("_page", F.xxhash64(html_col))
    elements = page_elements(hosted, html_col, "_host", "_page")
    often = elements.groupBy("_host", "_hash").agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST_PAGES)
    templates = reliable_checkpoint(often.select("_host", "_hash"))
    by_host: dict[str, set[int]] = {}
    if templates.count() <= BROADCAST_HASHES:
        for name, hashed in templates.collect():
            by_host.setdefault(name, set()).add(hashed)
        joined = hosted.withColumn("_templates", F.lit(None).cast("array<long>"))
    else:
        on_page = elements.join(templates, ["_host", "_hash"]).groupBy("_host", "_page").agg(F.collect_list("_hash").alias("_templates"))
        joined = hosted.join(on_page, ["_host", "_page"], "left")
    shared = pages.sparkSession.sparkContext.broadcast(by_host)

    @F.arrow_udf("string")
    def text(sources: pa.Array, hosts: pa.Array, known: pa.Array) -> pa.Array:
        rows = zip(sources.to_pylist(), hosts.to_pylist(), known.to_pylist())
        return pa.array((main_text(s or "", shared.value.get(h) or set(k or ())) for s, h, k in rows), pa.string())

    others = [c for c in pages.columns if c not in (html_col, text_col)]
    return joined.select(*others, text(F.col(html_col), F.col("_host"), F.col("_templates")).alias(text_col))
