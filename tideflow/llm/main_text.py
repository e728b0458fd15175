"""Main text of web pages, by block rules in two passes.

A page is cut into blocks at its block-level tags.  Elements that never hold the
article (menus, page headers and footers, sidebars, adverts, notices, forms,
scripts, reader comments) are left out, going by their tag, role, class or id.

The first pass looks at each block alone.  Many link characters mean boilerplate, long blocks with
many stop words are text, and the rest stay undecided.  If no block of a page has them, as in
a language that the list lacks, all blocks of some length with few links are text.  In the
second pass undecided blocks take the label of the nearest decided neighbour.

A page that marks its article says itself where the text is.  Inside it only several linked blocks in a row are
boilerplate, and an undecided block is text unless it stands between such rows.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.sources.tables import read_table

#: Frequent function words of English, French, German, Spanish, Italian, Portuguese, Dutch, Polish and Russian.
STOP_WORDS = frozenset(
    """
    a an and are as at be been but by for from had has have he her his i in is it its my no not of on or our
    she so that the their they this to was we were which who will with you your
    au aux ce cette dans des du elle est et il ils je la le les leur mais ne nous ou par pas pour que qui sa se
    ses son sont sur un une vous
    aber als am auch auf aus bei das dem den der die ein eine einen einer er es für hat ich im ist mit nach nicht
    oder sich sie sind und von war wie wir zu zum zur
    al como con de del el ella en esta este ha las lo los más no para pero por se sin sobre su sus una y
    al alla anche che ci come da dal dalla degli dei della delle di e ed gli i il le lo nel nella non più si sono un
    ao aos as com da das do dos em foi mais mas na nas nos não o os ou pela pelo são um uma à é
    aan dat de deze die door een en het hij ik is maar met naar niet of om ook op te uit van voor werd wordt zijn
    ale był była być co dla do i jak jest je już na nie o od po przez się są tak to w z za ze że
    а без был была были было в во все для до его ее за и из или к как когда на не но о об он она они от по при с со
    так то у что это я
    """.split()
)

#: Elements without running text, and elements around the article.
NO_TEXT = frozenset("button canvas datalist form head iframe math noscript object script select style svg template textarea".split())
AROUND = frozenset("aside dialog footer menu nav".split())
#: Words in a role, class or id that mark boilerplate.
MARKS = frozenset(
    """
    ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice notices
    popup promo related reply replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget
    """.split()
)
#: Words that may stand beside a mark in a name, as in comment-list; other words give the name another meaning, as in has-sidebar.
PARTS = frozenset(
    """
    area articles bar block body bottom box button buttons container content customer element footer form global group head header
    holder icons inner item items left line link links list main mobile navigation outer page panel placeholder popup posts
    primary reader readers right row secondary section site slot text thread title top unit user users wrap wrapper
    """.split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    """
    a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr
    """.split()
)

ARTICLE = ("article", "main")
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

#: Elements that a start tag closes if their own end tag is missing, up to the next element that holds such ones.
_BLOCKS = """
    address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hr main menu nav ol p pre section table ul
    """.split()
ENDED_BY = (
    dict.fromkeys(_BLOCKS, ("p", "head"))
    | {"li": ("p", "li")}
    | dict.fromkeys(("dt", "dd"), ("p", "dt", "dd"))
    | dict.fromkeys(("td", "th"), ("p", "td", "th"))
    | {"tr": ("p", "td", "th", "tr")}
    | dict.fromkeys(("thead", "tbody", "tfoot"), ("p", "td", "th", "tr", "thead", "tbody"))
)
HOLDERS = frozenset("article body button dl main menu object ol table ul".split())

#: Characters of a short and of a long block, share of stop words in running text, most link characters in a block.
SHORT, LONG, STOP_SHARE, LINK_SHARE = 70, 200, 0.3, 0.2
#: The same share inside a marked article, where only several such blocks in a row are left out.
LINK_SHARE_IN_ARTICLE = 0.9

#: Signs that say about as much as three letters.
_DENSE = re.compile("[\u2e80-\ud7ff\uf900-\ufaff]")
_WORD = re.compile(r"[^\W\d_]+")
#: Words of a name: runs of letters, with a new one at a capital after a small letter.
_PART = re.compile(r"[A-Z]*[a-z]+|[A-Z]+")


def names_boilerplate(name: str) -> bool:
    """Whether a class, id or role says that its element isn't part of the article."""
    words = [w.lower() for w in _PART.findall(name)]
    return not MARKS.isdisjoint(words) and (MARKS | PARTS).issuperset(words)


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    in_article: bool
    heading: bool

    def only_links(self) -> bool:
        return self.in_article and not self.heading and self.linked > LINK_SHARE_IN_ARTICLE * len(self.text)

    def label(self) -> bool | None:
        """True for text, False for boilerplate, None if undecided."""
        if self.linked > LINK_SHARE * len(self.text):
            return None if self.in_article else False
        if len(self.text) <= LONG:
            return None
        found = [w.lower() in STOP_WORDS for w in _WORD.findall(self.text)]
        return True if sum(found) >= STOP_SHARE * max(len(found), 1) else None

    def has_length(self) -> bool:
        return len(self.text) + 2 * len(_DENSE.findall(self.text)) >= SHORT


class Page(HTMLParser):
    """Collects the blocks of one page."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.linked = self.link = 0
        self.open: list[str] = []
        self.count: Counter[str] = Counter()  # of open elements by tag
        self.seen_article = False
        self.left_out: int | None = None  # number of the open element that is being left out
        self.feed(html)
        if self.rawdata.startswith("<!--"):  # what is left to parse is a comment without end
            self.rawdata = ""
        self.close()
        self.end_block()

    def in_article(self) -> bool:
        return any(self.count[tag] for tag in ARTICLE)

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(text, min(self.linked, len(text)), self.in_article(), any(self.count[tag] for tag in HEADINGS)))
        self.pieces, self.linked = [], 0

    def is_boilerplate(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in NO_TEXT or tag in AROUND or tag == "header" and not self.in_article():
            return True
        if tag in ("html", "body", "main"):
            return False
        named = dict(attrs)
        if "hidden" in named:
            return True
        # Headings have ids made of their words.  A page's first article is the text, whatever it is called.
        if tag in HEADINGS or tag in INLINE and self.in_article() or tag == "article" and not self.seen_article:
            return False
        return any(names_boilerplate(name) for n in ("role", "class", "id") for name in (named.get(n) or "").split())

    def close_from(self, at: int) -> None:
        """Close the open elements from number ``at`` on."""
        self.count.subtract(self.open[at:])
        del self.open[at:]
        if self.left_out is not None and at <= self.left_out:
            self.left_out = None

    def close_implied(self, tag: str) -> None:
        """Close the elements whose end tag may be missing before ``tag``."""
        ended = ENDED_BY.get(tag, ())
        if any(self.count[t] for t in ended):
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at] in ended:
                    self.close_from(at)
                elif self.open[at] in HOLDERS:
                    break

    def opened_at(self, tag: str) -> int | None:
        """The number of the open element that an end tag closes."""
        if self.count[tag]:
            for at in range(len(self.open) - 1, -1, -1):
                own, inside = self.open[at], self.left_out is not None and at >= self.left_out
                if own == tag:
                    return at
                if tag in INLINE and own not in INLINE and not inside:
                    break
                # Only its own end tag, or the page's, ends an article.
                if own in ARTICLE and not inside and tag not in (*ARTICLE, "body", "html"):
                    break
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.close_implied(tag)
        boilerplate = tag not in VOID and self.is_boilerplate(tag, attrs)
        # An article ends what was never closed before it.
        if self.left_out is not None and tag in (*ARTICLE, "body") and not boilerplate and not self.in_article():
            self.close_from(self.left_out)
        if self.left_out is None:
            if tag not in INLINE:
                self.end_block()
            self.seen_article |= tag == "article"
            if boilerplate:
                self.left_out = len(self.open)
            elif tag == "a":
                self.link = 1
        if tag not in VOID:
            self.open.append(tag)
            self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        at = self.opened_at(tag)
        if self.left_out is None or at is not None and at < self.left_out:
            if tag not in INLINE:
                self.end_block()
            if tag not in INLINE or tag == "a":
                self.link = 0
        if at is not None:
            self.close_from(at)

    def handle_data(self, data: str) -> None:
        if self.left_out is None:
            self.pieces.append(data)
            if self.link:
                self.linked += len(data)


def nearest_decided(labels: list[bool | None]) -> list[list[tuple[int, bool]]]:
    """For each block the distance and label of the closest decided blocks before and after it."""
    near: list[list[tuple[int, bool]]] = [[] for _ in labels]
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        last = None
        for i in order:
            if last is not None:
                near[i].append((abs(i - last), labels[last]))
            if labels[i] is not None:
                last = i
    return near


def main_text(html: str | None) -> str:
    """The text blocks of a page, in order, joined by single spaces."""
    blocks = Page(html or "").blocks
    labels = [b.label() for b in blocks]
    links = [False, *(b.only_links() for b in blocks), False]
    for i in range(len(blocks)):
        if links[i + 1] and (links[i] or links[i + 2]):
            labels[i] = False
    inside = [x if b.in_article else None for b, x in zip(blocks, labels)]
    for i, near in enumerate(nearest_decided(inside)):
        if blocks[i].in_article and labels[i] is None:
            labels[i] = len(near) < 2 or any(label for _, label in near)
    if True not in labels:
        labels = [True if x is None and b.has_length() else x for b, x in zip(blocks, labels)]
    near = nearest_decided(labels)
    # Of two equally near neighbours text decides.
    labels = [min(n, key=lambda d: (d[0], not d[1]))[1] if x is None and n else x for x, n in zip(labels, near)]
    return " ".join(b.text for b, label in zip(blocks, labels) if label)


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extract_text(html: Column) -> Column:
    """The main text of each page; null and empty pages, and pages without text, give an empty string."""
    return F.arrow_udf(_main_texts, "string")(html)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", extract_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
