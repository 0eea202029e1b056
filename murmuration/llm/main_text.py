"""Main text of web pages from flat text blocks.

A page is read once as a row of text blocks.  Each block is described by its own
and its neighbours' numbers of words and shares of linked words.  A small decision
tree, trained on the labelled blocks below, tells text from menus, lists of links and
footers by these.  Two kinds of element are taken at their word: what an article
element holds is text down to its shortest line, and what a menu, form or sidebar holds
is not; so the tree decides where a page doesn't mark its article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Elements whose content is never text of the page.  Only script and style run to its end if not closed.
UNREAD = "noscript|template|title|textarea|select|svg|math|iframe|object|button|canvas|audio|video"
UNREAD_NAMES = set(UNREAD.split("|"))
TAGS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)(?=[\s/>])[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|<({UNREAD})(?=[\s/>])[^>]*(?<!/)>(?:[^<]++|<(?!/?\2[\s/>]))*+</\2\s*>"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-z][^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Parts of a page by element, and by words in its class, id and role.
ASIDE = set("nav header footer aside form dialog menu".split())
ARTICLE = set("article main".split())
ASIDE_NAMES = re.compile(
    r"\b(?:ads?|advert\w*|alert\w*|banner\w*|breadcrumb\w*|comment\w*|consent|contentinfo|cookie\w*|copyright|disclaimer|"
    r"disqus|footer|gdpr|legal|login|masthead|menu\w*|modal|nav\w*|newsletter\w*|notice\w*|notification\w*|pager|"
    r"pagination|popup|promo\w*|recommend\w*|related|replies|responses|search|share|sharing|sidebar\w*|signup|"
    r"social\w*|sponsor\w*|subscri\w*|teaser\w*|toolbar|topbar|trending|widget\w*)\b")
# Of these, the ones whose articles are not the page's own: comments, adverts, sidebars and lists of other pages.
OTHER_NAMES = re.compile(
    r"\b(?:ads?|advert\w*|comment\w*|disqus|promo\w*|recommend\w*|related|replies|responses|sponsor\w*|teaser\w*|trending|"
    r"widget\w*)\b|(?<![\w-])sidebar(?![\w-])")
# Names that say what else a page has, such as "has-sidebar".
LAYOUT_NAMES = re.compile(r"(?<![\w-])(?:has|with|no|without)-[\w-]+")
HEADER_NAMES = re.compile(r"\b(?:page-?header|site-?header|header)\b")
ARTICLE_NAMES = re.compile(r"\b(?:articlebody|article|entry-content|post-content|story-body|role=\W*main)\b")
IN_OTHER, IN_ASIDE, IN_PAGE, IN_ARTICLE = -2, -1, 0, 1  # in IN_OTHER no article can begin

# Labelled pages, each a row of blocks: words, share of linked words, main text or not.
LABELLED_PAGES = [
    [(2, 1, 0), (2, 1, 0), (1, 1, 0), (8, 0, 1), (52, 0, 1), (61, .04, 1), (7, 0, 1), (44, 0, 1), (6, .8, 0), (1, 1, 0)],
    [(1, 1, 0), (3, 1, 0), (4, .9, 0), (35, .03, 1), (28, 0, 1), (90, .1, 1), (4, .7, 0), (2, 1, 0), (5, 0, 0)],
    [(5, 1, 0), (3, 0, 0), (4, 1, 0), (2, 1, 0), (4, 0, 0), (3, 1, 0), (5, 1, 0)],
    [(14, .9, 0), (20, .85, 0), (11, 0, 1), (33, 0, 1), (12, 0, 1), (25, 0, 1), (16, .95, 0), (12, 1, 0)],
    [(140, 0, 1), (6, 1, 1), (115, 0, 1), (150, .02, 1), (8, .9, 0), (2, 1, 0)],
    [(1, 1, 0), (1, 1, 0), (4, 0, 1), (38, 0, 1), (5, 1, 1), (3, 0, 1), (1, 1, 0), (1, 1, 0), (4, 0, 0)],
    [(2, 1, 0), (3, 1, 0), (10, 0, 1), (24, 0, 1), (3, 0, 1), (19, .1, 1), (2, 0, 1), (2, 1, 0), (3, 1, 0), (6, .3, 0)],
    [(5, 0, 1), (3, 0, 1), (16, 0, 1), (2, 0, 1), (27, 0, 1)],
    [(1, 1, 0), (9, 0, 1), (6, 0, 1), (4, 0, 1), (7, 0, 1), (1, 1, 0)],
    [(2, 1, 0), (1, 1, 0), (3, 1, 0), (70, 0, 1), (85, 0, 1), (2, 1, 0), (2, 1, 0), (2, 1, 0)],
    [(3, 1, 0), (2, 1, 0), (14, 0, 1), (90, 0, 1), (13, 0, 1), (2, 1, 0), (2, 1, 0)],
    [(3, 1, 0), (1, 1, 0), (60, 0, 1), (7, 1, 1), (55, 0, 1), (3, 1, 0), (3, 1, 0)],
    [(12, 0, 1)], [(200, 0, 1)], [(3, 1, 0)], [(2, 0, 1)], [(6, 0, 1), (80, 0, 1)], [(30, .1, 1), (4, 0, 1)],
]

Block = tuple[str, int, int, int]


def _part(tag: str, attributes: str, around: int) -> int:
    """The part of the page that an element opens, or the one around it."""
    names = " ".join(re.findall(r"(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", attributes, re.I))
    names = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower().replace("_", "-")
    names = LAYOUT_NAMES.sub("", names)
    if around == IN_OTHER or around == IN_ARTICLE and (tag == "header" or HEADER_NAMES.search(names)):
        return around  # the latter is an article's own heading
    if tag in ASIDE and tag != "form" or OTHER_NAMES.search(names):
        return IN_OTHER
    if tag in ARTICLE:
        return IN_ARTICLE
    if tag == "form" or ASIDE_NAMES.search(names) or HEADER_NAMES.search(names):
        return IN_ASIDE
    return IN_ARTICLE if ARTICLE_NAMES.search(names) else around


def text_blocks(html: str) -> list[Block]:
    """(text, words, linked words, part of the page) of each block, in page order."""
    blocks: list[Block] = []
    pieces: list[str] = []
    open_tags: list[tuple[str, int, int]] = []  # name, part around it, blocks before it
    linked = at = 0
    in_link, part = False, IN_PAGE

    def close() -> None:
        nonlocal linked
        words = "".join(pieces).split()
        if words:
            blocks.append((" ".join(words), len(words), min(linked, len(words)), max(part, IN_ASIDE)))
        pieces.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text)
            pieces.append(text)
            linked += len(text.split()) if in_link else 0

    for match in TAGS.finditer(html):
        read(html[at:match.start()])
        at = match.end()
        ends, tag, attributes = match[3], (match[4] or "").lower(), match[5] or ""
        if not tag:
            continue
        if tag == "a":
            in_link = not ends
        if tag in INLINE:
            continue
        close()
        if tag in VOID or tag in ("html", "body", "head") or tag in UNREAD_NAMES and attributes.endswith("/"):
            continue
        if ends:
            places = [i for i, (name, *_) in enumerate(open_tags) if name == tag]
            if places:
                _, part, before = open_tags[places[-1]]
                if tag in UNREAD_NAMES:  # one that holds another of its kind
                    del blocks[before:]
                del open_tags[places[-1]:]
            continue
        if open_tags and (open_tags[-1][0] == "p" or open_tags[-1][0] == tag == "li"):  # closed by what follows
            part = open_tags.pop()[1]
        open_tags.append((tag, part, len(blocks)))
        part = part if tag in UNREAD_NAMES else _part(tag, attributes, part)
    read(html[at:])
    close()
    return blocks


def block_features(blocks: list[tuple[int, float]]) -> list[tuple[float, ...]]:
    """Words and link share of each block, the one before and the one after."""
    edge = (0, 0.0)
    return [(*block, *before, *after) for before, block, after in zip([edge, *blocks], blocks, [*blocks[1:], edge])]


def grow_tree(rows: list[tuple[tuple[float, ...], int]]) -> int | tuple:
    """A decision tree by least Gini impurity: a label, or (feature, limit, tree up to it, tree above)."""
    labels = [label for _, label in rows]
    if len(set(labels)) == 1:
        return labels[0]

    def impurity(part: list[int]) -> float:
        share = sum(part) / len(part)
        return len(part) * share * (1 - share)

    best = None
    for feature in range(len(rows[0][0])):
        values = sorted({x[feature] for x, _ in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            left, right = [y for x, y in rows if x[feature] <= limit], [y for x, y in rows if x[feature] > limit]
            score = impurity(left) + impurity(right)
            if best is None or score < best[0]:
                best = score, feature, limit
    if best is None:
        return int(2 * sum(labels) >= len(labels))
    _, feature, limit = best
    return (feature, limit, grow_tree([r for r in rows if r[0][feature] <= limit]),
            grow_tree([r for r in rows if r[0][feature] > limit]))


@lru_cache(maxsize=1)
def block_tree() -> int | tuple:
    return grow_tree([(x, block[2]) for page in LABELLED_PAGES for x, block in zip(block_features([b[:2] for b in page]), page)])


def is_main(tree: int | tuple, features: tuple[float, ...]) -> bool:
    while isinstance(tree, tuple):
        feature, limit, below, above = tree
        tree = below if features[feature] <= limit else above
    return bool(tree)


def main_text(html: str | None) -> str:
    """The main blocks joined by single spaces; empty if there are none.

    Where a page marks its article, all blocks in it are main text and no others.
    """
    blocks = text_blocks(html or "")
    article = [text for text, *_, part in blocks if part == IN_ARTICLE]
    if article:
        return " ".join(article)
    features = block_features([(words, linked / words) for _, words, linked, _ in blocks])
    return " ".join(block[0] for block, x in zip(blocks, features) if block[3] == IN_PAGE and is_main(block_tree(), x))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages``; a null page counts as empty."""
    schema = T.StructType([pages.schema["page_id"], pages.schema["url"],
                           T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())], names=schema.names)

    return pages.select("page_id", "url", "html").mapInArrow(extracted, schema)
