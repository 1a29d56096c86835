"""The main text of web pages, from flat text blocks judged by a decision tree.

A page is cut at its block-level tags into a flat list of text blocks. Each
block is described by its word count and link density, by those of the blocks
before and after it, and by whether it lies inside an element marked as the
article or as page furniture. A furniture mark on an element around the whole
article, such as a form around the page, says nothing and is ignored. A decision tree trained on a small labelled
table of such descriptions tells article blocks from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from estatelens.session import ship_library

FEATURES = ["words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after",
            "in_article", "in_furniture"]

# Labelled blocks: the features in order, then 1 for article text and 0 for the rest. Drawn up by hand from the
# usual layouts of news, blog and shop pages.
LABELLED_BLOCKS = (
    # Pages that mark their article: everything in it counts, however short, unless it is furniture there.
    (8, 0.0, 0, 0.0, 45, 0.0, 1, 0, 1), (45, 0.0, 8, 0.0, 60, 0.1, 1, 0, 1), (60, 0.1, 45, 0.0, 1, 0.0, 1, 0, 1),
    (1, 0.0, 60, 0.1, 30, 0.0, 1, 0, 1), (30, 0.0, 1, 0.0, 2, 0.0, 1, 0, 1), (2, 0.0, 30, 0.0, 3, 1.0, 1, 0, 1),
    (4, 1.0, 30, 0.0, 25, 0.0, 1, 0, 1), (120, 0.05, 3, 0.0, 80, 0.0, 1, 0, 1), (3, 0.0, 1, 1.0, 2, 1.0, 1, 0, 1),
    (1, 0.0, 1, 0.0, 1, 0.0, 1, 0, 1), (15, 0.4, 20, 0.0, 40, 0.0, 1, 0, 1), (6, 0.5, 5, 0.0, 9, 0.0, 1, 0, 1),
    (6, 0.0, 45, 0.0, 60, 0.0, 1, 1, 0), (25, 0.0, 60, 0.0, 40, 0.0, 1, 1, 0), (2, 1.0, 30, 0.0, 2, 1.0, 1, 1, 0),
    (90, 0.0, 50, 0.0, 70, 0.0, 1, 1, 0), (12, 0.2, 9, 0.0, 33, 0.1, 1, 1, 0), (1, 0.0, 1, 0.0, 1, 0.0, 1, 1, 0),
    # Furniture: menus, adverts, notices, forms, side columns, footers and comments, long ones too.
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0), (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (2, 1.0, 1, 1.0, 9, 0.0, 0, 1, 0),
    (9, 0.0, 1, 1.0, 8, 0.0, 0, 1, 0), (40, 0.0, 2, 1.0, 8, 0.0, 0, 1, 0), (12, 0.0, 80, 0.0, 0, 0.0, 0, 1, 0),
    (55, 0.0, 30, 0.0, 48, 0.0, 0, 1, 0), (130, 0.0, 90, 0.0, 35, 0.0, 0, 1, 0), (22, 0.3, 70, 0.0, 4, 1.0, 0, 1, 0),
    (33, 0.1, 45, 0.0, 52, 0.0, 0, 1, 0), (5, 0.0, 60, 0.0, 7, 0.0, 0, 1, 0), (70, 0.0, 65, 0.0, 60, 0.0, 0, 1, 0),
    # Pages without such marks: long blocks with few links, and short ones between them.
    (45, 0.0, 7, 0.0, 60, 0.1, 0, 0, 1), (60, 0.1, 45, 0.0, 38, 0.0, 0, 0, 1), (38, 0.0, 60, 0.1, 20, 0.0, 0, 0, 1),
    (20, 0.0, 38, 0.0, 3, 1.0, 0, 0, 1), (90, 0.02, 2, 1.0, 75, 0.0, 0, 0, 1), (28, 0.15, 50, 0.0, 31, 0.0, 0, 0, 1),
    (5, 0.0, 45, 0.0, 52, 0.0, 0, 0, 1), (3, 0.0, 33, 0.0, 41, 0.1, 0, 0, 1), (8, 0.0, 29, 0.0, 64, 0.0, 0, 0, 1),
    (7, 0.0, 2, 1.0, 45, 0.0, 0, 0, 1), (9, 0.0, 1, 1.0, 70, 0.0, 0, 0, 1), (150, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 0, 0), (2, 1.0, 1, 1.0, 2, 1.0, 0, 0, 0), (3, 1.0, 2, 1.0, 7, 0.0, 0, 0, 0),
    (4, 0.8, 3, 1.0, 2, 1.0, 0, 0, 0), (25, 0.9, 3, 1.0, 30, 0.9, 0, 0, 0), (35, 0.8, 25, 0.9, 4, 1.0, 0, 0, 0),
    (4, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0), (6, 0.0, 40, 0.0, 0, 0.0, 0, 0, 0), (5, 0.0, 3, 1.0, 4, 0.0, 0, 0, 0),
    (3, 0.0, 4, 0.0, 5, 0.0, 0, 0, 0), (8, 0.2, 6, 0.0, 2, 1.0, 0, 0, 0), (20, 0.7, 60, 0.0, 18, 0.8, 0, 0, 0),
)

# Elements whose text never shows or is not text.
_UNSEEN = "script|style|noscript|template|textarea|title|iframe|svg|select|object"
_BLOCKS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary "
    "table tbody td tfoot th thead tr ul".split())
_VOID = frozenset(("br", "hr"))
# An open element of these kinds ends where the next one of the same kind starts.
_SELF_CLOSING = frozenset(("p", "li", "dd", "dt", "td", "th", "tr", "option"))
_FURNITURE_TAGS = frozenset("aside button dialog fieldset footer form head header menu nav".split())
_ARTICLE_TAGS = frozenset(("article", "main"))
_PAGE_TAGS = frozenset(("html", "body"))
# These never hold a page's article; a form, or an element that only its names mark as furniture, may.
_FIRM_TAGS = _FURNITURE_TAGS - {"form"}
# Words in class, id or role that mark page furniture and article bodies.
_FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies dialog "
    "disqus footer form header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "promotion recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
_ARTICLE_NAMES = frozenset("article content entry main post story".split())

# The inside of a tag. As in browsers, quotes only count after an equals sign; stray ones end nothing.
_ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/>]){_ATTRIBUTES}(?<=/)>"
    rf"|<({_UNSEEN})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>|<[!?][^>]*>", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[a-z0-9]+")


def _marks(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is marked as article and as furniture."""
    names: set[str] = set()
    if attributes:
        for match in _NAMES.finditer(attributes):
            names.update(_NAME_PARTS.findall((match[1] or match[2] or match[3] or "").lower()))
    return (tag in _ARTICLE_TAGS or not names.isdisjoint(_ARTICLE_NAMES),
            tag not in _PAGE_TAGS and (tag in _FURNITURE_TAGS or not names.isdisjoint(_FURNITURE_NAMES)))


def _around_article(elements: list[tuple[str, int, bool, bool]], words: list[int]) -> set[int]:
    """The elements around the article of a page that has it inside furniture; mostly none.

    ``elements`` are (tag, parent, article, furniture) with their own marks, and
    ``words`` counts the words directly in each; the first stands for the page.
    """
    # Words inside but for those of menus, footers and the like, and those of them in no furniture further in.
    every, clear = list(words), list(words)
    for i in range(len(elements) - 1, 0, -1):
        tag, parent, _, furniture = elements[i]
        every[parent] += 0 if tag in _FIRM_TAGS else every[i]
        clear[parent] += 0 if furniture else clear[i]
    inside, firmly = [False], [False]
    for tag, parent, _, furniture in elements[1:]:
        inside.append(furniture or inside[parent])
        firmly.append(tag in _FIRM_TAGS or firmly[parent])
    marked = [i for i, (tag, _, article, furniture) in enumerate(elements)
              if article and not furniture and not firmly[i] and tag not in _PAGE_TAGS and clear[i]]
    if not all(inside[i] for i in marked):
        return set()
    found = max(marked, key=clear.__getitem__, default=0)
    if clear[found] <= clear[0]:
        # No marked article: an element that holds nearly all of the page's text is its frame.
        frames = [i for i, (_, _, _, furniture) in enumerate(elements)
                  if furniture and not firmly[i] and 2 * every[i] > every[0]]
        found = max(frames, key=clear.__getitem__, default=0)
        if clear[found] <= 9 * clear[0]:
            return set()
    around = set()
    while found:
        around.add(found)
        found = elements[found][1]
    return around


def text_blocks(html: str) -> list[tuple[str, int, float, bool, bool]]:
    """(text, words, link density, in article, in furniture) of each block with text, in page order."""
    blocks: list[tuple[str, int, float, int]] = []
    elements = [("", 0, False, False)]
    opened = [0]
    parts: list[str] = []
    linked: list[str] = []
    in_link = False

    def close_block() -> None:
        words = unescape("".join(parts)).split()
        if words:
            in_links = len(unescape(" ".join(linked)).split())
            blocks.append((" ".join(words), len(words), min(1.0, in_links / len(words)), opened[-1]))
        parts.clear()
        linked.clear()

    at = 0
    html += ">"  # ends a tag that the page breaks off in, which then holds no text
    for match in _TOKEN.finditer(html):
        if match.start() > at:
            parts.append(html[at:match.start()])
            if in_link:
                linked.append(parts[-1])
        at = match.end()
        tag = (match[3] or "").lower()
        if tag == "a":
            in_link = not match[2]
        if tag not in _BLOCKS:
            continue
        close_block()
        if match[2]:
            for i in range(len(opened) - 1, -1, -1):
                if elements[opened[i]][0] == tag:
                    del opened[i:]
                    break
        elif tag not in _VOID:
            last = elements[opened[-1]][0]
            if last in _SELF_CLOSING and last in ("p", tag):
                opened.pop()
            elements.append((tag, opened[-1], *_marks(tag, match[4])))
            opened.append(len(elements) - 1)
    parts.append(html[at:-1])
    close_block()

    held = [0] * len(elements)
    for _, count, _, element in blocks:
        held[element] += count
    around = _around_article(elements, held)
    marks = [(False, False)]
    for i, (_, parent, article, furniture) in enumerate(elements[1:], 1):
        marks.append((article or marks[parent][0], furniture and i not in around or marks[parent][1]))
    return [(text, count, links, *marks[element]) for text, count, links, element in blocks]


def train_block_tree(spark: SparkSession, labelled=LABELLED_BLOCKS) -> tuple | float:
    """A decision tree as nested (feature, threshold, at most, above) tuples with labels as leaves."""
    rows = spark.createDataFrame([tuple(map(float, row)) for row in labelled],
                                 ", ".join(f"{name} double" for name in [*FEATURES, "label"]))
    model = DecisionTreeClassifier(maxDepth=6, seed=7).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))

    def branch(node) -> tuple | float:
        if node.subtreeDepth() == 0:
            return node.prediction()
        split = node.split()
        return split.featureIndex(), split.threshold(), branch(node.leftChild()), branch(node.rightChild())

    return branch(model._java_obj.rootNode())


def main_text(html: str | None, tree: tuple | float) -> str:
    """The article blocks of a page, joined by single spaces."""
    blocks = text_blocks(html or "")
    around = [(0, 0.0), *((words, links) for _, words, links, _, _ in blocks), (0, 0.0)]
    kept = []
    for i, (text, words, links, article, furniture) in enumerate(blocks):
        features = (words, links, *around[i], *around[i + 2], article, furniture)
        node = tree
        while isinstance(node, tuple):
            node = node[2] if features[node[0]] <= node[1] else node[3]
        if node == 1.0:
            kept.append(text)
    return " ".join(kept)


def extract_main_text(pages: DataFrame, tree: tuple | float) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html).

    A null or empty html gives an empty text, and an empty table an empty result.
    """
    ship_library(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, tree) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
