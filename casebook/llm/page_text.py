"""Extracts the main text of web pages with boosted trees over DOM nodes.

Each element of a page, and each run of text between elements, gets features of
its subtree (text, links, marks), its hashed attribute tokens, its depth and its
siblings. Gradient-boosted trees give the probability that it belongs to the
main text. The labels of a page are
then chosen together: on the way from the root down to any element the text may
begin once and end once, so no choice contradicts one above or below it.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from html import escape
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.folds import sample_share

# Bounds of the model: pages learned from, trees, and their depth.
SAMPLE_PAGES = 300
# Tasks that compose pages to learn from.
LEARNING_TASKS = 12
TREES = 40
DEPTH = 5
PAGES_AT_ONCE = 200

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("head script style noscript template title svg math iframe object audio video canvas select textarea button".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# A start tag of the first kind ends an open element of the second kinds, unless a container lies between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("html body div article section main aside nav header footer form ul ol dl table blockquote".split())
# Text directly in one of these is a run of its own.
RUN_PARENTS = CONTAINERS | {"#"}
# Attributes whose words tell what an element is for.
NAMING = ("class", "id", "role", "itemprop", "aria-label")

TAG_GROUPS = (
    {"article", "main"}, {"section", "div"}, {"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "fieldset", "input", "label", "dialog"},
    {"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "dl", "li"}, {"a"},
)
# Attribute tokens are known by one of so many hashes, and count if so many learned pages have them.
TOKEN_HASHES = 4096
TOKEN_PAGES = 3
# Log odds from which the attributes of an element speak for or against main text.
LEANING = 1.0
# Short pages composed from each learned page, besides a whole one.
SHORT_PAGES = 3
# The tag of a run of text and inline elements that lies directly in a container.
RUN = "#run"
_WORD = re.compile(r"[^\W\d_]+")


@lru_cache(1 << 16)
def token_hashes(names: str) -> tuple[int, ...]:
    """Hashes of the words in an element's attributes."""
    return tuple({zlib.crc32(word.encode()) % TOKEN_HASHES for word in _WORD.findall(names.lower())})


class Page:
    """Elements of a page in document order, with their pieces of text."""

    def __init__(self):
        self.tags, self.parents, self.tokens = ["#"], [0], [()]
        self.texts: list[tuple[int, str | None]] = []  # element and text; None where a block begins or ends


class _Reader(HTMLParser):
    """Builds a :class:`Page` from any markup, closing what the page leaves open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page, self.open = Page(), [0]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        page = self.page
        if tag not in INLINE:
            self._end_run()
            page.texts.append((self.open[-1], None))
            self._close(CLOSES.get(tag, set()) | {"p"})
        else:
            self._begin_run()
            if tag == "br":
                page.texts.append((self.open[-1], " "))
        self._add(tag, token_hashes(" ".join(v for k, v in attrs if v and k in NAMING)))
        if tag not in VOID:
            self.open.append(len(page.tags) - 1)

    def _add(self, tag: str, tokens: tuple[int, ...] = ()) -> None:
        self.page.tags.append(tag)
        self.page.parents.append(self.open[-1])
        self.page.tokens.append(tokens)

    def _begin_run(self) -> None:
        if self.page.tags[self.open[-1]] in RUN_PARENTS:
            self._add(RUN)
            self.open.append(len(self.page.tags) - 1)

    def _end_run(self) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.page.tags[self.open[i]]
            if tag == RUN:
                del self.open[i:]
            if tag not in INLINE:
                return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def _close(self, tags: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.page.tags[self.open[i]]
            if tag in tags:
                del self.open[i:]
                return
            if tag in CONTAINERS:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_run()
            self.page.texts.append((self.open[-1], None))
        for i in range(len(self.open) - 1, 0, -1):
            if self.page.tags[self.open[i]] == tag:
                del self.open[i:]
                return
            if tag in INLINE and self.page.tags[self.open[i]] in RUN_PARENTS | {RUN}:
                return

    def handle_data(self, data: str) -> None:
        if data and not data.isspace():
            self._begin_run()
        self.page.texts.append((self.open[-1], data))


def read_page(html: str | None) -> Page:
    """Parse a page; null gives a page without elements."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    return reader.page


def node_features(page: Page, leaning: np.ndarray) -> np.ndarray:
    """One row of features for each element; ``leaning`` tells how far each token hash speaks for main text."""
    n = len(page.tags)
    parents = page.parents
    size, links, marks, inner = np.zeros((4, n))
    silent, link, depth = [False] * n, [False] * n, [0] * n
    for i in range(1, n):
        silent[i] = silent[parents[i]] or page.tags[i] in SILENT
        link[i] = link[parents[i]] or page.tags[i] == "a"
        depth[i] = depth[parents[i]] + 1
    begins = np.full(n, -1.0)
    upto = 0
    for i, text in page.texts:
        if text and not silent[i]:
            length = len(text)
            if begins[i] < 0:
                begins[i] = upto
            upto += length
            size[i] += length
            links[i] += length * link[i]
            marks[i] += text.count(".") + text.count(",")
    for i in range(n - 1, 0, -1):
        p = parents[i]
        size[p] += size[i]
        links[p] += links[i]
        marks[p] += marks[i]
        inner[p] += inner[i] + 1
        if begins[i] >= 0 and (begins[p] < 0 or begins[i] < begins[p]):
            begins[p] = begins[i]
    siblings, place = np.zeros((2, n))
    named, least, most = np.zeros((3, n))
    groups = np.zeros((n, len(TAG_GROUPS)))
    above = np.zeros((n, len(TAG_GROUPS)))
    for i in range(1, n):
        p = parents[i]
        place[i] = siblings[p]
        siblings[p] += 1
        for token in page.tokens[i]:
            named[i] += leaning[token]
        least[i], most[i] = min(named[i], least[p]), max(named[i], most[p])
        groups[i] = [page.tags[i] in g for g in TAG_GROUPS]
        above[i] = np.maximum(groups[i], above[p])
    up = np.array(parents)
    own = np.stack(
        [
            np.log1p(size), links / np.maximum(size, 1), marks / np.maximum(size, 1), size / (inner + 1), np.log1p(inner), size / max(upto, 1),
            size / np.maximum(size[up], 1), begins / max(upto, 1), depth, place, siblings[up], silent, named > LEANING, named < -LEANING, most > LEANING, least < -LEANING,
            np.log1p(size[up]), links[up] / np.maximum(size[up], 1), inner[up], [tag == RUN for tag in page.tags],
        ],
        axis=1,
    )
    return np.concatenate([own, groups, above, groups[up]], axis=1)


class Trees(NamedTuple):
    """Nodes of all trees in one run of arrays; a leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    leaning: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """The probability of main text for each row."""
        at = np.tile(self.roots, (len(features), 1))
        rows = np.arange(len(features))[:, None]
        for _ in range(DEPTH):
            at = self.children[at, (features[rows, self.feature[at]] > self.threshold[at]).astype(int)]
        return 1 / (1 + np.exp(-2 * self.value[at].sum(axis=1)))


def main_elements(page: Page, chance: np.ndarray) -> np.ndarray:
    """Which elements belong to the main text, given each one's probability.

    An element is before, in or after the main text on the way down from the
    root. The likeliest labelling that never goes back is found from the leaves up.
    """
    yes, no = np.log(np.clip(chance, 1e-4, 1)), np.log(np.clip(1 - chance, 1e-4, 1))
    if set(page.tags) <= {"#", RUN}:  # text without any element
        return np.ones(len(chance), bool)
    best = np.stack([no, yes, no], axis=1)  # before, in, after
    n = len(chance)
    for i in range(n - 1, 0, -1):
        before, within, after = best[i]
        best[page.parents[i]] += max(before, within), max(within, after), after
    state = np.zeros(n, int)
    for i in range(1, n):
        above = state[page.parents[i]]
        state[i] = 2 if above == 2 else above + int(best[i, above + 1] > best[i, above])
    return state == 1


def join_text(page: Page, chosen: np.ndarray) -> str:
    """The text of the chosen elements: blocks in page order, an empty line between them."""
    blocks, block = [], []
    silent = [False] * len(page.tags)
    for i in range(1, len(page.tags)):
        silent[i] = silent[page.parents[i]] or page.tags[i] in SILENT
    for i, text in [*page.texts, (0, None)]:
        if text is None:
            if words := "".join(block).split():
                blocks.append(" ".join(words))
            block = []
        elif chosen[i] and not silent[i]:
            block.append(text)
    return "\n\n".join(blocks)


# Names that the pages to learn from give to the element of the main text, and to those of other text.
MAIN_NAMES = "content main-content post-body entry story articleBody article text inhalt beitrag artikel contenu texte contenido articulo".split()
OTHER_NAMES = (
    "menu navigation topbar navbar header top kopf entete cabecera footer bottom fuss pied pie sidebar rail leiste seitenleiste barre lateral ad ads advert sponsored banner"
    " promo werbung anzeige publicite publicidad notice hinweis avis aviso cookie-consent newsletter related more share social login search"
).split()
COMMENT_NAMES = "comments comment-list feedback replies responses discussion kommentare commentaires comentarios".split()
MAIN_TAGS = ("article", "article", "main", "div", "div", "div", "section")
OTHER_TAGS = ("nav", "header", "footer", "aside", "form", "div", "div", "div", "div", "section")


def _layout(pick: random.Random, tags: Sequence[str], names: Sequence[str]) -> str:
    """An element with a telling name, with an invented one, or with none."""
    kind, tag = pick.random(), pick.choice(tags)
    if kind < 0.35 and tag not in ("div", "section"):
        return tag
    name = pick.choice(names) if kind < 0.7 else "".join(pick.choices("abcdefghijklmnoprstuvwz", k=pick.randint(2, 9)))
    return f"{tag} {pick.choice(['class', 'class', 'id'])}={name}"


def _element(layout: str, inside: str) -> str:
    tag = layout.split()[0]
    return f"<{layout}>{inside}</{tag}>"


def compose_page(texts: list[str], seed: int, short: bool = False) -> tuple[str, str]:
    """Set ``texts`` in one of many layouts to learn from; returns the page and the main part's mark.

    Most texts make the main part, whose elements carry the mark as an attribute
    ``data-main``; pieces of some fill the parts around and within it, so that
    these don't differ by their wording.
    """
    pick = random.Random(seed)
    long = [text for text in texts if text.count(" ") > 3] or texts or [""]
    spare, own = pick.choices(long, k=3) + pick.choices(texts or [""], k=1), texts[3:] or texts or [""]
    if short:
        own = [" ".join(text.split()[: pick.randint(8, 60)]) for text in own[: pick.randint(1, 5)]]

    def other() -> str:
        words = pick.choice(spare).split() or ["more"]
        kind = pick.random()
        if kind < 0.4:
            return "<ul>" + "".join(f"<li><a href=/{i}>{escape(' '.join(words[i : i + 2]))}</a></li>" for i in range(pick.randint(2, 9))) + "</ul>"
        some = escape(" ".join(words[: pick.randint(3, 60)]))
        return some if kind < 0.6 else f"<p>{pick.choice(['', '<b>'])}{some}</p>" * pick.randint(1, 4)

    def comments() -> str:
        said = [" ".join(pick.choice(spare).split()[: pick.randint(2, 40)]) or "yes" for _ in range(pick.randint(1, 6))]
        tag = pick.choice(["p", "div", "li"])
        return "".join(f"<{tag}>{pick.choice(['', '<b>reader</b> ', '<a href=/u>reader</a>: '])}{escape(text)}</{tag}>" for text in said)

    def titled(inside: str) -> str:
        title = " ".join(pick.choice(spare).split()[: pick.randint(1, 4)])
        return f"<h{(n := pick.randint(2, 4))}>{escape(title)}</h{n}>{inside}" if pick.random() < 0.4 else inside

    def aside(of_readers: float = 0.4) -> str:
        if pick.random() < of_readers:
            return _element(_layout(pick, ("div", "section"), COMMENT_NAMES), titled(comments()))
        return _element(_layout(pick, OTHER_TAGS, OTHER_NAMES), titled(other()))

    parts = [f"<h1 data-main>{escape(' '.join(own[0].split()[:12]))}</h1>"] if pick.random() < 0.8 else []
    loose = pick.random() < 0.15
    for text in own:
        tag = pick.choice(["p", "p", "p", "p", "h2", "blockquote", "li"])
        bold = pick.choice(["", "<b data-main>"])
        # Some pages keep their text directly in the main element, with breaks between the blocks.
        parts.append(f"{escape(text)}<hr data-main>" if loose else f"<{tag} data-main>{bold}{escape(text)}</{tag}>")
        if pick.random() < 0.06:
            parts.append(aside())
    if pick.random() < 0.3:
        parts.append(aside())
    before = [aside(0) for _ in range(pick.randint(0, 3))]
    after = [aside(0) for _ in range(pick.randint(0, 3))]
    if pick.random() < 0.35:
        after.insert(0, aside(1))
    main = _element(_layout(pick, MAIN_TAGS, MAIN_NAMES) + " data-main", "".join(parts))
    page = "".join([*before, main, *after])
    return f"<html><head><title>{escape(own[0][:60])}</title></head><body>{page if pick.random() < 0.6 else f'<div class=page>{page}</div>'}</body></html>", "data-main"


class _MarkedReader(_Reader):
    """Also notes which elements carry an attribute; runs of text are like the element that holds them."""

    def __init__(self, mark: str):
        super().__init__()
        self.mark, self.marked = mark, [False]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.now = any(k == self.mark for k, _ in attrs)
        super().handle_starttag(tag, attrs)

    def _add(self, tag: str, tokens: tuple[int, ...] = ()) -> None:
        super()._add(tag, tokens)
        self.marked.append(self.marked[self.page.parents[-1]] if tag == RUN else self.now)


def _composed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Page, list[bool]]]:
    """Pages composed from the texts of given pages, and which of their elements belong to the main text."""
    for batch in batches:
        for seed, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            source = read_page(html)
            texts = [t for t in join_text(source, np.ones(len(source.tags), bool)).split("\n\n") if t]
            for i in range(1 + SHORT_PAGES):
                composed, mark = compose_page(texts, seed + i, short=i > 0)
                reader = _MarkedReader(mark)
                reader.feed(composed)
                reader.close()
                yield reader.page, reader.marked


def _token_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each token hash of each composed page, and whether its element belongs to the main text."""
    for page, marked in _composed(batches):
        found = sorted({(token, label) for tokens, label in zip(page.tokens, marked) for token in tokens})
        columns = [pa.array([t for t, _ in found], pa.int32()), pa.array([label for _, label in found], pa.bool_())]
        yield pa.RecordBatch.from_arrays(columns, ["token", "main"])


def _examples(leaning: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Features and labels of all elements of composed pages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page, marked in _composed(batches):
            columns = [pa.array(node_features(page, leaning).tolist(), pa.list_(pa.float64())), pa.array(np.array(marked, float))]
            yield pa.RecordBatch.from_arrays(columns, ["features", "label"])

    return run


def fit_main_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> Trees | None:
    """Learn which elements hold the main text.

    About ``sample_pages`` distinct pages, chosen by a hash of their content,
    lend their texts. These are set anew in many layouts, where the place of the main text
    is known. Without pages there is nothing to learn, and None is returned.
    """
    usable = pages.select(F.xxhash64("html").alias("seed"), "html").filter(F.length("html") > 0)
    rows = usable.select("seed").distinct().count()
    sample = usable.filter(sample_share(F.lit(float(max(rows, 1))), sample_pages, F.col("html"))).dropDuplicates(["seed"])
    spread = sample.repartition(LEARNING_TASKS, "seed").sortWithinPartitions("seed")
    leaning = np.zeros(TOKEN_HASHES)
    tokens = spread.mapInArrow(_token_labels, "token int, main boolean").groupBy("token")
    for token, pages_for, pages_against in tokens.agg(F.count_if("main"), F.count_if(~F.col("main"))).collect():
        if pages_for + pages_against >= TOKEN_PAGES:
            leaning[token] = np.log((pages_for + 0.5) / (pages_against + 0.5))
    examples = spread.mapInArrow(_examples(leaning), "features array<double>, label double")
    # Every task that learns stores its own statistics for each level of each tree. The sample's size is
    # bounded, whatever the number of pages, so one task can learn from it. Sorted, as splits depend on the order.
    examples = examples.repartition(1).sortWithinPartitions("features", "label").persist()
    if not rows or examples.select("label").distinct().count() < 2:
        examples.unpersist()
        return None
    learner = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1, maxBins=32)
    model = learner.fit(examples.select(array_to_vector("features").alias("features"), "label"))
    examples.unpersist()
    roots, nodes = [], []

    def add(node, weight: float) -> int:
        at = len(nodes)
        nodes.append([0, 0.0, at, at, weight * node.prediction()])
        if node.subtreeDepth():
            split = node.split()
            nodes[at][:2] = split.featureIndex(), split.threshold()
            nodes[at][2:4] = add(node.leftChild(), weight), add(node.rightChild(), weight)
        return at

    for tree, weight in zip(model.trees, model.treeWeights):
        roots.append(add(tree._java_obj.rootNode(), weight))
    feature, threshold, left, right, value = zip(*nodes)
    return Trees(np.array(roots), np.array(feature), np.array(threshold), np.array([left, right]).T, np.array(value), leaning)


def _main_text(page: Page, chance: np.ndarray, filled: np.ndarray) -> str:
    """The main text of a page; ``filled`` marks the elements with text."""
    found = join_text(page, main_elements(page, chance))
    if found or not filled[1:].any():
        return found
    # A page with text has a main text: measure all elements by the likeliest one.
    odds = chance / (1 - chance)
    odds *= 2 / odds[1:][filled[1:]].max()
    return join_text(page, main_elements(page, odds / (1 + odds)))


def extract_main_text(pages: DataFrame, trees: Trees | None) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text, of every page.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by an empty line. Null pages and pages
    without text have an empty text. Repeated pages each get their own row.
    """
    rows = pages.select("page_id", "url", "html")
    kind = rows.schema["page_id"].dataType.simpleString()
    if trees is None:
        return rows.select("page_id", "url", F.lit("").alias("text"))
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), PAGES_AT_ONCE):
                some = batch.slice(first, PAGES_AT_ONCE)
                read = [read_page(html) for html in some.column(2).to_pylist()]
                features = np.concatenate([node_features(page, shared.value.leaning) for page in read])
                ends = np.cumsum([len(page.tags) for page in read])[:-1]
                each = zip(read, np.split(shared.value.probability(features), ends), np.split(features[:, 0] > 0, ends))
                texts = [_main_text(*page) for page in each]
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return rows.mapInArrow(extract, f"page_id {kind}, url string, text string")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    texts = extract_main_text(pages, fit_main_text(pages))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
