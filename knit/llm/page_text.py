"""The main text of web pages, chosen by gradient-boosted trees over DOM nodes.

Each block element is described by its own tag and attribute tokens, its depth,
the density of text, links and label words (as of adverts or comments) in its
subtree, and how it compares with its siblings.  Trees score how likely it is part of the article.  The choice is made
for the whole page at once: a kept node needs a kept parent, and among all
choices of that kind the most likely one is taken.

The trees are fitted on pages made from templates, in which every part is known;
they take a moment to fit and are sent to the executors.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knit.llm.textbytes import blocks
from knit.sources.tables import read_table

#: Elements that start a block of text of their own.
BLOCKS = frozenset(
    "html body article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is never text of the page.  ``RAW`` ones hold no tags: only their own end tag ends them.
RAW = frozenset("title script style noscript textarea iframe".split())
HIDDEN = RAW | frozenset("head template select button svg object".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: What an opening tag ends if it is still open.
ENDS = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th")}

#: Tags and words of class, id and role attributes, in groups of like meaning.
MEANINGS = {
    "article": "article main content post entry story body text page prose",
    "prose": "p h1 h2 h3 h4 h5 h6 blockquote pre figcaption headline title paragraph lead",
    "list": "ul ol li dl dt dd table tr td th",
    "menu": "nav menu navigation navbar breadcrumb breadcrumbs tabs pagination toc links",
    "head": "header masthead banner topbar logo branding",
    "foot": "footer copyright legal imprint bottom",
    "side": "aside sidebar side rail complementary widget related recommended trending more",
    "advert": "ad ads advert advertisement adverts sponsor sponsored promo promotion banner-ad teaser",
    "notice": "notice cookie cookies consent gdpr alert popup modal dialog overlay newsletter subscribe signup",
    "form": "form fieldset search login input contact",
    "comment": "comment comments discussion replies reply respond disqus feedback reviews",
    "share": "share sharing social follow tags meta byline",
}
_MEANING = {word: i for i, words in enumerate(MEANINGS.values()) for word in words.split()}
#: Words that say what a block is when they make up much of its text.
LABELS = {
    "advert": "advertisement advertisements advert sponsored sponsor promoted promotion ad ads",
    "share": "share tweet facebook twitter linkedin whatsapp pinterest reddit telegram email print copy link",
    "comment": "reply replies comment comments responses says said wrote ago likes report",
    "notice": "cookies cookie consent accept subscribe newsletter privacy sign",
}
_LABEL = {word: i for i, words in enumerate(LABELS.values()) for word in words.split()}
# A quote opens a value only after an equals sign; elsewhere it is a character like others.
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|=|[^>=]++)*+)(?:>|$)|<[!?/][^>]*(?:>|$)", re.S)
_HIDDEN_TAG = re.compile(r"<(/?)(template|select|button|svg|object)(?=[\s/>])((?:=\s*+(?:\"[^\"]*\"|'[^']*')|=|[^>=]++)*+)>", re.I)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WHITE = re.compile(r"\s+")
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    marks: set = field(default_factory=set)
    #: Pieces of text by the number of the text block they belong to, and characters inside links.
    pieces: list = field(default_factory=list)
    linked: int = 0


def _hidden_ends(html: str) -> dict[int, int]:
    """Where hidden elements that have an end tag begin and end."""
    ends, begun = {}, {}
    for m in _HIDDEN_TAG.finditer(html):
        tag = m[2].lower()
        if not m[1]:
            if tag != "svg" or not m[3].endswith("/"):
                begun.setdefault(tag, []).append(m.start())
        elif begun.get(tag):
            ends[begun[tag].pop()] = m.end()
    return ends


def parse(html: str) -> list[Node]:
    """Block elements in page order, each after its parent.

    Broken markup is read as browsers do: open elements end with their parents.
    A hidden element without an end tag ends where the next block begins or ends,
    and the head also at its first text.
    """
    nodes, open_tags = [Node("html", -1, 0)], [("html", 0)]
    block, at, links = 0, 0, 0
    hidden, hidden_ends = "", None

    def say(text):
        nonlocal hidden
        if hidden == "head" and text.strip():
            hidden = ""
        if text and not hidden:
            node = nodes[open_tags[-1][1]]
            node.pieces.append((block, text))
            node.linked += len(text) if links else 0

    def close(upto):
        nonlocal block, links
        while len(open_tags) > upto:
            tag, _ = open_tags.pop()
            links -= tag == "a"
            block += tag in BLOCKS

    while True:
        m = _TOKEN.search(html, at)
        say(unescape(html[at : m.start() if m else len(html)]))
        if not m:
            return nodes
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in BLOCKS or (m[1] and tag == hidden):
            hidden = ""
        if m[1]:
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i][0] == tag:
                    close(i)
                    break
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|$)", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in HIDDEN:
            if hidden_ends is None and tag != "head":
                hidden_ends = _hidden_ends(html)
            if tag != "head" and m.start() in hidden_ends:
                at = hidden_ends[m.start()]
            elif tag != "svg" or not m[3].endswith("/"):
                hidden = tag
            continue
        if tag in BLOCKS or tag in ENDS:
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i][0] == "p" or open_tags[i][0] in ENDS.get(tag, ()):
                    close(i)
                elif open_tags[i][0] in BLOCKS:
                    break
            block += 1
        if tag in VOID:
            say(" " if tag == "br" else "")
            continue
        inside = open_tags[-1][1]
        if tag in BLOCKS and tag not in ("html",):
            words = re.findall(r"[a-z]+", " ".join(_ATTRIBUTE.findall(m[3])).lower()) if m[3] else []
            marks = {_MEANING[w] for w in (tag, *words) if w in _MEANING}
            nodes.append(Node(tag, inside, nodes[inside].depth + 1, marks))
            inside = len(nodes) - 1
        open_tags.append((tag, inside))
        links += tag == "a"


def node_features(nodes: list[Node]) -> np.ndarray:
    """A row for each node: marks of itself and its ancestors, depth, sizes and densities of its subtree, and its siblings."""
    n, kinds, labels = len(nodes), len(MEANINGS), len(LABELS)
    x = np.zeros((n, 2 * kinds + 2 * labels + 10))
    # Words of the subtree: of each label, and all.
    said = np.zeros((n, labels + 1))
    chars, linked, below, parent = np.zeros(n), np.zeros(n), np.ones(n), np.array([v.parent for v in nodes])
    for i, node in enumerate(nodes):
        x[i, [*node.marks]] = 1
        if i:
            x[i, kinds : 2 * kinds] = np.maximum(x[node.parent, kinds : 2 * kinds], x[node.parent, :kinds])
        chars[i], linked[i] = sum(len(t) for _, t in node.pieces), node.linked
        for _, piece in node.pieces:
            words = _LETTERS.findall(piece.lower())
            said[i, labels] += len(words)
            for word in _LABEL.keys() & words:
                said[i, _LABEL[word]] += words.count(word)
    for i in range(n - 1, 0, -1):
        for total in (chars, linked, below, said):
            total[parent[i]] += total[i]
    share = said[:, :labels] / np.maximum(said[:, labels:], 1)
    around = np.zeros((n, labels))
    for i in range(1, n):
        if parent[i]:
            around[i] = np.maximum(around[parent[i]], share[parent[i]])
    up = np.maximum(parent, 0)
    siblings = np.bincount(up[1:], minlength=n)[up]
    first = np.full(n, n)
    np.minimum.at(first, up[1:], np.arange(1, n))
    depth = np.array([v.depth for v in nodes])
    x[:, 2 * kinds : 2 * kinds + 2 * labels] = np.hstack([share, around])
    x[:, 2 * kinds + 2 * labels :] = np.stack(
        [np.log1p(said[:, labels]), depth, np.log1p(chars), linked / np.maximum(chars, 1), np.log1p(chars / below), np.log1p(below), chars / np.maximum(chars[up], 1),
         np.log1p(siblings), (np.arange(n) - first[up]) / np.maximum(below[up], 1), chars / np.maximum(chars[0], 1)], axis=1,
    )
    return x


@dataclass
class BoostedTrees:
    """Trees of fixed depth, each an array of features, of thresholds and of leaf values."""

    depth: int
    trees: list = field(default_factory=list)

    def margin(self, x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x))
        for features, cuts, leaves in self.trees:
            at = np.zeros(len(x), int)
            for _ in range(self.depth):
                at = 2 * at + 1 + (x[np.arange(len(x)), features[at]] > cuts[at])
            out += leaves[at - len(features)]
        return out


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
    """Gradient boosting for log loss; splits are looked for at quantiles of each feature and of its distinct values."""
    model, margin = BoostedTrees(depth), np.zeros(len(y))
    inner = np.linspace(0, 1, 17)[1:-1]
    cuts = [np.unique([*np.quantile(column, inner), *np.quantile(np.unique(column), inner)]) for column in x.T]
    width = 32
    bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1) + np.arange(x.shape[1]) * width
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        at, features, thresholds = np.zeros(len(y), int), np.zeros(2**depth - 1, int), np.full(2**depth - 1, np.inf)
        for node in range(2**depth - 1):
            here = np.flatnonzero(at == node)
            g, h = (
                np.bincount(bins[here].ravel(), np.repeat(v[here], x.shape[1]), width * x.shape[1]).reshape(-1, width).cumsum(axis=1) for v in (slope, bend)
            )
            all_g, all_h = g[:, -1:], h[:, -1:]
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            f, k = np.unravel_index(gain.argmax(), gain.shape)
            if gain[f, k] > 1e-6 and k < len(cuts[f]):
                features[node], thresholds[node] = f, cuts[f][k]
            at[here] = 2 * node + 1 + (x[here, features[node]] > thresholds[node])
        leaf = at - len(features)
        values = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + 1)
        model.trees.append((features, thresholds, values))
        margin += values[leaf]
    return model


def template_page(rng: random.Random) -> tuple[str, set[int]]:
    """A made-up page and the numbers of its nodes (as ``parse`` gives them) that belong to the article."""
    # Made-up words; now and then prose also has a word that could be a label.
    word = lambda: rng.choice([*_LABEL]) if rng.random() < 0.02 else "".join(rng.choices("aeioulnrst", k=rng.randint(2, 9)))
    words = lambda a, b: " ".join(word() for _ in range(rng.randint(a, b)))
    label = lambda kind, a, b: " ".join(rng.choices(LABELS[kind].split(), k=rng.randint(a, b)))
    links = lambda: "".join(f'<li><a href="#">{words(1, 3)}</a></li>' for _ in range(rng.randint(2, 8)))
    parts, wanted, made = [], {0}, 1

    def add(html, keep):
        nonlocal made
        new = len(parse(html)) - 1
        if keep:
            wanted.update(range(made, made + new))
        parts.append(html)
        made += new

    def aside(kind):
        name = rng.choice(MEANINGS[kind].split())
        tag = {"menu": "nav", "head": "header", "foot": "footer", "side": "aside", "form": "form"}.get(kind, "div")
        open_tag = f"<{tag}>" if tag != "div" and rng.random() < 0.5 else f'<div {rng.choice(("class", "id"))}="{name}">'
        body = f"<ul>{links()}</ul>" if kind in ("menu", "share") or rng.random() < 0.3 else rng.choice((words(3, 40), f"<p>{words(5, 60)}</p>" * rng.randint(1, 3)))
        add(f"{open_tag}{body}</{'div' if open_tag.startswith('<div') else tag}>", False)

    def plain_label():
        text = rng.choice((label("advert", 1, 2), f"{label('advert', 1, 1)} {words(1, 1)}", label("share", 3, 7), f"share {words(1, 2)} {label('share', 2, 5)}"))
        tag = rng.choice(("p", "p", "div"))
        add(f"<{tag}>{text}</{tag}>", False)

    def reader_comments():
        # Comments whose container has any name, or none.
        tag, outer, inner = rng.choice((("section", "ol", "li"), ("section", "ul", "li"), ("div", "div", "div"), ("div", "section", "div")))
        name = rng.choice(("", f' id="{word()}"', f' class="{word()}"', ' id="comments"'))
        one = lambda: f"<{inner}>" + rng.choice(("<p>{0} {1}</p><p>{2}</p>", "<p>{2}</p><p>{1}</p>", "{0} {1}<p>{2}</p>", "{0} {1}: {2}")).format(words(1, 2), label("comment", 1, 3), words(2, 40)) + f"</{inner}>"
        title = rng.choice(("", f"<h2>{label('comment', 1, 1)}</h2>", f"<h3>{rng.randint(2, 90)} {label('comment', 1, 1)}</h3>"))
        add(f"<{tag}{name}>{title}<{outer}>{''.join(one() for _ in range(rng.randint(1, 8)))}</{outer}></{tag}>", False)

    parts.append("<html>")
    add("<body>", True)
    kinds = ["menu", "head", "foot", "side", "advert", "notice", "form", "comment", "share"]
    wrapped = rng.random() < 0.3
    if wrapped:
        add('<div class="wrapper">', True)
    for kind in rng.sample(kinds, rng.randint(1, 4)):
        aside(kind)
    add(rng.choice(("<article>", "<main>", "<article>", *(f'<div class="{w}">' for w in MEANINGS["article"].split()), "<div>")), True)
    add(f"<h1>{words(1, 9)}</h1>", True)
    for _ in range(rng.choice((1, 1, 2, 3, 5, 9, 14))):
        add(rng.choice((f"<p>{words(1, 90)}</p>", f"<p>{words(1, 15)}</p>", f"<p><b>{words(1, 15)}<br>", f"<p><b>{words(10, 120)}<br>", f"<h2>{words(1, 6)}</h2>", f"<ul><li>{words(2, 20)}</li></ul>", f"<blockquote>{words(4, 30)}</blockquote>")), True)
        if rng.random() < 0.12:
            aside(rng.choice(("advert", "share", "side", "form", "notice")))
        if rng.random() < 0.08:
            plain_label()
    if rng.random() < 0.15:
        reader_comments()
    parts.append("</article></main></div>" if not wrapped else "</article></main>")
    if rng.random() < 0.3:
        reader_comments()
    for kind in rng.sample(kinds, rng.randint(1, 4)):
        aside(kind)
    return "".join(parts), wanted


def fit_page_model(pages: int = 500, seed: int = 11) -> BoostedTrees:
    rng, x, y = random.Random(seed), [], []
    for _ in range(pages):
        html, wanted = template_page(rng)
        nodes = parse(html)
        kept = np.isin(np.arange(len(nodes)), [*wanted])
        # What is learned is whether a node is kept if its parent is.
        asked = kept[[node.parent for node in nodes]]
        asked[0] = False
        x.append(node_features(nodes)[asked])
        y.append(kept[asked])
    return fit_trees(np.concatenate(x), np.concatenate(y).astype(float))


def choose(parent: np.ndarray, margin: np.ndarray) -> np.ndarray:
    """The most likely set of kept nodes in which each but the root has a kept parent.

    ``margin`` holds the log odds that a node is kept if its parent is.
    """
    best, dropped = (-np.logaddexp(0, -margin)).tolist(), (-np.logaddexp(0, margin)).tolist()
    above = parent.tolist()
    for i in range(len(best) - 1, 0, -1):
        best[above[i]] += max(best[i], dropped[i])
    kept = np.array(best) > np.array(dropped)
    kept[0] = True
    for i in range(1, len(best)):
        kept[i] &= kept[above[i]]
    return kept


def main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """Each page's article: its blocks, joined by empty lines; empty if there are none."""
    parsed = [parse(html) for html in pages]
    margins = model.margin(np.concatenate([node_features(nodes) for nodes in parsed]))
    ends = np.cumsum([len(nodes) for nodes in parsed])
    return [_chosen_text(nodes, margin) for nodes, margin in zip(parsed, np.split(margins, ends[:-1]))]


def _chosen_text(nodes: list[Node], margin: np.ndarray) -> str:
    kept = choose(np.array([v.parent for v in nodes]), margin)
    texts: dict[int, str] = {}
    for node, keep in zip(nodes, kept):
        if keep:
            for block, piece in node.pieces:
                texts[block] = texts.get(block, "") + piece
    joined = (_WHITE.sub(" ", texts[block]).strip() for block in sorted(texts))
    return "\n\n".join(text for text in joined if text)


def with_main_text(pages: DataFrame) -> DataFrame:
    """Adds ``text`` to ``row, html`` and drops the html; null reads as an empty page."""
    model = pages.sparkSession.sparkContext.broadcast(fit_page_model())

    def extract(batches):
        for batch in blocks(batches, "html"):
            texts = main_texts([html or "" for html in batch.column("html").to_pylist()], model.value)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    return pages.select("row", "html").mapInArrow(extract, StructType([pages.schema["row"]]).add("text", "string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``."""
    pages = read_table(spark, data_dir, "pages").select(F.struct("page_id", "url").alias("row"), "html")
    return with_main_text(pages).select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))
