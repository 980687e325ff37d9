"""Main text of web pages: boosted trees judge the elements, and decoding keeps their choices consistent.

Each block element is described by its subtree's text, link and tag density, the words of its tag,
class, id and role, its depth and its place among its siblings. Trees trained on invented layouts
give the odds that it holds or belongs to the article. Decoding then finds the likeliest labelling
in which nothing inside a dropped element is kept, while an advert inside the article can go.

A null or empty page, and one without an article, gives an empty text. Unclosed tags are closed as
browsers do; pages are read whole. White space, line breaks included, becomes one space in a block.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from basketflow.llm.layouts import training_pages
from basketflow.llm.trees import Trees, fit_trees
from basketflow.llm.words import slices

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PIECE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is never shown as text, or is the label of a control. What a head holds is hidden by itself,
#: so the head needs no end: its tags may be left out.
HIDDEN = {"template", "svg", "select", "button"}
#: Hidden elements in which nothing but their own closing tag is read as a tag, and that tag.
RAW = {tag: re.compile(rf"</{tag}(?:[\s/][^>]*)?(?:>|\Z)", re.I) for tag in ("script", "style", "textarea", "title", "iframe", "noscript")}
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
BLOCKS = {"html", "body", "article", "main", "section", "div", "nav", "header", "footer", "aside", "form", "p", "h1", "h2", "h3",
          "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "thead", "tbody", "tfoot", "tr", "td", "th", "blockquote",
          "pre", "figure", "figcaption", "address", "details", "summary", "fieldset", "center", "caption", "hr", "dialog", "menu"}
#: An element that ends when one of the same group begins, up to the element that holds the group.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})}


@dataclass
class Page:
    """Block elements in document order, and the text blocks with the element that each stands in."""

    parents: list[int]
    names: list[tuple[str, ...]]
    marked: list[bool]
    links: list[int]
    sizes: list[int]
    blocks: list[tuple[int, str]]


def parse(source: str) -> Page:
    page = Page([-1], [("root",)], [True], [0], [0], [])
    stack, text, link, hidden, end = [(0, "root")], [], 0, "", 0

    def flush() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block:
            page.blocks.append((stack[-1][0], block))
            page.sizes[stack[-1][0]] += len(block)

    def add(piece: str) -> None:
        if piece and not hidden:
            text.append(piece)
            if link:
                page.links[stack[-1][0]] += len(piece)

    while found := TAG.search(source, end):
        add(source[end:found.start()])
        end = found.end()
        closing, tag, attributes = (found[1], found[2], found[3]) if found[2] else (found[4], found[5], found[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW:
            # Only inside a drawing does a slash close such an element at once.
            if not closing and not (hidden == "svg" and attributes.endswith("/")):
                close = RAW[tag].search(source, end)
                end = close.end() if close else len(source)
            continue
        if hidden:
            if closing and tag == hidden:
                hidden = ""
            continue
        if tag in HIDDEN:
            if not closing and not attributes.endswith("/"):
                hidden = tag
        elif tag == "a":
            link = 0 if closing else 1
        elif tag == "br":
            add(" ")
        elif tag in BLOCKS:
            flush()
            if closing:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][1] == tag), 0)
                if depth:
                    del stack[depth:]
                continue
            if stack[-1][1] == "p":
                stack.pop()
            if tag in ENDS:
                ended, holders = ENDS[tag]
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][1] in holders:
                        break
                    if stack[i][1] in ended:
                        del stack[i:]
                        break
            if tag in VOID:
                continue
            pieces = [f"<{tag}>"]
            for match in NAMES.finditer(attributes) if attributes else ():
                pieces += [x.lower() for x in PIECE.findall(match[1] or match[2] or match[3] or "")]
            page.parents.append(stack[-1][0])
            page.names.append(tuple(pieces))
            page.marked.append("data-main" in attributes)
            page.links.append(0)
            page.sizes.append(0)
            stack.append((len(page.parents) - 1, tag))
    add(source[end:])
    flush()
    return page


@dataclass
class PageModel:
    """``odds``: how much each tag, class or id word speaks for the article."""

    odds: dict[str, float]
    trees: Trees


def _features(page: Page, odds: dict[str, float]) -> np.ndarray:
    """One row for each element; sums over subtrees run from the last element to the first."""
    n, parents = len(page.parents), page.parents
    text, links, inside, paragraphs, children = page.sizes[:], page.links[:], [1] * n, [0] * n, [0] * n
    for i in range(n - 1, 0, -1):
        p = parents[i]
        text[p] += text[i]
        links[p] += links[i]
        inside[p] += inside[i]
        paragraphs[p] += page.names[i][0] == "<p>"
        children[p] += 1
    rows, seen = [], [0] * n
    worst, best, depths = [0.0] * n, [0.0] * n, [0] * n
    whole = max(1, text[0])
    for i in range(n):
        p = max(0, parents[i])
        own = [odds.get(x, 0.0) for x in page.names[i]]
        low, high = min(own), max(own)
        above, best_above = worst[p], best[p]
        depths[i] = depths[p] + 1
        worst[i], best[i] = min(above, low), max(best_above, high)
        seen[p] += 1
        rows.append((low, high, own[0], above, best_above, depths[i], text[i], text[i] / whole, page.sizes[i], links[i] / max(1, text[i]),
                     links[p] / max(1, text[p]), text[i] / inside[i], inside[i], paragraphs[i], children[p], seen[p] / max(1, children[p]),
                     text[i] / max(1, text[p])))
    return np.array(rows, np.float64)


def train_pages(count: int = 1_000, seed: int = 5) -> PageModel:
    """Fit the model on ``count`` invented layouts."""
    pages = [parse(x) for x in training_pages(count, seed)]
    uses: dict[str, list[int]] = {}
    for page in pages:
        for names, main in zip(page.names, page.marked):
            for name in set(names):
                uses.setdefault(name, [0, 0])[main] += 1
    odds = {name: float(np.log((kept + 1) / (dropped + 1))) for name, (dropped, kept) in uses.items() if dropped + kept >= 5}
    rows = np.concatenate([_features(page, odds) for page in pages])
    return PageModel(odds, fit_trees(rows, np.array([m for page in pages for m in page.marked], float)))


def _decode(parents: list[int], log_odds: list[float]) -> list[bool]:
    """The likeliest labels in which every kept element's parent is kept too.

    Against dropping its whole subtree, keeping an element gains its own odds and what its children gain.
    """
    gains = log_odds[:]
    for i in range(len(parents) - 1, 0, -1):
        if gains[i] > 0:
            gains[parents[i]] += gains[i]
    kept = [True] * len(parents)
    for i in range(1, len(parents)):
        kept[i] = kept[parents[i]] and gains[i] > 0
    return kept


def extract_text(pages: DataFrame, model: PageModel, *, source: str = "html", text: str = "text") -> DataFrame:
    """Replace column ``source`` by the main text, one line for each block."""
    pages = pages if text == source else pages.drop(text)
    shared = pages.sparkSession.sparkContext.broadcast((model.odds, *vars(model.trees).values()))
    others = [f for f in pages.schema.fields if f.name != source]

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds, *trees = shared.value
        judge = Trees(*trees)
        for part in slices(batches, source):
            parsed = [parse(x or "") for x in part[source].to_pylist()]
            scores = judge.log_odds(np.concatenate([_features(page, odds) for page in parsed])).tolist()
            texts, start = [], 0
            for page in parsed:
                kept = _decode(page.parents, scores[start:start + len(page.parents)])
                start += len(page.parents)
                texts.append("\n".join(block for owner, block in page.blocks if kept[owner] and (owner or len(kept) == 1)))
            yield pa.record_batch([*(part[f.name] for f in others), pa.array(texts, pa.string())], names=[*(f.name for f in others), text])

    return pages.mapInArrow(extracted, StructType([*others, StructField(text, StringType())]))
