"""Extract the main text of web pages with a graphical model over their element tree.

Every block element is content or not. The model links each element's state with
its parent's and with what can be seen of it: tag, names in class and id, role,
length of its text and how much of it is links. Messages pass from the leaves to
the root and back (sum-product), which gives each element's exact probability of
being content, given the whole page. The tables of the model are counts over
labelled pages, labelled_pages.html, where data-main marks the content and data-other
what stands inside it without belonging to it, such as forms, adverts and comments.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, elements whose text is never shown, declarations, and tags. Whatever is never closed reaches to the end
#: of the page, and quotes only count after "=", so that no part of a malformed page is read twice.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|select|title|iframe|svg)\b.*?(?:</\1\s*+>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')|=)*+)(?:>|\Z)", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"(?<![^\s\"'/])(class|id|role|data-main|data-other)(?![^\s=/])(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?", re.IGNORECASE)
BLOCKS = frozenset("address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html head label legend li main menu nav ol p page pre section summary table tbody td tfoot th thead tr ul".split())
#: What a start tag ends when it stands open in the same list, table or block.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = frozenset("ul ol menu dl table".split())
#: Elements that group others. A page often changes between content and other parts at these, and rarely below them.
GROUPS = frozenset("article aside body center details dialog div dl fieldset figure footer form header main menu nav ol section table td ul".split())
#: Added to every count of the tables, so that nothing unseen is impossible.
PSEUDO = 0.3


class Model(NamedTuple):
    """For each feature its probability given (other, content); and P(state | parent's state), for groups and for the rest."""

    features: dict[str, tuple[float, float]]
    steps: dict[bool, list[list[float]]]


class Node:
    """A block element; ``mark`` is its label in a labelled page, ``chars`` and ``linked`` count its own text,
    ``all_chars`` and ``all_linked`` that of everything inside it."""

    __slots__ = ("parent", "tag", "names", "mark", "chars", "linked", "all_chars", "all_linked")

    def __init__(self, parent: int, tag: str, names: frozenset[str], mark: int | None) -> None:
        self.parent, self.tag, self.names, self.mark = parent, tag, names, mark
        self.chars = self.linked = self.all_chars = self.all_linked = 0


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements, parents first, and the page's pieces of text with their element, white space made even."""
    nodes, stack, texts, run, linked, link = [Node(-1, "root", frozenset(), None)], [0], [], [], 0, False

    def flush() -> None:
        nonlocal run, linked
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            texts.append((stack[-1], text))
            nodes[stack[-1]].chars += len(text)
            nodes[stack[-1]].linked += linked
        run, linked = [], 0

    def close(tags: set[str], scopes: frozenset[str] = frozenset()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            tag = nodes[stack[depth]].tag
            if tag in tags:
                del stack[depth:]
                return
            if tag in scopes:
                return

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            piece = page[at : token.start()]
            run.append(piece)
            linked += len(piece) * link
        at = token.end()
        if token[3] is None:
            continue
        tag, closing = token[3].lower(), bool(token[2])
        if tag == "a":
            link = not closing
        elif tag == "br":
            run.append(" ")
        elif tag in BLOCKS:
            flush()
            link = False
            if closing:
                close({tag})
                continue
            if nodes[stack[-1]].tag == "p":
                stack.pop()
            if tag in ENDS:
                close(ENDS[tag], SCOPES)
            if tag == "hr":
                continue
            found = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(token[4])} if token[4] else {}
            names = frozenset(re.findall(r"[a-z]+", " ".join(found.get(k, "") for k in ("class", "id", "role")).lower())) if found else frozenset()
            nodes.append(Node(stack[-1], tag, names, 1 if "data-main" in found else 0 if "data-other" in found else None))
            stack.append(len(nodes) - 1)
    run.append(page[at:])
    flush()
    for node in reversed(nodes):
        node.all_chars += node.chars
        node.all_linked += node.linked
        if node.parent >= 0:
            nodes[node.parent].all_chars += node.all_chars
            nodes[node.parent].all_linked += node.all_linked
    return nodes, texts


def _features(node: Node) -> list[str]:
    size = min(4, int(math.log(1 + node.chars, 6)))
    links = 3 * node.linked // max(1, node.chars)
    inside = min(2, 3 * node.all_linked // max(1, node.all_chars)) if node.all_chars else "none"
    return [f"tag {node.tag}", *(f"name {n}" for n in node.names), f"text {size} {min(2, links)}", f"links inside {inside}"]


def train(pages: list[str]) -> Model:
    """Count the model's tables over labelled pages."""
    seen: dict[str, list[float]] = defaultdict(lambda: [PSEUDO, PSEUDO])
    totals, steps = [0.0, 0.0], {kind: [[1.0, PSEUDO], [PSEUDO, 1.0]] for kind in (True, False)}
    for page in pages:
        nodes, _ = parse(page)
        states = []
        for node in nodes:
            state = node.mark if node.mark is not None else states[node.parent] if node.parent >= 0 else 0
            if node.parent >= 0:
                steps[node.tag in GROUPS][states[node.parent]][state] += 1
            states.append(state)
            totals[state] += 1
            for feature in _features(node):
                seen[feature][state] += 1
    tables = {f: (n[0] / (totals[0] + 1), n[1] / (totals[1] + 1)) for f, n in seen.items()}
    return Model(tables, {kind: [[n / sum(row) for n in row] for row in rows] for kind, rows in steps.items()})


def marginals(nodes: list[Node], model: Model) -> list[float]:
    """Each element's probability of being content."""
    tables = model.features
    up = []
    for node in nodes:
        other = content = 1.0
        for feature in _features(node):
            a, b = tables.get(feature, (1.0, 1.0))
            other, content = other * a, content * b
        up.append([other / (other + content), content / (other + content)])
    sent = [(1.0, 1.0)] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):  # upward: children come after their parents
        (a, b), step = up[i], model.steps[nodes[i].tag in GROUPS]
        x, y = step[0][0] * a + step[0][1] * b, step[1][0] * a + step[1][1] * b
        sent[i] = (x, y)
        above = up[nodes[i].parent]
        p, q = above[0] * x, above[1] * y
        above[0], above[1] = p / (p + q), q / (p + q)
    beliefs = [[1.0, 0.0]]  # the page as a whole isn't content
    for i in range(1, len(nodes)):  # downward, without what the element itself has sent
        above, step = beliefs[nodes[i].parent], model.steps[nodes[i].tag in GROUPS]
        p, q = above[0] / sent[i][0], above[1] / sent[i][1]
        a, b = (p * step[0][0] + q * step[1][0]) * up[i][0], (p * step[0][1] + q * step[1][1]) * up[i][1]
        beliefs.append([a / (a + b), b / (a + b)])
    return [b[1] for b in beliefs]


def load_model() -> Model:
    """The model trained on the labelled pages that come with the library."""
    return train(Path(__file__).with_name("labelled_pages.html").read_text(encoding="utf-8").splitlines())


def main_text(page: str | None, model: Model) -> str:
    """The blocks of a page's main text, joined by empty lines."""
    nodes, texts = parse(page or "")
    content = marginals(nodes, model)
    return "\n\n".join(text for node, text in texts if content[node] >= 0.5)


def _extract(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py(), model) for page in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])
    return run


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page; text is empty where a page is null, empty or without main text.

    Reads page_id, url and html; other columns are ignored and each row stands for itself.
    Blocks keep their order; white space inside a block becomes one space.
    """
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(_extract(load_model()), "page_id bigint, url string, text string")
