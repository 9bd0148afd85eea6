"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is cut into blocks at its block-level tags. A linear classifier scores each
block from its length, its punctuation, its share of link text, the elements around
it and their class and id names: positive for content, negative for menus, adverts,
comments and other boilerplate. Alone it errs on headings, captions, prices and other
short blocks, so the labels are chosen together: each block is tied to content or
boilerplate by its score, strongly to its siblings in the document tree, and weakly to
its neighbour in the page. The minimum cut between the two sides, found by maximum
flow, gives the labelling of least total cost.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donata.llm import text_arrays as ta
from donata.llm.tables import extended, packed, unpacked

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
#: Tags of one page whose quotes never close, after which quotes are no longer heeded: each one costs a look at the rest of the page.
_BROKEN_TAGS = 16
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

#: Elements whose text isn't shown as text, and those without an end tag.
_SILENT = {"head", "script", "style", "template", "noscript", "svg", "math", "iframe", "object", "canvas", "textarea", "select", "button"}
#: Silent elements that reach to the end of the page if they are left open, and those that the next of their kind ends.
_TO_THE_END = {"script", "style", "template", "iframe", "textarea"}
_ENDED_BY_NEXT = {"button", "select", "noscript"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter output q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr img input br nobr".split())
#: Elements that an element of the same group ends, if it was left open.
_ENDS_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: What each element around a block adds to its score.
_TAG_SCORES = {"article": 2.0, "main": 2.0, "nav": -4.0, "aside": -4.0, "footer": -4.0, "menu": -4.0, "dialog": -4.0, "header": -3.0, "form": -3.0}
#: Names that tell what an element is for, and what they add.
_NAME_SCORES = {
    -4.0: "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar nav navbar navigation menu breadcrumb breadcrumbs "
    "pagination footer header masthead contentinfo complementary comment comments commentlist disqus respond replies reply discussion notice notices alert cookie "
    "cookies consent gdpr popup modal overlay newsletter subscribe signup login share sharing social related recommended widget toolbar search hidden",
    1.0: "article content post entry story main text body",
}
_NAME_SCORE = {name: score for score, names in _NAME_SCORES.items() for name in names.split()}
#: What it costs to part a block from its neighbour in the page, and from its nearest earlier sibling.
_NEIGHBOUR, _SIBLING = 0.2, 1.2
_SENTENCE = re.compile(r"[.!?;:,\u2026\u3002](?:\s|$)")


def _shape_score(text: str, linked: int) -> float:
    """What a block's own text tells: sentences and length speak for content, links against it."""
    return -0.3 + min(len(text), 200) / 200 + 0.5 * bool(_SENTENCE.search(text)) - 3.0 * linked / len(text)


def _named_score(attributes: str) -> float:
    """The strongest score among the first and last words of class, id and role names."""
    low = high = 0.0
    for found in _NAMES.findall(attributes):
        for name in "".join(found).split():
            words = _WORD.findall(name.lower())
            for word in {words[0], words[-1]} if words else ():
                score = _NAME_SCORE.get(word, 0.0)
                low, high = min(low, score), max(high, score)
    return low or high


def _markup(page: str) -> Iterator[tuple[int, int, re.Match | None]]:
    """Start, end and match of each tag, comment (no match) and declaration (no match), in time linear in the page.

    A caller that skips a part of the page sends the place to go on from.
    """
    at, last, broken = 0, page.rfind(">"), 0
    while True:
        start = page.find("<", at)
        if start < 0:
            return
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at, tag = (end + 3 if end >= 0 else len(page)), None
        elif start > last:
            return
        elif page[start + 1].isalpha() or page[start + 1] in "/!?":
            tag = _TAG.match(page, start) if broken < _BROKEN_TAGS else None
            if tag is None and (page[start + 1].isalpha() or page[start + 2 : start + 3].isalpha()):
                broken += 1
                tag = _PLAIN_TAG.match(page, start)
            at = tag.end() if tag else page.find(">", start) + 1
        else:
            at = start + 1
            continue
        at = (yield start, at, tag) or at


def text_blocks(page: str) -> list[tuple[str, float, tuple[int, int]]]:
    """Text, classifier score, and element and parent element of each block of a page, in page order."""
    blocks, parts, linked, elements = [], [], 0, 0
    # Elements around the current place: name, score so far, number, whether in a link, and place of the block-level one.
    stack = [("", 0.0, 0, False, 0)]
    opened = Counter()
    end = len(page)
    never_ended = set()  # silent elements without an end tag in the rest of the page

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            inner = stack[-1][4]
            _, score, element, _, _ = stack[inner]
            parent = stack[stack[max(inner - 1, 0)][4]][2]
            blocks.append((text, score + _shape_score(text, linked), (element, parent)))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text.strip()) if stack[-1][3] else 0

    def leave(place: int) -> None:
        opened.subtract(e[0] for e in stack[place:])
        del stack[place:]

    marks, at, skip_to = _markup(page), 0, None
    while True:
        try:
            start, after, tag = marks.send(skip_to)
        except StopIteration:
            add(page[at:])
            break
        add(page[at:start])
        at, skip_to = after, None
        if tag is None:
            continue
        closing, name, attributes = tag.groups()
        name = name.lower()
        if name not in _INLINE:
            close_block()
        elif name == "br":
            parts.append(" ")
        if closing:
            if opened[name] > 0:
                leave(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name))
        elif name in _SILENT and not attributes.endswith("/"):
            if name not in never_ended:
                slash = "/?" if name in _ENDED_BY_NEXT else "/"
                finish = re.compile(rf"<{slash}{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(page, at)
                if finish is None:
                    never_ended.add(name)
                    at = end if name in _TO_THE_END else at
                elif finish[0][1] == "/":
                    at = finish.end()
                skip_to = at
        elif name not in _VOID:
            ends = _ENDS_ITSELF.get(name, {"p"} if name not in _INLINE else ())
            while len(stack) > 1 and ends:
                place = stack[-1][4]
                if not place or stack[place][0] not in ends:
                    break
                leave(place)
            elements += 1
            above = stack[-1]
            own = _TAG_SCORES.get(name, 0.0) + (_named_score(attributes) if attributes and name not in ("html", "body") else 0.0)
            before = above[1]
            if name in ("article", "main") and before > -3.5:
                before = 0.0  # a form or header around the whole article says nothing about it
            elif name == "header" and before >= 2:
                own += 2.5  # an article's own header holds its title
            elif own < 0:
                before = min(before, 0.0)  # an advert in an article is no part of it
            stack.append((name, min(before, 3.0) + own, elements, above[3] or name == "a", above[4] if name in _INLINE else len(stack)))
            opened[name] += 1
    close_block()
    return blocks


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are on the positive side of the cheapest cut.

    Cutting a node from the side of its score's sign costs the score's size; cutting
    an edge costs its weight. A node that outweighs all its edges is settled at once
    and pulls its neighbours; only what is left needs a flow.
    """
    n, pull = len(scores), list(scores)
    links: list[dict[int, float]] = [{} for _ in scores]
    for a, b, weight in edges:
        links[a][b] = links[a].get(b, 0.0) + weight
        links[b][a] = links[b].get(a, 0.0) + weight
    side: list[bool | None] = [None] * n
    waiting = deque(range(n))
    while waiting:
        node = waiting.popleft()
        if side[node] is None and abs(pull[node]) >= sum(links[node].values()):
            side[node] = pull[node] > 0
            for other, weight in links[node].items():
                del links[other][node]
                pull[other] += weight if side[node] else -weight
                waiting.append(other)
            links[node] = {}
    for group in _groups([i for i in range(n) if side[i] is None], links):
        if len({pull[i] > 0 for i in group}) == 1:
            side_of_all = pull[group[0]] > 0
            for i in group:
                side[i] = side_of_all
            continue
        source, sink = n, n + 1
        room: dict[int, dict[int, float]] = {i: dict(links[i]) for i in group} | {source: {}, sink: {}}
        for i in group:
            room[source][i], room[i][source] = max(pull[i], 0.0), 0.0
            room[i][sink], room[sink][i] = max(-pull[i], 0.0), 0.0
        reached = _fill(room, source, sink)
        for i in group:
            side[i] = i in reached
    return [bool(s) for s in side]


def _groups(nodes: list[int], links: list[dict[int, float]]) -> Iterator[list[int]]:
    """The nodes that edges still connect, group by group."""
    seen = set()
    for first in nodes:
        if first not in seen:
            seen.add(first)
            group = [first]
            for node in group:
                new = [other for other in links[node] if other not in seen]
                seen.update(new)
                group += new
            yield group


def _fill(room: dict[int, dict[int, float]], source: int, sink: int) -> dict[int, int]:
    """Push flow along shortest paths until none is left; return what the source still reaches."""
    while True:
        came = {source: source}
        queue = deque([source])
        while queue and sink not in came:
            node = queue.popleft()
            for other, left in room[node].items():
                if left > 1e-9 and other not in came:
                    came[other] = node
                    queue.append(other)
        if sink not in came:
            return came
        path, node = [], sink
        while node != source:
            path.append((came[node], node))
            node = came[node]
        amount = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= amount
            room[b][a] += amount


def main_text(page: str) -> str:
    """The content blocks of a page, one per line."""
    blocks = text_blocks(page)
    edges, latest = [(i, i + 1, _NEIGHBOUR) for i in range(len(blocks) - 1)], {}
    for i, (_, _, around) in enumerate(blocks):
        before = next((latest[e] for e in around if e in latest), None)
        if before is not None:
            edges.append((before, i, _SIBLING))
        latest.update(dict.fromkeys(around, i))
    chosen = minimum_cut([score for _, score, _ in blocks], edges)
    return "\n".join(text for (text, _, _), keep in zip(blocks, chosen, strict=True) if keep)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` and ``n_chars``, which replace columns of these names.

    White space in a block becomes one space. Null and empty pages, and pages of
    boilerplate alone, have an empty text. Broken markup is read as far as it goes.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.small_batches(batches):
            texts = [main_text(p or "") for p in ta.field(batch.column(0), "html").to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["row", "text", "n_chars"])

    rows = packed(pages)
    return unpacked(rows.mapInArrow(extract, extended(rows.schema, text="string", n_chars="long")), "text", "n_chars")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    return with_main_text(spark.read.parquet(f"{tables}/pages.parquet")).select("page_id", "url", "text", "n_chars")
