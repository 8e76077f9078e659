"""Main text of web pages, found with wrappers inferred from each host's pages.

A page's mark-up is read as a stream of block tags and text slots; inline tags
belong to the text. A *wrapper* is a union-free regular expression over such
streams: a tree of elements, each possibly optional or repeated, with text
slots. It is inferred by aligning pages one after another. Where a page and the
wrapper disagree, neighbours of the same kind become one repeated group, and
what only one side has becomes optional. Wrappers themselves align the same
way, so every task folds its own pages of a host and only the few distinct
wrappers are shuffled and folded again.

Pages are matched with their host's wrapper, which tells the slot that each text
fills. A text that most of a host's different articles have in the same slot is
its *template*, whatever its mark-up is called; texts that vary are content.
Template texts before and after the content go. Between varying texts they stay,
as do headings before them: they are parts that every article has.
Content is read inside ``article`` elements, else ``main``, else the whole body,
and never in menus, headers, footers, sidebars, notices, adverts, forms or
reader comments, whose texts vary too and are known by tag, class, id or role.
Each text is a block; white space inside it becomes one space, character
references are decoded, and blocks are joined by an empty line.

A NULL, empty or tagless page gives the text it has, or none. Unclosed
elements end where a new block or their parent ends. Pages without a host share
one wrapper. The texts of pages that the wrapper does not match (their elements
stand in an order that no other page confirms, or there are too many of them)
are compared as if they filled one slot. Containers nested very deeply do not
count for the wrapper. Hosts with fewer than three different articles have no template.
Repeated pages change nothing, and only page_id, url and html are read.
"""

from __future__ import annotations

import html
import json
import re
from functools import lru_cache
from hashlib import blake2b
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.llm.batches import whole_groups
from pawledger.llm.url_trust import host_of
from pawledger.operators.joins import checked_broadcast
from pawledger.session import checkpointed

# Kinds of elements, each a letter of the stream; the capital letter closes it.
PARAGRAPHS = {"p": "p", "h1": "h", "h2": "h", "h3": "h", "h4": "h", "h5": "h", "h6": "h", "li": "l", "dt": "l", "dd": "l",
              "td": "t", "th": "t", "pre": "p", "blockquote": "q", "figcaption": "p", "caption": "p", "summary": "h"}
CONTAINERS = {"body": "b", "main": "m", "article": "a", "div": "d", "section": "d", "ul": "u", "ol": "u", "dl": "u",
              "table": "u", "tbody": "u", "thead": "u", "tfoot": "u", "tr": "r", "figure": "d", "details": "d",
              "address": "d", "center": "d", "hr": "d"}
NOISE_TAGS = {"head", "nav", "header", "footer", "aside", "form", "dialog", "menu", "button", "select", "noscript",
              "iframe", "svg", "object", "template", "fieldset", "canvas", "video", "audio"}
NOISE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "sponsor", "sponsored", "promo", "sidebar", "menu", "nav",
               "navigation", "navbar", "breadcrumb", "breadcrumbs", "header", "footer", "cookie", "cookies", "consent",
               "notice", "comment", "comments", "share", "social", "related", "newsletter", "subscribe", "popup", "modal",
               "toolbar", "widget", "pagination", "complementary", "contentinfo"}
KINDS = {**PARAGRAPHS, **CONTAINERS}
# Elements that never hold anything and have no end tag.
VOID_TAGS = {"area", "base", "basefont", "bgsound", "br", "col", "embed", "frame", "hr", "img", "input", "keygen", "link",
             "meta", "param", "source", "track", "wbr"}
NOISE = "n"

# A text is part of a host's template when at least so many different articles, and more than half of those that fill
# its slot, have it there.
TEMPLATE_ARTICLES = 3

# Elements recorded inside each other; further ones count only if they tell noise, an article or main content.
DEEPEST = 50

# Letters of a page's stream and nodes of a host's wrapper, at most, for the page to take part in the wrapper.
STREAM_LETTERS = 20_000
WRAPPER_NODES = 5_000

# Siblings are aligned exactly up to so many pairs, and beyond with the nearest sibling of their kind.
ALIGNED_PAIRS = 250_000
NEAREST = 50

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"""
                    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S | re.I)
NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def kind_of(tag: str, attributes: str) -> str | None:
    """The letter of an element, None for an inline one."""
    if tag in NOISE_TAGS:
        return NOISE
    if attributes and tag != "body" and tag not in VOID_TAGS:
        named = {w for groups in NAMING.findall(attributes) for w in re.split(r"[^a-z0-9]+", "".join(groups).lower())}
        hints = named & NOISE_WORDS
        if hints and (tag not in ("main", "article") or hints & {"comment", "comments"}):
            return NOISE
    return KINDS.get(tag)


def read_stream(page: str) -> tuple[str, list[str]]:
    """The stream of a page (element letters and # for text) and its raw texts, one for each #."""
    stream, texts, pending, open_tags, recorded = [], [], [], [], []

    def flush():
        text = " ".join("".join(pending).split())
        pending.clear()
        if text:
            stream.append("#")
            texts.append(text)

    def close(count: int):
        flush()
        for _ in range(count):
            if open_tags.pop()[1]:
                stream.append(recorded.pop().upper())

    at = 0
    for found in MARKUP.finditer(page):
        pending.append(page[at:found.start()])
        at = found.end()
        ending, tag = found[2], (found[3] or "").lower()
        if not tag:
            continue
        if ending:
            depth = next((i for i, (name, _) in enumerate(reversed(open_tags), 1) if name == tag), 0)
            if depth:
                close(depth)
            elif tag in KINDS:
                flush()
            continue
        kind = kind_of(tag, found[4])
        if kind is None:
            if tag == "br":
                pending.append(" ")
            continue
        if tag in KINDS and open_tags and open_tags[-1][0] in ("p", tag) and (open_tags[-1][0] == "p" or tag in ("li", "td", "th", "tr", "dt", "dd")):
            close(1)
        flush()
        if tag in VOID_TAGS or found[4].endswith("/"):
            continue
        kept = len(recorded) < DEEPEST or kind in (NOISE, "a", "m") and kind not in recorded
        open_tags.append((tag, kept))
        if kept:
            recorded.append(kind)
            stream.append(kind)
    pending.append(page[at:])
    close(len(open_tags))
    return "".join(stream), texts


# A wrapper node: [kind, mark, children]. The kind is an element's letter, # for text or () for a group of siblings;
# the mark is "" (once), "?" (optional), "+" (repeated) or "*" (both).

def parse_stream(stream: str, folded: bool = True) -> list:
    """The children of a page's root as wrapper nodes, with repetitions folded unless told otherwise."""
    fold_nodes = fold if folded else list
    stack = [[]]
    kinds = []
    for letter in stream:
        if letter == "#":
            stack[-1].append(["#", "", []])
        elif letter.islower():
            kinds.append(letter)
            stack.append([])
        else:
            children = fold_nodes(stack.pop())
            stack[-1].append([kinds.pop(), "", children])
    return fold_nodes(stack[0])


def joined_mark(*marks: str) -> str:
    repeated, optional = any(m in "+*" and m for m in marks), any(m in "?*" and m for m in marks)
    return "*" if repeated and optional else "+" if repeated else "?" if optional else ""


def fold(nodes: list) -> list:
    """Merge repeated neighbours: single elements first, then groups of up to six siblings."""
    folded: list = []
    for node in nodes:
        if folded and folded[-1][0] == node[0]:
            folded[-1] = [node[0], joined_mark("+", folded[-1][1], node[1]), align(folded[-1][2], node[2])]
        else:
            folded.append(node)
    for size in range(2, 7):
        at = 0
        while at + 2 * size <= len(folded):
            if [n[0] for n in folded[at:at + size]] == [n[0] for n in folded[at + size:at + 2 * size]]:
                folded[at:at + 2 * size] = align(folded[at:at + size], folded[at + size:at + 2 * size], repeat=True)
            else:
                at += 1
    return folded


def align(a: list, b: list, repeat: bool = False) -> list:
    """The most special sequence that covers both: common kinds in order, the rest optional."""
    if a == b:
        merged = a
    elif len(a) * len(b) > ALIGNED_PAIRS:
        merged, j = [], 0
        for node in a:
            found = next((k for k in range(j, min(j + NEAREST, len(b))) if b[k][0] == node[0]), None)
            if found is None:
                merged.append([node[0], joined_mark("?", node[1]), node[2]])
            else:
                merged += [[n[0], joined_mark("?", n[1]), n[2]] for n in b[j:found]]
                merged.append([node[0], joined_mark(node[1], b[found][1]), align(node[2], b[found][2])])
                j = found + 1
        merged += [[n[0], joined_mark("?", n[1]), n[2]] for n in b[j:]]
    else:
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i in range(len(a) - 1, -1, -1):
            for j in range(len(b) - 1, -1, -1):
                best[i][j] = best[i + 1][j + 1] + 1 if a[i][0] == b[j][0] else max(best[i + 1][j], best[i][j + 1])
        merged, i, j = [], 0, 0
        while i < len(a) or j < len(b):
            if i < len(a) and j < len(b) and a[i][0] == b[j][0]:
                merged.append([a[i][0], joined_mark(a[i][1], b[j][1]), align(a[i][2], b[j][2])])
                i, j = i + 1, j + 1
            elif j == len(b) or i < len(a) and best[i + 1][j] >= best[i][j + 1]:
                merged.append([a[i][0], joined_mark("?", a[i][1]), a[i][2]])
                i += 1
            else:
                merged.append([b[j][0], joined_mark("?", b[j][1]), b[j][2]])
                j += 1
    return [["(" + "".join(n[0] for n in merged) + ")", "+", merged]] if repeat else merged


def node_count(nodes: list) -> int:
    return sum(1 + node_count(children) for _, _, children in nodes)


def widen(wrapper: list | None, nodes: list) -> list:
    """The wrapper made to cover ``nodes`` too, unless it would become too large."""
    if wrapper is None:
        return nodes
    wider = fold(align(wrapper, nodes))
    return wider if node_count(wider) <= WRAPPER_NODES else wrapper


def expression(nodes: list) -> str:
    """A wrapper as a regular expression over streams; it never backtracks, so matching takes linear time."""
    parts = []
    for kind, mark, children in nodes:
        inner = expression(children)
        body = "#" if kind == "#" else inner if kind[0] == "(" else f"{kind}{inner}{kind.upper()}"
        parts.append(f"(?:{body}){mark}+" if mark else body)
    return "".join(parts)


@lru_cache(maxsize=1024)
def compiled(wrapper: str) -> tuple[re.Pattern, list]:
    """The pattern of a wrapper's pages and its nodes, with the number of its slot in each text node."""
    numbers = count()

    def numbered(nodes: list) -> list:
        return [(kind, mark, next(numbers) if kind == "#" else numbered(children)) for kind, mark, children in nodes]

    nodes = json.loads(wrapper)
    return re.compile(expression(nodes)), numbered(nodes)


def fill(nodes: list, stream: str, at: int, slots: list[int]) -> int:
    """Read nodes from ``at`` on as their expression does, noting the slot of each text; the end, or -1 if they do not fit."""
    for kind, mark, inner in nodes:
        fitted = False
        while True:
            known, end = len(slots), -1
            if kind[0] == "(":
                end = fill(inner, stream, at, slots)
            elif stream.startswith(kind, at):
                if kind == "#":
                    slots.append(inner)
                    end = at + 1
                else:
                    end = fill(inner, stream, at + 1, slots)
                    end = end + 1 if end >= 0 and stream.startswith(kind.upper(), end) else -1
            if end < 0:
                del slots[known:]
                break
            fitted, moved, at = True, end > at, end
            if not moved or mark not in ("+", "*"):
                break
        if not fitted and mark not in ("?", "*"):
            return -1
    return at


def text_slots(stream: str, wrapper: str | None) -> list[int]:
    """The wrapper's slot of each text of a page; all texts of a page that does not match share the slot -1."""
    slots: list[int] = []
    if wrapper is not None:
        pattern, nodes = compiled(wrapper)
        if pattern.fullmatch(stream) and fill(nodes, stream, 0, slots) == len(stream):
            return slots
    return [-1] * stream.count("#")


def text_places(stream: str) -> list[str]:
    """Where each text of a page stands: in noise, else an article, else main, else the body."""
    inside, places = dict.fromkeys((NOISE, "a", "m"), 0), []
    for letter in stream:
        if letter == "#":
            places.append(next((kind for kind, depth in inside.items() if depth), "z"))
        elif letter.lower() in inside:
            inside[letter.lower()] += 1 if letter.islower() else -1
    return places


def text_key(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def slot_texts(page: str, wrapper: str | None) -> tuple[int, set[tuple[int, int | None]]]:
    """A key of a page's article and the (slot, text key) pairs outside noise; each slot also stands there with None."""
    stream, texts = read_stream(page)
    found = [(place, slot, text_key(text)) for place, slot, text in
             zip(text_places(stream), text_slots(stream, wrapper), texts, strict=True) if place != NOISE]
    article = min((place for place, _, _ in found), default=None)
    key = text_key(" ".join(str(text) for place, _, text in found if place == article))
    return key, {(slot, text) for _, slot, text in found} | {(slot, None) for _, slot, _ in found}


def main_text(page: str, wrapper: str | None, template: set[tuple[int, int]] = frozenset()) -> str:
    """The article of a page, without the (slot, text key) pairs of its host's template before and after it."""
    stream, texts = read_stream(page)
    known = [bool(template) and (slot, text_key(text)) in template
             for slot, text in zip(text_slots(stream, wrapper), texts, strict=True)]
    headings = [stream[at.start() - 1:at.start()] == "h" for at in re.finditer("#", stream)]
    found = [x for x in zip(text_places(stream), known, headings, texts, strict=True) if x[0] != NOISE]
    article = min((place for place, of_template, _, _ in found if not of_template), default=None)
    found = [x for x in found if x[0] == article]
    varying = [i for i, (_, of_template, _, _) in enumerate(found) if not of_template]
    first = varying[0] if varying else 0
    while first and found[first - 1][2]:
        first -= 1
    blocks = (" ".join(html.unescape(text).split()) for _, _, _, text in found[first:varying[-1] + 1 if varying else 0])
    return "\n\n".join(b for b in blocks if b)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """host_key and wrapper of every host: the pages of a host are aligned in each task, then the tasks' wrappers."""
    def fold_pages(batches):
        wrappers, seen = {}, set()
        for batch in batches:
            for key, page in zip(batch.column("host_key").to_pylist(), batch.column("html").to_pylist(), strict=True):
                stream = read_stream(page or "")[0]
                if len(stream) <= STREAM_LETTERS and (key, stream) not in seen:
                    seen.add((key, stream))
                    nodes = parse_stream(stream)
                    if node_count(nodes) <= WRAPPER_NODES:
                        wrappers[key] = widen(wrappers.get(key), nodes)
        if wrappers:
            yield pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.int64()),
                                              pa.array([json.dumps(w) for w in wrappers.values()], pa.string())],
                                             ["host_key", "wrapper"])

    def fold_wrappers(batches):
        for batch in whole_groups(batches, ["host_key"]):
            wrappers = {}
            for key, wrapper in zip(batch.column("host_key").to_pylist(), batch.column("wrapper").to_pylist(), strict=True):
                wrappers[key] = widen(wrappers.get(key), json.loads(wrapper))
            yield pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.int64()),
                                              pa.array([json.dumps(w) for w in wrappers.values()], pa.string())],
                                             ["host_key", "wrapper"])

    schema = "host_key long, wrapper string"
    return (pages.select(host_key(), "html").mapInArrow(fold_pages, schema).distinct()
            .repartition("host_key").sortWithinPartitions("host_key", "wrapper").mapInArrow(fold_wrappers, schema))


def host_key() -> F.Column:
    return F.xxhash64(host_of(F.col("url"))).alias("host_key")


def find_templates(pages: DataFrame) -> DataFrame:
    """host_key and template: the texts that most of a host's different articles have in the same slot.

    ``pages`` has host_key, html and wrapper. Pages with the same article count once, so copies of a page do not make
    its text a template.
    """
    def read_slots(batches):
        for batch in batches:
            rows = set()
            for key, page, wrapper in zip(*(batch.column(c).to_pylist() for c in ("host_key", "html", "wrapper")), strict=True):
                article, found = slot_texts(page or "", wrapper)
                rows.update((key, article, slot, text) for slot, text in found)
            columns = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["host_key", "article", "slot", "text"])

    counts = checkpointed(pages.mapInArrow(read_slots, "host_key long, article long, slot long, text long").distinct()
                          .groupBy("host_key", "slot", "text").agg(F.count(F.lit(1)).alias("articles"))
                          .filter(F.col("articles") >= TEMPLATE_ARTICLES))
    totals = counts.filter("text IS NULL").select("host_key", "slot", F.col("articles").alias("all_articles"))
    return (counts.filter("text IS NOT NULL").join(totals, ["host_key", "slot"]).filter("2 * articles > all_articles")
            .groupBy("host_key").agg(F.collect_list(F.struct("slot", "text")).alias("template")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text (the article, empty if there is none) of every page."""
    def extract(batches):
        for batch in batches:
            templates, texts = {}, []
            for key, page, wrapper, template in zip(*(batch.column(c) for c in ("host_key", "html", "wrapper", "template")), strict=True):
                key = key.as_py()
                if key not in templates:
                    templates[key] = {(t["slot"], t["text"]) for t in template.as_py() or ()}
                texts.append(main_text(page.as_py() or "", wrapper.as_py(), templates[key]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    wrappers = checked_broadcast(infer_wrappers(pages), materialize=True)
    matched = (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host_key())
               .join(wrappers, "host_key", "left"))
    templates = checked_broadcast(find_templates(matched.select("host_key", "html", "wrapper")), materialize=True)
    return (matched.join(templates, "host_key", "left").select("page_id", "url", "html", "host_key", "wrapper", "template")
            .mapInArrow(extract, "page_id long, url string, text string"))
