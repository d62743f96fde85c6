"""Extract the main text of web pages by container paths that their host agrees on."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqflow.llm.tables import written
from aqflow.llm.url_reputation import url_parts

# Elements that never hold the main text.
DROPPED = frozenset(
    "head nav header footer aside form script style noscript template iframe object svg "
    "math canvas button select textarea dialog menu".split())
# Elements whose content is plain characters up to their end tag.
RAW = frozenset("script style textarea title noscript iframe".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead title tr ul".split())
# Elements that can be the page's main container.
CONTAINERS = frozenset("body main article section div td".split())
# Words in a class, id or role that mark menus, notices, adverts and comments.
MARKS = frozenset(
    "ad ads adv advert adverts advertisement sponsor sponsored promo promotion banner nav navbar "
    "navigation menu breadcrumb breadcrumbs header footer sidebar aside widget cookie cookies "
    "consent notice notices alert popup modal newsletter subscribe share sharing social related "
    "recommended comment comments commentlist respond reply replies disqus pagination pager "
    "search login signup complementary contentinfo hidden".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(>|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*)([^>]*)(>|\Z)", re.DOTALL)
NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?=\s|=|/|$)|display\s*:\s*none", re.I)


def marked(names: str) -> bool:
    return any(word in MARKS for word in re.split(r"[^a-z]+", re.sub(
        r"(?<=[a-z])(?=[A-Z])", " ", names).lower()))


def step(tag: str, attributes: str) -> tuple[str, bool]:
    """Generalised path step ``tag.class`` without digits, and whether the element is dropped."""
    drop, classes = tag in DROPPED, ""
    if attributes.strip(" /"):
        for name, *values in NAMES.findall(attributes):
            value = "".join(values)
            if tag not in ("html", "body", "article", "main"):
                drop = drop or marked(value)
            elif tag == "article":
                drop = drop or bool({"comment", "comments", "reply"} & set(re.split(
                    r"[^a-z]+", value.lower())))
            if name.lower() == "class":
                classes = ".".join(sorted(set(re.sub(r"[0-9]+", "", value).lower().split())))
        drop = drop or bool(HIDDEN.search(attributes))
    return (f"{tag}.{classes}" if classes else tag), drop


def read_blocks(html: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """Text blocks in page order: the containers around each, and its text.

    Each container is named by its path from the root.  Text in dropped
    elements is left out.  Unclosed tags are closed where a browser would:
    a new block closes an open paragraph, an end tag everything it encloses.
    """
    stack: list[tuple[str, bool, str]] = [("", False, "")]  # tag, dropped, container path
    containers: list[str] = []
    pieces: list[str] = []
    place: tuple[str, ...] = ()
    position = 0

    def block():
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        return [(place, text)] if text else []

    while position <= len(html):
        token = TOKEN.search(html, position)
        text = html[position:token.start() if token else len(html)]
        if text and not stack[-1][1]:
            if not pieces:
                place = tuple(containers)
            pieces.append(text)
        if not token:
            break
        position = token.end()
        tag = (token[2] or token[6] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            yield from block()
        elif tag == "br":
            pieces.append(" ")
        closing = token[1] or token[5]
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth and (tag in BLOCKS or not any(s[0] in BLOCKS for s in stack[depth + 1:])):
                del stack[depth:]
        elif tag not in VOID:
            if tag in BLOCKS:
                closes = {"p", tag} if tag in ("li", "dt", "dd", "td", "th", "tr") else {"p"}
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] in closes:
                        del stack[i:]
                        break
                    if stack[i][0] in BLOCKS:
                        break
            name, dropped = step(tag, token[3] or token[7] or "")
            inside = stack[-1]
            path = f"{inside[2]}/{name}" if tag in BLOCKS and tag != "p" else inside[2]
            stack.append((tag, dropped or inside[1], path))
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*/?>", re.I).search(html, position)
                if dropped or inside[1]:
                    stack.pop()
                    position = end.end() if end else len(html) + 1
        containers = [s[2] for s in stack[1:] if s[0] in CONTAINERS]
    yield from block()


def best_container(blocks: list[tuple[tuple[str, ...], str]]) -> tuple[str, int]:
    """Path of the page's main container and its length of text.

    Start at the outermost container and step into a child while the child
    holds most of the text; an article or main element ends the search.
    """
    sizes: Counter[str] = Counter()
    children: dict[str, set[str]] = {}
    for containers, text in blocks:
        for outer, inner in zip(("", *containers), dict.fromkeys(containers)):
            sizes[inner] += len(text)
            children.setdefault(outer, set()).add(inner)
    best = ""
    while inner := max(children.get(best, ()), key=lambda path: (sizes[path], path), default=""):
        inside = sizes[inner] / (sizes[best] if best else sum(len(text) for _, text in blocks))
        if inner == best or inside < 0.7:
            break
        best = inner
        if best.rpartition("/")[2].partition(".")[0] in ("article", "main"):
            break
    return best, sizes[best]


def host_paths(pages: DataFrame) -> DataFrame:
    """The container path that each host's pages agree on: (host, path).

    Every page votes for its best container with the length of its text.  Votes
    are summed per host and path before anything is shuffled.
    """
    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes: Counter[tuple[str, str]] = Counter()
            for host, html in zip(batch["host"], batch["html"]):
                path, size = best_container(list(read_blocks(html or "")))
                if path:
                    votes[host, path] += size
            yield pd.DataFrame([(*key, size) for key, size in votes.items()],
                               columns=["host", "path", "votes"])

    votes = pages.select("host", "html").mapInPandas(vote, "host string, path string, votes bigint")
    return votes.groupBy("host", "path").agg(F.sum("votes").alias("votes")).groupBy("host").agg(
        F.max(F.struct("votes", "path")).path.alias("path"))


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html") -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    Text comes from the elements at the host's winning path; a page that has
    none there uses its own best container.  Menus, headers, footers, sidebars,
    notices, adverts, forms, scripts, styles and comments are dropped wherever
    they stand.  Blocks are joined by one line break, white space inside a
    block becomes one space.  Null, empty and text-free pages give an empty
    text; pages without a URL share the empty host.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for html, path in zip(batch["html"], batch["path"]):
                blocks = list(read_blocks(html or ""))
                if not any(path in containers for containers, _ in blocks):
                    path = best_container(blocks)[0]
                texts.append("\n".join(text for containers, text in blocks
                                       if not path or path in containers))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(text) for text in texts]})

    source = pages.select(
        F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
        url_parts(F.col(url_column))[0].alias("host"), F.col(html_column).alias("html"))
    winners = written(host_paths(source), "host-paths")
    placed = source.join(winners, "host", "left").select("page_id", "url", "html", "path")
    return placed.mapInPandas(
        extract, "page_id bigint, url string, text string, n_chars bigint")
