"""Extract the main text of web pages, guided by what pages of one host share.

Each page is read into blocks of text with the path of containers around them; a
path's steps are tags with their classes, without numbers.  The container that holds
the whole article, with its title and lead, gets the page's vote, and each host's winning
path then decides for its pages.  A page whose text lies mostly elsewhere uses its own
best container.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.config import ensure_checkpoint_dir
from pulsekit.llm.words import blocks
from pulsekit.operators.joins import bounded_broadcast
from pulsekit.runtime import ship_package

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements whose content isn't markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "br", "img", "wbr"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center"}
# A start tag ends an open element of its own kind.
ENDS_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
BOILERPLATE = {"nav", "header", "footer", "aside", "menu", "button", "select", "dialog", "head", "svg", "object"}
# Elements that may have a header of their own.
SECTIONS = {"article", "main", "section"}
# Wrappers of whole pages often name the parts around the text, as in "content has-sidebar".
LAYOUT_NAME = re.compile(r"(?:^|[\s_-])(?:banner|menu|nav\w*|breadcrumbs?|sidebar|footer|header|masthead)(?:$|[\s_-])", re.I)
BOILERPLATE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|"
    r"cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|share|social|related|recommend\w*|"
    r"comments?|respond|disqus)(?:$|[\s_-])", re.I)
LEAST_SHARE = 0.7      # share of a page's text that its article has at least


class Page:
    """The text blocks of a page and the containers around them.

    ``blocks`` holds ``(container, text, is a title)`` of each block outside boilerplate,
    in page order.  Containers are numbered, parents before their children; those with
    the same path share a number.  Reading takes time in proportion to the page, however
    deep its elements are nested.

    Forms and elements named like boilerplate are left out, unless they turn out to wrap
    the article: they hold most of the text, and a title or only a layout name.  The header
    of an article stays if the title is in it.  If nothing else is left, they all stay."""

    def __init__(self, page: str):
        self.parents, self.steps, self._numbers = [0], [""], {}
        # Elements that may be boilerplate: the one around each, what it takes to stay, text and whether it has a title.
        self._around, self._needs, self._sizes, self._titled = [0], [""], [0], [False]
        self._found: list[tuple[int, bool, list[tuple[int, str]]]] = []
        self._read(page)
        for i in range(len(self._around) - 1, 0, -1):
            self._sizes[self._around[i]] += self._sizes[i]
            self._titled[self._around[i]] |= self._titled[i]
        stays = [True]
        for i in range(1, len(self._around)):
            wraps = self._titled[i] if self._needs[i] == "title" else (
                2 * self._sizes[i] > self._sizes[0] and (self._titled[i] or self._needs[i] == "size"))
            stays.append(wraps and stays[self._around[i]])
        self.blocks = self._texts(stays) or self._texts([True] * len(stays))

    def _texts(self, stays: list[bool]) -> list[tuple[int, str, bool]]:
        joined = ((container, " ".join(html.unescape("".join(t for i, t in parts if stays[i])).split()), title)
                  for container, title, parts in self._found)
        return [block for block in joined if block[1]]

    def _read(self, page: str) -> None:
        # Tag, container, inside boilerplate, innermost element that may be boilerplate, inside a title, inside a section.
        stack: list[tuple[str, int, bool, int, bool, bool]] = [("", 0, False, 0, False, False)]
        open_tags: Counter[str] = Counter()
        parts: list[tuple[int, str]] = []

        def end_block() -> None:
            if any(text and not text.isspace() for _, text in parts):
                title = stack[-1][4]
                self._found.append((stack[-1][1], title, parts.copy()))
                for i, text in parts:
                    self._sizes[i] += len(text.strip())
                    self._titled[i] |= title
            parts.clear()

        def close(depth: int) -> None:
            open_tags.subtract(element[0] for element in stack[depth:])
            del stack[depth:]

        at = 0
        while match := TOKEN.search(page, at):
            if not stack[-1][2]:
                parts.append((stack[-1][3], page[at:match.start()]))
            at = match.end()
            closing, tag = match[1], (match[2] or "").lower()
            if not tag:
                continue
            if tag not in INLINE:
                end_block()
            elif tag in ("br", "wbr", "img"):
                parts.append((0, " " if tag == "br" else ""))
            if closing:
                if open_tags[tag] > 0:
                    depth = len(stack) - 1
                    # An inline end tag doesn't end the blocks around it.
                    while stack[depth][0] != tag and (tag not in INLINE or stack[depth][0] in INLINE):
                        depth -= 1
                    if stack[depth][0] == tag:
                        close(depth)
            elif tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif tag not in EMPTY:
                if tag in ENDS_ITSELF:
                    depth = len(stack) - 1
                    while depth and stack[depth][0] in INLINE:
                        depth -= 1
                    if stack[depth][0] == tag:
                        close(depth)
                _, container, dropped, unsure, title, section = stack[-1]
                names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMES.finditer(match[3])} if match[3] else {}
                own_header = tag == "header" and section
                dropped = dropped or (tag in BOILERPLATE and not own_header)
                if not dropped and tag not in ("html", "body"):
                    needs = ("title" if own_header else "size and title" if any(BOILERPLATE_NAME.search(n) for n in names.values())
                             else "size" if tag == "form" or any(LAYOUT_NAME.search(n) for n in names.values()) else None)
                    if needs:
                        self._around.append(unsure)
                        self._needs.append(needs)
                        self._sizes.append(0)
                        self._titled.append(False)
                        unsure = len(self._around) - 1
                if tag in CONTAINERS:
                    classes = sorted({re.sub(r"[\d/]+", "", c) for c in names.get("class", "").lower().split()} - {""})
                    container = self._number(container, ".".join([tag, *classes]))
                open_tags[tag] += 1
                stack.append((tag, container, dropped, unsure, title or tag == "h1", section or tag in SECTIONS))
        if not stack[-1][2]:
            parts.append((stack[-1][3], page[at:]))
        end_block()

    def _number(self, parent: int, step: str) -> int:
        number = self._numbers.setdefault((parent, step), len(self.parents))
        if number == len(self.parents):
            self.parents.append(parent)
            self.steps.append(step)
        return number

    def find(self, path: str) -> int | None:
        """The container with this path."""
        number: int | None = 0
        for step in path.split("/")[1:]:
            number = self._numbers.get((number, step))
            if number is None:
                break
        return number

    def path(self, container: int) -> str:
        steps = []
        while container:
            steps.append(self.steps[container])
            container = self.parents[container]
        return "/".join(["", *reversed(steps)])

    def within(self, container: int) -> list[str]:
        """The texts inside a container."""
        inside = [False] * len(self.parents)
        for i, parent in enumerate(self.parents):
            inside[i] = i == container or inside[parent]
        return [text for i, text, _ in self.blocks if inside[i]]

    def best_container(self) -> int:
        """The container that holds the whole article.

        The deepest one with ``LEAST_SHARE`` of the text is its core.  The article is the
        ``article`` or ``main`` element around the core; without one it reaches up to the
        page's title and to text that stands directly in a container around the core."""
        sizes, titles, direct = [0] * len(self.parents), [False] * len(self.parents), set()
        for i, text, title in self.blocks:
            sizes[i] += len(text)
            titles[i] |= title
            direct.add(i)
        for i in range(len(self.parents) - 1, 0, -1):
            sizes[self.parents[i]] += sizes[i]
            titles[self.parents[i]] |= titles[i]
        # Only one child can hold most of the text, and it comes after its parent.
        around = [0]
        for i, parent in enumerate(self.parents):
            if i and parent == around[-1] and sizes[i] >= LEAST_SHARE * sizes[0] > 0:
                around.append(i)
        around.reverse()
        for tag in ("article", "main"):
            for i in around:
                if self.steps[i].split(".")[0] == tag:
                    return i
        titled = next((place for place, i in enumerate(around) if titles[i]), 0)
        return around[max([titled, *(place for place, i in enumerate(around) if i in direct)])]


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text``: the main text, one line for each block.

    Needs the columns ``page_id``, ``url`` and ``html`` and ignores others.  Null,
    empty and text-free pages give an empty text; pages without a host vote
    together.  Nothing is cut off, and repeated rows are extracted each."""
    ship_package(pages.sparkSession)
    ensure_checkpoint_dir(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/:?#]+)", 1)), F.lit(""))
    source = pages.select("page_id", "url", F.col("html").alias("text"), host.alias("host"))
    id_type = source.schema["page_id"].dataType.simpleString()

    def vote(batches):
        for block in blocks(batches):
            votes: Counter[tuple[str, str]] = Counter()
            for name, text in zip(block.column("host").to_pylist(), block.column("text").to_pylist(), strict=True):
                page = Page(text or "")
                votes[name, page.path(page.best_container())] += 1
            yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in votes], pa.string()), pa.array([p for _, p in votes], pa.string()),
                                              pa.array(votes.values(), pa.int64())], ["host", "path", "votes"])

    def extract(batches):
        for block in blocks(batches):
            texts = []
            for text, path in zip(block.column("text").to_pylist(), block.column("path").to_pylist(), strict=True):
                page = Page(text or "")
                container = page.find(path) if path else None
                found = page.within(container) if container is not None else []
                if not found or sum(map(len, found)) < LEAST_SHARE * sum(len(t) for _, t, _ in page.blocks):
                    found = page.within(page.best_container())
                texts.append("\n".join(found))
            yield pa.RecordBatch.from_arrays([block.column("page_id"), block.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    votes = (source.select("host", "text").mapInArrow(vote, "host string, path string, votes bigint")
             .where("path <> ''").groupBy("host", "path").agg(F.sum("votes").alias("votes")))
    order = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    winners = votes.withColumn("place", F.row_number().over(order)).where("place = 1").select("host", "path")
    return (source.join(bounded_broadcast(winners.checkpoint()), "host", "left").select("page_id", "url", "text", "path")
            .mapInArrow(extract, f"page_id {id_type}, url string, text string"))


def page_report(pages: DataFrame) -> DataFrame:
    """The main text of every page and its number of characters."""
    return extract_pages(pages).withColumn("n_chars", F.char_length("text").cast("long"))
