"""The main text of web pages, by agreement among the pages of a host.

Every page names the smallest container that holds all its running text, as a path
of tags and classes without numbers. The pages of a host vote, and each page is
then cut again at the host's favourite path that it has.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import saved

#: Elements whose text is part of the block around them, and those that hold other blocks.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small "
             "span strike strong sub sup time tt u var wbr".split())
CONTAINERS = set("html body main article section div nav header footer aside form table tbody tr td th ul ol dl "
                 "blockquote center fieldset details dialog menu noscript figure address hgroup search".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are no part of an article, wherever they stand.
FOREIGN = set("nav footer aside form menu noscript dialog search".split())
#: Words in classes, ids and roles of such parts.
FOREIGN_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|alert|popup|modal|"
    r"overlay|menu|nav|navbar|navigation|breadcrumbs?|sidebar|side|aside|complementary|footer|masthead|topbar|toolbar|"
    r"comments?|commentlist|replies|respond|disqus|related|recommended|share|sharing|social|newsletter|subscribe|"
    r"signup|login|search|pagination|pager|widgets?|tags|byline-social|hidden|site-header|page-header)(?:$|[\s_-])",
    re.I)

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|template|iframe|select|svg|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?>[^<>\"']|\"[^\"<>]*\"|'[^'<>]*')*)>"
    r"|</?[a-z][^<>]*>|<[!?][^>]*>", re.I | re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Class names of whole articles. Other names on such a container are mostly its topics, and
#: nothing in it is left outside.
ARTICLE_NAMES = set("article post story hentry blog-post single-post".split())

#: Share of a page's running text that may stay outside the chosen container.
NEGLIGIBLE = 0.03
#: Containers that are parts of an article, and those that are either parts or a page's layout.
PARTS = set("ul ol dl blockquote figure details".split())
LAYOUT = set("section table tbody tr td th".split())


@lru_cache(maxsize=50_000)
def _kind(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's label in paths, and whether it is foreign to an article."""
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes))
    words = names.lower().split()
    label = ".".join([tag, *sorted(set(re.sub(r"\d+", "#", names).lower().split()))])
    if ARTICLE_NAMES.isdisjoint(words):
        foreign = bool(FOREIGN_NAME.search(names))
    else:
        foreign = any(map(FOREIGN_NAME.fullmatch, words))
    return label, tag in FOREIGN or tag not in ("html", "body", "main", "article") and foreign


def _whole_article(path: str) -> bool:
    """Whether the last element of a path is an article by its tag or class."""
    return not ARTICLE_NAMES.isdisjoint(path.rpartition(">")[2].split("."))


class Page:
    """A page's containers, and its text in order as (container, whether linked, text)."""

    def __init__(self, source: str):
        self.parent, self.tag, self.path, self.foreign = [-1], [""], [""], [False]
        self.text: list[tuple[int, bool, str]] = []
        stack: list[tuple[str, int]] = [("", 0)]
        links, at = 0, 0
        for found in _TAG.finditer(source):
            if found.start() > at:
                self.text.append((stack[-1][1], links > 0, source[at:found.start()]))
            at = found.end()
            closing, tag = found[2], (found[3] or "").lower()
            if tag == "a":
                links = 0 if closing else 1
            if tag in INLINE or not tag and not found[1]:
                continue
            self.text.append((stack[-1][1], False, " "))
            if tag in ("p", "li") and stack[-1][0] == tag:  # these end where the next one begins
                stack.pop()
            if tag not in CONTAINERS and (closing and stack[-1][0] != tag or not closing and (
                    not found[4] or tag in VOID or not _kind(tag, found[4])[1])):
                continue  # a plain block, unless its class makes it foreign
            links = 0
            if closing:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
                if depth:
                    del stack[depth:]
            else:
                label, foreign = _kind(tag, found[4])
                above = stack[-1][1]
                foreign = foreign or tag == "header" and "article" not in self.path[above] and "main" not in self.path[above]
                self.parent.append(above)
                self.tag.append(tag)
                self.path.append(f"{self.path[above]}>{label}")
                self.foreign.append(self.foreign[above] or foreign)
                stack.append((tag, len(self.parent) - 1))
        if at < len(source):
            self.text.append((stack[-1][1], links > 0, source[at:]))

    def main_path(self) -> str:
        """The path of the innermost container with the whole article; empty without running text."""
        size = [0] * len(self.parent)
        for container, linked, text in self.text:
            if not linked and not self.foreign[container]:
                size[container] += len(text) - text.count(" ")
        own = list(size)
        children: dict[int, list[int]] = {}
        for k in range(len(size) - 1, 0, -1):
            size[self.parent[k]] += size[k]
            children.setdefault(self.parent[k], []).append(k)
        at = 0
        while size[at] and not _whole_article(self.path[at]) and (below := children.get(at)):
            largest = max(below, key=lambda k: (size[k], -k))
            tag, outside = self.tag[largest], size[0] - size[largest]
            beside = own[at] if self.tag[at] not in ("", "html", "body") else 0  # text between the containers
            if beside or tag in PARTS or outside > NEGLIGIBLE * size[0] or tag in LAYOUT and size[largest] < size[at]:
                break
            at = largest
        return self.path[at] if size[at] else ""

    def extract(self, path: str) -> str:
        """The text of every container with this path, without foreign parts."""
        inside = [False] * len(self.parent)
        for k in range(len(inside)):
            inside[k] = self.path[k] == path or k > 0 and inside[self.parent[k]]
        text = "".join(html.unescape(t) if "&" in t else t for container, _, t in self.text
                       if inside[container] and not self.foreign[container])
        return " ".join(text.split())


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([Page(x or "").main_path() for x in batch.column(1).to_pylist()], pa.string())],
            ["host", "path"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for source, paths in zip(batch.column("html").to_pylist(), batch.column("paths").to_pylist()):
            page = Page(source or "")
            path = next((p for p in paths or () if p in page.path), None)
            texts.append((page.extract(path) if path else "") or page.extract(page.main_path()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def host_paths(pages: DataFrame) -> DataFrame:
    """Per host the paths that its pages (host, html) vote for, most votes first."""
    votes = pages.where("host is not null").select("host", "html").mapInArrow(_vote, "host string, path string")
    counted = votes.where("path <> ''").groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("rank"), "path")))
    return counted.groupBy("host").agg(F.transform(ranked, lambda x: x["path"]).alias("paths"))


def main_texts(pages: DataFrame) -> DataFrame:
    """The article text of every page (page_id, url, html).

    Returns page_id, url, text and n_chars (code points). Text has character
    references decoded, white space as single spaces, and blocks in page order
    joined by one space. Null and empty html and pages without running text give
    an empty text; pages without a host in their url are cut at their own best
    container. Repeated rows give repeated results.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    sites = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    paths = saved(host_paths(sites), "host_paths")
    return sites.join(paths, "host", "left").select("page_id", "url", "html", "paths").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")
