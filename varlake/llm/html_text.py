"""Main text of web pages, with the pages of a host agreeing on where it lies.

1. Every page's containers are scored by the running text they hold, less the text of links. An
   ``article`` is one container, whatever it holds. The best one votes, by its path of tags and
   classes. Numbers in class names are left out, so that
   ``post-17`` and ``post-18`` vote together.
2. Votes are added up per host.
3. Each page is read again and its text taken from the container at its host's winning path, or
   from its own best container if it has none there.

Menus, headers, footers, asides, forms, scripts, styles and boxes whose class or id marks them as
adverts, notices, sidebars or reader comments are never text, unless a page has no other.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varlake.llm.lookup import look_up
from varlake.llm.url_filter import url_host
from varlake.sources.scratch import materialize

# A tag with its attributes, a comment, a declaration, or an element whose content isn't text. Attributes
# are taken once and for all, so that a page cut off inside a tag is not tried in every other way.
_ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg|select|button)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_DIGITS = re.compile(r"\d+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags that end the block before them. All others, unknown ones and formulas too, are part of a line of text.
BREAKING = frozenset(
    "address article aside blockquote body br caption center col colgroup dd details dialog dir div dl dt fieldset figcaption figure footer form frameset "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li link main menu meta nav ol optgroup option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
ASIDE = frozenset("head nav header footer aside form dialog menu".split())
CONTAINERS = frozenset("html body main article section div td".split())
HEADINGS = frozenset(["h1", "h2"])
TEXTS = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd".split())
# Words of a class, id or role that mark what isn't the article, ...
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner comment comments disqus replies respond sidebar "
    "menu nav navbar navigation breadcrumb breadcrumbs cookie cookies consent notice notices popup modal newsletter subscribe "
    "share sharing social related recommended footer header masthead widget pagination pager complementary contentinfo search".split()
)
# ... and words that may stand beside them. Any other word, as in related-work or article-header, speaks for the text.
PLAIN = frozenset(
    "a area at bar block bottom box btn button buttons by col column container content de div follow for global home icons in inner item items js left links list "
    "main media middle module more new of on outer overlay page pages panel post posts primary right row secondary section signup site slot sticky stories sub the "
    "thread to top unit us user wp wrap wrapper".split()
)
_PART = re.compile(r"[a-z]+")


def _is_mark(name: str) -> bool:
    parts = _PART.findall(name)
    return not MARKS.isdisjoint(parts) and all(part in MARKS or part in PLAIN for part in parts)


def _class_path(tag: str, attributes: str) -> tuple[str, bool]:
    """The tag with its classes, numbers left out, and whether they mark it as not the article.

    Lines of text are never marked; the ids of headings and paragraphs name their subject and don't count."""
    names, marked = [], False
    for kind, *values in _NAMES.findall(attributes):
        value = next((v for v in values if v), "").lower()
        if kind.lower() == "class" or tag in BREAKING - TEXTS:
            marked = marked or tag in BREAKING and any(map(_is_mark, value.split()))
        if kind.lower() == "class":
            names += sorted(_DIGITS.sub("", value).split())
    return ".".join([tag, *names]), marked


class Page:
    """The blocks of text on a page, each with the containers around it.

    If nothing is left but what names mark as not the article, the names don't count."""

    def __init__(self, source: str):
        self._read(source, by_name=True)
        if not self.blocks:
            self._read(source, by_name=False)

    def _read(self, source: str, by_name: bool) -> None:
        self.paths: list[str] = [""]
        self.parents: list[int] = [0]
        self.headed: set[int] = set()  # containers with a main heading of their own
        self.blocks: list[tuple[int, str, int]] = []  # innermost container, text, characters in links
        stack: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, container, hidden
        text: list[str] = []
        linked, at = 0, 0

        def close() -> None:
            nonlocal linked
            if text:
                if block := " ".join(html.unescape("".join(text)).split()):
                    self.blocks.append((stack[-1][1], block, linked))
                text.clear()
            linked = 0

        for match in _MARKUP.finditer(source):
            if match.start() > at and not stack[-1][2]:
                text.append(source[at : match.start()])
                linked += (match.start() - at) * any(tag == "a" for tag, *_ in stack[-3:])
            at = match.end()
            tag = (match[3] or "").lower()
            if not tag:
                continue
            if tag in BREAKING:
                close()
            if match[2]:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] == tag:
                        del stack[k:]
                        break
                    if tag not in BREAKING and stack[k][0] in BREAKING or tag == "p" and stack[k][0] in CONTAINERS:
                        break  # a stray end tag closes nothing outside its own block
                continue
            if tag in VOID:
                continue
            _, container, hidden = stack[-1]
            if tag in BREAKING:
                while stack[-1][0] and stack[-1][0] not in BREAKING or stack[-1][0] == "p":  # a new block ends an open paragraph
                    stack.pop()
                _, container, hidden = stack[-1]
            name, marked = _class_path(tag, match[4]) if match[4] else (tag, False)
            hidden = hidden or tag in ASIDE or by_name and marked and tag not in ("html", "body", "article", "main")
            if tag in HEADINGS:
                self.headed.add(container)
            if tag in CONTAINERS and not hidden and (tag == "article" or "/article" not in self.paths[container]):
                self.paths.append(f"{self.paths[container]}/{name}")
                self.parents.append(container)
                container = len(self.paths) - 1
            stack.append((tag, container, hidden))
        if not stack[-1][2]:
            text.append(source[at:])
        close()

    def best(self) -> str:
        """The path of the container with the best score. A container also gets most of what its parts
        score, so it beats them when its text is spread over several. If the heading stands just
        outside the best one, next to little else, the container around both is taken."""
        own = [0.0] * len(self.paths)
        for container, block, linked in self.blocks:
            own[container] += max(len(block) - 2 * linked, 0)
        scores, held = list(own), list(own)
        for k in range(len(self.paths) - 1, 0, -1):
            scores[self.parents[k]] += 0.8 * scores[k]
            held[self.parents[k]] += held[k]
        best = max(range(len(scores)), key=lambda k: (scores[k], k))
        around = self.parents[best]
        if best not in self.headed and around in self.headed and held[best] >= 0.8 * held[around]:
            best = around
        return self.paths[best]

    def text(self, path: str) -> str | None:
        """The blocks inside the containers at ``path``, one a line; None if there is no such container."""
        inside = [False] * len(self.paths)
        for k, own in enumerate(self.paths):
            inside[k] = own == path or k > 0 and inside[self.parents[k]]
        return "\n".join(block for k, block, _ in self.blocks if inside[k]) if any(inside) else None


def main_text(source: str, winner: str | None = None) -> str:
    """The main text of a page, at the path ``winner`` if the page has text there."""
    page = Page(source)
    return (winner is not None and page.text(winner)) or page.text(page.best()) or ""


def host_paths(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """Every ``host`` with its number of ``pages`` and ``path``, the container path most of them vote for
    (of equals, the first by name; NULL if none has any html)."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [Page(x).best() if (x := value.as_py()) else None for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], names=["host", "path"])

    votes = pages.select(url_host(F.col(url)).alias("host"), F.col(source).cast("string")).mapInArrow(vote, "host string, path string")
    counts = votes.groupBy("host", "path").agg(F.count("*").alias("n"))
    return counts.groupBy("host").agg(F.sum("n").alias("pages"), F.min_by("path", F.when(F.col("path").isNotNull(), F.struct(-F.col("n"), "path"))).alias("path"))


def extract_text(pages: DataFrame, url: str = "url", source: str = "html", into: str = "text") -> DataFrame:
    """``pages`` without ``source`` but with its main text ``into``; empty for a page without text or a NULL one.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by line breaks in page order. One row comes back for each row given. URLs without a host
    share the empty one.
    """
    others = [c for c in pages.columns if c not in (source, into)]
    schema = T.StructType([T.StructField(f"c{k}", pages.schema[c].dataType) for k, c in enumerate(others)] + [T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(h.as_py() or "", w.as_py()) for h, w in zip(batch.column(len(others)), batch.column(len(others) + 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(found, pa.string())], names=schema.names)

    rows = pages.select(*[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(others)], F.col(source).cast("string").alias("html"), url_host(F.col(url)).alias("host"))
    winners = materialize(pages.sparkSession, host_paths(pages, url, source), "host-paths")
    total = winners.agg(F.coalesce(F.sum("pages"), F.lit(0))).first()[0]
    placed = look_up(rows, winners, "host", "pages", total).select(*schema.names[:-1], "html", "path")
    return placed.mapInArrow(extract, schema).toDF(*others, into)
