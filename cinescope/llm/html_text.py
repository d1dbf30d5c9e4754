"""Main text of web pages by consensus about each host's page layout.

Pages of one host share a template, so where the main text sits is decided for
the host, not for each page.

1. Every page's containers (``article``, ``main``, ``div``, ...) are scored by the
   words of running text in them, links counting against them. A container is
   named by its path of tags and classes with digits generalised, such as
   ``body/div.post-#``.
2. Spark adds up the votes per host and path. The best path of a host is the
   deepest one that holds most of the text its pages have.
3. Pages are read again. The winning path, or the page's own best container
   where it is missing, tells where the article is. The text is that of the whole
   article: of the outermost container around this place that is an ``article``,
   or has the title or running text of its own. On pages that mark no article,
   containers beside it that hold passages of running text belong to it as well,
   unless they have more text than the place that the host's pages agree on.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments never count as text, wherever they stand. Some of them are known
by a class, id or role only. Such a name is ignored where the element holds
the article.

Odd input: a NULL or empty page gives empty text, and so does one without
running text. Unclosed and wrongly nested tags are closed by what follows.
Pages without a host vote together. Other columns and repeated rows pass
through; an empty table gives no rows.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinescope.session import scratch_location

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
                     # A quote opens a value only behind an equals sign.
                     r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|))*+)>", re.S)
_ATTRIBUTE = re.compile(r"([^\s\"'=/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_SPACES = re.compile(r"\s+")
_DIGITS = re.compile(r"\d+")
# Words without a link that make a block a passage of text, and not a label or a line of small print.
PASSAGE_WORDS = 10
# Elements nested deeper share the path of the one at this depth, so paths stay short on broken pages.
DEPTH = 100

RAW = set("script style noscript template textarea title svg iframe object canvas".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
CONTAINERS = set("article main section div td body".split())
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split())
NOT_CONTENT = set("nav header footer aside form button select dialog menu head".split())
# Classes, ids and roles that mark an element as something other than the article.
NOT_CONTENT_NAMES = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent cookie cookies discussion disqus footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice notices pagination popup promo promoted promotion related replies reply respond search share sharing
    sidebar social sponsor sponsored subscribe toolbar widget""".split())
# Words that may stand beside these in one name, as in "site-footer"; others change its meaning, as in "has-sidebar".
NAME_FILLERS = set("""area articles bar block bottom box buttons container form global inner left links list main page posts
    primary right secondary section signup site slot top wrap wrapper""".split())
# Ids of other elements, such as headings and sections, are the targets of links into the article.
NAMED_BY_ID = set("div ul ol table td".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# An open element on the left ends where one of the tags on the right begins.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "tr": {"tr", "tbody", "tfoot"}, "option": {"option"}}


def _is_other(name: str) -> bool:
    """Whether a class, id or role as a whole names something other than the article."""
    words = {word.lower() for word in _NAME_PARTS.findall(name)}
    return not words.isdisjoint(NOT_CONTENT_NAMES) and words <= NOT_CONTENT_NAMES | NAME_FILLERS


def _names(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """``(class, is hidden, is named as something other than content)`` of an element."""
    values = {name.lower(): next(filter(None, value), "") for name, *value in reversed(_ATTRIBUTE.findall(attributes))}
    classes = values.get("class", "").split()
    names = classes + values.get("role", "").split()
    if tag in NAMED_BY_ID and "section" not in classes:
        names.append(values.get("id", ""))
    hidden = "hidden" in values or values.get("aria-hidden") == "true"
    return _DIGITS.sub("#", classes[0]) if classes else "", hidden, any(map(_is_other, names))


class Block(NamedTuple):
    """A paragraph, heading or the like."""

    path: str
    text: str
    linked: int  # characters inside links
    is_title: bool
    inside: tuple[int, ...]  # elements around it that are named as something other than content

    @property
    def worth(self) -> int:
        """Characters of running text, links counting against them."""
        return len(self.text) - 2 * self.linked


def blocks(page: str | None) -> list[Block]:
    """Every block of possible content, in page order."""
    articles: list[tuple[int, ...]] = []
    found = list(_all_blocks(page or "", articles))
    shares: dict[int, int] = {}
    everything = 0
    for block in found:
        everything += max(block.worth, 0)
        for element in block.inside:
            shares[element] = shares.get(element, 0) + max(block.worth, 0)
    if not shares:
        return found
    # An element holds the article if every article and title is in it with most of the running text. On pages
    # without any of these it must have nearly all text, as readers' comments can be longer than an article.
    marks = articles + [block.inside for block in found if block.is_title and block.worth > 0]
    around = set(marks[0]).intersection(*marks[1:]) if marks else set(shares)
    least = everything / 2 if marks else everything * 0.9
    others = {element for element, share in shares.items() if element not in around or share <= least}
    return [block for block in found if others.isdisjoint(block.inside)]


def _all_blocks(page: str, articles: list[tuple[int, ...]]) -> Iterator[Block]:
    """Blocks outside of what its tag or attributes hide; adds to ``articles`` what is around each article."""
    stack: list[tuple[str, str, bool, tuple[int, ...]]] = []  # tag, path, hidden from content, named elements around
    parts: list[str] = []
    linked = in_link = place = 0

    def finished() -> Iterator[Block]:
        nonlocal linked
        text = _SPACES.sub(" ", "".join(parts)).strip()
        if text:
            tag, path, _, inside = stack[-1] if stack else ("", "", False, ())
            yield Block(path, text, linked, tag == "h1", inside)
        parts.clear()
        linked = 0

    def take(until: int) -> None:
        nonlocal linked
        if until > place and not (stack and stack[-1][2]):
            text = html.unescape(page[place:until])
            parts.append(text)
            linked += len(text) * bool(in_link)

    # No tag can begin behind the last one's end.
    last = page.rfind(">")
    start = page.find("<")
    while 0 <= start < last or page.startswith("<!--", start) and start >= 0:
        found = _MARKUP.match(page, start)
        if not found:
            start = page.find("<", start + 1)
            continue
        take(start)
        place = found.end()
        closing, tag, attributes = found.groups()
        tag = (tag or "").lower()
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, place)
            place = end.end() if end else len(page)
        start = page.find("<", place)
        if not tag or tag in RAW:
            continue
        if closing:
            in_link -= tag == "a" and in_link > 0
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if tag in BLOCKS:
                yield from finished()
            if depth is not None:
                del stack[depth:]
            continue
        if tag == "br":
            parts.append("\n")
        if tag in BLOCKS:
            yield from finished()
            while stack and tag in CLOSED_BY.get(stack[-1][0], ()):
                stack.pop()
        in_link += tag == "a"
        if tag not in VOID and tag in BLOCKS | NOT_CONTENT:
            name, unseen, other = _names(tag, attributes) if attributes else ("", False, False)
            _, path, hidden, inside = stack[-1] if stack else ("", "", False, ())
            if tag in CONTAINERS and path.count("/") < DEPTH:
                path = f"{path}/{tag}.{name}" if name else f"{path}/{tag}"
            # A template may label the whole page; only elements inside it are taken out.
            labels_page = tag in ("body", "html", "main", "article")
            if other and not labels_page and len(inside) < DEPTH:
                inside += (place,)
            # The header of an article holds its title.
            of_article = tag == "header" and any(outer == "article" for outer, *_ in stack)
            hidden = hidden or tag in NOT_CONTENT and not of_article or unseen and not labels_page
            if tag in ("main", "article") and not hidden:
                articles.append(inside)
            stack.append((tag, path, hidden, inside))
    take(len(page))
    yield from finished()


def container_scores(page: str | None) -> dict[str, int]:
    """Characters of running text below each container path, less what is linked."""
    scores: dict[str, int] = {}
    for block in blocks(page):
        path = block.path
        while path:
            scores[path] = scores.get(path, 0) + block.worth
            path = path.rpartition("/")[0]
    return scores


def best_path(scores: dict[str, int]) -> str:
    """The deepest container with at least three quarters of the text."""
    most = max(scores.values(), default=0)
    return max((p for p, s in scores.items() if s > 0 and 4 * s >= 3 * most), key=lambda p: (p.count("/"), scores[p], p), default="")


def below(path: str, root: str) -> bool:
    return path == root or path.startswith(root + "/")


def whole_article(found: list[Block], path: str) -> str:
    """The outermost container around ``path`` that is an article, or has the title or running text of its own."""
    own = {block.path for block in found if block.worth > 0}
    titles = [block.path for block in found if block.is_title and block.worth > 0]
    root, inner = path, path
    in_article = _is_article(path, "article")
    marked = any(part.partition(".")[0] in ("article", "main") for p in own for part in p.split("/"))
    passages = [] if marked else [b for b in found if not b.linked and len(b.text.split()) >= PASSAGE_WORDS]
    while inner:
        outer = inner.rpartition("/")[0]
        has_title = any(below(t, outer) for t in titles) and not any(below(t, root) for t in titles)
        beside = sum(b.worth for b in passages if below(b.path, outer) and not below(b.path, root))
        has_passage = beside and beside <= sum(b.worth for b in found if below(b.path, root))
        if outer in own or has_title or has_passage or _is_article(outer, "article") or not in_article and _is_article(outer, "main"):
            root = outer
        in_article = in_article or _is_article(outer, "article")
        inner = outer
    return root


def _is_article(path: str, tag: str) -> bool:
    return path.rpartition("/")[2].partition(".")[0] == tag


def main_text(page: str | None, host_path: str | None) -> str:
    """The article around the host's path, or around the page's own best container where it has none."""
    found = blocks(page)
    path = host_path if host_path and any(below(block.path, host_path) for block in found) else best_path(container_scores(page))
    root = whole_article(found, path)
    return "\n\n".join(block.text for block in found if below(block.path, root))


def host_of(url_col: str) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url_col, r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1), F.lit("")))


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals: dict[tuple[str, str], list[int]] = {}
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
            for path, score in container_scores(page.as_py()).items():
                vote = totals.setdefault((host, path), [0, 0])
                vote[0] += max(score, 0)
                vote[1] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([h for h, _ in totals], pa.string()), pa.array([p for _, p in totals], pa.string()),
             pa.array([v[0] for v in totals.values()], pa.int64()), pa.array([v[1] for v in totals.values()], pa.int64())],
            names=["host", "path", "score", "pages"])


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host, path``: the container path that each host's pages agree on."""
    votes = pages.select(host_of(url_col).alias("host"), F.col(html_col).alias("html")) \
        .mapInArrow(_votes, "host string, path string, score long, pages long") \
        .groupBy("host", "path").agg(F.sum("score").alias("score"), F.sum("pages").alias("pages"))
    most = F.max("score").over(Window.partitionBy("host"))
    depth = F.size(F.split("path", "/"))
    return (votes.withColumn("most", most).filter("score > 0 AND 4 * score >= 3 * most")
            .groupBy("host").agg(F.max(F.struct(depth.alias("depth"), "score", "path")).alias("best"))
            .select("host", F.col("best.path").alias("path")))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", output_col: str = "text") -> DataFrame:
    """All columns of ``pages`` but the HTML, with the main text in ``output_col``."""
    folder = scratch_location(pages.sparkSession, "host-paths")
    host_paths(pages, url_col, html_col).write.parquet(folder)
    paths = pages.sparkSession.read.parquet(folder).select(F.col("host").alias("__host"), F.col("path").alias("__path"))
    kept = [c for c in pages.columns if c not in (html_col, output_col)]
    joined = (pages.withColumn("__host", host_of(url_col)).join(paths, "__host", "left")
              .select(F.col(html_col).alias("__html"), "__path", *kept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), path.as_py()) for page, path in zip(batch.column(0), batch.column(1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(texts, pa.string())], names=[*kept, output_col])

    return joined.mapInArrow(run, pages.select(*kept).withColumn(output_col, F.lit("")).schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of the ``pages`` table with its length."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
