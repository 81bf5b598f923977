"""Main text of web pages along the container path that a host's pages agree on.

Pages of one host share a template, so the element that holds the article sits
at the same place in most of them.  Every page scores its containers by the
share of running text they hold and votes for the one that holds the whole
article, named by its path of tags and classes, with numbers generalised.  Spark
counts the votes per host; each page is then read again along the winning path.
A page without an element at that path uses its own best container.

Menus, page headers, footers, sidebars, notices, adverts, forms, reader comments,
scripts, styles and markup are left out.  An element that is marked as such a part
but holds the page's article, as a layout "with sidebar" does, is kept.  White space inside a block becomes one
space, character references are decoded, and blocks are joined by a line feed.

A null or empty page gives an empty text.  Pages without a host vote together.
Pages that end early or leave elements open are read as far as they go.  Repeated
rows are extracted as often as they come; an empty table gives no rows.
"""

from __future__ import annotations

import html as references
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.url_rules import host_of
from airshed.sources.tables import read_table
from airshed.workspace import checkpoint_root, join_path

# Names with or without a value.  Only a quote right after the equals sign opens a quoted value,
# which may hold a ">"; any other quote is an ordinary character.
ATTRIBUTES = r"""(?:[\s/]|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*"|'[^']*'|[^\s>]*+))?+)*+"""
# Comments and tags with their attributes.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({ATTRIBUTES})(?:>|\Z)", re.S)
LABELS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements whose content is not text of the page.
RAW = {"script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "title",
       "select", "math", "canvas", "audio", "video", "button"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "th",
              "header", "footer", "nav", "aside", "form", "ul", "ol", "dl", "blockquote", "figure",
              "center", "fieldset", "details", "dialog", "menu"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "hr",
                       "address", "caption", "figcaption", "summary", "head", "option", "legend"}
# Table parts that end where the next one begins: what closes, up to which element.
ENDED_BY = {"td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
            "tr": ({"tr"}, {"table"}), "tbody": ({"tbody"}, {"table"})}
LEFT_OUT = {"nav", "footer", "aside", "form", "menu", "dialog"}
# Words in a class, id or role that mark parts around an article.
AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|cookies?|consent|notice|alert|"
    r"newsletter|subscribe|popup|modal|sidebar|side|widget|related|recommended|share|sharing|social|"
    r"comments?|replies|respond|disqus|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|"
    r"footer|header|masthead|toolbar|search|login|complementary|contentinfo)(?:$|[\s_-])", re.I)
# The header of an article holds its title: so named, or any header within an article.
OWN_HEADER = re.compile(r"(?:^|(?<=\s))(?:entry|post|article|story|content)[_-]+header(?=$|[\s_-])", re.I)
ANY_HEADER = re.compile(r"header", re.I)
# Elements that are a layout around an article only if they hold the main element.
ASIDE = {"nav", "footer", "aside", "menu", "dialog", "header"}
# Parts whose text can be longer than a short article's.
LONG = re.compile(r"(?:^|[\s_-])(?:comments?|replies|respond|disqus|cookies?|consent|notice|modal|popup)"
                  r"(?:$|[\s_-])", re.I)
# The article lies around the innermost container that holds this share of the running text.
MOST = 0.7
# A marked container with the page's only article is no teaser from this share of the running text.
ONE_ARTICLE = 0.3


class Container:
    """An element that holds blocks: its tag, its path of tags and classes, and the containers above it.

    ``labels`` are its class, id and role; ``marked`` says that tag or labels name a part around
    an article, and ``named`` that the path shows it: by the tag or a class.
    """

    __slots__ = ("tag", "path", "above", "labels", "marked", "named")

    def __init__(self, tag: str, path: str, above: tuple[int, ...], labels: dict[str, str], inside: set[str]):
        self.tag, self.path, self.above, self.labels = tag, path, above, " ".join(labels.values())
        own = ANY_HEADER if "article" in inside else OWN_HEADER
        by_tag = tag in LEFT_OUT or (tag == "header" and not inside & {"article", "main"}
                                     and not own.search(self.labels))
        by_label = tag not in ("html", "body", "article", "main") and bool(AROUND.search(own.sub("", self.labels)))
        self.marked = by_tag or by_label
        self.named = by_tag or by_label and bool(AROUND.search(own.sub("", labels.get("class", ""))))


class Block:
    """A run of text between block tags: where it lies, and how much of it is links."""

    __slots__ = ("parents", "parts", "linked", "outside")

    def __init__(self, parents: tuple[int, ...]):
        self.parents, self.outside = parents, False
        self.parts: list[str] = []
        self.linked = 0

    def running(self) -> int:
        """The length of the text, or 0 if it is mostly links."""
        length = sum(map(len, self.parts))
        return length if 2 * self.linked <= length else 0

    def text(self) -> str:
        return " ".join(references.unescape("".join(self.parts)).split())


def _name(tag: str, labels: dict[str, str]) -> str:
    """A tag with its classes, numbers generalised, as a step of a path."""
    return ".".join([tag, *sorted(re.sub(r"\d+", "#", c) for c in labels.get("class", "").lower().split())])


def read_page(html: str, path: str | None = None) -> tuple[list[Container], list[Block]]:
    """The containers of a page (a block's parents are indexes into them) and its blocks."""
    containers: list[Container] = []
    # Open containers: tag, index of the container.
    stack: list[tuple[str, int]] = []
    blocks: list[Block] = []
    state = {"block": None, "links": 0}

    def add(text: str) -> None:
        if not text:
            return
        if state["block"] is None:
            if text.isspace():
                return
            state["block"] = Block(tuple(s[1] for s in stack))
            blocks.append(state["block"])
        state["block"].parts.append(text)
        state["block"].linked += len(text) * (state["links"] > 0)

    at = 0
    while m := MARKUP.search(html, at):
        add(html[at:m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in RAW:
            if not m[1] and not m[3].endswith("/"):
                close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                # An open button ends somewhere in the text around it.
                at = close.end() if close else at if tag == "button" else len(html)
        elif tag == "br":
            add(" ")
        elif tag == "a":
            state["links"] = 0 if m[1] else 1
        elif tag in BLOCKS:
            state["block"], state["links"] = None, 0
            if tag not in CONTAINERS:
                continue
            if m[1]:
                if any(s[0] == tag for s in stack):
                    while stack.pop()[0] != tag:
                        pass
            else:
                ended, until = ENDED_BY.get(tag, ((), ()))
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] in ended:
                        del stack[k:]
                    elif stack[k][0] in until:
                        break
                labels = {k.lower(): a or b or c for k, a, b, c in LABELS.findall(m[3])}
                inside = {s[0] for s in stack}
                above = containers[stack[-1][1]].path + ">" if stack else ""
                containers.append(Container(tag, above + _name(tag, labels), tuple(s[1] for s in stack), labels, inside))
                stack.append((tag, len(containers) - 1))
    rest = html[at:]
    add(rest[:rest.find("<")] if "<" in rest and re.search(r"<[a-zA-Z/!]", rest) else rest)
    leave_out(containers, blocks, path)
    return containers, blocks


def leave_out(containers: list[Container], blocks: list[Block], path: str | None = None) -> None:
    """Set ``outside`` for the blocks in marked containers, unless these hold the page's article.

    A marked container does so if it holds the main element, or most of the running
    text that lies in it and in unmarked places while no article lies elsewhere; less
    is enough with the only article in it.  Comments and notices can be longer than an
    article, so they are looked at last and must leave no other text.  Containers whose
    mark is part of ``path``, the one that the host's pages agree on, hold the article too.
    """
    marked = {i for i, c in enumerate(containers) if c.marked
              and not (c.named and path and (path + ">").startswith(c.path + ">"))}
    if not marked:
        return
    lengths = [b.running() for b in blocks]
    held: dict[int, int] = {}
    for b, length in zip(blocks, lengths):
        for p in b.parents:
            held[p] = held.get(p, 0) + length
    # Articles and main elements with text; a reader's comment or a teaser may be an article too.
    homes = [i for i, c in enumerate(containers) if c.tag in ("article", "main") and held.get(i)
             and not AROUND.search(c.labels) and not any(containers[p].tag == "article" for p in c.above)]
    inside: dict[int, list[int]] = {}
    for h in homes:
        for p in containers[h].above:
            inside.setdefault(p, []).append(h)

    def unmarked() -> tuple[int, list[int]]:
        """The running text and the articles in no marked container."""
        return (sum(length for b, length in zip(blocks, lengths) if marked.isdisjoint(b.parents)),
                [h for h in homes if marked.isdisjoint(containers[h].above)])

    def holds_article(i: int) -> bool:
        c, own = containers[i], inside.get(i, [])
        if any(containers[h].tag == "main" for h in own):
            return True
        if c.tag in ASIDE or any(h not in c.above for h in free_homes):
            return False
        share = held[i] / (held[i] + free)
        return share >= (ONE_ARTICLE if len(own) == 1 else MOST) and not (free and LONG.search(c.labels))

    free, free_homes = unmarked()
    order = sorted((i for i in marked if held.get(i)),
                   key=lambda i: (bool(LONG.search(containers[i].labels)), -held[i], i))
    # Parts inside one that is kept are looked at after it; those in one that is left out are not.
    while (kept := next((i for i in order if i in marked and marked.isdisjoint(containers[i].above)
                         and holds_article(i)), None)) is not None:
        marked.discard(kept)
        free, free_homes = unmarked()
    for b in blocks:
        b.outside = not marked.isdisjoint(b.parents)


def best_container(containers: list[Container], blocks: list[Block]) -> int | None:
    """The container that holds the whole article; None for a page without text.

    The innermost container with most of the running text may be only the body of
    an article whose title or lead stands before it.  So the article element around
    it is taken, and then every parent that adds text which is not mostly links, up
    to the main element, or without one to the article or the page.
    """
    running: dict[int, int] = {}
    size: dict[int, int] = {}
    linked: dict[int, int] = {}
    total = 0
    for b in blocks:
        if b.outside:
            continue
        length, runs = sum(map(len, b.parts)), b.running()
        total += runs
        for p in b.parents:
            running[p] = running.get(p, 0) + runs
            size[p] = size.get(p, 0) + length
            linked[p] = linked.get(p, 0) + b.linked
    best = max((p for p, held in running.items() if total and held >= MOST * total), default=None)
    if best is None:
        return None
    above = next(b.parents[:b.parents.index(best) + 1] for b in blocks if best in b.parents)
    tags = [containers[p].tag for p in above]
    if "article" in tags:
        best = above[tags.index("article")]
    top = next((tags.index(t) for t in ("main", "article") if t in tags), 0)
    for p in reversed(above[top:above.index(best)]):
        if 2 * (linked[p] - linked[best]) > size[p] - size[best]:
            break
        if size[p] > size[best]:
            best = p
    return best


def main_text(html: str | None, path: str | None) -> str:
    """The text under ``path``, or under the page's own best container if it has no such element."""
    containers, blocks = read_page(html or "", path)
    wanted = {i for i, c in enumerate(containers) if c.path == path}
    chosen = [b for b in blocks if not b.outside and wanted.intersection(b.parents)]
    if not chosen:
        best = best_container(containers, blocks)
        chosen = [b for b in blocks if not b.outside and (best is None or best in b.parents)]
    return "\n".join(t for b in chosen if (t := b.text()))


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        winners = []
        for value in batch.column("html"):
            containers, blocks = read_page(value.as_py() or "")
            best = best_container(containers, blocks)
            winners.append(None if best is None else containers[best].path)
        yield pa.RecordBatch.from_pydict({"host": batch.column("host"), "path": pa.array(winners, pa.string())})


def host_paths(pages: DataFrame) -> DataFrame:
    """The container path that most pages of each host vote for (host, path)."""
    votes = pages.select("host", "html").mapInArrow(_votes, "host string, path string")
    counted = votes.filter("path IS NOT NULL").groupBy("host", "path").count()
    return counted.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))


def extract_pages(df: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """One row per page: its id, ``url`` and the main ``text``."""
    spark = df.sparkSession
    pages = df.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                      F.col(html_col).alias("html"), host_of(F.col(url_col)).alias("host"))
    # Written first: Spark then knows the table's size and can choose how to join it.
    table = join_path(checkpoint_root(spark), "airshed", "host_paths", uuid.uuid4().hex)
    host_paths(pages).write.parquet(table)
    guided = pages.join(spark.read.parquet(table), "host", "left").select("id", "url", "html", "path")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), p.as_py()) for h, p in zip(batch.column("html"), batch.column("path"))]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "url": batch.column("url"),
                                              "text": pa.array(texts, pa.string())})

    kind = df.schema[id_col].dataType.simpleString()
    return guided.mapInArrow(extract, f"id {kind}, url string, text string").withColumnRenamed("id", id_col)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    extracted = extract_pages(read_table(spark, tables_dir, "pages"))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
