"""The main text of web pages, with site templates removed.

Pages of one site repeat their menus, banners and footers. Every block element is hashed with all the text it
contains; Spark counts on how many different pages of the host each hash occurs, and elements
that recur are cut out. What recurrence cannot show, such as the menu of a site with few
pages, is told by an element's name, role or class afterwards.

Articles may quote each other or be published twice, so paragraphs, headings, lists and tables inside an
``article`` or ``main`` element are never taken for a template.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.batches import map_batches
from shopframe.llm.url_filters import url_host
from shopframe.session import new_run_dir

TEMPLATE_PAGES = 5
SENT_TEMPLATES = 4_000_000
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("button canvas head iframe math noscript object script select style svg template textarea title".split())
BOILERPLATE = frozenset("aside dialog footer form menu nav".split())
PROSE = frozenset("blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead tr ul".split())
BLOCKS = PROSE | BOILERPLATE | frozenset("address article body caption details div fieldset header hr html main section summary".split())
CONTENT = frozenset(["article", "main"])
WRAPPERS = frozenset(["html", "body", "main"])
ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
NAMES = re.compile(r"(?i)(?<![a-z])(ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|menu|nav|navbar|navigation"
                   r"|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsored|subscribe)(?![a-z])")
# An opening tag ends an open element of these names, unless one of the enclosing names lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ENCLOSING = frozenset("article dl html main ol table td th ul".split())
# Class names such as "with-sidebar" say what an element has, not what it is.
HAVING = re.compile(r"(?i)(?<![a-z])(has|hide|no|show|with|without)(?![a-z])")
TEXT_BLOCKS = frozenset("blockquote dd figcaption figure h1 h2 h3 h4 h5 h6 p pre table td th tr".split())


class Element:
    """A block element with its texts and elements in order.

    ``unwanted`` is 2 for elements whose tag never holds the main text, 1 where only a form or a name says so, else 0.
    """

    __slots__ = ("name", "parts", "unwanted", "key", "around", "inside", "hidden", "articles")

    def __init__(self, name: str, unwanted: int, around: Element | None = None):
        self.name, self.unwanted, self.parts, self.key, self.articles = name, unwanted, [], 0, 0
        self.inside = name in CONTENT or (around is not None and around.inside)
        self.hidden = name in HIDDEN or (around is not None and around.hidden)
        # The page or article that holds the element.
        self.around = self if around is None else around if around.name in CONTENT else around.around


def is_named_boilerplate(names: str) -> bool:
    """Whether one of the class names or ids tells an element that is not part of the main text."""
    return any(NAMES.search(name) and not HAVING.search(name) for name in names.split())


class PageTree(HTMLParser):
    """Block elements of a page as browsers nest them, also where closing tags or the page's end are missing.

    Elements can be nested without a limit: none of the steps calls itself.
    """

    def __init__(self, html: str, host: str = ""):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", 0)
        self.all = [self.root]    # an element comes after the one around it
        self.open = [("", self.root)]
        self.is_open: Counter[str] = Counter()
        self.feed(html)
        self.close()
        for element in reversed(self.all):
            self._finish(element, host)

    def _end(self, names: set[str], enclosing: frozenset[str]) -> None:
        if not any(self.is_open[name] for name in names):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in names:
                self.is_open.subtract(name for name, _ in self.open[i:])
                del self.open[i:]
                return
            if self.open[i][0] in enclosing:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.open[-1][1].parts.append(" ")
            return
        if tag in BLOCKS:
            self._end({"p", "head"}, ENCLOSING)
        if tag in ENDS:
            self._end(ENDS[tag], ENCLOSING - ENDS[tag] - ({"td", "th"} if tag == "tr" else set()))
        around = self.open[-1][1]
        given = dict(attrs)
        named = (is_named_boilerplate(f"{given.get('class') or ''} {given.get('id') or ''}") or (given.get("role") or "").lower() in ROLES
                 or "hidden" in given)
        unwanted = 0
        if tag in HIDDEN or (tag in BOILERPLATE and tag != "form") or (tag == "header" and not around.inside):
            unwanted = 2
        elif tag == "form" or (named and tag not in WRAPPERS and not (around.inside and tag in TEXT_BLOCKS)):
            unwanted = 1
        if tag in BLOCKS or unwanted:
            element = Element(tag, unwanted, around)
            around.parts.append(element)
            self.all.append(element)
            around = element
        self.open.append((tag, around))
        self.is_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, frozenset() if tag in BLOCKS or tag in HIDDEN else BLOCKS)

    def handle_data(self, data: str) -> None:
        self.open[-1][1].parts.append(data)

    def _finish(self, element: Element, host: str) -> None:
        """Hash the element by its host, words and elements, and count the articles it holds, itself included."""
        digest = xxhash.xxh64(f"{host} {element.name}")
        for part in element.parts:
            if isinstance(part, str):
                digest.update(" ".join(part.split()))
            elif part.name not in HIDDEN:
                element.articles += part.articles
                digest.update(part.key.to_bytes(8, "little", signed=True))
        element.key = digest.intdigest() - (1 << 63)
        if element.articles and element.name not in HIDDEN:
            element.unwanted = 0
        element.articles += element.name in CONTENT and not element.unwanted

    def elements(self) -> dict[int, int]:
        """Elements that may be templates, each with the page or article around it."""
        return {x.key: x.around.key for x in self.all[1:] if not x.hidden and x.name not in CONTENT | WRAPPERS
                and (x.around is self.root or x.name not in PROSE)}

    def text(self, templates: frozenset[int]) -> str:
        """Blocks of text outside templates and unwanted elements, one on a line; of the articles only, if there are any.

        Where forms and named elements hold all there is, they are the page's frame and count as wanted.
        """
        return self._text(templates, 1) or self._text(templates, 2)

    def _text(self, templates: frozenset[int], cut_from: int) -> str:
        blocks: list[str] = []
        pending: list[str] = []

        def flush() -> None:
            if line := " ".join("".join(pending).split()):
                blocks.append(line)
            pending.clear()

        within = [(iter(self.root.parts), not self.root.articles)]
        while within:
            parts, inside = within[-1]
            part = next(parts, None)
            if part is None:
                flush()
                within.pop()
            elif isinstance(part, str):
                if inside:
                    pending.append(part)
            elif part.name not in HIDDEN:
                flush()
                safe = part.name in CONTENT | WRAPPERS or (part.name in PROSE and inside and self.root.articles)
                if part.unwanted < cut_from and (safe or part.key not in templates):
                    within.append((iter(part.parts), inside or part.name in CONTENT))
        return "\n".join(blocks)


def page_elements(pages: DataFrame) -> DataFrame:
    """One row per possible template of every page (columns page_key, host, html): page_key, element, around."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, elements, around = [], [], []
            for i, (host, html) in enumerate(zip(batch.column(1), batch.column(2))):
                found = PageTree(html.as_py() or "", host.as_py()).elements()
                rows += [i] * len(found)
                elements += found.keys()
                around += found.values()
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(elements, pa.int64()),
                                              pa.array(around, pa.int64())], ["page_key", "element", "around"])

    return map_batches(pages.select("page_key", "host", "html"), parse, "page_key bigint, element bigint, around bigint")


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", keep: list[str] | None = None,
                 template_pages: int = TEMPLATE_PAGES, sent_templates: int = SENT_TEMPLATES) -> DataFrame:
    """The ``keep`` columns (all by default) of every row of ``pages`` with its main text in ``_main_text``.

    An element is a template if it occurs on at least ``template_pages`` pages of a host that differ in text; inside articles,
    if it occurs in as many different articles. Null and empty pages have an empty text. Pages without a host are one site.

    Up to ``sent_templates`` template hashes are sent to all tasks, 8 bytes each; beyond that, pages are joined with their own.
    """
    spark, keep = pages.sparkSession, keep or pages.columns
    keyed = pages.select(*keep, F.xxhash64(url, html).alias("_page_key"), url_host(url).alias("_host"), F.col(html).alias("_html"))
    folder = new_run_dir(spark, "page-elements")
    page_elements(keyed.selectExpr("_page_key AS page_key", "_host AS host", "_html AS html")).write.parquet(f"{folder}/elements")
    elements = spark.read.parquet(f"{folder}/elements")
    (elements.select("element", "around").distinct().groupBy("element").count()
     .where(F.col("count") >= template_pages).select("element").write.parquet(f"{folder}/templates"))
    templates = spark.read.parquet(f"{folder}/templates")
    everywhere = None
    if templates.count() <= sent_templates:
        everywhere = spark.sparkContext.broadcast(np.sort(templates.toArrow()["element"].to_numpy()))
        keyed = keyed.withColumn("_templates", F.lit(None).cast("array<bigint>"))
    else:
        own = (elements.join(templates, "element").groupBy(F.col("page_key").alias("_page_key"))
               .agg(F.collect_set("element").alias("_templates")))
        keyed = keyed.join(own, "_page_key", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for host, page, own in zip(batch.column("_host"), batch.column("_html"), batch.column("_templates")):
                tree = PageTree(page.as_py() or "", host.as_py())
                cut = own.as_py() or ()
                if everywhere is not None and len(everywhere.value):
                    found = np.fromiter(tree.elements(), np.int64)
                    place = np.minimum(np.searchsorted(everywhere.value, found), len(everywhere.value) - 1)
                    cut = found[everywhere.value[place] == found].tolist()
                texts.append(tree.text(frozenset(cut)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(texts, pa.string())], [*keep, "_main_text"])

    schema = pages.select(*keep).withColumn("_main_text", F.lit("")).schema
    return map_batches(keyed.select(*keep, "_host", "_html", "_templates"), extract, schema)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page of the ``pages`` table, with its length in characters."""
    found = extract_text(spark.read.parquet(f"{tables}/pages.parquet"), keep=["page_id", "url"])
    return found.select("page_id", "url", F.col("_main_text").alias("text"), F.length("_main_text").cast("long").alias("n_chars"))
