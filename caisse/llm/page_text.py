"""Main text of web pages by wrapper induction.

All pages of a host that begin alike are aligned with one of them, their model,
by simple tree matching. A node of the model whose text hardly ever changes
belongs to the template and goes where a page has it, and only there; what
varies is a slot. Slots that carry navigation, advertising, forms or reader
comments are told by their element and class names, since their text varies
too. The rest, within the page's article where it marks one, is the main text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from caisse.operators.components import stored
from caisse.operators.joins import salted_join

LEAST_PAGES = 3
CONSTANT_SHARE = 0.9
DEEPEST = 60
KNOWN_MODELS = 200

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
OUTSIDE = frozenset("head script style noscript template nav header footer aside form button select textarea iframe svg object menu dialog title".split())
# names of slots that are no content, each a whole class, id or role: "site-footer" and "related-posts"
# are such slots, "no-sidebar", "related-work" and "header-files" are not
NOT_MAIN = regex.compile(r"(?i)(?!(?:post|entry|article)[_-]?header)(?:(?:site|page|main|global|top|bottom|left|right|primary|secondary|post|entry|article|blog|user|reader|google|mobile|sticky|email|cookie)[_-]?)*"
                         r"(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|nav|navigation|navbar|menu|breadcrumbs?|header|masthead|footer|side-?bar|"
                         r"cookies?|consent|notices?|popup|modal|newsletter|subscribe|signup|social|share|sharing|related|recommended|comments?|disqus|replies|respond)"
                         r"(?:[_-]?(?:wrapper|wrap|container|inner|outer|area|list|section|box|bar|block|widget|slot|unit|banner|overlay|dialog|thread|form|buttons?|icons?|links?|items?|menu|nav|media|posts?|articles?|stories|content|top|bottom|left|right|\d+))*")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# an opening tag ends an open element of these, up to the given enclosing ones
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
HOLDERS = frozenset("ul ol dl table article section main div body blockquote".split())


class Node:
    """An element, or with tag None a run of text."""

    __slots__ = ("children", "kind", "said", "slot", "tag", "text")

    def __init__(self, tag: str | None, kind: str = "", text: str = "", slot: bool = False):
        self.tag, self.kind, self.text, self.slot, self.children = tag, kind, text, slot, []

    def note_text(self) -> str:
        """Note in ``said`` what each element below says, white space aside."""
        if self.tag is None:
            return self.text
        text = "".join([c.note_text() for c in self.children])
        self.said = " ".join(text.split())
        return text


class TreeBuilder(HTMLParser):
    """A tree of any HTML, however broken. Elements nested deeper than DEEPEST are
    flattened, but for the first that is no content, with all that it holds."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.flattened = Counter()

    def handle_starttag(self, tag, attrs):
        ended = CLOSES.get(tag, {"p"} if tag not in INLINE else ())
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in ended:
                del self.open[k:]
                break
            if self.open[k].tag in HOLDERS:
                break
        names = dict(attrs)
        kind = " ".join(names.get(k) or "" for k in ("class", "id", "role")).strip()
        # the id of a heading is made of its words
        told = kind if tag not in HEADINGS else " ".join(names.get(k) or "" for k in ("class", "role"))
        slot = tag not in ("html", "body", "main", "article") and any(map(NOT_MAIN.fullmatch, told.split()))
        node = Node(tag, kind, slot=slot)
        self.open[-1].children.append(node)
        if tag in VOID:
            return
        if len(self.open) < DEEPEST or _hidden(node, False) and not _hidden(self.open[-1], False):
            self.open.append(node)
        else:
            self.flattened[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if self.open[-1].tag == tag and tag in ("svg", "path"):
            self.open.pop()

    def handle_endtag(self, tag):
        if self.flattened[tag]:
            self.flattened[tag] -= 1
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(Node(None, text=data))


def parse(html: str) -> Node:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.root.note_text()
    return builder.root


def _content(node: Node) -> list[Node]:
    """The elements below a node that may be content."""
    return [c for c in node.children if c.tag is not None and not _hidden(c, True)]


def match_trees(a: Node, b: Node) -> tuple[tuple[int, int], list[tuple[Node, Node]]]:
    """Simple tree matching: the most pairs of elements that keep order and
    ancestry, and of these the most that say the same; their numbers and the pairs."""
    ours, theirs = _content(a), [(y, not _content(y)) for y in _content(b)]
    pairs = [(a, b)]
    best: list[tuple[int, int, tuple]] = [(0, 0, ())] * (len(theirs) + 1)
    for x in ours:
        row = [best[0]]
        bare = not _content(x)
        for j, (y, empty) in enumerate(theirs):
            option = row[j] if row[j][:2] > best[j + 1][:2] else best[j + 1]
            if x.tag == y.tag and x.kind == y.kind:
                # with no elements inside, the two are all that can match
                (size, same), found = ((1, x.said == y.said), ((x, y),)) if bare or empty else match_trees(x, y)
                before = best[j]
                if (before[0] + size, before[1] + same) > option[:2]:
                    option = (before[0] + size, before[1] + same, (before[2], found))
            row.append(option)
        best = row
    size, same, chain = best[-1]
    while chain:
        chain, found = chain
        pairs += found
    return (size + 1, same + (a.said == b.said)), pairs


def _hidden(node: Node, inside: bool) -> bool:
    return node.slot or node.tag in OUTSIDE and not (node.tag == "header" and inside)


def _has_article(node: Node, everywhere: bool) -> bool:
    """Whether an article is below the node, in slots that are no content too if everywhere is set."""
    return any(c.tag in ("article", "main") or _has_article(c, everywhere) for c in node.children if c.tag and (everywhere or not _hidden(c, False)))


def blocks(root: Node, template: frozenset[int] = frozenset()) -> Iterator[tuple[str, bool]]:
    """(text, whether inside an article) of each block outside the slots that are
    no content and the given nodes (by id) of the template."""
    words: list[str] = []
    within = [False]
    # with no article elsewhere, what looks like another slot but holds one is the page's frame
    framed = not _has_article(root, False)

    def walk(node: Node, inside: bool) -> Iterator[tuple[str, bool]]:
        if node.tag is None:
            words.append(node.text)
            within[0] = inside
            return
        inline = node.tag in INLINE
        hidden = id(node) in template or _hidden(node, inside) and (inside or not framed or not _has_article(node, True))
        if inline and not hidden:
            if node.tag == "br":
                words.append(" ")
            for child in node.children:
                yield from walk(child, inside)
            return
        if not inline:
            yield from ended()
        if not hidden:
            for child in node.children:
                yield from walk(child, inside or node.tag in ("article", "main") or node.kind == "main")
            yield from ended()

    def ended() -> Iterator[tuple[str, bool]]:
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            yield text, within[0]

    yield from walk(root, False)
    yield from ended()


@lru_cache(KNOWN_MODELS)
def _model(html: str) -> tuple[Node, dict[int, int]]:
    """A model page's tree and the numbers, from 1, of its elements."""
    root, numbers = parse(html), {}
    waiting = [root]
    while waiting:
        node = waiting.pop()
        numbers[id(node)] = len(numbers) + 1
        waiting += _content(node)
    return root, numbers


def constant_nodes(page: Node, model: str) -> list[int]:
    """The numbers of the model's elements that the page has too, negative where
    the text differs. A heading alone is never constant, since it titles what follows it."""
    root, numbers = _model(model)
    return [numbers[id(a)] if a.said == b.said and a.tag not in HEADINGS else -numbers[id(a)] for a, b in match_trees(root, page)[1] if a.said]


def main_text(html: str, model: str | None = None, template: frozenset[int] = frozenset()) -> str:
    """The page's main text, one line per block, without the model's elements numbered in ``template``."""
    page = parse(html)
    gone = frozenset()
    if template:
        root, numbers = _model(model)
        gone = frozenset(id(b) for a, b in match_trees(root, page)[1] if numbers[id(a)] in template and a.said == b.said)
    found = list(blocks(page, gone))
    marked = [b for b in found if b[1]]
    return "\n".join(text for text, _ in marked or found)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [parse(html) for html in batch.column("html").to_pylist()]
        texts = pa.array(["\n".join(text for text, _ in blocks(tree)) for tree in trees], pa.string())
        nodes = [constant_nodes(tree, model) for tree, model in zip(trees, batch.column("model").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("site"), texts, pa.array(nodes, pa.list_(pa.int32()))], ["site", "text", "nodes"])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("page")
        columns = (pc.struct_field(rows, "html"), batch.column("model"), batch.column("template"))
        texts = [main_text(html or "", model, frozenset(template or ())) for html, model, template in zip(*(c.to_pylist() for c in columns), strict=True)]
        names = [field.name for field in rows.type]
        yield pa.RecordBatch.from_arrays([*[pc.struct_field(rows, name) for name in names], pa.array(texts, pa.string())], [*names, "text"])


def learn_templates(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """(of_site, model, template) for sites of pages(site, html) with constant nodes.

    Every page is compared with its site's model, the one of least hash. Pages
    with equal text are copies of one page and count once; a node is constant
    when at least LEAST_PAGES different pages have it and CONSTANT_SHARE of them with the
    model's text.
    """
    known = pages.where("html is not null").withColumn("hash", F.xxhash64("html"))
    least = known.groupBy("site").agg(F.min("hash").alias("hash")).select(F.col("site").alias("of_site"), F.col("hash").alias("of_hash"))
    # one small row per site, so that no page is moved to find its model
    least = stored(spark, least, "least-hashes")
    models = known.join(least, (F.col("site") == F.col("of_site")) & (F.col("hash") == F.col("of_hash"))).dropDuplicates(["of_site"])
    models = stored(spark, models.select("of_site", F.col("html").alias("model")), "models")
    compared = salted_join(known.select("site", "html"), models, "site", "of_site").select("site", "html", "model") \
        .mapInArrow(_compared, "site string, text string, nodes array<int>")
    different = compared.groupBy("site", F.sha2("text", 256)).agg(F.min("nodes").alias("nodes"))
    met = different.select("site", F.explode("nodes").alias("node")).groupBy("site", F.abs("node").alias("node")) \
        .agg(F.count(F.lit(1)).alias("pages"), F.count_if(F.col("node") > 0).alias("same"))
    constant = met.where((F.col("pages") >= LEAST_PAGES) & (F.col("same") >= CONSTANT_SHARE * F.col("pages"))) \
        .groupBy("site").agg(F.sort_array(F.collect_list("node")).alias("template"))
    return stored(spark, constant.join(models, F.col("site") == F.col("of_site")).select("of_site", "model", "template"), "templates")


def extract_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Add the main text to pages(url, html); every page is read whole.

    Pages of one host whose body begins with the same tags are a site with a
    template of its own. A null or empty page has an empty text; pages without
    a host count as one host.
    """
    pages = pages.drop("text")
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    layout = F.coalesce(F.regexp_extract("html", r"(?i)<body[^>]*>\s*(?:<[a-z][^>]*>)?", 0), F.lit(""))
    placed = pages.select(F.struct(*pages.columns).alias("page"), F.concat_ws(" ", host, layout).alias("site"))
    templates = learn_templates(spark, placed.select("site", "page.html"))
    joined = salted_join(placed, templates, "site", "of_site", "left").select("page", "model", "template")
    return joined.mapInArrow(_extracted, StructType([*pages.schema.fields, StructField("text", StringType())]))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(spark, pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
