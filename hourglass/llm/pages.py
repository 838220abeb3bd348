"""The main text of web pages, found with a style tree for each site."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"""|</?[a-zA-Z!?][^>]*>""", re.S)
_NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements that never have an end tag, whose content is no markup, and that don't end a line of text.
_EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
_RAW = set("script style textarea title noscript iframe template xmp".split())
_INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split())
# An element that starts inside one of these ends it.
_ENDS = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "dt": {"dt", "dd"},
         "dd": {"dt", "dd"}, "option": {"option"}}
# Elements, and names in an element's class, id or role, that are never part of an article.
_NEVER = set("head nav footer aside form button select svg canvas object dialog".split()) | _RAW
_NOISE = set("ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments "
             "complementary consent contentinfo cookie cookies disqus footer gdpr header login masthead menu modal nav "
             "navbar navigation newsletter notice notification pagination popup promo promoted related search share "
             "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# With these a noise word still names the same thing, as in site-footer or comment-list.
_AROUND = set("area bar block body bottom box button buttons container form icons inner item items links list main posts "
              "primary secondary section site top wrap wrapper".split())
_MAIN = {"article", "main"}
#: Weight of what lies below a node against the node's own styles, and the least importance that is kept.
DECAY, LEAST = 0.9, 0.2
#: Elements nested deeper than this count as part of the one around them.
DEEPEST = 48


def site(url: str | None) -> str:
    """The host of an address, in lower case; empty if there is none."""
    found = re.match(r"\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", url or "", re.I)
    return found[1].lower() if found else ""


def _is_noise(name: str) -> bool:
    """Whether a class, id or role names something beside the article: ``sidebar`` does, ``has-sidebar`` does not."""
    words = {w for w in re.split(r"[_-]+|\d+", name) if w}
    return bool(words & _NOISE) and words <= _NOISE | _AROUND


@dataclass
class Page:
    """A page's elements, those of one name in one place taken together, and its stretches of text.

    ``keys`` has a number for each place, made from the names of the elements around it, and ``parents`` the place
    around it; place 0 is the page.  ``texts`` has (place, text, in an article) in page order."""

    keys: list[int]
    parents: list[int]
    texts: list[tuple[int, str, bool]]


def read_page(html: str) -> Page:
    """The places and texts of a page.

    An element is named with its classes and roles.  Ids and words with digits are left out, as each page may have
    its own; an inline element right inside a like one (often one that was never closed) adds nothing.  Text that no
    article holds by the meaning of its elements (menus, forms, scripts, notices and the like) is left out.  A space
    stands at each boundary of a block.

    Such an element stays if it is built around the article: if it holds a ``main``, if it is a form
    with an article, or if no article of the page stands in fewer of them.  So the teasers in a sidebar
    and the readers' comments go, though they are often marked as articles too.

    Each tag takes about the same time, however deep it is nested.
    """
    keys, parents, names, depths = [0], [0], [""], [0]
    places: dict[tuple[int, str], int] = {}
    stack: list[tuple[str, int, int]] = []
    opened: dict[str, list[int]] = defaultdict(list)
    at, main, inner, place = 0, 0, -1, 0
    # Elements that may be hidden: the next one around each, and its tag.  ``inner`` is the innermost open one.
    outer: list[int] = []
    tags: list[str] = []
    marked: list[tuple[str, int]] = []
    nodes: list[tuple[int, str, bool, int]] = []

    def leave(depth: int) -> None:
        nonlocal inner, main, place
        while len(stack) > depth:
            tag, inner, place = stack.pop()
            opened[tag].pop()
            main -= tag in _MAIN

    for m in _MARKUP.finditer(html):
        if m.start() < at:
            continue
        if m.start() > at:
            nodes.append((place, html[at:m.start()], main > 0, inner))
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag not in _INLINE:
            nodes.append((place, " ", main > 0, inner))
        if m["close"]:
            if opened[tag]:
                leave(opened[tag][-1])
            continue
        if tag not in _INLINE and tag != "br" and opened["p"]:
            leave(opened["p"][-1])
        if tag in _ENDS and stack and stack[-1][0] in _ENDS[tag]:
            leave(len(stack) - 1)
        if tag in _EMPTY or m["rest"].endswith("/") and tag not in _INLINE and "=" not in m["rest"][-2:-1]:
            continue
        named = {(kind.lower(), n) for kind, *x in _NAMED.findall(m["rest"]) for n in "".join(x).lower().split()}
        words = sorted({w for kind, n in named if kind != "id" for w in re.split(r"[_-]+", n) if w and not re.search(r"\d", w)})
        if tag == "header":
            noise = not main
        else:
            noise = tag in _NEVER or tag not in {"html", "body"} | _MAIN and any(_is_noise(n) for _, n in named)
        opened[tag].append(len(stack))
        stack.append((tag, inner, place))
        name = ".".join([tag, *words])
        if depths[place] < DEEPEST and (tag not in _INLINE or names[place] != name):
            if (place, name) not in places:
                places[place, name] = len(keys)
                keys.append(xxh64_intdigest(name, keys[place]) >> 1)
                parents.append(place)
                names.append(name)
                depths.append(depths[place] + 1)
            place = places[place, name]
        if tag in _MAIN:
            marked.append((tag, inner))
            main += 1
        if noise:
            outer.append(inner)
            tags.append(tag)
            inner = len(outer) - 1
        if tag in _RAW:
            end = re.compile(rf"</{tag}\b", re.I).search(html, at)
            at = end.start() if end else len(html)
        else:
            nodes.append((place, "", main > 0, inner))
    if at < len(html):
        nodes.append((place, html[at:], main > 0, inner))

    def around(elements: Iterable[int]) -> set[int]:
        """The elements that may be hidden among these and all those around them."""
        found: set[int] = set()
        for k in elements:
            while k >= 0 and k not in found:
                found.add(k)
                k = outer[k]
        return found

    shown = around(k for tag, k in marked if tag == "main") | {k for k in around(k for _, k in marked) if tags[k] == "form"}
    covers = [0]  # the last entry is that of -1, which stands for no such element
    for k, parent in enumerate(outer):
        covers.insert(k, covers[parent] + (k not in shown))
    articles = [k for tag, k in marked if tag == "article"]
    fewest = min((covers[k] for k in articles), default=0)
    shown |= around(k for k in articles if covers[k] == fewest)
    hidden = [False]
    for k, parent in enumerate(outer):
        hidden.insert(k, k not in shown or hidden[parent])
    return Page(keys, parents, [(place, unescape(text), article) for place, text, article, inside in nodes if not hidden[inside]])


def main_text(html: str, noise: set[int] = frozenset()) -> str:
    """The text of a page's articles; if it marks none, that of the whole page without the branches in ``noise``."""
    page = read_page(html)
    article = any(main for *_, main in page.texts)
    kept = [True]
    for key, parent in zip(page.keys[1:], page.parents[1:]):
        kept.append(kept[parent] and key not in noise)
    return " ".join("".join(t if main or kept[place] else " " for place, t, main in page.texts if main or not article).split())


def style_nodes(pages: DataFrame) -> DataFrame:
    """The pages' trees laid over each other: (site, path, n_pages, style, content), one row for each place.

    ``path`` has the numbers of the places from the top to this one.  Pages of a site with the same elements and text
    count as one.  ``style`` and ``content`` are entropies between 0 (the place is the same on all pages of the site)
    and 1 (different on each): of the children that it has, and of the text that it holds (NULL if it holds none).
    One more page that differs from all others is added to each place: what a few pages share may be chance, so
    they are only similar to a part.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for url, html in zip(batch.column("url"), batch.column("html")):
                page = read_page(html.as_py())
                texts, children, seen = defaultdict(list), defaultdict(list), {0}
                for place, text, _ in page.texts:
                    texts[place].append(text)
                    while place not in seen:
                        seen.add(place)
                        place = page.parents[place]
                for place in sorted(seen - {0}):
                    children[page.parents[place]].append(page.keys[place])
                paths, nodes = {0: []}, []
                for place in sorted(seen - {0}):
                    paths[place] = [*paths[page.parents[place]], page.keys[place]]
                    text = " ".join("".join(texts[place]).split())
                    nodes.append((paths[place], xxh64_intdigest(repr(children[place])) >> 1, xxh64_intdigest(text) >> 1 if text else None))
                loose = " ".join("".join(texts[0]).split())
                rows.append((site(url.as_py()), xxh64_intdigest(repr((loose, nodes))) >> 1, *([n[k] for n in nodes] for k in range(3))))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)

    names, types = ["site", "page", "path", "style", "content"], [pa.string(), pa.int64(), pa.list_(pa.list_(pa.int64())), *[pa.list_(pa.int64())] * 2]
    seen = pages.mapInArrow(read, "site string, page long, path array<array<long>>, style array<long>, content array<long>")
    seen = seen.dropDuplicates(["site", "page"]).select("site", F.inline(F.arrays_zip("path", "style", "content")))
    # Counts per distinct value come first, so a site with a third of all pages is a few rows per task.
    values = seen.groupBy("site", "path", "style", "content").agg(F.count("*").alias("n")).select(
        "site", "path", "n", F.expr("stack(2, true, style, false, content) AS (is_style, value)"))
    counts = values.groupBy("site", "path", "is_style", "value").agg(F.sum("n").alias("n"))
    total = F.sum(F.when(F.col("is_style"), F.col("n"))) + 1

    def entropy(kind: Column) -> Column:
        return 1 - F.sum(F.when(kind, F.col("n") * F.log("n")).otherwise(0.0)) / total / F.log(total)

    has_text = F.max(~F.col("is_style") & F.col("value").isNotNull())
    return counts.groupBy("site", "path").agg(
        (total - 1).alias("n_pages"), entropy(F.col("is_style")).alias("style"), F.when(has_text, entropy(~F.col("is_style"))).alias("content"))


def _unimportant(nodes: DataFrame) -> DataFrame:
    """(site, node) of the branches that say the same on nearly all pages of their site.

    A branch is as important as the texts in it are on average.  Its own styles add to that, the more so the more
    children it has.  Each place counts for all those around it, so the whole tree is rolled up at once, however
    deep it is.  Branches without text are left out, as there is nothing to cut."""
    depth = F.size("path") - F.col("at")
    branches = nodes.select("*", F.posexplode("path").alias("at", "node"))
    texts = F.col("content").isNotNull()
    scored = branches.groupBy("site", "node").agg(
        (F.sum(F.when(texts, F.col("content") * F.col("n_pages"))) / F.sum(F.when(texts, F.col("n_pages")))).alias("inner"), F.max(F.when(depth == 1, F.col("style"))).alias("style"), F.count_if(depth == 2).alias("children"))
    kept = F.pow(F.lit(DECAY), F.col("children"))
    return scored.where(F.col("inner").isNotNull() & (F.greatest("inner", (1 - kept) * F.col("style") + kept * F.col("inner")) < LEAST)).select("site", "node")


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``: the article of each page, without what surrounds it.

    The pages of a site are merged into one tree of elements.  A node matters as far as its children and its
    text differ from page to page; a branch that nearly all different pages of the site repeat is cut from
    each of them, except inside a marked article.  The fewer pages a site has, the more alike they must be; under
    seven, nothing is cut.  What elements mean counts too: menus, page headers, footers, sidebars, notices, adverts,
    forms, scripts, styles and reader comments go on every page, and where a page marks its article (``article`` or
    ``main``), only that remains.  Character references are decoded, white space becomes single spaces, and
    nothing else is dropped.

    All rows and columns stay (``text`` replaces a column of that name).  A NULL or blank page gives an empty
    text; pages without an address form one site.  Only counts per node travel between tasks, and only the
    list of unimportant nodes, which follows the templates of a site, comes back to its pages.
    """
    source = pages.select(F.col(url_col).alias("url"), F.col(html_col).alias("html")).where("html IS NOT NULL")
    noise = _unimportant(style_nodes(source)).groupBy("site").agg(F.collect_list("node").alias("_noise"))

    @F.pandas_udf("string")
    def host(urls: pd.Series) -> pd.Series:
        return urls.map(site)

    @F.pandas_udf("string")
    def text(html: pd.Series, noise: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, set() if n is None else set(n.tolist())) if h else "" for h, n in zip(html, noise)], dtype=object)

    # The join is left to Spark, which splits a site with many pages where it shuffles them.
    known = pages.withColumn("_site", host(F.col(url_col))).join(noise.withColumnRenamed("site", "_site"), "_site", "left")
    return known.withColumn("text", text(F.col(html_col), F.col("_noise"))).drop("_site", "_noise")
