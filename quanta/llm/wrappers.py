"""Main text of web pages, found with a wrapper that is inferred for each site.

A wrapper is a union-free regular expression over tags: the pages of a site
are aligned one after another, and where they differ, the difference becomes
an optional group, a repeated group or a text slot.  Wrappers of the same site
from different tasks are aligned the same way, so no task sees all its pages.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import write_summary

#: Comments, elements without text of the page, tags, and tags that never end; none looks further than it has to.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</\1\s*>|\Z)"
                 r"|<[!?][^<>]*+>?|<(/?)([a-z][^\s/<>]*+)((?:\"[^\"]*\"|'[^']*'|[^<>\"'])*+)>|</?(?:[a-z][^<>]*+>?|\Z)", re.I | re.S)
NAMED = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup "
                   "time tt u var wbr img".split())
#: Elements that end where another of the kind begins.
SIBLINGS = frozenset("p li dt dd td th tr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("html body main article section div td center".split())
#: Elements inside which another of a kind doesn't end one further out.
SCOPES = CONTAINERS | frozenset("ul ol dl table".split())
#: Tags, and words in the names of elements, that mark what isn't part of the article.
ASIDE_TAGS = frozenset("head nav header footer aside form button select dialog menu object audio video canvas".split())
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar "
                        "navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside cookie cookies consent "
                        "notice gdpr popup modal overlay comment comments disqus replies newsletter subscribe signup login "
                        "search share sharing social related recommended".split())
#: Words that may stand beside those in a name; with any other, as in ``has-comments`` or ``related-work``, it means something else.
PLAIN_NAMES = frozenset("site page post article story user reader main top bottom left right center primary secondary sticky "
                        "global local inner outer list item items box wrapper wrap container area section block bar panel widget "
                        "slot unit link links button buttons icons title text form thread posts articles stories content".split())
#: Elements nested deeper than this count as part of those around them, unless they are set aside.
DEEPEST = 60


def set_aside(name: str) -> bool:
    """Whether a class, id or role names what isn't part of the article."""
    parts = {p.lower() for p in PART.findall(name)}
    return bool(parts & ASIDE_NAMES) and parts <= ASIDE_NAMES | PLAIN_NAMES


@lru_cache(maxsize=10_000)
def short_element_name(tag: str, attributes: str) -> str:
    values = " ".join(a or b or c for a, b, c in NAMED.findall(attributes)) if "=" in attributes else ""
    name = ".".join([tag, *sorted({p.lower() for p in PART.findall(values)})])
    if tag in ("article", "main") or "articlebody" in values.lower():
        return "*" + name
    aside = tag in ASIDE_TAGS or (tag not in HEADINGS and tag not in ("html", "body") and any(map(set_aside, values.split())))
    return "-" + name if aside else name


def element_name(tag: str, attributes: str) -> str:
    """Name of an element in wrappers; ``-`` marks what is set apart from the article, ``*`` what holds one."""
    return (short_element_name if len(attributes) < 1000 else short_element_name.__wrapped__)(tag, attributes)


def segments(html: str) -> Iterator[tuple[str | None, tuple]]:
    """Runs of text with the element they are in, as ``(tag, name, path, parent, depth)``; None at the edge of a block.

    An element below the deepest level has the path of the one around it.
    """
    top: tuple = ("", "", "", None, 0)
    opened_tags: Counter = Counter()
    at = 0
    for match in TAG.finditer(html):
        if match.start() > at:
            yield html[at:match.start()], top
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            yield None, top
        if (match[2] or tag in SIBLINGS) and opened_tags[tag]:
            opened = top
            while opened[3] and opened[0] != tag and (match[2] or opened[0] not in SCOPES):
                opened = opened[3]
            if opened[0] == tag:
                while top is not opened[3]:
                    opened_tags[top[0]] -= 1
                    top = top[3]
        if not match[2] and tag not in EMPTY:
            name = element_name(tag, match[4])
            opened_tags[tag] += 1
            if top[4] < DEEPEST or (name[0] == "-" and "/-" not in top[2]):
                top = (tag, name, f"{top[2]}/{name}", top, top[4] + 1)
            else:
                top = (tag, top[1], top[2], top, top[4])
    if at < len(html):
        yield html[at:], top


def under(path: str, root: str) -> bool:
    return path == root or path.startswith(root + "/")


@lru_cache(maxsize=100_000)
def in_article(path: str, roots: tuple[str, ...]) -> bool:
    """Whether text at ``path`` belongs to the article in one of ``roots``; of its header only headings do."""
    root = next((r for r in roots if under(path, r)), None)
    if root is None:
        return False
    inside, names = root.count("/"), path.split("/")[1:]
    heading = any(n.split(".")[0] in HEADINGS for n in names)
    return all(heading and i >= inside and n.split(".")[0] == "-header" for i, n in enumerate(names) if n[0] == "-")


def main_text(html: str | None, named: tuple[str, ...], fixed: tuple[str, ...]) -> str:
    """Text of the elements with a path in ``named``.

    A page that has none of them gives all its text outside those at
    ``fixed``, and if nothing is left, that inside them too.
    """
    found = list(segments(html or ""))
    paths = {top[2] for _, top in found}

    def joined(roots: tuple[str, ...], left_out: set[str]) -> str:
        out = [" " if text is None else unescape(text) for text, top in found
               if text is None or (top[2] not in left_out and in_article(top[2], roots))]
        return " ".join("".join(out).split())

    if any(under(path, root) for path in paths for root in named):
        return joined(named, set())
    return joined(("",), {path for path in paths for root in fixed if under(path, root)}) or joined(("",), set())


# A wrapper's node is [name, optional, repeated, characters, hash of its text or None if that varies, children].

def align(left: list, right: list) -> list:
    """One sequence that both match: common elements in order, the others optional, neighbours of a name repeated."""
    out, places, at = [], defaultdict(list), 0
    for i, node in enumerate(right):
        places[node[0]].append(i)
    for node in left:
        later = places.get(node[0], ())
        k = bisect_left(later, at)
        if k == len(later):
            out.append([node[0], True, *node[2:]])
            continue
        out += [[skipped[0], True, *skipped[2:]] for skipped in right[at:later[k]]]
        out.append(merge(node, right[later[k]]))
        at = later[k] + 1
    return fold(out + [[rest[0], True, *rest[2:]] for rest in right[at:]])


def merge(a: list, b: list) -> list:
    return [a[0], a[1] or b[1], a[2] or b[2], a[3] + b[3], a[4] if a[4] == b[4] else None, align(a[5], b[5])]


def fold(nodes: list) -> list:
    out: list = []
    for node in nodes:
        if out and out[-1][0] == node[0]:
            both = merge(out[-1], node)
            out[-1] = [both[0], both[1], True, *both[3:]]
        else:
            out.append(node)
    return out


def page_wrapper(html: str) -> list:
    """The wrapper of one page; text in links and beside the article counts no characters."""
    root: list = ["", False, False, 0, 0, []]
    nodes: dict[int, tuple] = {}

    def node_of(top: tuple) -> list:
        missing = []
        while top[3] and id(top) not in nodes:
            if top[2] != top[3][2]:                 # else it counts as part of the element around it
                missing.append(top)
            top = top[3]
        node = nodes[id(top)][0] if top[3] else root
        for element in reversed(missing):
            inner: list = [element[1], False, False, 0, 0, []]
            node[5].append(inner)
            nodes[id(element)] = (inner, element)   # with the element, so that its id stays its own
            node = inner
        return node

    for text, top in segments(html):
        if text and (text := text.strip()):
            counted = "/-" not in top[2] and "/a" not in top[2][-2:]
            node_of(top)[5].append(["#", False, False, len(text) * counted, zlib.crc32(text.encode("utf-8", "replace")), []])

    def folded(node):
        return [*node[:5], fold([folded(child) for child in node[5]])]

    return folded(root)


def article_roots(wrapper: list) -> tuple[list[str], list[str]]:
    """Paths of the elements named as holding an article, and of the containers whose text is the same on all pages.

    What only some pages have may be the article in another layout, so it counts as fixed only if it is all links.
    """
    named: list[str] = []
    fixed: list[str] = []

    def collect(node, path):
        for child in node[5]:
            if child[0][:1] == "*":
                named.append(f"{path}/{child[0]}")
            elif child[0][:1] != "-":
                collect(child, f"{path}/{child[0]}")

    def size(node, every):
        own = node[3] if every or node[4] is None or node[2] else 0
        return 0 if node[0][:1] in ("*", "-") else own + sum(size(c, every) for c in node[5])

    def collect_fixed(node, path):
        for child in node[5]:
            if child[0][:1] not in ("*", "-", "#"):
                inner = f"{path}/{child[0]}"
                if child[0].split(".")[0] in CONTAINERS and not size(child, every or child[1]):
                    fixed.append(inner)
                else:
                    collect_fixed(child, inner)

    collect(wrapper, "")
    every = not size(wrapper, False)        # a single page, or none that differ: all its text counts
    collect_fixed(wrapper, "")
    return named, fixed


def _joined(rows: pd.DataFrame) -> list:
    wrappers = [json.loads(w) for w in sorted(rows["wrapper"])]
    total = wrappers[0]
    for other in wrappers[1:]:
        total = merge(total, other)
    return total


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id, url, text, n_chars)`` for every row of ``pages``.

    Each site's wrapper tells which elements hold its articles: those named
    so.  Pages without one of them give all their text except that of
    containers which are the same on all pages of the site.  Menus, headers, footers, side matter, forms and
    comments inside are left out.  White space becomes single blanks, also
    between blocks.  Null and empty pages give an empty text; pages without a
    URL form one site.  Pages of any length and depth are read whole.  Repeated
    rows each get their own; other columns, whatever their names, are not read.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list] = {}
        for part in batches:
            for name, html in zip(part["host"], part["html"]):
                if html:
                    wrapper = page_wrapper(html)
                    held[name] = merge(held[name], wrapper) if name in held else wrapper
        yield pd.DataFrame({"host": list(held), "wrapper": [json.dumps(w) for w in held.values()]}, dtype=object)

    def combine(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": part["host"][:1], "wrapper": [json.dumps(_joined(part))]})

    def decide(part: pd.DataFrame) -> pd.DataFrame:
        named, fixed = article_roots(_joined(part))
        return pd.DataFrame({"host": part["host"][:1], "named": [named], "fixed": [fixed]})

    by_task = rows.select("host", "html").mapInPandas(infer, "host string, wrapper string")
    some = by_task.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(64))).applyInPandas(combine, "host string, wrapper string")
    roots = write_summary(some.groupBy("host").applyInPandas(decide, "host string, named array<string>, fixed array<string>"), "site-wrappers")

    @F.pandas_udf("string")
    def text_of(html: pd.Series, named: pd.Series, fixed: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, () if n is None else tuple(n), () if f is None else tuple(f))
                          for h, n, f in zip(html, named, fixed)], dtype=object)

    return (rows.join(roots, "host", "left").select("id", "url", text_of("html", "named", "fixed").alias("text"))
                .select(F.col("id").alias(id_col), "url", "text", F.length("text").alias("n_chars")))
