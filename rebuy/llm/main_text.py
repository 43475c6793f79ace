"""The main text of web pages, by the template that pages of a host share.

After Arasu and Garcia-Molina (2003): elements that occur equally often in each
page of a host (the same occurrence vector) form an equivalence class. The class
of the document root holds the frame of the host's template; its elements nest,
and each is a slot for what lies between. The main slot is the innermost one
that still holds most of the text outside menus, adverts, forms and the like.

Blocks of text are tokens too: those of the root's class stand in every page and
belong to the template wherever they lie, even inside the article. Only hosts with
a few different pages can show this; class names help where they say plainly
that an element is a menu, a notice and so on.

An occurrence vector is kept as a sum of page hashes times counts, so a host of
any size is aggregated without gathering its pages.

Defined results: null or empty HTML gives an empty text; a page without a URL
belongs to the host ''; text outside any element counts as the root's; a page
that lacks its host's main element is read by its own <article> or <main>, or
else as a whole.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
import zlib
from collections import defaultdict
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.llm.tables import saved

#: Share of a page's text that the main element holds at least.
MAIN_SHARE = 0.6
#: Pages that a host has at least when repeated blocks count as its template, and the share of its text they may make up.
REPEATING_PAGES = 5
REPEATED_SHARE = 0.3
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title|button|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that nest and so make up the template.
_FRAMES = frozenset("html head body div section article main aside nav header footer form table ul ol dl figure fieldset dialog blockquote".split())
#: Elements whose text continues that around them.
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_OTHER_ELEMENTS = frozenset("head nav aside footer form dialog fieldset".split())
_OTHER_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog".split())
#: Words in class names and ids of what isn't the article, and words that may stand with them.
_OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted recommended related replies reply "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_PLACE_NAMES = frozenset(
    "a area articles bar block bottom box button buttons container content global group header inner item items js left letter link links list main "
    "top news outer page panel post posts primary right row secondary section site slot stories thread text title unit user wrap wrapper".split()
)


def _frame(tag: str, attributes: str, in_article: bool) -> tuple[str, bool]:
    """Name of an element in the template, and whether it is no part of an article."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes.strip() else {}
    names = f"{found.get('class', '')} {found.get('id', '')}"
    parts = [{w.lower() for w in _NAME.findall(name)} for name in names.split()]
    words = set().union(*(p for p in parts if p <= _OTHER_NAMES | _PLACE_NAMES))
    other = tag in _OTHER_ELEMENTS or (tag == "header" and not in_article) or found.get("role", "").lower() in _OTHER_ROLES
    other |= "hidden" in found or found.get("aria-hidden", "").lower() == "true"
    if tag not in ("html", "body", "main"):
        other |= bool(words & _OTHER_NAMES) or ("header" in words and not in_article)
    # Numbers in names differ from page to page.
    return tag + re.sub(r"\d+", "0", "".join(f".{w}" for w in names.split())), other


def segments(page: str) -> tuple[list[str], list[tuple[int, bool, str]]]:
    """The elements of a page as paths in order of their start, and its texts as (element, part of an article or not, text).

    Texts of inline elements carry no white space of their own; all others are set apart by a space.
    """
    paths, texts, at = [""], [], 0
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # tag, element, other, in an article
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            texts.append((stack[-1][1], stack[-1][2], entities.unescape(page[at : m.start()])))
        at, tag = m.end(), (m[3] or "").lower()
        if tag in _INLINE:
            continue
        texts.append((stack[-1][1], stack[-1][2], " "))
        if tag not in _FRAMES:
            continue
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
        elif not m[4].endswith("/"):
            _, parent, other, in_article = stack[-1]
            name, own = _frame(tag, m[4], in_article)
            paths.append(f"{paths[parent]}/{name}")
            stack.append((tag, len(paths) - 1, other or own, in_article or tag in ("article", "main")))
    if at < len(page):
        texts.append((stack[-1][1], stack[-1][2], entities.unescape(page[at:])))
    return paths, texts


def _within(path: str, outer: str) -> bool:
    return path == outer or path.startswith(outer + "/") or not outer


def _blocks(texts: list[tuple[int, bool, str]]) -> Iterator[tuple[int, bool, str]]:
    """The texts of a page joined to blocks (element, other, text), white space inside as one space."""
    parts: list[str] = []
    place = (0, False)
    for element, other, text in [*texts, (0, False, " ")]:
        if text == " " or (element, other) != place:
            block = " ".join("".join(parts).split())
            if block:
                yield *place, block
            parts, place = [], (element, other)
        parts.append(text)


def _block_name(text: str) -> str:
    """How a block of text is named among the tokens of a template; no element's path begins like this."""
    return f"={hashlib.md5(text.encode()).hexdigest()}"


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """By host and element: its occurrence vector over the batch as two sums, and the article text in it."""
    for batch in batches:
        sums: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0, 0, 0])
        for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
            paths, texts = segments(page or "")
            size = [0] * len(paths)
            for element, other, text in texts:
                if not other:
                    size[element] += len(text.strip())
            data = (page or "").encode()
            a, b = zlib.crc32(data) >> 1, zlib.adler32(data) >> 1
            chars: dict[str, int] = defaultdict(int)
            for path, n in zip(paths, size, strict=True):
                if n:
                    parts = path.split("/")
                    for i in range(1, len(parts) + 1):
                        chars["/".join(parts[:i])] += n
            for path in paths:
                # What lies inside an article belongs to it, whatever its layout.
                if not re.search(r"/(article|main)[^/]*/", path):
                    entry = sums[host, path]
                    entry[0] += a
                    entry[1] += b
            for path in set(paths):
                if (host, path) in sums:
                    sums[host, path][2] += chars.get(path, 0)
            sums[host, ""][3] += 1
            for _, other, text in _blocks(texts):
                if not other:
                    entry = sums[host, _block_name(text)]
                    entry[0] += a
                    entry[1] += b
                    entry[2] += len(text)
        if sums:
            keys, values = zip(*sums.items(), strict=True)
            hosts, paths = zip(*keys, strict=True)
            columns = [pa.array(hosts), pa.array(paths), *(pa.array(v, pa.int64()) for v in zip(*values, strict=True))]
            yield pa.record_batch(columns, names=["host", "path", "a", "b", "chars", "pages"])


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, main, repeated): the path of the element that holds the main text in all pages of a host, and the blocks that all have."""
    seen = pages.mapInArrow(_elements, "host string, path string, a long, b long, chars long, pages long")
    seen = seen.groupBy("host", "path").agg(*[F.sum(c).alias(c) for c in ("a", "b", "chars", "pages")])
    # Only the root's class is used, so only tokens that are as frequent as the root need to meet.
    roots = seen.filter("path = ''").select("host", "a", "b", F.col("chars").alias("all"), F.col("pages").alias("n"))
    token = F.struct(F.size(F.split("path", "/")).alias("depth"), "path", "chars")
    frame = seen.select("host", "a", "b", token.alias("token")).join(roots, ["host", "a", "b"]).groupBy("host", "all", "n").agg(F.collect_list("token").alias("tokens"))
    block = "startswith(t.path, '=')"
    frame = frame.withColumn("repeated", F.expr(f"filter(tokens, t -> {block})"))
    share = F.aggregate("repeated", F.lit(0).cast("long"), lambda s, t: s + t["chars"]) / F.col("all")
    return frame.select(
        "host",
        F.expr(f"array_max(filter(tokens, t -> NOT {block} AND t.chars >= {MAIN_SHARE} * all)).path").alias("main"),
        F.when((F.col("n") >= REPEATING_PAGES) & (share <= REPEATED_SHARE), F.col("repeated.path")).alias("repeated"),
    )


def page_text(page: str | None, main: str | None, repeated: Collection[str] = ()) -> str:
    """The text of a page's main element without ``repeated`` blocks, blocks joined by one space."""
    paths, texts = segments(page or "")
    if main is None or main not in paths:
        sizes: dict[str, int] = defaultdict(int)
        for element, other, text in texts:
            found = re.match(r".*?/(?:article|main)\b[^/]*", paths[element])
            if found and not other:
                sizes[found[0]] += len(text)
        main = max(sizes, key=sizes.__getitem__) if sizes else ""
    inside = [_within(p, main) for p in paths]
    blocks = (text for element, other, text in _blocks(texts) if inside[element] and not other)
    return " ".join(text for text in blocks if not repeated or _block_name(text) not in repeated)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("html", "main", "repeated"))
        texts = [page_text(page, main, frozenset(repeated or ())) for page, main, repeated in zip(*columns, strict=True)]
        yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def url_host(url: Column) -> Column:
    """Lower-case host of a URL, '' if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and main ``text`` of every row of ``pages`` (page_id, url, html)."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", url_host(F.col("url")).alias("host"))
    templates = saved(host_templates(pages.select("host", "html")), "templates")
    return pages.join(templates, "host", "left").select("page_id", "url", "html", "main", "repeated").mapInArrow(_extract, "page_id long, url string, text string")
