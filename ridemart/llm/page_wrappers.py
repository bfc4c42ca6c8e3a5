"""Main text of web pages, with wrappers inferred from the pages of each host.

A wrapper is a regular expression without alternatives over the tags and texts
of a page. It starts as the first page of a host and is aligned with one page
after the other: where texts differ, a text slot takes their place; what one
side lacks becomes optional; what follows itself becomes a repeated group.
Every task infers wrappers for the hosts of its own pages, and these are then
aligned with each other in the same way, so a host may have any number of pages.
Texts that the finished wrapper still holds literally belong to the template if
enough different pages have them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridemart.llm.workspace import Workspace

PARTS = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|$)|<[/!?a-zA-Z][^>]*>?|[^<]+|<", re.S | re.I)
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9]*)")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that don't end a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag, or whose end tag may be missing.
OPEN_ENDED = frozenset("p li dt dd tr td th option thead tbody tfoot hr input meta link base col source track embed area param".split())
#: Elements, and whole names in class, id and role, of what surrounds an article.
AROUND = frozenset("head nav footer aside menu button".split())
#: Elements that may also hold the article.
AROUND_OR_HOLDING = frozenset(("form", "dialog"))
AROUND_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored sponsor promo banner nav navbar navigation menu breadcrumb breadcrumbs sidebar aside footer header masthead "
    "cookie cookies consent notice notices alert popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended "
    "comment comments reply replies disqus discussion search widget toolbar pagination pager copyright complementary contentinfo "
    "ad-container ad-slot ad-banner site-header page-header site-footer page-footer main-nav site-nav nav-links nav-menu main-menu main-navigation site-navigation "
    "post-navigation sidebar-left sidebar-right left-sidebar right-sidebar widget-area cookie-banner cookie-notice cookie-consent newsletter-signup login-form search-form "
    "social-links social-share share-buttons sharedaddy related-posts related-articles comments-area comment-list comment-form comment-respond disqus-thread".split()
)
MAIN = frozenset(("article", "main"))
#: Names that inside an article stand for its own head.
HEADERS = frozenset(("header", "page-header"))
#: Whether an element surrounds the article: no; yes, but for an article in it; yes, with articles in it (teasers, comments).
NOT_AROUND, UNLESS_HOLDING, AROUND_ALL = range(3)
#: Different pages that must hold a literal text before it counts as part of the template.
LEAST_PAGES = 3


class Block(NamedTuple):
    """A block of text: the tags on the way to it, and where it stands."""

    path: str
    text: str
    around: bool
    main: bool


def blocks(html: str) -> list[Block]:
    """Blocks of a page in order, with character references decoded and white space reduced."""
    found, stack, text = [], [], []

    def close() -> None:
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            path = stack[-1][1] if stack else ""
            found.append(Block(f"{path}/{leaf}", joined, bool(stack) and stack[-1][2] != NOT_AROUND, bool(stack) and stack[-1][3]))
        text.clear()

    leaf = ""
    for m in PARTS.finditer(html):
        part = m[0]
        tag = TAG.match(part) if part[0] == "<" and len(part) > 1 else None
        if m[1] or part.startswith("<!") or part.startswith("<?"):
            continue
        if tag is None:
            text.append(part)
            continue
        name = tag[2].lower()
        if name in INLINE:
            if name in ("br", "img"):
                text.append(" ")
            continue
        close()
        if name in OPEN_ENDED:
            leaf = "" if tag[1] else name
        elif tag[1]:
            leaf = ""
            if any(x[0] == name for x in stack):
                while stack.pop()[0] != name:
                    pass
        elif not part.endswith("/>"):
            leaf = ""
            names = {w for x in NAMES.findall(part) for w in "".join(x).lower().replace("_", "-").split()}
            above = stack[-1] if stack else ("", "", NOT_AROUND, False)
            inside = above[3] or name in MAIN
            named = not AROUND_NAMES.isdisjoint(names - HEADERS if inside else names)
            around = above[2]
            if name == "main" or (name == "article" and around == UNLESS_HOLDING and not named):
                around = NOT_AROUND
            elif name in AROUND:
                around = AROUND_ALL
            elif name in AROUND_OR_HOLDING or (name == "header" and not inside) or (named and name not in ("html", "body", "article")):
                around = max(around, AROUND_ALL if any(x[0] == "article" for x in stack) else UNLESS_HOLDING)
            stack.append((name, f"{above[1]}/{name}", around, inside))
    close()
    return found


#: One token of a wrapper: path, literal text (None: a slot), optional, repeated.
Token = tuple[str, str | None, bool, bool]


def fold_repeats(tokens: list[Token], longest: int = 8) -> list[Token]:
    """Replace a group that follows itself by one repeated group; differing texts become slots."""
    out: list[Token] = []
    for token in tokens:
        out.append(token)
        for size in range(1, min(longest, len(out) // 2) + 1):
            first, second = out[-2 * size : -size], out[-size:]
            if all(a[0] == b[0] for a, b in zip(first, second, strict=True)):
                out[-2 * size :] = [
                    (a[0], a[1] if a[1] == b[1] else None, a[2] or b[2], True) for a, b in zip(first, second, strict=True)
                ]
                break
    return out


def align(wrapper: list[Token], page: list[Token]) -> list[Token]:
    """The wrapper, made general enough for ``page`` too."""
    same = [t[0] for t in wrapper] == [t[0] for t in page]
    if not same:
        wrapper, page = fold_repeats(wrapper), fold_repeats(page)
    if same or [t[0] for t in wrapper] == [t[0] for t in page]:
        steps = [("equal", 0, len(wrapper), 0, len(page))]
    else:
        steps = SequenceMatcher(None, [t[0] for t in wrapper], [t[0] for t in page], autojunk=False).get_opcodes()
    out: list[Token] = []
    for step, a, b, c, d in steps:
        if step == "equal":
            out += [(x[0], x[1] if x[1] == y[1] else None, x[2] or y[2], x[3] or y[3]) for x, y in zip(wrapper[a:b], page[c:d], strict=True)]
        else:
            out += [(path, text, True, repeated) for path, text, _, repeated in wrapper[a:b] + page[c:d]]
    return out if same else fold_repeats(out)


def host_of(url: str | Column) -> Column:
    """Host of an address in lower case; empty if there is none."""
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/?#]*)"
    return F.lower(F.regexp_extract(F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit("")), pattern, 1))


#: ``seen`` has the hashes of some pages that hold the text, LEAST_PAGES at most.
WRAPPER = "host string, pages long, tokens array<struct<path:string,text:string,optional:boolean,repeated:boolean,seen:array<long>>>"

#: Hashes of pages by path and text.
Seen = dict[tuple[str, str | None], set[int]]


def note_pages(seen: Seen, token: tuple[str, str | None], pages: Iterable[int]) -> None:
    """Add ``pages`` to those that hold a token's text, as far as they are needed."""
    known = seen.setdefault(token, set())
    for page in pages:
        if len(known) < LEAST_PAGES:
            known.add(page)


def _rows(wrapper: list[Token], seen: Seen) -> list[dict]:
    return [
        {"path": path, "text": text, "optional": optional, "repeated": repeated, "seen": sorted(seen.get((path, text), ())) if text is not None else []}
        for path, text, optional, repeated in wrapper
    ]


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A wrapper for each host, from the pages of one batch."""
    for batch in batches:
        wrappers: dict[str, tuple[int, list[Token]]] = {}
        seen: dict[str, Seen] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            page = [(b.path, b.text, False, False) for b in blocks(html or "") if not b.around]
            pages, wrapper = wrappers.get(host, (0, page))
            wrappers[host] = pages + 1, align(wrapper, page)
            digest = int.from_bytes(blake2b(repr(page).encode(), digest_size=8).digest(), "little", signed=True)
            for path, text, _, _ in page:
                note_pages(seen.setdefault(host, {}), (path, text), (digest,))
        tokens = [_rows(wrapper, seen.get(host, {})) for host, (_, wrapper) in wrappers.items()]
        kind = pa.list_(
            pa.struct([("path", pa.string()), ("text", pa.string()), ("optional", pa.bool_()), ("repeated", pa.bool_()), ("seen", pa.list_(pa.int64()))])
        )
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(wrappers), pa.string()), pa.array([n for n, _ in wrappers.values()], pa.int64()), pa.array(tokens, kind)],
            names=["host", "pages", "tokens"],
        )


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Align the wrappers of each host, which come one after the other."""
    host, pages, wrapper, seen = None, 0, [], {}

    def finished() -> pd.DataFrame:
        return pd.DataFrame({"host": [host], "pages": [pages], "tokens": [_rows(wrapper, seen)]})

    for batch in batches:
        for row in batch.itertuples():
            tokens = [(t["path"], t["text"], t["optional"], t["repeated"]) for t in row.tokens]
            if row.host != host:
                if host is not None:
                    yield finished()
                host, pages, wrapper, seen = row.host, 0, tokens, {}
            pages, wrapper = pages + row.pages, align(wrapper, tokens)
            for t in row.tokens:
                if t["text"] is not None:
                    note_pages(seen, (t["path"], t["text"]), map(int, t["seen"]))
            literal = {(path, text) for path, text, _, _ in wrapper}
            seen = {token: found for token, found in seen.items() if token in literal}
    if host is not None:
        yield finished()


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each host: ``host``, ``pages`` and ``tokens``, from ``url`` and ``html``."""
    first = pages.select(host_of("url").alias("host"), "html").mapInArrow(_infer, WRAPPER)
    return first.repartition("host").sortWithinPartitions("host").mapInPandas(_merge, WRAPPER)


def main_text(html: str | None, template: frozenset[tuple[str, str]] = frozenset()) -> str:
    """Blocks of the article; without a marked article, those that are neither around it nor in the template."""
    found = [b for b in blocks(html or "") if not b.around]
    marked = [b.text for b in found if b.main]
    return "\n".join(marked or [b.text for b in found if (b.path, b.text) not in template])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            main_text(html, frozenset((t["path"], t["text"]) for t in template or ()))
            for html, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True)
        ]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) with the main text of each page.

    One row for each page: ``page_id``, ``url``, ``text`` (blocks joined by line
    breaks; empty if there are none) and ``n_chars``. A NULL page counts as
    empty. A text is part of a host's template if it stands at the same place
    in at least three different pages of it, while other places differ. A marked
    article keeps such texts, as subheadings recur in articles, too.
    """
    work = Workspace(pages.sparkSession)
    wrappers = work.store(infer_wrappers(pages))
    literal = F.filter("tokens", lambda t: t["text"].isNotNull() & (F.size(t["seen"]) >= LEAST_PAGES))
    templates = wrappers.where((F.col("pages") >= LEAST_PAGES) & F.exists("tokens", lambda t: t["text"].isNull())).select(
        "host", F.transform(literal, lambda t: F.struct(t["path"].alias("path"), t["text"].alias("text"))).alias("template")
    )
    rows = pages.select(F.struct("page_id", "url").alias("row"), host_of("url").alias("host"), "html")
    return (
        rows.join(templates, "host", "left")
        .select("row", "html", "template")
        .mapInArrow(_extract, T.StructType([rows.schema["row"], T.StructField("text", T.StringType())]))
        .select("row.*", "text", F.char_length("text").cast("long").alias("n_chars"))
    )


def main_text_of_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
