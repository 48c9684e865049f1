"""Main text of web pages by wrappers inferred for each host.

A page is read as a stream of text slots, each named by the block elements around it;
neighbours of one kind are a repeated slot. The wrapper of a host is an expression without
alternatives that matches all its pages: streams are aligned one after another, what only
one side has becomes optional, and a slot that is repeated on either side stays so. Tasks
fold the pages that they see, then the partial wrappers of a host are folded in two
steps, so a host with most of the pages is no bottleneck. Which slots hold the article is
then decided for each page among its own slots, as layouts of a host differ: by its text
in them and by what the host's pages usually have there.
"""

from __future__ import annotations

import html
import json
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlab.llm.tables import free, partitions, read, settled
from cellarlab.llm.words import by_block

#: Wrappers up to this size are sent to every task; beyond it they are joined by host.
BROADCAST_BYTES = 8 << 20

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|select|object)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?/][^>]*>|[^<]+|<",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that stay inside the block around them.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text never belongs to an article, and names that mark such places unless the article is inside.
APART = set("head nav footer aside button menu dialog".split())
APART_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert comment comments disqus respond"
    " sidebar menu nav navbar navigation breadcrumb breadcrumbs share sharing social related recommended newsletter subscribe popup modal overlay footer login signup search".split()
)
HEADER_NAMES = {"header", "masthead"}
#: Text by readers can outweigh an article.
TALK_NAMES = {"comment", "comments", "disqus", "respond"}
#: A name with one of these words tells what a page has or lacks (has-sidebar, comments-open), not what the element is.
STATES = set("has no with without not open closed enabled disabled".split())
MAIN = {"article", "main"}
MAIN_NAMES = {"main", "article"}
#: Elements that hold the page or its article, whatever their names.
WHOLE = {"html", "body", *MAIN}


def slots(page: str) -> Iterator[tuple[str, str]]:
    """The text blocks of a page in order, each with its slot: the block elements around it and their telling names."""
    path: list[tuple[str, str]] = []
    text: list[str] = []
    for token in TOKEN.finditer(page):
        name = token[3]
        if not name:
            if token[0][0] != "<" or token[0] == "<":
                text.append(token[0])
            continue
        name = name.lower()
        if name in INLINE:
            if name == "br":
                text.append(" ")
            continue
        if text:
            block = " ".join(html.unescape("".join(text)).split())
            if block:
                yield ">".join(p for _, p in path), block
            text = []
        if token[2]:
            for k in range(len(path) - 1, -1, -1):
                if path[k][0] == name:
                    del path[k:]
                    break
            continue
        if path and (path[-1][0] == "p" or path[-1][0] == name == "li"):
            path.pop()  # a new block ends an open paragraph, as browsers do
        if name not in EMPTY and not token[4].endswith("/"):
            names = [re.split(r"[^a-z]+", n) for m in NAMES.finditer(token[4]) for n in (m[1] or m[2] or m[3] or "").lower().split()] if token[4] else ()
            found = {w for words in names if STATES.isdisjoint(words) for w in words}
            told = sorted(w for w in found if w in APART_NAMES or w in MAIN_NAMES or w in HEADER_NAMES)
            path.append((name, ".".join([name, *told])))
    block = " ".join(html.unescape("".join(text)).split())
    if block:
        yield ">".join(p for _, p in path), block


#: A wrapper is a list of [slot, optional, repeated, characters of text seen in it].
Wrapper = list[list]


def stream(page: str) -> Wrapper:
    out: Wrapper = []
    for slot, block in slots(page):
        if out and out[-1][0] == slot:
            out[-1][2] = True
            out[-1][3] += len(block)
        else:
            out.append([slot, False, False, len(block)])
    return out


def squashed(wrapper: Wrapper) -> Wrapper:
    """Fold a run of slots that follows itself (a, b, a, b) into one repeated run."""
    for width in range(1, 5):
        at = width
        while at + width <= len(wrapper):
            if [s[0] for s in wrapper[at - width : at]] == [s[0] for s in wrapper[at : at + width]]:
                for kept, more in zip(wrapper[at - width : at], wrapper[at : at + width], strict=True):
                    kept[1:] = [kept[1] and more[1], True, kept[3] + more[3]]
                del wrapper[at : at + width]
            else:
                at += 1
    return wrapper


def aligned(one: Wrapper, other: Wrapper) -> Wrapper:
    """The wrapper that matches what either one matches."""
    if [s[0] for s in one] == [s[0] for s in other]:
        return [[a[0], a[1] or b[1], a[2] or b[2], a[3] + b[3]] for a, b in zip(one, other, strict=True)]
    out: Wrapper = []
    for kind, a, b, c, d in SequenceMatcher(None, [s[0] for s in one], [s[0] for s in other], autojunk=False).get_opcodes():
        if kind == "equal":
            out += aligned(one[a:b], other[c:d])
        else:
            out += [[s[0], True, *s[2:]] for s in one[a:b] + other[c:d]]
    return squashed(out)


@lru_cache(1 << 16)
def _place(slot: str) -> tuple[bool, tuple[str, ...], tuple[str, ...]] | None:
    """Whether a slot is in a marked article, and the elements outside and inside the mark that seem apart; None if the slot surely is."""
    marked, around, within, at = False, [], [], -1
    for step in slot.split(">"):
        at += len(step) + 1
        name, *told = step.split(".")
        if name in MAIN or (not MAIN_NAMES.isdisjoint(told) and APART_NAMES.isdisjoint(told)):
            if not marked:
                around = [e for e in around if e.split(">")[-1] != "form"]  # a form around an article is the page's own
            marked = True
        if name in APART or (name == "header" and not marked):
            return None
        if name not in WHOLE and (name == "form" or not APART_NAMES.isdisjoint(told) or not (marked or HEADER_NAMES.isdisjoint(told))):
            (within if marked else around).append(slot[:at])
    return marked, tuple(around), tuple(within)


def _talk(element: str) -> bool:
    return not TALK_NAMES.isdisjoint(element.split(">")[-1].split("."))


def article_slots(page: Wrapper, usual: dict[str, float] | None = None) -> list[str]:
    """The slots of a page that hold its article: those in a marked article, else those of the element with most of the text.

    ``usual`` has the characters that pages of the host mostly have in a slot. A slot weighs
    the geometric mean of that and its text here, so neither a short article among long
    lists nor a rare layout loses its article.

    A form, or an element named like a place apart, is left out unless it is a layout: it has
    blocks in it and most of the page's text (nearly all, if named after comments), or more
    marked text than there is elsewhere. What lies beside such a layout is then kept too.
    """
    sizes: dict[str, int] = {}
    for slot, _, _, size in page:
        sizes[slot] = sizes.get(slot, 0) + size
    places = {slot: place for slot in sizes if (place := _place(slot))}
    weight = {slot: math.sqrt(sizes[slot] * (usual or {}).get(slot, sizes[slot])) for slot in places}
    whole, layouts = sum(weight.values()), {}
    for slot, (_, around, within) in places.items():
        for element in around + within:
            layouts[element] = layouts.get(element, 0) + (weight[slot] if slot != element else 0)
    layouts = {e for e, size in layouts.items() if size > (0.9 if _talk(e) else 0.5) * whole}
    free = {slot for slot, (_, around, within) in places.items() if layouts.issuperset(around + within)}
    marked = {slot for slot in free if places[slot][0]}
    hidden = {slot for slot, (inside, around, within) in places.items() if inside and slot not in free and layouts.issuperset(within) and not any(map(_talk, around))}
    if sum(weight[s] for s in hidden) <= sum(weight[s] for s in marked):
        hidden = set()
    return sorted(hidden | (marked or _main_slots({s: weight[s] for s in free}, layouts)))


def _main_slots(weight: dict[str, float], layouts: set[str]) -> set[str]:
    """The slots of the innermost element with most of the text, and those beside a layout on the way to it."""
    root, whole, beside = "", sum(weight.values()), set()
    while True:
        inside = {slot for slot in weight if f"{slot}>".startswith(root)}
        below: dict[str, float] = {}
        deeper = set()
        for slot in inside:
            step, _, rest = f"{slot}>"[len(root) :].partition(">")
            if step:
                below[f"{root}{step}>"] = below.get(f"{root}{step}>", 0) + weight[slot]
                if rest:
                    deeper.add(f"{root}{step}>")
        best = max(deeper, key=lambda e: (below[e], e), default="")
        if not best or below[best] < 0.6 * whole:
            return inside | beside
        if best[:-1] in layouts:
            beside |= {slot for slot in inside if not f"{slot}>".startswith(best)}
        root = best


def _host(url: str | None) -> str:
    return re.sub(r"^[a-z][a-z0-9+.-]*://(?:[^/@]*@)?", "", (url or "").strip().lower()).split("/")[0].split("?")[0].split("#")[0].split(":")[0]


def wrappers(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """One wrapper for each host, inferred from all its pages (``host, wrapper, pages``; the last two as JSON).

    ``pages`` counts the pages that have text in a slot. Pages whose address names no host
    have nothing in common and get no wrapper.
    """

    def fold(found: dict, host: str, new: Wrapper, seen: dict[str, int]) -> None:
        if host in found:
            found[host] = aligned(found[host][0], new), found[host][1]
        else:
            found[host] = squashed(new), Counter()
        found[host][1].update(seen)

    def batch_of(found: dict, lot: int) -> pa.RecordBatch:
        columns = [list(found), [lot] * len(found), *([json.dumps(x[k]) for x in found.values()] for k in (0, 1))]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.string(), pa.string()), strict=True)], ["host", "lot", "wrapper", "pages"])

    def infer(block: pa.RecordBatch) -> pa.RecordBatch:
        found: dict[str, tuple[Wrapper, Counter]] = {}
        for at, text in zip(block.column("url").to_pylist(), block.column("html").to_pylist(), strict=True):
            if host := _host(at):
                new = stream(text or "")
                fold(found, host, new, dict.fromkeys((s[0] for s in new), 1))
        return batch_of(found, zlib.crc32(str(block.column("url")[0]).encode()) % 64)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[Wrapper, Counter]] = {}
        for batch in batches:
            for host, wrapper, seen in zip(*(batch.column(c).to_pylist() for c in ("host", "wrapper", "pages")), strict=True):
                fold(found, host, json.loads(wrapper), json.loads(seen))
        if found:
            yield batch_of(found, 0)

    schema, n = "host string, lot int, wrapper string, pages string", partitions(pages.sparkSession)
    parts = by_block(pages.select(F.col(url).alias("url"), F.col(page).alias("html")), infer, schema, "html")
    return parts.repartition(n, "host", "lot").mapInArrow(merge, schema).repartition(n, "host").mapInArrow(merge, schema).select("host", "wrapper", "pages")


def extract_text(pages: DataFrame, url: str = "url", page: str = "html", text: str = "text") -> DataFrame:
    """Add ``text``, the article of each page without what surrounds it.

    Character references are decoded, white space within a block is one space, and blocks
    are joined in page order by an empty line. A null or empty page, or one without an
    article, gives an empty text. Pages with a null address, or one without a host, are
    each judged by their own text alone. Rows that repeat are extracted alike; a column
    named like ``text`` is replaced, and an empty table gives an empty result. Pages that
    are cut off end where they end.
    """
    keep = [c for c in pages.columns if c.lower() != text.lower()]
    mark = free(pages, "slots")

    def usual(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for wrapper, seen in zip(batch.column("wrapper").to_pylist(), batch.column("pages").to_pylist(), strict=True):
                sizes: Counter = Counter()
                for slot, _, _, size in json.loads(wrapper):
                    sizes[slot] += size
                out.append(json.dumps({slot: round(sizes[slot] / n, 1) for slot, n in json.loads(seen).items()}))
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(out, pa.string())], ["host", mark])

    hosts = settled(wrappers(pages, url, page).mapInArrow(usual, f"host string, {mark} string"))
    size = hosts.agg(F.sum(F.length("host") + F.length(mark))).first()[0] or 0
    small = dict(hosts.collect()) if size <= BROADCAST_BYTES else None
    sent = pages.sparkSession.sparkContext.broadcast(small)
    frame = pages.select(*[F.col(f"`{c}`") for c in keep])
    if small is None:
        host = free(pages, "host")
        frame = frame.withColumn(host, F.udf(lambda u: _host(u))(F.col(url))).join(hosts.withColumnRenamed("host", host), host, "left").drop(host)

    def extract(block: pa.RecordBatch) -> pa.RecordBatch:
        held: dict[str | None, dict] = {None: {}}
        named = [sent.value.get(_host(u)) for u in block.column(url).to_pylist()] if sent.value is not None else block.column(mark).to_pylist()
        out = []
        for source, sizes in zip(block.column(page).to_pylist(), named, strict=True):
            if sizes not in held:
                held[sizes] = json.loads(sizes)
            found = list(slots(source or ""))
            main = set(article_slots([[slot, False, False, len(b)] for slot, b in found], held[sizes]))
            out.append("\n\n".join(b for slot, b in found if slot in main))
        return pa.RecordBatch.from_arrays([*(block.column(c) for c in keep), pa.array(out, pa.string())], [*keep, text])

    return by_block(frame, extract, T.StructType([pages.schema[c] for c in keep]).add(text, "string"), page)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page and its length in characters."""
    return extract_text(read(spark, tables_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
