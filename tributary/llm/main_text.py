"""Main text of stored web pages, by markup and by differencing neighbours.

Menus, forms, notices and the like are recognised by their elements. Where a page
does not mark its article, the page with the nearest URL on the same host shows
what is template: lines that both share, in the same order, are deleted.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import shared_root, short_lived_shuffles
from tributary.sources.tables import read_table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?][^>]*>""", re.S | re.I,
)
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
APART = frozenset("nav aside form button select footer header menu dialog".split())
MAIN = frozenset(("article", "main"))
HOLDS_NO_ARTICLE = frozenset("nav aside footer menu dialog".split())  # a form may hold the whole page
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre li dt dd td th figcaption".split())  # their ids name what the text is about
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
CHROME = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|comments?|respond|disqus|sidebar|notice|cookies?|consent|newsletter"
    r"|subscribe|menu|nav|navbar|navigation|breadcrumbs?|footer|share|sharing|social|related|popup|modal)(?:$|[\s_-])", re.I,
)


def encloses(name: str, html: str, at: int) -> bool:
    """Whether the open element ``name`` ends after the article that begins before ``at``.

    If its next tag after the article opens another one, or there is none, it was never closed.
    """
    end = re.compile(r"</(?:article|main)\b", re.I).search(html, at)
    tag = end and re.compile(rf"<(/?){name}\b", re.I).search(html, end.end())
    return bool(tag and tag[1])


def blocks(html: str | None) -> tuple[list[str], list[str]]:
    """Text blocks of a page in order: those inside its article, and those outside of any known element.

    Broken markup ends where its surroundings do; a page that never closes its
    article is read to its end or its footer.
    """
    inside: list[str] = []
    outside: list[str] = []
    text: list[str] = []
    main = depth = at = 0
    apart, sealed = "", False

    def flush() -> None:
        block = " ".join(unescape("".join(text)).split())
        text.clear()
        if block:
            (inside if main else outside).append(block)

    html = html or ""
    for m in MARKUP.finditer(html):
        if not apart and m.start() > at:
            text.append(html[at : m.start()])
        at = m.end()
        close, name = m[2], (m[3] or "").lower()
        if not name:
            continue
        if apart:
            if name in MAIN and not close and not main and not sealed:
                sealed = apart in HOLDS_NO_ARTICLE and encloses(apart, html, at)
                if sealed:
                    continue
                apart = ""
            elif name in MAIN and close and main:
                apart = ""
            else:
                if name == apart and name not in VOID:
                    depth += -1 if close else 1
                    if not depth:
                        apart = ""
                continue
        if name == "br":
            text.append(" ")
            continue
        named = not close and name not in VOID and name not in ("html", "body", *MAIN) and m[4] and any(
            CHROME.search(x.strip("\"'")) for kind, x in NAMED.findall(m[4]) if not (main and name in PROSE and kind.lower() == "id")
        )
        if name not in INLINE or named:
            flush()
        if name in MAIN:
            main = max(0, main + (-1 if close else 1))
        elif not close and (named or (name in APART and not (main and name == "header"))):
            apart, depth, sealed = name, 1, False
    if not apart:
        text.append(html[at:])
    flush()
    return inside, outside


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``.

    One bit per line of ``a`` marks where the length does not grow, so even long
    pages need only len(a) * len(b) bits.
    """
    masks: dict[str, int] = {}
    for k, line in enumerate(a):
        masks[line] = masks.get(line, 0) | 1 << k
    full = (1 << len(a)) - 1
    row, rows = full, []
    for line in b:
        met = row & masks.get(line, 0)
        row = ((row + met) | (row - met)) & full
        rows.append(row)
    out, i, j = set(), len(a) - 1, len(b) - 1
    while i >= 0 and j >= 0:
        if rows[j] >> i & 1:
            i -= 1
        elif j and not rows[j - 1] >> i & 1:
            j -= 1
        else:
            out.add(i)
            i, j = i - 1, j - 1
    return out


def own_lines(mine: list[str], near: list[str] | None) -> list[str]:
    """Lines that the neighbour lacks; a neighbour that is a full copy tells nothing."""
    gone = shared_lines(mine, near) if near else set()
    return mine if len(gone) == len(mine) else [x for k, x in enumerate(mine) if k not in gone]


def cut_off(made: DataFrame, pages: DataFrame) -> DataFrame:
    """Pages that lack a neighbour only because their partition ends: at most two per partition.

    The only page of a host has none anywhere.
    """
    several = pages.groupBy("host").agg(F.count("*").alias("n")).where("n > 1").select("host")
    return made.where("alone").join(several, "host", "left_semi")


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) per row of ``pages`` (page_id, url, html).

    A page with an article keeps the article's blocks whole. Others lose the lines
    shared with the nearest page by URL path on their host. Null or empty html
    gives an empty text; a null url counts as a host of its own kind; repeated
    rows stay. Other columns are ignored.
    """
    shared_root(pages.sparkSession)
    with short_lived_shuffles(pages.sparkSession):
        parsed = parsed_pages(pages).checkpoint()
        # Articles are finished; only lines outside of them are compared, so only these are moved.
        made = differenced(parsed.drop("text")).checkpoint()
        alone = cut_off(made, parsed).select("row").checkpoint()
    rest = parsed.select("row", "host", F.struct("path", "page_id", "row").alias("place"), "others")
    mine = rest.join(F.broadcast(alone), "row").select("row", "host", F.col("place").alias("own_place"), F.col("others").alias("own"))
    near = rest.drop("row").join(F.broadcast(mine), "host").where("place != own_place").groupBy("row").agg(
        F.first("own").alias("own"),
        F.coalesce(F.expr("max_by(others, place) filter (where place < own_place)"), F.expr("min_by(others, place) filter (where place > own_place)")).alias("near"),
    )
    cut = F.udf(lambda own, near: "\n".join(own_lines(own, near)), "string")
    late = near.select("row", cut("own", "near").alias("cut"))
    others = made.join(F.broadcast(late), "row", "left").select("page_id", "url", F.coalesce("cut", "text").alias("text"))
    return parsed.where("not bare").select("page_id", "url", "text").unionAll(others)


def parsed_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, host, path, text, others, bare, row) per page: its article, the lines outside, whether only these exist, and a number."""

    def parse(batches):
        for batch in batches:
            found = [blocks(h.as_py()) for h in batch["html"]]
            yield pa.RecordBatch.from_arrays([
                *(batch[c] for c in ("page_id", "url", "host", "path")),
                pa.array(["\n".join(f[0]) for f in found], pa.string()), pa.array([f[1] for f in found], pa.list_(pa.string())),
                pa.array([bool(f[1]) and not f[0] for f in found]),
            ], names=["page_id", "url", "host", "path", "text", "others", "bare"])

    host, path = (F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][\w+.-]*://)?([^/?#]*)([^?#]*)", k) for k in (1, 2))
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.lower(host).alias("host"), path.alias("path"), "html")
    parsed = keyed.mapInArrow(parse, "page_id long, url string, host string, path string, text string, others array<string>, bare boolean")
    return parsed.withColumn("row", F.monotonically_increasing_id())


def differenced(pages: DataFrame) -> DataFrame:
    """(row, page_id, url, host, text, alone) per page without an article; ``alone``: no neighbour in its partition."""

    def difference(batches):
        """Rows come by host and path: each is held until its successor is known."""
        before = held = None

        def out(row, after):
            near = [x for x in (before, after) if x and x["host"] == row["host"]]
            text = "\n".join(own_lines(row["others"], near[0]["others"] if near else None))
            return {**{k: row[k] for k in ("row", "page_id", "url", "host")}, "text": text, "alone": not near}

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if held:
                    if held["bare"]:
                        done.append(out(held, row))
                    before = held
                held = row
            yield pa.RecordBatch.from_pylist(done, RESULT)
        if held and held["bare"]:
            yield pa.RecordBatch.from_pylist([out(held, None)], RESULT)

    place = ("host", "path", "page_id", "row")
    return pages.repartitionByRange(*place).sortWithinPartitions(*place).mapInArrow(
        difference, "row long, page_id long, url string, host string, text string, alone boolean"
    )


RESULT = pa.schema([
    ("row", pa.int64()), ("page_id", pa.int64()), ("url", pa.string()), ("host", pa.string()), ("text", pa.string()), ("alone", pa.bool_()),
])


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page and its length in characters."""
    return main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
