"""Main text of web pages by site style trees.

The pages of a host share one layout. Their documents are merged into one tree:
a node is a path of elements with their classes, and it knows which contents and
how many blocks (its presentation) it had on each page; below it are the texts
that stood there. Boilerplate looks and reads alike on all pages, so the entropy
of both is low, and its texts are on most pages. A branch or text whose
importance stays under ``IMPORTANCE`` is removed from each page. Inside stated
main text (``article``, ``main``) only whole branches are removed, such as a box
that reads alike in all stories: a byline or a usual heading is part of its story.

Names are what is believed before pages are seen: it takes more pages to remove
stated main text than other text. Names of other roles (navigation, advert,
comments ...) are not outweighed by any entropy, because such parts often differ
on every page.
"""

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.common import BROADCAST_IDS, cut_lineage

#: Importance (0 to 1) below which a branch or text is removed.
IMPORTANCE = 0.3
#: Importance before any page is seen, of stated main text and of other text. It counts like that of so many pages.
STATED, UNSTATED, PRIOR_PAGES = 1.0, 0.5, 3

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^<>])*+)>|<[!?][^<>]*+>",
    re.S | re.I,
)
_TAG_START = re.compile(r"<[a-zA-Z/!?]")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that never hold main text.
_ASIDE = {"nav", "footer", "aside", "form", "head", "menu", "dialog", "button", "header"}
#: Elements that hold it.
_MAIN = {"article", "main"}
#: Words in class, id and role that name something other than main text.
_ROLES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menus?|breadcrumbs?|footer|header|masthead|sidebar|side|aside|complementary|contentinfo"
    r"|cookies?|consent|notices?|popup|modal|newsletter|subscribe|comments?|replies|respond|disqus|share|social|related|widget|toolbar|search|form|login)(?:$|[\s_-])",
    re.I,
)
#: Words that say where a part stands or what shape it has. Inside stated main text, a name of other words beside a
#: role's ("share-price") is one of the story's own.
_SHAPES = re.compile(
    r"(?:area|bar|block|body|bottom|box|btn|buttons?|cards?|col|container|content|count|entry|group|head|holder|icons?|inner|items?|left|line|links?|list|main|outer|page|panel|posts?"
    r"|right|row|section|signup|site|slot|text|title|top|unit|widget|wrap|wrapper|\d+)?",
    re.I,
)
#: Elements inside a line of text; all others begin and end a block.
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are lines or parts of what holds them. In stated main text they are no branch of their own.
_LINES = set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption pre".split())
#: Open elements at most; a deeper one ends the one before it, as in browsers.
DEEPEST = 512
#: Elements that may lack an end tag, and those whose start ends them.
_ENDED_BY = {
    "p": set("address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul".split()),
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
}


def _other_role(names: str, stated: bool) -> bool:
    """Whether class, id and role name something other than main text."""
    if not stated:
        return bool(_ROLES.search(names))
    return any(
        _ROLES.search(name) and all(_SHAPES.fullmatch(word) or _ROLES.fullmatch(word) for word in re.split("[_-]", name)) for name in names.split()
    )


def page_blocks(html: str) -> Iterator[tuple[str, bool, str]]:
    """``(path, stated, text)`` of the blocks of a page that no name rules out, in
    page order. ``stated``: an element around it says that it is main text."""
    # Open elements: name, part of the path (none if hidden), whether hidden, whether in stated main text.
    # Inline elements are only kept while something is hidden.
    opened: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
    parts: list[str] = []
    at = 0

    def block() -> list[tuple[str, bool, str]]:
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        parts.clear()
        if not text:
            return []
        shown = [element for element in opened if element[1]]
        stated = bool(shown) and shown[-1][3]
        while stated and len(shown) > 1 and shown[-1][0] in _LINES:
            shown.pop()
        return [("/".join(element[1] for element in shown), stated, text)]

    for token in _TOKEN.finditer(html):
        hidden = opened[-1][2]
        if not hidden:
            parts.append(html[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        inline = name in _INLINE
        if token[2]:
            if inline and not hidden:
                continue
            if not inline:
                yield from block()
            for i in range(len(opened) - 1, 0, -1):
                if opened[i][0] == name:
                    del opened[i:]
                    break
                if inline and opened[i][0] not in _INLINE:
                    break
            continue
        if name == "br" and not hidden:
            parts.append(" ")
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(token[4])) if token[4] else ""
        if not inline:
            yield from block()
            while True:
                i = len(opened) - 1
                while opened[i][0] in _INLINE:
                    i -= 1
                if name not in _ENDED_BY.get(opened[i][0], ()):
                    break
                del opened[i:]
        if token[4].endswith("/") or name in _VOID:
            continue
        _, _, hidden, main = opened[-1]
        aside = (name in _ASIDE and not (name == "header" and main)) or bool(names and name not in ("html", "body") and _other_role(names, main))
        stated = name in _MAIN and not aside
        hidden = aside or (hidden and not stated)
        if hidden or not inline:
            label = "" if hidden else f"{name}.{names}" if names and not stated else name
            if len(opened) > DEEPEST:
                opened.pop()
            opened.append((name, label, hidden, main or stated))
    if not opened[-1][2]:
        cut = _TAG_START.search(html, at)  # a tag that the page's end breaks off
        parts.append(html[at : cut.start() if cut else len(html)])
    yield from block()


def _has_stated(blocks: list[tuple[str, bool, str]]) -> bool:
    """Whether a page's main text is what it states, and not only a teaser beside it."""
    return sum(len(text) if stated else -len(text) for _, stated, text in blocks) >= 0 and any(stated for _, stated, _ in blocks)


def _remains(blocks: list[tuple[str, str]], site: str, low: set[int], stated: bool) -> list[str]:
    """The texts of ``blocks`` (path, text) without branches and texts in ``low``. In
    stated main text, a branch stays whole if anything below it stays."""
    kept = [_node(site, path) not in low and _node(site, path, text) not in low for path, text in blocks]
    alive = set()
    if stated and not all(kept):
        for path in {path for (path, _), keep in zip(blocks, kept) if keep}:
            alive.update(path[:i] for i, sign in enumerate(path) if sign == "/")
    return [text for (path, text), keep in zip(blocks, kept) if keep or path in alive]


def _host(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def _node(*parts: str) -> int:
    """The id of a node of a host's tree: host, path and, for a text, the text."""
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _unimportant(pages: DataFrame) -> DataFrame:
    """``host`` and ``removed``: nodes of its style tree with low importance. Pages
    of a host with the same text are copies and count once."""

    def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                found: dict[tuple[str, bool], list[str]] = {}
                blocks = list(page_blocks(html or ""))
                for path, stated, text in blocks:
                    found.setdefault((path, stated), []).append(text)
                main = _has_stated(blocks)
                page = _node(host, *(text for _, stated, text in blocks if stated == main))
                for (path, stated), texts in found.items():
                    rows.append((host, page, _node(host, path), stated, _node(*texts), len(texts), [] if stated else list({_node(host, path, text) for text in texts})))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["host", "page", "branch", "stated", "content", "shape", "texts"])

    found = pages.select("host", "html").mapInArrow(branches, "host string, page long, branch long, stated boolean, content long, shape long, texts array<long>")
    found = cut_lineage(found.dropDuplicates(["page", "branch"]).drop("page"))
    seen = cut_lineage(found.groupBy("host", "branch", "stated", "content", "shape").agg(F.count("*").alias("n")))

    def entropy(by: str) -> DataFrame:
        counts = seen.groupBy("host", "branch", "stated", by).agg(F.sum("n").alias("n"))
        return counts.groupBy("host", "branch", "stated").agg(
            F.sum("n").alias("pages"), (F.log2(F.sum("n")) - F.sum(F.col("n") * F.log2("n")) / F.sum("n")).alias(by)
        )

    def low(importance: Column) -> Column:
        prior = F.when(F.col("stated"), STATED).otherwise(UNSTATED)
        return (PRIOR_PAGES * prior + F.col("pages") * importance) / (PRIOR_PAGES + F.col("pages")) < IMPORTANCE

    tree = cut_lineage(entropy("content").join(entropy("shape").drop("pages"), ["host", "branch", "stated"]))
    alike = tree.where(low(F.greatest("content", "shape") / F.log2(F.greatest("pages", F.lit(2))))).select("host", F.col("branch").alias("node"))
    texts = found.select("branch", F.explode("texts").alias("node")).groupBy("branch", "node").agg(F.count("*").alias("n")).where("n > 2")
    common = texts.join(tree, "branch").where(low(1 - F.col("n") / F.col("pages"))).select("host", "node")
    return alike.unionByName(common).groupBy("host").agg(F.collect_set("node").alias("removed"))


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id``, ``url``, ``html``):
    ``page_id``, ``url``, ``text``.

    Character references are decoded, white space in a block becomes one space,
    and blocks stand on lines of their own. If a page states its main text
    (``article``, ``main``) and it is at least half of all text, only that is taken; branches that read alike on the
    pages of a host are removed from it. Null or empty pages, and pages without main text,
    give an empty text; pages without a host share one tree."""
    pages = pages.select("page_id", "url", "html", _host(F.col("url")).alias("host"))
    removed = cut_lineage(_unimportant(pages))
    if (removed.agg(F.sum(F.size("removed"))).first()[0] or 0) + removed.count() <= BROADCAST_IDS:
        removed = F.broadcast(removed)  # pages then stay where they are, however many one host has
    known = pages.join(removed, "host", "left").select("page_id", "url", "html", "host", "removed")

    @F.arrow_udf("string")
    def extract(html: pa.Array, host: pa.Array, removed: pa.Array) -> pa.Array:
        texts = []
        for page, site, nodes in zip(html.to_pylist(), host.to_pylist(), removed):
            blocks = list(page_blocks(page or ""))
            stated = _has_stated(blocks)
            blocks = [(path, text) for path, s, text in blocks if s == stated]
            remains = _remains(blocks, site, set(nodes.as_py()), stated) if nodes.is_valid else [text for _, text in blocks]
            texts.append("\n".join(remains))
        return pa.array(texts, pa.string())

    return known.select("page_id", "url", extract("html", "host", "removed").alias("text"))
