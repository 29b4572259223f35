"""Main text of web pages.

A page is read as a sequence of blocks, each with its place in the page:
inside the article, or in a menu, form, notice or other frame.  What pages of a
host share is found with a suffix array over the words of many pages: runs of
words that most of them repeat are boilerplate, whatever their markup.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from savings_engine.session import fresh_folder

# Pages of a host that share one suffix array.
GROUP_PAGES = 400
# Words of the shortest run that counts as repeated.
RUN_WORDS = 8
# A run is boilerplate if this share of at least so many different pages has
# it; inside an article it takes more.
FRAME_SHARE, FRAME_PAGES = 0.5, 5
ARTICLE_SHARE, ARTICLE_PAGES = 0.9, 10
# A page is a copy, not a different page, if another one has this share of its
# runs; without an article, menus are among them, so it takes more.
FRAME_COPY, ARTICLE_COPY = 0.85, 0.5

# Elements whose content is never text, those that frame the text, those that
# start a new block, and those that end when the next of their kind begins.
_RAW = ("script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select", "button")
_FRAMES = ("nav", "aside", "footer", "form", "menu", "dialog")
_BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
_ENDS_ITSELF = ("p", "li", "dt", "dd", "tr", "td", "th")
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words in class, id or role that mark a frame.
_FRAME_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer form login masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "promotion related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)

_PART = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{'|'.join(_RAW)})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:"[^"]*+"|'[^']*+'|[^'">])*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)


def _is_frame(name: str, rest: str, in_article: bool) -> bool:
    if name in _FRAMES or (name == "header" and not in_article):
        return True
    if not rest or name in ("html", "body", "main"):
        return False
    return bool(_HIDDEN.search(rest))


def _is_named_frame(name: str, rest: str) -> bool:
    if not rest or name in ("html", "body", "main"):
        return False
    words = {w for found in _NAMES.findall(rest) for w in re.split(r"[^a-z]+", "".join(found).lower())}
    return not _FRAME_NAMES.isdisjoint(words)


def page_blocks(source: str) -> list[tuple[str, bool]]:
    """Text of every block outside frames, and whether it is in an article.

    An element that only its names mark as a frame is none if it is or holds
    the main element or the page's article.  Comments and teasers can be articles
    too: one inside such an element is the page's only if it has more text than
    all that is outside.
    """
    blocks: list[tuple[str, int, frozenset[int]]] = []
    text: list[str] = []
    # Main elements and outermost articles: name, and the named frames around.
    articles: list[tuple[str, frozenset[int]]] = [("", frozenset())]
    # Named frames, known by their place, that hold the main element or article.
    opened: set[int] = set()
    # Open elements: name, whether inside a frame, number of the article around
    # (0 for none), named frames around.
    stack: list[tuple[str, bool, int, frozenset[int]]] = [("", False, 0, frozenset())]

    def close_block() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined and not stack[-1][1]:
            blocks.append((joined, *stack[-1][2:]))
        text.clear()

    at = 0
    for part in _PART.finditer(source):
        text.append(source[at : part.start()])
        at = part.end()
        name = (part["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            text.append(" ")
            continue
        if name in _BLOCKS:
            close_block()
        elif name in ("td", "th"):
            text.append(" ")
        if part["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    if name not in _BLOCKS:
                        close_block()
                    del stack[depth:]
                    break
            continue
        if name in _EMPTY:
            continue
        if name in _BLOCKS and stack[-1][0] == "p" or name in _ENDS_ITSELF and stack[-1][0] == name:
            stack.pop()
        _, framed, article, named = stack[-1]
        frame = _is_frame(name, part["rest"], article > 0)
        outermost = name == "article" and articles[article][0] != "article"
        named_frame = not outermost and _is_named_frame(name, part["rest"])
        if name == "main":
            opened |= named
        if outermost or name == "main" and not article:
            articles.append((name, named))
            article = len(articles) - 1
        if named_frame:
            named = named | {at}
        if name in _BLOCKS or name in ("td", "th"):
            stack.append((name, framed or frame, article, named))
        elif frame or named_frame:
            close_block()
            stack.append((name, framed or frame, article, named))
    text.append(source[at:])
    close_block()
    outside = [(len(words), article) for words, article, named in blocks if named <= opened]
    inside: Counter[int] = Counter()
    for words, article, named in blocks:
        if article and named == articles[article][1] and not named <= opened:
            inside[article] += len(words)
    if inside:
        largest, size = inside.most_common(1)[0]
        if size > (sum(n for n, article in outside if article) or sum(n for n, _ in outside)):
            opened |= articles[largest][1]
    return [(words, article > 0) for words, article, named in blocks if named <= opened]


def _sharing(runs: np.ndarray, pages: np.ndarray) -> np.ndarray:
    """For every run, how many different pages have an equal one."""
    order = np.lexsort((pages, runs))
    ranks, owners = runs[order], pages[order]
    new = np.ones(len(runs), bool)
    new[1:] = (ranks[1:] != ranks[:-1]) | (owners[1:] != owners[:-1])
    return np.bincount(ranks[new])[runs]


def copied_pages(runs: np.ndarray, owner: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """For every page, the page that it is a copy of, or itself.

    ``owner`` is the page of each run, ascending.  A page is a copy if its
    share in ``shares`` of its runs occurs in one page that is as long or
    longer and no copy itself, so different pages are not linked by a third.
    """
    count = len(shares)
    original = np.arange(count)
    sizes = np.bincount(owner, minlength=count)
    shared = _sharing(runs, owner) > 1
    runs, owner = runs[shared], owner[shared]
    first = np.searchsorted(owner, np.arange(count + 1))
    undecided = (sizes > 0) & (np.diff(first) >= shares * sizes)
    present = np.zeros(int(runs.max(initial=0)) + 1, bool)
    for page in np.argsort(-sizes, kind="stable"):
        if not undecided.any():
            break
        if original[page] != page:
            continue
        undecided[page] = False
        own = runs[first[page] : first[page + 1]]
        present[own] = True
        copies = undecided & (np.bincount(owner, present[runs], count) >= shares * sizes)
        present[own] = False
        original[copies] = page
        undecided &= ~copies
    return original


def repeated_runs(streams: list[list[int]], shares: np.ndarray, size: int = RUN_WORDS) -> tuple[np.ndarray, int]:
    """For every word of the joined streams, how many different streams share a
    run of ``size`` words that covers it, and how many different ones there are.

    Builds the suffix array of all streams by doubling: suffixes ranked by
    their first ``k`` words are ranked by ``2k`` from pairs of ranks.  Equal
    neighbours then share a run.  Copies (see :func:`copied_pages`) count as one.
    """
    owner = np.repeat(np.arange(len(streams)), [len(s) for s in streams])
    n = len(owner)
    rank = np.unique(np.fromiter((w for s in streams for w in s), np.int64, n), return_inverse=True)[1]
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        after = np.full(n, -1)
        after[:-step] = np.where(owner[step:] == owner[:-step], rank[step:], -1)
        rank = np.unique(rank * np.int64(n + 1) + after + 1, return_inverse=True)[1]
        reach += step
    whole = np.zeros(n, bool)
    whole[: n - size + 1] = owner[size - 1 :] == owner[: n - size + 1]
    original = copied_pages(rank[whole], owner[whole], shares)
    shared = np.ones(n, np.int64)
    shared[whole] = _sharing(rank[whole], original[owner[whole]])
    most = shared.copy()
    for back in range(1, min(size, n)):
        most[back:] = np.maximum(most[back:], np.where(owner[back:] == owner[:-back], shared[:-back], 1))
    return most, len(np.unique(original))


def _texts(sources: list[str]) -> list[str]:
    """Main texts of some pages of one host."""
    read = {}
    for source in dict.fromkeys(sources):
        blocks = page_blocks(source)
        # With an article, everything outside it is frame.
        read[source] = tuple([b for b in blocks if b[1]] or blocks)
    pages = sorted(set(read.values()))
    found = {blocks: "\n".join(text for text, _ in blocks) for blocks in pages}
    if len(pages) >= FRAME_PAGES:
        known: dict[str, int] = {}
        streams = [[known.setdefault(w, len(known)) for text, _ in blocks for w in text.split(" ")] for blocks in pages]
        if sum(map(len, streams)) > RUN_WORDS:
            copy_shares = np.array([ARTICLE_COPY if blocks and blocks[0][1] else FRAME_COPY for blocks in pages])
            shared, different = repeated_runs(streams, copy_shares)
            at = 0
            for blocks in pages:
                kept = []
                for text, article in blocks:
                    size = text.count(" ") + 1
                    share, least = (ARTICLE_SHARE, ARTICLE_PAGES) if article else (FRAME_SHARE, FRAME_PAGES)
                    if different < least or shared[at : at + size].min() < max(share * different, 2):
                        kept.append(text)
                    at += size
                found[blocks] = "\n".join(kept)
    return [found[read[s]] for s in sources]


def extract_page_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  Menus, headers, footers, sidebars, notices, adverts, forms,
    comments, scripts and styles are left out, and so are blocks that most
    pages of the host repeat.  White space inside a block becomes one space;
    blocks are joined by line breaks in page order.

    Returns per input row ``page_id``, ``url`` and ``text``, empty if the page
    is NULL or has no text.  Pages without a host are compared with each other.

    The pages of a host with more than ``GROUP_PAGES`` are spread over groups
    of about that size by a hash of their html, so no task holds a large host.  Copies and near copies of a
    page count once, so a text is not taken for boilerplate because the host has
    it at many addresses.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/?#]*://([^/?#]*)", 1)), F.lit(""))
    source = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", source.alias("html"), host.alias("host"))
    # Large hosts are few.  Written first, their table has a known size, and the
    # join moves the pages only if it is too large to send to every task.
    path = fresh_folder(pages.sparkSession, "large-hosts")
    counts = rows.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / GROUP_PAGES).alias("groups"))
    counts.filter("groups > 1").write.parquet(path)
    large = pages.sparkSession.read.schema("host string, groups long").parquet(path)
    part = F.pmod(F.xxhash64("html"), F.coalesce("groups", F.lit(1)))
    rows = rows.join(large, "host", "left").withColumn("part", part)
    id_type = pages.schema["page_id"].dataType

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by host and part; a group may continue in the next frame."""
        held: list[pd.DataFrame] = []

        def done(group: pd.DataFrame) -> pd.DataFrame:
            return group[["page_id", "url"]].assign(text=_texts(group["html"].tolist()))

        for frame in frames:
            key = frame["host"] + " " + frame["part"].astype(str)
            for _, group in frame.groupby(key, sort=False):
                if held and (held[0]["host"].iat[0], held[0]["part"].iat[0]) != (
                    group["host"].iat[0],
                    group["part"].iat[0],
                ):
                    yield done(pd.concat(held))
                    held = []
                held.append(group)
        if held:
            yield done(pd.concat(held))

    return (
        rows.select(F.col("page_id").cast("string").alias("page_id"), "url", "html", "host", "part")
        .repartition("host", "part")
        .sortWithinPartitions("host", "part")
        .mapInPandas(read, "page_id string, url string, text string")
        .withColumn("page_id", F.col("page_id").cast(id_type))
    )
