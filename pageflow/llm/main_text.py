"""Main text of web pages by consensus of each host.

Pages of one host share a layout. On each page the containers are scored by
the running text in them, and the page votes for the path of its best one, taken
with the title, lead and other parts around it. The path
with the most votes of a host says where the article is, also on pages whose own
score would mislead.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pageflow.llm.tables import read_table, slices
from pageflow.llm.url_filter import url_host

#: Elements whose content is never part of an article.
LEFT_OUT = frozenset("""head script style noscript template nav footer aside form button select textarea iframe
    svg canvas object menu dialog""".split())
#: Words in a class or id that mark a container as something else than the article, unless the article is in it.
OTHER_PARTS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice notices
    pagination popup promo related replies respond share sharing sidebar signup social sponsor sponsored subscribe
    toolbar widget""".split())
INLINE = frozenset("""a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strong sub sup
    time tt u var del ins wbr br img""".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that a new one of the first kind ends.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
WHOLE = frozenset(("html", "body", "main", "article"))
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall
#: A path up to its outermost article or main element.
IN_ARTICLE, IN_MAIN = (re.compile(rf".*?/{tag}(?:\.[^/]*)?(?=/|$)").match for tag in ("article", "main"))
#: Tasks that share the pages of one host.
HOST_PARTS = 32


class _Blocks(HTMLParser):
    """Collects the text blocks of a page with the path of the container that holds each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Tag, path up to here, left out, and the places of what is around it in the two lists below.
        self.open: list[tuple[str, str, bool, int, int]] = []
        self.marked = [(0, 0)]  # for each marked container, the marked one and the article around it; 0 for none
        self.articles = [0]  # for each article or main element, the marked container around it
        self.text: list[str] = []
        self.linked = 0
        # Container's path, text, characters in links, marked container and article around it.
        self.found: list[tuple[str, str, int, int, int]] = []

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            blocks = [path for tag, path, *_ in self.open if tag not in INLINE]
            # A paragraph or heading belongs to what is around it.
            holder = [tag for tag, *_ in self.open if tag not in INLINE]
            if holder and re.fullmatch("p|h[1-6]|li|pre|blockquote|td|dd|dt", holder[-1]):
                blocks.pop()
            self.found.append((blocks[-1] if blocks else "", text, self.linked,
                               *(self.open[-1][3:] if self.open else (0, 0))))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.flush()
            while self.open and (self.open[-1][0] in ENDS.get(tag, ()) or (
                    self.open[-1][0] == "p" or self.open[-1][0] in INLINE and any(
                        t == "p" for t, *_ in self.open))):
                self.open.pop()
        if tag in EMPTY:
            return
        names = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        words = {w.lower() for w in NAME_PARTS(" ".join(names.values()))}
        _, path, out, mark, article = self.open[-1] if self.open else ("", "", False, 0, 0)
        other = tag not in WHOLE and bool(words & OTHER_PARTS)
        out = out or tag in LEFT_OUT or tag == "header" and not article or (
            other and tag in INLINE) or any(k == "hidden" for k, _ in attrs)
        if other and not out:
            self.marked.append((mark, article))
            mark = len(self.marked) - 1
        if tag in ("article", "main") and not out:
            self.articles.append(mark)
            article = len(self.articles) - 1
        if tag not in INLINE:
            general = ".".join([tag, *sorted(re.sub("[0-9/]+", "*", c) for c in names.get("class", "").split())])
            path = f"{path}/{general}"
        self.open.append((tag, path, out, mark, article))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][2]:
            return
        self.text.append(data)
        if any(t == "a" for t, *_ in self.open):
            self.linked += len(data)

    def kept(self) -> list[tuple[str, str, int]]:
        """The blocks outside marked containers, except for those that only wrap the article.

        Such a wrapper holds the page's largest article or main element, or most of the running text
        without what is in other marked containers. Beside an article, the latter is not enough:
        the comments on a short article may be longer.
        """
        own, sizes = [0] * len(self.marked), [0] * len(self.articles)
        for _, text, linked, mark, article in self.found:
            own[mark] += _worth(text, linked)
            sizes[article] += _worth(text, linked)
        wraps, most = {0}, sum(own) / 2
        if len(sizes) > 1:
            mark = self.articles[max(range(1, len(sizes)), key=sizes.__getitem__)]
            while mark:
                wraps.add(mark)
                mark = self.marked[mark][0]
        for mark in range(len(own) - 1, 0, -1):
            around, article = self.marked[mark]
            if mark in wraps or own[mark] > most and (article or len(sizes) == 1):
                wraps.add(mark)
                own[around] += own[mark]
        return [(path, text, linked) for path, text, linked, mark, _ in self.found if mark in wraps]


def _worth(text: str, linked: int) -> int:
    """Characters of running text in a block; links count against it."""
    return max(0, len(text) - 2 * linked)


def text_blocks(html: str) -> list[tuple[str, str, int]]:
    """Path, text and linked characters of each block outside menus, adverts and the like."""
    cut = html.rfind("<")
    if cut > html.rfind(">") and re.match(r"</?[A-Za-z!]", html[cut:]):
        html = html[:cut]  # the page breaks off inside a tag
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.kept()


def _within(path: str, container: str) -> bool:
    return path == container or path.startswith(f"{container}/")


def _richest(worths: list[tuple[str, int]]) -> str:
    """The path with the most running text; half of a block's worth goes to the next level up."""
    scores: dict[str, float] = defaultdict(float)
    for path, worth in worths:
        scores[path] += worth
        if path.count("/") > 1:
            scores[path.rpartition("/")[0]] += worth / 2
    return max(sorted(scores), key=scores.get)


def best_container(blocks: list[tuple[str, str, int]]) -> str | None:
    """The path of the container that holds the whole article of a page.

    An article element counts as one, whatever containers are inside. Elsewhere the container with
    the most running text is found first, and then the outermost one around it where what
    it adds is mostly running text too, such as a title and a lead, and not lists of links.
    """
    if not blocks:
        return None
    worths = [(path, _worth(text, linked)) for path, text, linked in blocks]
    whole = {path: found[0] if (found := IN_ARTICLE(path) or IN_MAIN(path)) else path
             for path in {path for path, _ in worths}}
    best = _richest([(whole[path], worth) for path, worth in worths])
    if IN_ARTICLE(best):
        return best
    if best in whole.values():  # the best part of a main element
        best = _richest([(path, worth) for path, worth in worths if whole[path] == best])
    steps = best.split("/")
    for depth in range(1, len(steps)):
        around = "/".join(steps[:depth])
        added = [(path, len(text), worth) for (path, text, _), (_, worth) in zip(blocks, worths)
                 if _within(path, around) and not _within(path, best)]
        # The page itself also holds what is not the article; only text right in it may belong there.
        page = steps[depth - 1].partition(".")[0] in ("", "html", "body")
        if 2 * sum(w for _, _, w in added) > sum(n for _, n, _ in added) and not (
                page and any(path != around for path, _, _ in added)):
            return around
    return best


def article(blocks: list[tuple[str, str, int]], agreed: str | None) -> str:
    """Text of the blocks at or below the agreed path; without any there, at the page's own best."""
    for path in (agreed, best_container(blocks)):
        chosen = [t for p, t, _ in blocks if path is not None and _within(p, path)]
        if chosen:
            return "\n\n".join(chosen)
    return ""


def _mapped(rows: DataFrame, keep: list[str], name: str, change: Callable[..., str | None]) -> DataFrame:
    """Columns ``keep`` and a text made from the html and all of these."""
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep), f"{name} string"])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(parts, "html"):
            columns = [c.to_pylist() for c in (batch.column("html"), *batch.columns[:-1])]
            made = pa.array([change(*values) for values in zip(*columns)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], names=[*keep, name])

    return rows.select(*keep, "html").mapInArrow(batches, schema)


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The id, the url, ``text`` and ``n_chars`` (code points) of each page.

    White space inside a block becomes one space, and blocks are joined by an empty line. A null
    or empty page has an empty text. Pages without a host vote together. Ids and urls may be null or
    repeat; other columns are ignored.
    """
    plain = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                         url_host(F.col(url_col)).alias("host"))
    votes = (_mapped(plain, ["host"], "path", lambda html, host: best_container(text_blocks(html or "")))
             .where("path is not null").groupBy("host", "path").count())
    agreed = votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))
    # A host with very many pages is dealt out to several tasks, each with a copy of its path.
    dealt = plain.withColumn("part", F.pmod(F.xxhash64("id", "url", "html"), F.lit(HOST_PARTS)))
    agreed = agreed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_PARTS - 1).cast("long"))))
    texts = _mapped(dealt.join(agreed, ["host", "part"], "left"), ["id", "url", "path"], "text",
                    lambda html, _id, _url, path: article(text_blocks(html or ""), path))
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text",
                        F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every one of the ``pages``."""
    return main_texts(read_table(spark, tables_dir, "pages"))
