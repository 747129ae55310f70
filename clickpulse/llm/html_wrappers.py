"""Main text of web pages through wrappers inferred from the pages of each host.

A wrapper is a union-free expression over elements and texts. It starts as the
structure of one page. Each further page of the host is aligned with it: equal
neighbours become a repeated group, what only some pages have becomes optional,
and a text that differs becomes a slot. Wrappers merge like pages, so tasks
build them in parallel and a host's parts meet afterwards. The finished wrapper
tells where the host keeps its articles and which texts of the layout surround them.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Container, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.columns import broadcast_if_small, fresh, read_corpus

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|svg|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-z!?][^>]*+>?"
    r"|(?P<text>[^<]++|<)", re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++)""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end a line of text. All others are part of the text around them.
BLOCKS = set("""html head title body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody
    tfoot tr pre blockquote figure figcaption address details summary fieldset form nav header footer aside menu dialog
    center button select option label""".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that end when one of their own kind starts, within the element that holds them.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}
HOLDERS = set("body main article section div ul ol dl table blockquote nav header footer aside form menu td".split())
# Elements, class names, ids and roles that mark what does not belong to an article.
ASIDE_TAGS = set("head nav header footer aside form menu dialog button select option label fieldset".split())
ASIDE_NAMES = set("""nav navbar navigation menu masthead header footer sidebar aside ad ads adv advert adverts advertisement
    banner sponsor sponsored promo promotion cookie cookies consent gdpr notice notification popup modal overlay comment
    comments respond reply replies disqus discussion share sharing social related recommended newsletter subscribe
    subscription signup login search breadcrumb breadcrumbs pagination pager toolbar widget complementary
    contentinfo""".split())
ARTICLE_NAMES = set("article post entry story content main".split())
# Words that say nothing of their own: "comments-area" is as good as "comments", but "share-price" is no "share".
PLAIN_WORDS = set("""alert area bar block body bottom box btn button buttons center col column container default fixed footer form
    global header icons inner item items left link links list main message module notice outer page panel posts articles primary right row
    secondary section site slot sticky stories text title top unit wrap wrapper wp js the""".split())
# Elements nested deeper than this lend their lines to the element at this depth.
DEPTH = 100

# A wrapper node: its key, how many pages have it, whether it repeats, the letters under it,
# the checksum of its text if all pages agree (0: a slot), and the nodes within it.
KEY, PAGES, REPEATS, LETTERS, FIXED, PARTS = range(6)
TEXT = "#"
# Texts that all pages share around an article are layout unless they make up more than one part in so many of its letters.
LAYOUT_SHARE = 5
# Hosts a task keeps at once, and parts a host's wrappers are first merged in.
HOSTS_AT_ONCE, MERGE_PARTS = 2_000, 64


def name_words(value: str) -> list[str]:
    return [part.lower() for part in NAME_PART.findall(value)]


def _marks_aside(tag: str, attributes: str) -> bool:
    """Whether an element is no part of an article, by its tag or by a whole class name, id or role."""
    named = [] if tag in HEADINGS or not attributes else [
        name_words(token) for _, value in ATTRIBUTE.findall(attributes) for token in value.strip("\"'").split()]
    own = any(ARTICLE_NAMES.intersection(words) for words in named)
    if tag == "header":
        return not own
    return tag in ASIDE_TAGS or any(
        not ASIDE_NAMES.isdisjoint(words) and ASIDE_NAMES.union(PLAIN_WORDS).issuperset(words)
        and not (own and "header" in words) for words in named)


def element_key(tag: str, attributes: str, names: Container[str]) -> str:
    """The element with those words of its class, id and role that are in ``names``; "-" marks what is no part of an article.

    Articles carry classes of their own, such as a category, so their tag alone counts.
    """
    words = set() if tag in ("article", "main") or not attributes else {
        w for _, value in ATTRIBUTE.findall(attributes) for w in name_words(value) if w in names}
    return " ".join(["-" * _marks_aside(tag, attributes) + tag, *sorted(words)])


def is_aside(key: str) -> bool:
    return key.startswith("-")


def tag_of(key: str) -> str:
    return key.split(" ", 1)[0].lstrip("-")


def page_tree(page: str, names: Container[str]) -> list:
    """The page as [key, parts]; a part is an element of this form or the text of one line."""
    root: list = ["", []]
    stack, line, opened, deep_asides = [root], [], Counter(), set()

    def end_line() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            stack[-1][1].append(text)
        line.clear()

    def close(at: int) -> None:
        opened.subtract(tag_of(key) for key, _ in stack[at:])
        del stack[at:]

    for token in TOKEN.finditer(page):
        text, tag = token["text"], token["tag"]
        if text:
            line.append(text)
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag in EMPTY or tag in ("td", "th"):
            line.append(" ")
        elif token["close"]:
            if opened[tag]:
                end_line()
                close(next(i for i in range(len(stack) - 1, 0, -1) if tag_of(stack[i][0]) == tag))
        else:
            key = element_key(tag, token["attributes"], names)
            if tag not in BLOCKS and not is_aside(key):
                continue
            end_line()
            for i in range(len(stack) - 1, 0, -1):
                open_tag = tag_of(stack[i][0])
                if open_tag in CLOSES.get(tag, ()) or open_tag == "p" and tag in BLOCKS:
                    close(i)
                    break
                if open_tag in HOLDERS:
                    break
            element = [key, []]
            if len(stack) > DEPTH and (not is_aside(key) or id(stack[-1][1]) in deep_asides):
                element[1] = stack[-1][1]
            else:
                stack[-1][1].append(element)
                if len(stack) > DEPTH:
                    deep_asides.add(id(element[1]))
            stack.append(element)
            opened[tag] += 1
    end_line()
    return root


def checksum(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "replace")) or 1


def page_wrapper(part: list | str) -> list:
    """The structure of one page, with equal neighbours as repeated groups."""
    if isinstance(part, str):
        return [TEXT, 1, False, len(part), checksum(part), []]
    parts = _fold([page_wrapper(p) for p in part[1]])
    return [part[0], 1, False, sum(p[LETTERS] for p in parts), 0, parts]


def _fold(parts: list) -> list:
    """Merge groups of up to three parts that follow an equal group into one that repeats."""
    folded: list = []
    for part in parts:
        folded.append(part)
        for size in (1, 2, 3):
            last, before = folded[-size:], folded[-2 * size:-size]
            if len(before) == size and [p[KEY] for p in last] == [p[KEY] for p in before]:
                folded[-2 * size:] = [_same(a, b, True) for a, b in zip(before, last)]
                break
    return folded


def _same(a: list, b: list, repeats: bool = False) -> list:
    """One node for two of the same key: of two pages, or neighbours on one page if ``repeats``."""
    return [a[KEY], max(a[PAGES], b[PAGES]) if repeats else a[PAGES] + b[PAGES], repeats or a[REPEATS] or b[REPEATS],
            a[LETTERS] + b[LETTERS], a[FIXED] if a[FIXED] == b[FIXED] else 0, align(a[PARTS], b[PARTS])]


def align(a: list, b: list) -> list:
    """One sequence for two: parts that match in order are merged, all others stay as optional parts."""
    if [p[KEY] for p in a] == [p[KEY] for p in b]:
        return [_same(x, y) for x, y in zip(a, b)]
    # Longest common subsequence of the keys.
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if a[i][KEY] == b[j][KEY] else max(best[i + 1][j], best[i][j + 1])
    merged, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        if a[i][KEY] == b[j][KEY]:
            merged.append(_same(a[i], b[j]))
            i, j = i + 1, j + 1
        elif best[i + 1][j] >= best[i][j + 1]:
            merged.append(a[i])
            i += 1
        else:
            merged.append(b[j])
            j += 1
    return _fold(merged + a[i:] + b[j:])


def article_path(wrapper: list) -> list[str]:
    """The keys that lead to the element that holds the articles of these pages.

    An article or main element with most of the letters, or else the smallest
    element that still has most letters outside menus and the like.
    """
    found: list[tuple[int, int, list[str]]] = []

    def letters(node: list, path: list[str]) -> int:
        if is_aside(node[KEY]):
            return 0
        path = [*path, node[KEY]]
        own = sum(p[LETTERS] if p[KEY] == TEXT else letters(p, path) for p in node[PARTS])
        tag, *names = node[KEY].split(" ")  # what is left out above has no "-"
        rank = 3 if tag == "article" or "articlebody" in "".join(names) else 2 if tag == "main" or "main" in names else 0
        found.append((rank, own, path))
        return own

    total = letters(wrapper, [])
    named = [f for f in found if f[0] and 2 * f[1] >= total and f[1]]
    if named:
        return max(named, key=lambda f: (f[0], f[1], -len(f[2])))[2]
    large = [f for f in found if 10 * f[1] >= 7 * total and tag_of(f[2][-1]) in {"", *HOLDERS}]
    return max(large, key=lambda f: len(f[2]))[2] if large and total else []


def layout_ends(wrapper: list, path: list[str]) -> tuple[list[int], list[int]]:
    """Checksums of the texts that every page has before its article begins and after it ends.

    They are in page order. The article reaches from the first to the last text
    that is not the same on all pages, with the heading right above it. Pages
    that share much more than that are versions of one article, without such texts.
    """
    node = wrapper
    for key in path[1:]:
        node = next(p for p in node[PARTS] if p[KEY] == key)
    texts: list[tuple[int, bool, int]] = []

    def collect(parent: list) -> None:
        for part in parent[PARTS]:
            if part[KEY] == TEXT:
                everywhere = not part[REPEATS] and part[PAGES] >= max(2, wrapper[PAGES])
                texts.append((part[FIXED] if everywhere else 0, tag_of(parent[KEY]) in HEADINGS, part[LETTERS]))
            elif not is_aside(part[KEY]):
                collect(part)

    collect(node)
    own = [i for i, (fixed, *_) in enumerate(texts) if not fixed]
    if not own or path and tag_of(path[-1]) in ("article", "main"):
        return [], []
    first = own[0] - (own[0] > 0 and texts[own[0] - 1][1] and not texts[own[0]][1])
    above, below = texts[:first], texts[own[-1] + 1:]
    if LAYOUT_SHARE * sum(letters for *_, letters in above + below) > sum(letters for *_, letters in texts):
        return [], []
    return [fixed for fixed, *_ in above], [fixed for fixed, *_ in below]


def article_text(page: str | None, names: Container[str], path: list[str], above: Sequence[int] = (),
                 below: Sequence[int] = ()) -> str:
    """The lines of the page's article in page order; an empty text if it has none."""
    if not page:
        return ""
    root = page_tree(page, names)
    nodes = [root]
    for key in path[1:]:
        nodes = [p for n in nodes for p in n[1] if not isinstance(p, str) and p[0] == key]
    if not path or not nodes:  # a page unlike the others of its host speaks for itself
        own = article_path(page_wrapper(root))
        return article_text(page, names, own) if own and own != path else ""
    lines: list[str] = []

    def collect(parts: list) -> None:
        for part in parts:
            if isinstance(part, str):
                lines.append(part)
            elif not is_aside(part[0]):
                collect(part[1])

    for node in nodes:
        collect(node[1])
    start, end = 0, len(lines)
    for fixed in above:
        start += start < end and checksum(lines[start]) == fixed
    for fixed in reversed(below):
        end -= start < end and checksum(lines[end - 1]) == fixed
    return "\n".join(lines[start:end])


def page_host(url: Column) -> Column:
    """The lower-case host of an address; an empty text if it has none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def _page_names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many pages of each host have a word in some class, id or role; the empty word counts all pages."""
    for batch in batches:
        counts = Counter()
        for host, page in zip(batch["host"], batch["html"]):
            words = {w for _, value in ATTRIBUTE.findall(page) for w in name_words(value)}
            counts.update((host, w) for w in words | {""})
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["host", "word", "pages"])


def host_names(pages: DataFrame) -> DataFrame:
    """(host, names): the words that more than half of a host's pages use to name elements.

    Generated class names differ from page to page. Without them, pages of one build align.
    """
    counts = pages.mapInPandas(_page_names, "host string, word string, pages long").groupBy("host", "word").agg(
        F.sum("pages").alias("pages")).checkpoint()
    total = counts.where("word = ''").select("host", F.col("pages").alias("total"))
    return counts.join(total, "host").where("2 * pages > total").groupBy("host").agg(F.collect_list("word").alias("names"))


def _page_wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The wrapper of each host over the pages of this task."""
    hosts: dict[str, list] = {}
    for batch in batches:
        for host, page, names in zip(batch["host"], batch["html"], batch["names"]):
            wrapper = page_wrapper(page_tree(page, set(names)))
            hosts[host] = _same(hosts[host], wrapper) if host in hosts else wrapper
            if len(hosts) >= HOSTS_AT_ONCE:
                yield pd.DataFrame({"host": list(hosts), "wrapper": list(map(json.dumps, hosts.values()))})
                hosts = {}
    yield pd.DataFrame({"host": list(hosts), "wrapper": list(map(json.dumps, hosts.values()))}, dtype=object)


def _merge(parts: pd.Series) -> list:
    merged, *rest = map(json.loads, sorted(parts))
    for part in rest:
        merged = _same(merged, part)
    return merged


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, names, path, above, below) from pages (host, html).

    They tell which names count on a host, where it has its articles, and the layout texts around them.
    """

    def merge_some(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": parts["host"].iloc[:1], "wrapper": [json.dumps(_merge(parts["wrapper"]))]})

    def finish(parts: pd.DataFrame) -> pd.DataFrame:
        wrapper = _merge(parts["wrapper"])
        path = article_path(wrapper)
        above, below = layout_ends(wrapper, path)
        return pd.DataFrame({"host": parts["host"].iloc[:1], "path": [path], "above": [above], "below": [below]})

    pages = pages.where("html is not null")
    names = host_names(pages).checkpoint()
    parts = pages.join(broadcast_if_small(names), "host").mapInPandas(_page_wrappers, "host string, wrapper string")
    some = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_PARTS)).alias("part")).applyInPandas(
        merge_some, "host string, wrapper string")
    places = some.groupBy("host").applyInPandas(finish, "host string, path array<string>, above array<long>, below array<long>")
    return names.join(places, "host")


def extract_articles(pages: DataFrame, out: str = "text", url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with the column ``out``: the article of each whole page, one line for each block.

    Pages without a host share a wrapper. A null page has an empty text. A page
    that lacks the place where its host keeps articles is judged by itself.
    """
    host = fresh(pages, "host_")
    found = infer_wrappers(pages.select(page_host(F.col(url)).alias("host"), F.col(page).alias("html"))).checkpoint()
    found = found.select(F.col("host").alias(host), F.struct("names", "path", "above", "below").alias("place_" + host))

    @F.pandas_udf("string")
    def extract(html_texts: pd.Series, places: pd.DataFrame) -> pd.Series:
        columns = (places[c] for c in ("names", "path", "above", "below"))
        return pd.Series([article_text(page, set() if names is None else set(names), *([] if p is None else list(p) for p in place))
                          for page, names, *place in zip(html_texts, *columns)], dtype=object)

    joined = pages.withColumn(host, page_host(F.col(url))).join(broadcast_if_small(found), host, "left")
    return joined.withColumn(out, extract(F.col(page), F.col("place_" + host))).drop(host, "place_" + host)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = read_corpus(spark, base_dir, "pages").select("page_id", "url", "html")
    return extract_articles(pages).select("page_id", "url", "text", F.length("text").alias("n_chars"))
