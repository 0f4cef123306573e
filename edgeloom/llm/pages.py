"""The main text of web pages, found by deducing the template that the pages of a host share.

Every element is a token named by its path, and every text block one named by
its path and content. Tokens that occur on the same pages of a host form a
class, and classes nest by the paths of their elements. Text that always comes
with an element around it is fixed by the template and no part of the article.
The article lies in the innermost element that most pages have once and that
holds most of their text outside menus, adverts and the like.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeloom.llm.common import map_batches, table
from edgeloom.session import stored

#: A quote opens a value only right after the equals sign; elsewhere it is a character like others.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)*+)>", re.S)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"'][^\s>]*)))?")
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "noscript", "iframe", "template", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never belong to an article.
ASIDE = set("head title nav footer aside button select option dialog menu svg canvas audio video object".split()) | RAW
#: Words in class, id or role by which an element looks foreign to the article. Like a form, it may still hold the article.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner\w*|sponsor\w*|promo\w*|cookie\w*|consent|notices?|alerts?|popup|modal|newsletter|subscri\w*|comments?|repl(?:y|ies)|disqus|sidebar"
    r"|widget\w*|related|recommend\w*|shar(?:e|ing)|social|menu|nav\w*|breadcrumbs?|footer|masthead|login|search)(?:[\s_-]|$)",
    re.I,
)
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center"}
#: An element may hold the article if it has this share of the article-like text on its pages.
MOST_TEXT = 0.6
#: Fixed text is told from the article only where this many pages show it.
FEWEST_PAGES = 6


class Block(NamedTuple):
    """An element, with empty text, or a block of text."""

    path: str
    text: str
    aside: bool  # surely outside any article
    doubtful: tuple[tuple[int, str], ...]  # place and path of each element around it that looks foreign to the article
    marked: bool  # within an article or main element


def named_attributes(attributes: str) -> tuple[str, bool]:
    """The values of class, id and role, and whether the element is hidden."""
    found = [(name.lower(), a or b or c) for name, a, b, c in ATTRIBUTE.findall(attributes)]
    hidden = any(name == "hidden" or (name == "aria-hidden" and value.lower() == "true") or (name == "style" and NO_DISPLAY.search(value)) for name, value in found)
    return " ".join(value for name, value in found if name in ("class", "id", "role")), hidden


def parsed(page: str | None) -> Iterator[Block]:
    """All elements and text blocks in page order."""
    page, path, aside, text, at = page or "", [("", "", False, (), False)], 0, [], 0
    close = lambda: Block(path[-1][1], " ".join(html.unescape("".join(text)).split()), aside > 0, *path[-1][3:])
    while True:
        tag = TAG.search(page, at)
        text.append(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at, (ending, name, attributes) = tag.end(), tag.groups()
        if not name:
            continue
        name = name.lower()
        named, hidden = named_attributes(attributes) if attributes and not ending else ("", False)
        foreign = bool(named and ASIDE_WORDS.search(named))
        if name in INLINE and not (name == "span" and not ending and (foreign or hidden)):
            if name in ("br", "img"):
                text.append(" ")
            if name != "span" or not ending or path[-1][0] != "span":
                continue
        if (block := close()).text:
            yield block
        text.clear()
        if ending:
            while name in [p[0] for p in path]:
                top = path.pop()
                aside -= top[2]
                if top[0] == name:
                    break
            continue
        while path[-1][0] == "p" or path[-1][0] == name in ("li", "tr", "td", "dt", "dd", "option"):
            aside -= path.pop()[2]
        out = name in ASIDE or hidden or (name == "header" and not path[-1][4])
        here = f"{path[-1][1]}/{name}" + (f"[{re.sub(r'[0-9/#]+', '', named)}]" if named else "")
        doubtful = (*path[-1][3], (at, here)) if foreign or name == "form" else path[-1][3]
        marked = path[-1][4] or name in ("article", "main")
        yield Block(here, "", aside > 0 or out, doubtful, marked)
        if name in RAW:
            end = re.compile(f"</{name}", re.I).search(page, at)
            at = end.start() if end else len(page)
            end = page.find(">", at)
            at = end + 1 if end >= 0 else len(page)
        elif name not in VOID:
            path.append((name, here, out, doubtful, marked))
            aside += out
    if (block := close()).text:
        yield block


def article_like(page: str | None) -> tuple[list[Block], set[int]]:
    """The elements and text that may belong to an article, and the places of doubtful elements that hold most of the page's text.

    Such an element stays foreign only if an article or main element beside it has text.
    """
    found = [b for b in parsed(page) if not b.aside]
    held, chains, beside = Counter(), {}, {b.doubtful for b in found if b.text and b.marked}
    for b in found:
        for k, (at, _) in enumerate(b.doubtful):
            held[at] += len(b.text)
            chains[at] = b.doubtful[:k]
    total = sum(len(b.text) for b in found)
    return found, {at for at, around in chains.items() if 2 * held[at] > total and not any(around[:k] in beside for k in range(len(around) + 1))}


def text_token(path: str, text: str) -> str:
    return f"{path}#{xxhash.xxh64_hexdigest(text)}"


def holds(path: str, inner: str) -> bool:
    return inner == path or inner.startswith(path + "/")


def page_tokens(page: str | None) -> Iterator[tuple[str, int, int, int]]:
    """(token, how often it occurs, characters of article-like text in it, and on the page) for one page.

    The page itself is token ''. A page without elements shows no template and has no tokens.
    """
    found, kept = article_like(page)
    found = [b for b in found if all(at in kept for at, _ in b.doubtful)]
    times, chars = Counter({"": 1}), Counter()
    for b in found:
        token, path = text_token(b.path, b.text) if b.text else b.path, b.path
        times[token] += 1
        if b.text:
            chars[token] += len(b.text)
        while b.text and path:
            chars[path] += len(b.text)
            path = path.rpartition("/")[0]
    total = sum(len(b.text) for b in found)
    if any(not b.text for b in found):
        yield from ((token, n, chars[token], total) for token, n in times.items())


def deduce_templates(pages: DataFrame) -> DataFrame:
    """(``host``, ``page``, ``homes``, ``fixed``) for each distinct page with elements, from all pages (``host``, ``page``, ``page_id``, ``html``).

    ``homes`` are the elements that may hold the article, innermost first, and
    ``fixed`` is the page's text that belongs to the template. The pages that
    show a token are told by the sum of their hashes, and tokens meet by joins,
    so that no task needs all pages or all tokens of a host.
    """

    def tokens(columns: dict) -> Iterator[tuple]:
        for host, page, page_id, html_text in zip(*(columns[c] for c in ("host", "page", "page_id", "html")), strict=True):
            mark = xxhash.xxh32_intdigest(str(page_id))
            for token, times, chars, total in page_tokens(html_text):
                yield host, page, token, mark, times, chars, total

    rows = stored(map_batches(pages, "host string, page long, token string, mark long, times long, chars long, total long", tokens, 100), "page-tokens")
    sums = [F.sum("mark").alias("vector"), F.count("*").alias("pages"), F.max("times").alias("times"), F.sum("chars").alias("chars"), F.sum("total").alias("total")]
    vectors = rows.groupBy("host", "token").agg(*sums)
    sizes = rows.where("token = ''").groupBy("host").agg(F.count("*").alias("all"))
    vectors = stored(vectors.join(sizes, "host"), "token-vectors")
    of_text = rows.where("token like '%#%'").join(fixed_text(vectors), ["host", "token"]).groupBy("host", "page").agg(F.collect_set("token").alias("fixed"))
    every = rows.where("token = ''").select("host", "page").distinct()
    return stored(every.join(of_text, ["host", "page"], "left").join(open_slots(vectors), "host", "left"), "templates")


def open_slots(vectors: DataFrame) -> DataFrame:
    """(``host``, ``homes``): the elements that most pages have once and that hold most of their text, innermost first.

    So few elements can hold most of the text that each host's fit one row.
    """
    name = F.substring_index(F.substring_index("token", "/", -1), "[", 1)
    slots = vectors.where(f"token not like '%#%' and times = 1 and 2 * pages >= all and chars > 0 and chars >= {MOST_TEXT} * total").where(name.isin(*CONTAINERS))
    ranked = F.struct(F.size(F.split("token", "/")).alias("depth"), "chars", "token")
    return slots.groupBy("host").agg(F.sort_array(F.collect_list(ranked), asc=False).getField("token").alias("homes"))


def fixed_text(vectors: DataFrame) -> DataFrame:
    """(``host``, ``token``) of the text that belongs to the template.

    Tokens on the same pages form a class. Text is fixed if an element around
    it, or the page itself, is of its class: then it comes with that element
    wherever the element occurs. An article that many pages repeat is not
    fixed, since the elements around it also hold others; nor is one within an
    element of its own, which shows by a class that only some pages have and
    that holds most of their text.
    """
    around = F.expr("transform(sequence(1, size(steps)), i -> concat_ws('/', slice(steps, 1, i)))")
    texts = vectors.where(f"token like '%#%' and pages >= {FEWEST_PAGES}").withColumn("steps", F.split(F.substring_index("token", "#", 1), "/"))
    elements = vectors.where("token not like '%#%'").select("host", F.col("token").alias("path"), "vector", "pages")
    bound = texts.withColumn("path", F.explode(around)).join(elements, ["host", "path", "vector", "pages"], "left_semi").dropDuplicates(["host", "token"])
    of_class = Window.partitionBy("host", "vector", "pages")  # its tokens all stand on one page, which bounds them
    return bound.withColumn("held", F.sum("chars").over(of_class)).where("pages = all or 2 * held <= total").select("host", "token")


def article(page: str | None, homes: list[str], fixed: set[str]) -> str:
    """The text in a page's open slot; a page without such an element gives all its text outside menus and the like."""
    found, kept = article_like(page)
    found = [b for b in found if b.text]
    for home in [*homes, ""]:
        inside = [b for b in found if holds(home, b.path) and all(at in kept or (home and holds(path, home)) for at, path in b.doubtful)]
        if inside:
            break
    return "\n".join(b.text for b in [b for b in inside if not fixed or text_token(b.path, b.text) not in fixed] or inside)


def main_text(pages: DataFrame) -> DataFrame:
    """(``page_id``, ``url``, ``text``, ``n_chars``) for every row of (``page_id``, ``url``, ``html``).

    Blocks are joined by a line feed, white space within a block becomes one
    space, and character references are decoded. A null or empty page has an
    empty text; pages without a url count as one host. Repeated rows stay.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"), F.xxhash64("html").alias("page"))

    def extract(columns: dict) -> Iterator[tuple]:
        for page_id, url, page, homes, fixed in zip(*(columns[c] for c in ("page_id", "url", "html", "homes", "fixed")), strict=True):
            text = article(page, homes or [], set(fixed or []))
            yield page_id, url, text, len(text)

    kind = dict(pages.dtypes)["page_id"]
    # one kind of join at every size, so that its cost grows in proportion
    joined = pages.hint("merge").join(deduce_templates(pages), ["host", "page"], "left")
    return map_batches(joined, f"page_id {kind}, url string, text string, n_chars long", extract, 100)


def main_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page."""
    return main_text(table(spark, tables_dir, "pages"))
