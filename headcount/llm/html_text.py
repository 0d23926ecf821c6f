"""Main text of web pages by two passes of rules over their blocks.

The page is cut into blocks of text at its block-level tags.  The first pass
looks at each block alone: where it stands, how much of it is link text, how
long it is and how many of its words are function words.  Blocks too short to
tell stay open, and the second pass gives each the verdict of the nearest
decided block of the same part of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.sources.folder import read_dataset

#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "object", "annotation", "annotation-xml"}
#: Elements that hold what stands around the main text.
AROUND = {"head", "nav", "footer", "aside", "select", "button", "dialog", "menu"}
#: Elements that hold the main text where a page marks it.
MAIN = {"article", "main"}
#: Words in a class, id or role that mark advertising, navigation, notices or reader comments.
#: But for comments they are hints: layouts also name elements so that hold the main text.
AROUND_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disqus", "footer", "header", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "share", "sidebar", "social", "sponsored", "subscribe", "widget",
}
COMMENT_WORDS = {"comment", "comments", "disqus"}
#: Marks that tell where an element stands more than what it says.
LAYOUT = {"banner", "footer", "form", "header", "menu", "modal", "nav", "navbar", "navigation", "notice", "sidebar", "widget"}
#: Words of names that tell what a page has elsewhere, as in has-sidebar.
ELSEWHERE = {"has", "no", "with", "without"}
#: Words that tell whether an article can be commented on, as in comments-open.
STATES = {"open", "closed", "enabled", "disabled", "allowed"}
#: Elements that stand within a line of text; any other tag ends a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
    # Formulas.
    "math", "mfrac", "mi", "mn", "mo", "mover", "mpadded", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr",
    "munder", "munderover", "semantics",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch, Polish and Russian.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have he in is it not of on or that the they this to was were what which with you "
    "als auch auf aus das dem den der des die ein eine für ich im ist mit nicht sich sie und von zu "
    "au aux avec ce dans des du elle en est et il je la le les ne pas par pour que qui sur un une vous "
    "como con del el es esta las lo los más no para pero por se sin su sus una y "
    "al alla che come con da dal della delle di e gli i il ma nel nella non per più si sono "
    "ao às com da das do dos e em foi mais mas na não nas no nos o os ou são sua um uma "
    "aan dat de een en het ik met niet op te van voor zijn "
    "ale co do i jak jest na nie o od po się to w z za że "
    "а бы был было в во вы для до его ее если же за и из или как к когда мы на не но о он она они от по с так то у что это я".split()
)
#: Frequent characters without much meaning of their own, in Chinese and Japanese; other scripts part words by spaces.
STOP_CHARACTERS = frozenset("的一是不了在有我他这這个個们們来來到和也就为為以のにはをがとでてもした")
UNSPACED = re.compile("[\u3040-\u30ff\u3400-\u9fff]")  # kana and Chinese characters

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+>)|<[!?][^>]*+>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
LONG_WORDS, DENSE, LINKED = 8, 0.15, 0.5
# A mark on so many words, and on more than this share of the page's text, is on the main text.
MANY_WORDS, MOST, MOST_IN_LAYOUT = 20, 1 / 2, 1 / 3


@dataclass
class Block:
    text: str
    link_share: float
    part: int  # number of the marked main part it stands in; 0 outside
    around: bool
    marks: frozenset[str] = frozenset()  # hints that it stands around the main text


def _marks(name: str, attributes: str) -> frozenset[str]:
    """What an element's name, class, id and role say of standing around the main text."""
    marks = {name} & {"form"}
    if "=" in attributes:
        for value in " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower().split():
            words = set(re.split(r"[^a-z]+", value))
            if words.isdisjoint(ELSEWHERE) and (words.isdisjoint(COMMENT_WORDS) or words.isdisjoint(STATES)):
                marks |= words & AROUND_WORDS
    return frozenset(marks)


def _in_comments(inside: list[tuple[str, bool, int, frozenset[str]]], name: str, attributes: str) -> bool:
    """Whether an element is a reader comment or stands among them."""
    marks = _marks(name, attributes) | (inside[-1][3] if inside else frozenset())
    return not marks.isdisjoint(COMMENT_WORDS)


def _heed_marks(blocks: list[Block]) -> None:
    """Put marked blocks around the main text, unless the mark is on much of the page's running text."""
    held: Counter[str] = Counter()
    total = 0
    for block in blocks:
        if not block.around and block.link_share <= LINKED and COMMENT_WORDS.isdisjoint(block.marks):
            n = len(block.text.split())
            total += n
            for mark in block.marks:
                held[mark] += n
    overruled = {m for m, n in held.items() if n >= MANY_WORDS and n > total * (MOST_IN_LAYOUT if m in LAYOUT else MOST)}
    for block in blocks:
        block.around = block.around or not block.marks <= overruled - COMMENT_WORDS


OUTSIDE = ("", False, 0, frozenset())


def page_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, without tags, scripts and styles.

    Unclosed, wrongly nested and cut-off tags are taken as browsers do: a
    closing tag ends everything opened within, and what nothing closes runs on.
    """
    blocks: list[Block] = []
    pieces: list[tuple[str, bool]] = []
    inside: list[tuple[str, bool, int, frozenset[str]]] = []  # open elements: name, around the main text, main part, marks
    opened: Counter[str] = Counter()  # how many of each name these are
    last = page.rfind(">") + 1  # no tag ends behind it
    links, parts, at = 0, 0, 0

    def end_block() -> None:
        text = " ".join("".join(t for t, _ in pieces).split())
        if text:
            linked = sum(len(t.strip()) for t, is_link in pieces if is_link)
            _, around, part, marks = inside[-1] if inside else OUTSIDE
            blocks.append(Block(text, linked / len(text), part, around, marks))
        pieces.clear()

    while match := TAG.search(page, at, last):
        if match.start() > at:
            pieces.append((html.unescape(page[at : match.start()]), links > 0))
        at = match.end()
        if not match[2]:
            if match[0].startswith("<!--") and not match[0].endswith("-->"):
                at = len(page)
            continue
        closing, name, attributes = match[1], match[2].lower(), match[3]
        if name in HIDDEN and not closing:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name == "a":
            links = 0 if closing else 1
        elif name == "br":
            pieces.append((" ", False))
        elif name not in INLINE:
            end_block()
            links = 0
            if closing:
                while opened[name]:  # everything opened within ends too
                    ended = inside.pop()[0]
                    opened[ended] -= 1
                    if ended == name:
                        break
            elif name in MAIN and not any(opened[n] for n in AROUND - {"head"}) and not _in_comments(inside, name, attributes):
                parts += 1
                opened[name] += 1
                inside.append((name, False, parts, _marks(name, attributes)))
            elif name == "body":
                inside[:] = [(name, False, 0, frozenset())]
                opened = Counter([name])
            elif name not in VOID and name not in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
                _, around, part, marks = inside[-1] if inside else OUTSIDE
                opened[name] += 1
                apart = name in AROUND or (name == "header" and not part)
                inside.append((name, around or apart, part, marks | _marks(name, attributes)))
    pieces.append((html.unescape(page[at:]), links > 0))
    end_block()
    _heed_marks(blocks)
    return blocks


def _words(text: str) -> tuple[int, int]:
    """How many words a text has and how many of them are function words; two characters make a word where no spaces do."""
    characters = UNSPACED.findall(text)
    words = UNSPACED.sub(" ", text).lower().split() if characters else text.lower().split()
    stops = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) + sum(c in STOP_CHARACTERS for c in characters)
    return len(words) + len(characters) // 2, stops


def first_verdict(block: Block) -> bool | None:
    """True for main text, False for what stands around it, None if the block alone cannot tell.

    Headlines and lists in a marked article may consist of links.
    """
    if block.around or (block.link_share > LINKED and not block.part):
        return False
    n_words, stops = _words(block.text)
    if n_words < LONG_WORDS or block.link_share > LINKED:
        return None
    return bool(block.part) or stops >= DENSE * n_words


def verdicts(blocks: list[Block]) -> list[bool]:
    """Each block's final verdict; open ones take that of the nearest decided block
    of their part of the page, main text before others at equal distance.  Where
    nothing is decided, a marked main part is main text and the rest is not."""
    first = [first_verdict(b) for b in blocks]
    best: list[tuple[float, bool]] = [(float("inf"), b.part > 0) for b in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        near: dict[int, tuple[int, bool]] = {}
        for i in order:
            part = blocks[i].part
            if first[i] is not None and not (part and not first[i]):
                near[part] = (i, first[i])
            elif part in near:
                distance = abs(near[part][0] - i)
                if (distance, not near[part][1]) < (best[i][0], not best[i][1]):
                    best[i] = (distance, near[part][1])
    return [best[i][1] if v is None else v for i, v in enumerate(first)]


def main_text(page: str | None) -> str:
    """The main text: its blocks, white space made single, joined by an empty line."""
    blocks = page_blocks(page or "")
    return "\n\n".join(b.text for b, keep in zip(blocks, verdicts(blocks)) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of ``html`` as ``text`` and its length as ``n_chars``.

    All other columns and rows are kept; input columns named ``text`` or
    ``n_chars`` are replaced.  A null or empty page has an empty text.
    """

    @F.pandas_udf("string")
    def text(html_pages: pd.Series) -> pd.Series:
        return html_pages.map(main_text)

    return pages.withColumn("text", text(F.col("html").cast("string"))).withColumn("n_chars", F.length("text").cast("long"))


def main_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_dataset(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
