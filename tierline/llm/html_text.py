"""The main text of web pages.

A page is cut into blocks (paragraphs, headings, list items, table rows).
Blocks in menus, forms, adverts, reader comments and the like are left out
by their markup, if the page marks an article also those outside it. The rest
is judged twice: first by length, share of linked text and share of function
words; then blocks that are too short to judge follow the nearest block that
could be judged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tierline.llm.quality_rules import COMMON_WORDS
from tierline.sources import read_input

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody tfoot "
    "thead tr ul".split()
)
#: Elements whose content is never text of the page.
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist head iframe math noscript object script select style svg template textarea title video".split()
)
#: Elements beside an article. They may hold the article if a page is badly
#: marked up, and one that is never closed says nothing about what follows.
SURROUNDING_TAGS = frozenset("aside dialog fieldset footer menu nav".split())
#: Words in ``class``, ``id`` or ``role`` that mark such content.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice "
    "notices paywall popup promo promoted recommended related replies search share sharing sidebar signup skip "
    "social sponsor sponsored subscribe toolbar widget widgets".split()
)
#: Words that may stand beside those in a name without changing what it marks:
#: "related-posts" is left out, "related-work" and "with-sidebar" are not.
NEUTRAL_NAMES = frozenset(
    "area bar block bottom box button buttons container count form global inner items left link links list main mobile "
    "outer page panel post posts primary right secondary section site slot top unit wrap wrapper".split()
)
_HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: These mark a page's header, but the head of an article inside an article.
HEADER_NAMES = frozenset(["header", "masthead"])
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FUNCTION_WORDS = frozenset(w for words in COMMON_WORDS.values() for w in words.split())
_NAME_BREAK = re.compile(r"[^A-Za-z0-9]+|(?<=[a-z])(?=[A-Z])")

#: Shorter blocks are not judged by themselves.
SHORT_CHARS = 70
MOST_LINKED = 0.5
LEAST_FUNCTION_WORDS = 0.08


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    item: bool  # of a list
    state: _State


class _State(NamedTuple):
    """What the open elements say about the text in them."""

    hidden: bool = False
    beside: tuple[int, ...] = ()  # elements that are left out if they are closed, by number
    in_form: bool = False
    in_article: bool = False
    doubtful: bool = False  # an article inside an element that is left out


def _marks(value: str, names: frozenset[str]) -> bool:
    """Whether one class, id or role says what ``names`` say, as a whole."""
    words = {w.lower() for w in _NAME_BREAK.split(value) if w and not w.isdigit()}
    return bool(words & names) and words <= names | LEFT_OUT_NAMES | NEUTRAL_NAMES


class _Reader(HTMLParser):
    """Collects the blocks of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._found: list[Block] = []
        self._open: list[tuple[str, int, _State]] = []
        self._elements = 0
        self._closed: set[int] = set()
        self._text: list[str] = []
        self._linked = 0
        self._link = False
        self._item = False
        self._left_out = False  # the paragraph at hand

    def _state(self) -> _State:
        return self._open[-1][2] if self._open else _State()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self._found.append(Block(text, self._linked, self._item, self._state()))
        self._text, self._linked, self._item, self._left_out = [], 0, False, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._item = tag == "li"
        elif tag in ("br", "td", "th"):
            self._text.append(" ")
        if tag == "a":
            self._link = True
        if tag in _VOID or not (tag in BLOCK_TAGS or tag in HIDDEN_TAGS):
            return
        given, state = dict(attrs), self._state()
        classes = [] if tag in _HEADINGS else [x for k in ("class", "id", "role") for x in (given.get(k) or "").split()]
        named = any(_marks(x, LEFT_OUT_NAMES) for x in classes)
        hidden = tag in HIDDEN_TAGS or "hidden" in given or re.search(r"display\s*:\s*none", given.get("style") or "")
        if tag == "p":
            # Often not closed, so it ends with the next block.
            self._left_out = bool(hidden or named)
            return
        self._elements += 1
        if tag in ("article", "main"):
            reply = tag == "article" and {"comment", "comments", "reply"} & {x.lower() for x in classes}
            hidden = hidden or reply
            state = state._replace(
                in_article=True, in_form=False, beside=(), doubtful=state.doubtful or state.in_form or bool(state.beside)
            )
        elif tag not in ("html", "body"):
            header = not state.in_article and (tag == "header" or any(_marks(x, HEADER_NAMES) for x in classes))
            if tag in SURROUNDING_TAGS or named or header:
                state = state._replace(beside=(*state.beside, self._elements))
            state = state._replace(in_form=state.in_form or tag == "form")
        self._open.append((tag, self._elements, state._replace(hidden=state.hidden or bool(hidden))))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Elsewhere, a slash at the end of a tag means nothing.
        if tag not in ("svg", "math"):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if tag == "a":
            self._link = False
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                self._closed.add(self._open[i][1])
                del self._open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self._left_out and not self._state().hidden:
            self._text.append(data)
            if self._link:
                self._linked += len(data.strip())

    def blocks(self) -> list[Block]:
        """The blocks that markup does not leave out."""
        self.close()
        self._end_block()
        return [
            b
            for b in self._found
            if self._closed.isdisjoint(b.state.beside)
            and not (b.state.in_form and len(b.text) < SHORT_CHARS)
            and not (b.item and b.linked >= len(b.text.replace(" ", "")))
        ]


def _first_verdict(block: Block) -> bool | None:
    """True for article text, False for anything else, None if it can't be told."""
    if len(block.text) < SHORT_CHARS:
        return None
    if block.linked > MOST_LINKED * len(block.text):
        return False
    words = block.text.lower().split()
    common = sum(w.strip(".,;:!?'\"()") in _FUNCTION_WORDS for w in words)
    return True if common >= LEAST_FUNCTION_WORDS * len(words) else None


def main_text(html: str | None) -> str:
    """The article of a page as blocks joined by an empty line; "" if none.

    Character references are decoded, and white space inside a block becomes
    one space. If the page marks an article, only blocks in it are judged. An
    article inside an element that speaks against it, such as a sidebar or a
    list of comments, counts only if no other one has a long block. List items
    that are nothing but a link are left out, and so are short blocks in forms.
    Blocks without a verdict of their own take that of the nearest block with
    one, article text if two are equally near, and count as text if there is none.
    """
    reader = _Reader()
    reader.feed(html or "")
    blocks = reader.blocks()
    article = [b for b in blocks if b.state.in_article]
    if article:
        sure = [b for b in article if not b.state.doubtful]
        blocks = sure if any(len(b.text) >= SHORT_CHARS for b in sure) else article
    first = [_first_verdict(b) for b in blocks]
    # Distance and verdict of the nearest judged block before, then after.
    near: list[tuple[float, bool]] = [(float("inf"), True)] * len(first)
    for order in (range(len(first)), range(len(first) - 1, -1, -1)):
        last = None
        for i in order:
            if first[i] is not None:
                last = i
            elif last is not None and (abs(i - last), not first[last]) < (near[i][0], not near[i][1]):
                near[i] = (abs(i - last), first[last])
    return "\n\n".join(b.text for b, v, n in zip(blocks, first, near) if (n[1] if v is None else v))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. A null
    or empty page has an empty text.
    """

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            text = [main_text(x) for x in frame["html"]]
            yield frame[["page_id", "url"]].assign(text=text, n_chars=[len(x) for x in text])

    kind = pages.schema["page_id"].dataType.simpleString()
    columns = pages.select("page_id", "url", "html")
    return columns.mapInPandas(extract, f"page_id {kind}, url string, text string, n_chars bigint")


def run_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_text(read_input(spark, data_dir, "pages"))
