"""Main content extraction from HTML using the line-block distribution algorithm.

Stripping the markup leaves one line per text block, with blank lines at layout boundaries. Text density, the sum of
line lengths over a sliding window, rises sharply where the article begins and drops to zero where it ends.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate, groupby
from string import digits
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from placetally.llm.tasks import map_texts, with_struct_fields

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_ARTICLE_TAGS = {"article", "main"}
_CONTAINER_TAGS = _ARTICLE_TAGS | {"center", "div", "td"}
_SECTION_TAGS = {"section", "table"}
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _BOILERPLATE_TAGS
    | _CONTAINER_TAGS
    | _SECTION_TAGS
    | _HEADING_TAGS
    | set(
        "address blockquote caption dd details dl dt fieldset figcaption figure hr li ol p pre summary th tr ul".split()
    )
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id, role or microdata property that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu "
    "menubar modal nav navbar navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Classes such as "tag-cookies" or "has-sidebar" describe a topic or layout, not the element's role.
_IGNORED_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)-\S+")
# Common CMS names for the article body. A match overrides every boilerplate keyword except "comment".
_ARTICLE_BODY_PATTERN = re.compile(
    r"(?<![\w-])(?:article|entry|post|story)[-_]*(?:body|content|text)(?![\w-])",
    re.IGNORECASE,
)
# Comment section headings, such as "3 Responses" or "Kommentare (2)".
_COMMENTS_HEADING = re.compile(
    r"""(?:\d+\s|readers?\s|user\s)?(?:comments|commentaires|comentarios|kommentare)(?:\s\(\d+\))?:?
    | \d+\s(?:comment|repl(?:y|ies)|responses?) | leave\sa\s(?:comment|reply)""",
    re.IGNORECASE | re.VERBOSE,
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z0-9]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z) | <[!?][^>]*>?
    | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
# Density multiplier for text that the page explicitly marks as article content.
_ARTICLE_WEIGHT = 20


class _TextRun(NamedTuple):
    """The text between two tags."""

    line: int
    text: str
    in_link: bool
    in_article: bool
    block: str


class _Element(NamedTuple):
    """An open element, with the parser's run, character, block and headline counts at its start tag."""

    tag: str
    is_invisible: bool
    in_article: bool
    furniture_names: set[str]
    block: str
    runs: int
    chars: int
    blocks: int
    headlines: int


def _find_boilerplate_keywords(attributes: dict[str, str]) -> set[str]:
    attr_text = _IGNORED_CLASS_PATTERN.sub(
        "",
        " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        ),
    )
    keywords = _BOILERPLATE_KEYWORDS & {
        token.lower().rstrip(digits) for token in _NAME_TOKEN_PATTERN.findall(attr_text)
    }
    return (
        keywords & {"comment"}
        if keywords and _ARTICLE_BODY_PATTERN.search(attr_text)
        else keywords
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


class _HtmlTextParser:
    """Parses HTML into line-numbered text runs, handling unclosed tags as leniently as a browser."""

    def __init__(self, html: str, window: int):
        self._window = window
        self._runs: list[_TextRun] = []
        self._open = [_Element("", False, False, set(), "", 0, 0, 0, 0)]
        self._depth = Counter()
        self._furniture: list[tuple[range, bool, int]] = []
        self._containers: list[tuple[range, int]] = []
        self._comments_from: dict[int, int] = {}
        self._line = self._chars = self._blocks = self._headlines = 0
        self._line_has_text = self._after_break = False
        self._read(html)

    def _read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP.search(html, position):
            self._text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["end"]:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_TAGS and not markup["rest"].endswith("/"):
                position = (
                    re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
                    .search(html, position)
                    .start()
                )
            elif tag:
                self._start_tag(tag, markup["rest"])
        self._text(html[position:])
        while len(self._open) > 1:
            self._pop()
        self._end_comments()

    def _text(self, text: str) -> None:
        if text and not self._open[-1].is_invisible:
            text = unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text))
            self._runs.append(
                _TextRun(
                    self._line,
                    text,
                    self._depth["a"] > 0,
                    self._in_article(),
                    self._open[-1].block,
                )
            )
            if text.strip():
                self._chars += len(text)
                self._line_has_text, self._after_break = True, False

    def _start_tag(self, tag: str, raw_attrs: str) -> None:
        while tag in _BLOCK_TAGS and self._open[-1].block in {
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        }:
            self._end_tag(self._open[-1].block)
        if tag == "br" and not self._after_break:
            self._text(" ")
            self._after_break = True
        elif tag == "br" or tag in _BLOCK_TAGS:
            self._end_line()
        if tag not in _VOID_TAGS and raw_attrs[-2:] not in ("/", " /", '"/', "'/"):
            self._push(
                tag,
                {
                    name.lower(): value.strip("\"'")
                    for name, value in _ATTRIBUTE.findall(raw_attrs)
                },
            )

    def _end_tag(self, tag: str) -> None:
        may_close_blocks = tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS or tag == "a"
        if self._depth[tag] and (
            may_close_blocks or self._open[-1].tag not in _BLOCK_TAGS
        ):
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_line()

    def _in_article(self) -> bool:
        return self._open[-1].in_article

    def _end_line(self) -> None:
        self._blocks += 1
        self._line += self._line_has_text
        self._line_has_text = False

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        boilerplate_keywords = {tag} & _BOILERPLATE_TAGS
        if (
            attributes
            and tag not in _HEADING_TAGS
            and tag not in ("html", "body")
            and not self._depth["pre"]
        ):
            boilerplate_keywords |= _find_boilerplate_keywords(attributes)
        is_invisible = (
            parent.is_invisible or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        )
        in_article = (
            parent.in_article
            or tag in _ARTICLE_TAGS
            or attributes.get("role") in _ARTICLE_TAGS
        )
        counts = len(self._runs), self._chars, self._blocks, self._headlines
        block = tag if tag in _BLOCK_TAGS else parent.block
        self._open.append(
            _Element(
                tag, is_invisible, in_article, boilerplate_keywords, block, *counts
            )
        )
        self._depth[tag] += 1
        self._headlines += tag in ("h1", "main") or attributes.get("role") == "main"

    def _start_comments(self, heading_runs: range) -> None:
        """Treat a comments heading and the rest of its parent as boilerplate, if after the headline and outside ``article``."""
        if self._headlines and not self._depth["article"]:
            if _COMMENTS_HEADING.fullmatch(
                " ".join("".join(self._runs[i].text for i in heading_runs).split())
            ):
                self._comments_from.setdefault(len(self._open), heading_runs.start)

    def _end_comments(self) -> None:
        if (start := self._comments_from.pop(len(self._open), None)) is not None:
            self._furniture.append((range(start, len(self._runs)), False, 0))

    def _pop(self) -> str:
        self._end_comments()
        element = self._open.pop()
        self._depth[element.tag] -= 1
        run_range = range(element.runs, len(self._runs))
        boilerplate_keywords = element.furniture_names
        if boilerplate_keywords:
            may_be_wrapper = (
                self._headlines > element.headlines
                and "header" not in boilerplate_keywords
            )
            keep_headings = boilerplate_keywords == {"header"} and self._in_article()
            self._furniture.append(
                (
                    run_range,
                    keep_headings,
                    self._chars - element.chars if may_be_wrapper else 0,
                )
            )
        elif self._blocks > element.blocks and not self._depth["article"]:
            self._containers.append(
                (
                    run_range,
                    (
                        self._window
                        if element.tag in _CONTAINER_TAGS
                        else element.tag in _SECTION_TAGS
                    ),
                )
            )
        if (
            element.tag in _HEADING_TAGS
            and element.tag != "h1"
            and self._blocks == element.blocks
        ):
            self._start_comments(run_range)
        if element.tag in _BLOCK_TAGS:
            self._end_line()
        return element.tag

    def _kept(self) -> list[bool]:
        """Return a mask of non-boilerplate runs. Wrappers around the headline and most of the text are not boilerplate."""
        depth_deltas = np.zeros((2, len(self._runs) + 1), int)
        for run_range, keep_headings, wrapped_chars in self._furniture:
            if 2 * wrapped_chars <= self._chars:
                depth_deltas[int(keep_headings), run_range.start] += 1
                depth_deltas[int(keep_headings), run_range.stop] -= 1
        run_depths = zip(self._runs, *depth_deltas.cumsum(axis=1).tolist())
        return [
            not in_boilerplate and (run.block in _HEADING_TAGS or not in_header)
            for run, in_boilerplate, in_header in run_depths
        ]

    def runs(self) -> Iterator[_TextRun]:
        """Return the non-boilerplate runs, with blank lines around each block container that still has text."""
        keep_mask = self._kept()
        blank_lines = [0] * (len(self._runs) + 1)
        prefix_counts = list(
            accumulate(
                (
                    keep and not run.text.isspace()
                    for run, keep in zip(self._runs, keep_mask)
                ),
                initial=0,
            )
        )
        for run_range, gap in self._containers:
            if prefix_counts[run_range.stop] > prefix_counts[run_range.start]:
                blank_lines[run_range.start] += gap
                blank_lines[run_range.stop] += gap
        runs_with_offsets = zip(self._runs, keep_mask, accumulate(blank_lines))
        return (
            run._replace(line=run.line + offset)
            for run, keep, offset in runs_with_offsets
            if keep
        )


@dataclass(frozen=True)
class LineBlockConfig:
    """Extraction settings: ``window`` is the lines per block, ``surge`` the density threshold relative to the page's peak."""

    window: int = 3
    surge: float = 0.3

    def __post_init__(self) -> None:
        if self.window < 1 or not 0 < self.surge <= 1:
            raise ValueError(
                "a block needs a line, and the surge must be above 0 and at most 1"
            )

    def main_text(self, html: str) -> str:
        """Extract the text between the empty blocks enclosing all dense blocks, plus any directly preceding headline."""
        lines, lengths, headlines = {}, {}, set()
        for line_no, runs in groupby(
            _HtmlTextParser(html, self.window).runs(), key=lambda run: run.line
        ):
            runs = list(runs)
            text = " ".join("".join(run.text for run in runs).split())
            non_link_chars = len(text) - sum(
                len(" ".join(run.text.split())) for run in runs if run.in_link
            )
            if text and (runs[0].in_article or 3 * non_link_chars > len(text)):
                lines[line_no] = text
                lengths[line_no] = max(1, non_link_chars) * (
                    _ARTICLE_WEIGHT if runs[0].in_article else 1
                )
                if runs[0].block == "h1":
                    headlines.add(line_no)
        if not lines:
            return ""
        # Block i ends at line i. Padding guarantees an empty block after the last line.
        density = np.convolve(
            np.bincount([*lengths], [*lengths.values()], max(lengths) + 2),
            np.ones(self.window),
        )
        dense_blocks = np.flatnonzero(density >= self.surge * density.max())
        empty_blocks = np.flatnonzero(density == 0)
        start, end = (
            empty_blocks[empty_blocks < dense_blocks[0]].max(initial=-1),
            empty_blocks[empty_blocks > dense_blocks[-1]].min(),
        )
        prev_line_no = max(
            (line_no for line_no in lines if line_no < start), default=None
        )
        start = prev_line_no if prev_line_no in headlines else start
        return "\n\n".join(
            text for line_no, text in lines.items() if start <= line_no < end
        )


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add a ``text`` column with the main content of each full ``html`` page, as ordered blocks joined by blank lines.

    Character references are decoded. Whitespace within a block, including a single ``br``, collapses to one space.
    Scripts, hidden elements, forms, menus, headers, footers, sidebars, notices, ads and reader comments are removed
    based on their markup, heading or position. Malformed HTML is parsed on a best-effort basis. Pages that are null,
    empty or have no main content produce an empty string.
    """

    def extract_batch(batch: list[bytes]) -> list[tuple[str]]:
        return [
            (config.main_text(html.decode("utf-8-sig", errors="replace")),)
            for html in batch
        ]

    return with_struct_fields(
        pages, map_texts(col("html"), extract_batch, "text string")
    )
