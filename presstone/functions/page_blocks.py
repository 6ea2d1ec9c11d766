"""Split a web page into text blocks and list their enclosing elements.

Regular expressions cannot track nested elements, so this step uses Python's HTML parser. Block
classification is left to ``operators.boilerplate``.
"""

from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

_PAGE_SCHEMA = """
    blocks ARRAY<STRUCT<place: INT, text: STRING, link_length: INT>>,
    elements ARRAY<STRUCT<tag: STRING, names: STRING, first: INT, last: INT>>"""

# HTML tags grouped by their effect on text: hidden content, line breaks and block containers.
_HIDDEN_TAGS = frozenset(
    "script style title noscript template svg select button textarea".split()
)
_LINE_BREAK_TAGS = frozenset("br hr p li dt dd tr h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(
    """article aside blockquote body center dialog div dl figure footer form header main nav ol pre
    section table td th ul""".split()
)
_NAMING_ATTRIBUTES = ("class", "id", "role")


class _PageParser(HTMLParser):
    """HTML parser that tracks open elements on a stack. Unclosed elements end with their parent."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[dict] = []
        self.elements: list[dict] = []
        self._stack: list[dict] = []
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_length = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        innermost_tag = self._stack[-1]["tag"] if self._stack else None
        if tag in _LINE_BREAK_TAGS or tag in _CONTAINER_TAGS:
            self._end_block()
            if tag in ("br", "hr"):
                return
            if self._open["p"] and self._is_shown():
                self.handle_endtag("p")
            elif innermost_tag in _LINE_BREAK_TAGS:
                self.handle_endtag(innermost_tag)
        elif tag == "a":
            if innermost_tag == "a":
                self.handle_endtag("a")
            if "href" not in dict(attrs):
                return
        elif tag not in _HIDDEN_TAGS:
            return
        names = " ".join(
            value or "" for name, value in attrs if name in _NAMING_ATTRIBUTES
        )
        self._stack.append({"tag": tag, "names": names, "first": len(self.blocks)})
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_depth = max(self._open[tag] - 1, 0)
        while self._open[tag] > target_depth:
            self._close_innermost()
        if tag in _LINE_BREAK_TAGS or tag in _CONTAINER_TAGS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if self._is_shown():
            self._pieces.append(data)
            self._link_length += len(data.strip()) if self._open["a"] else 0

    def end_page(self) -> None:
        while self._stack:
            self._close_innermost()
        self._end_block()

    def _is_shown(self) -> bool:
        return not any(map(self._open.get, _HIDDEN_TAGS))

    def _close_innermost(self) -> None:
        element = self._stack.pop()
        self._open[element["tag"]] -= 1
        if element["tag"] in _LINE_BREAK_TAGS or element["tag"] in _CONTAINER_TAGS:
            self._end_block()
            if element["first"] < len(self.blocks):
                self.elements.append({**element, "last": len(self.blocks) - 1})

    def _end_block(self) -> None:
        if self._is_shown():
            if text := " ".join("".join(self._pieces).split()):
                index = len(self.blocks)
                self.blocks.append(
                    {"place": index, "text": text, "link_length": self._link_length}
                )
            self._pieces, self._link_length = [], 0


def _parse_page(page: str) -> tuple[list[dict], list[dict]]:
    parser = _PageParser()
    # close() is not called, so a truncated tag or comment stays unparsed. The trailing <br> flushes
    # any buffered text. '<![' starts a comment in HTML but breaks the parser, so it is rewritten.
    parser.feed(page.replace("<![", "<! [").removesuffix("<") + "<br>")
    parser.end_page()
    return parser.blocks, parser.elements


def extract_page_blocks(page: Column) -> Column:
    """Parse a page into a struct of ``blocks`` and ``elements``, each listed once at any depth.

    A block has a zero-based index (``place``), its ``text`` and its link text length. An element
    has its tag, its class, id and role values (``names``), and the indices of its ``first`` and
    ``last`` blocks. Child elements are listed before their parents.
    """

    def parse_pages(pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_parse_page, pages.fillna("")), columns=["blocks", "elements"]
        )

    return pandas_udf(parse_pages, _PAGE_SCHEMA)(page)
