"""HTML parsing via ``select_from_html``, the only extraction step with no Spark built-in.

It selects elements from possibly malformed HTML and returns their text as a struct column. Jobs
then interpret that text with column expressions.
"""

from __future__ import annotations

import re
from bisect import bisect, bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from html import unescape
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from listinglake.session import register_module_by_value

register_module_by_value(__name__)

# A start tag up to its '>'. An unterminated quote extends to the end of the page.
TAG_BODY = r"""[A-Za-z][^>=]*+(?:=\s*+(?:"[^"]*+"?+|'[^']*+'?+)?+[^>=]*+)*+"""
COMPLETE_START_TAG = re.compile(f"<{TAG_BODY}>", re.ASCII)
# A comment, a script or style with its contents, or any other tag.
TOKEN = re.compile(
    r"(<(?:/[^>]*+>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(?i:script[\s/>].*?(?:</script\s*>|\Z)|style[\s/>].*?(?:</style\s*>|\Z))"
    f"|{TAG_BODY}>?))",
    re.DOTALL | re.ASCII,
)
TAG_NAME = re.compile(r"<(/?)(?!(?i:script|style)[\s/>])([A-Za-z][^\s/>]*)", re.ASCII)
ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Inside an attribute, '&copy=1' is a URL query parameter, not an entity.
CLOSED_ENTITY = re.compile(r"&#\w+;?|&\w+;")
# Python rejects integers with thousands of digits; eight already exceed the Unicode range.
LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML void elements, and the block elements that implicitly close a paragraph.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr main nav ol p pre section table ul".split()
)
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"thead", "tbody", "tfoot"})
TABLE_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "table"}
# Maps a start tag to the tags it implicitly closes and the scope boundaries that limit this.
IMPLIED_END_TAGS = {
    **dict.fromkeys(BLOCK_TAGS, ({"p"}, BLOCK_TAGS | CELL_TAGS)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS, {"tr", "table"})),
    **dict.fromkeys(ROW_GROUP_TAGS, (TABLE_TAGS - {"table"}, {"table"})),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, CELL_TAGS | {"dl"})),
    "tr": (CELL_TAGS | {"tr"}, ROW_GROUP_TAGS | {"table"}),
    "li": ({"li"}, CELL_TAGS | {"ul", "ol"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "a": ({"a"}, BLOCK_TAGS | CELL_TAGS),
}
DOCUMENT_ROOT = -1


@dataclass(frozen=True, eq=False)
class Element:
    """A selector step that matches descendants of the previous step meeting every condition."""

    tag: str | None
    class_has: str = ""
    class_lacks: str = ""
    whole_classes: bool = False
    attribute: str | None = None
    equals: str | None = None
    child: bool = False
    saying: str | None = None
    holding: Element | None = None

    def fits(self, attributes: dict[str, str]) -> bool:
        """Return whether a start tag satisfies the class and attribute conditions."""
        classes = attributes.get("class", "")
        classes = classes.split() if self.whole_classes else classes
        return (
            all(map(classes.__contains__, self.class_has.split()))
            and not any(map(classes.__contains__, self.class_lacks.split()))
            and (self.attribute is None or self.attribute in attributes)
            and (self.equals is None or attributes[self.attribute] == self.equals)
        )


def _decode_entities(text: str) -> str:
    return unescape(LONG_NUMERIC_ENTITY.sub(r"&#\1", text))


def _parse_token(steps: dict[str | None, list[Element]], token: str) -> tuple:
    """Parse a token into its tag name, end-tag flag, matching selector steps and attributes.

    As in a browser, a start tag truncated by the end of the page is ignored.
    """
    is_complete = token.startswith("</") or COMPLETE_START_TAG.fullmatch(token)
    tag = TAG_NAME.match(token) if is_complete else None
    name, is_end = (tag[2].lower(), bool(tag[1])) if tag else (None, False)
    candidates = steps.get(name, []) + steps.get(None, []) if tag and not is_end else []
    attributes = {}
    for key, *value_groups in reversed(
        ATTRIBUTE.findall(token[tag.end() : -1]) if candidates else []
    ):
        value = "".join(value_groups)
        if "&" in value:
            value = CLOSED_ENTITY.sub(lambda entity: _decode_entities(entity[0]), value)
        attributes[key.lower()] = value
    return (
        name,
        is_end,
        [step for step in candidates if step.fits(attributes)],
        attributes,
    )


class Page:
    """A parsed document stored as flat per-token lists; an element's ID is its start tag index."""

    def __init__(self, html: str, parse_token: Callable[[str], tuple]):
        segments = TOKEN.split(html)
        self.tokens = list(map(parse_token, segments[1::2]))
        self.texts = [
            _decode_entities(text) if "&" in text else text for text in segments[2::2]
        ]
        self.ends = ends = [len(self.tokens)] * (len(self.tokens) + 1)
        self.parents = parents = [DOCUMENT_ROOT] * len(self.tokens)
        self.fitting = candidates_by_step = defaultdict(list)
        self.open = open_elements = [(DOCUMENT_ROOT, "")]
        self.open_by_tag = open_by_tag = defaultdict(list)
        for token, (tag, is_end, steps, _) in enumerate(self.tokens):
            if is_end and open_elements[-1][1] == tag:
                ends[open_elements.pop()[0]] = token
                open_by_tag[tag].pop()
            elif is_end:
                self._close(
                    {tag},
                    {tag, "table"} if tag in TABLE_TAGS else CELL_TAGS | {tag},
                    token,
                )
            elif tag:
                if tag in IMPLIED_END_TAGS:
                    tags_to_close, boundary_tags = IMPLIED_END_TAGS[tag]
                    for name in tags_to_close:
                        if open_by_tag[name]:
                            self._close(tags_to_close, boundary_tags, token)
                            break
                if steps:
                    parents[token] = open_elements[-1][0]
                    for step in steps:
                        candidates_by_step[step].append(token)
                if tag in VOID_TAGS:
                    ends[token] = token
                else:
                    open_elements.append((token, tag))
                    open_by_tag[tag].append(token)

    def _close(
        self, tags_to_close: set[str], boundary_tags: set[str], token: int
    ) -> None:
        """Close open ``tags_to_close`` and their descendants, up to the innermost boundary tag."""
        target_stacks = [
            stack for tag in tags_to_close if (stack := self.open_by_tag[tag])
        ]
        boundary_stacks = (
            (self.open_by_tag[tag] for tag in boundary_tags) if target_stacks else ()
        )
        boundary = max(
            (stack[-1] for stack in boundary_stacks if stack), default=DOCUMENT_ROOT
        )
        for stack in target_stacks:
            while stack and stack[-1] >= boundary:
                element, tag = self.open.pop()
                self.open_by_tag[tag].pop()
                self.ends[element] = token

    def find(self, path: Sequence[Element], scope: int) -> list[int]:
        """Return the elements matching ``path`` within ``scope``, in document order."""
        matches = [scope]
        for step in path:
            if len(matches) == 1:
                matches = self._inside(matches[0], step)
            else:
                matches = sorted(
                    {
                        element
                        for ancestor in matches
                        for element in self._inside(ancestor, step)
                    }
                )
        return matches

    def _inside(self, scope: int, step: Element) -> list[int]:
        candidates = self.fitting[step]
        matches = candidates[
            bisect(candidates, scope) : bisect_left(candidates, self.ends[scope])
        ]
        if step.child:
            matches = [element for element in matches if self.parents[element] == scope]
        if step.saying:
            matches = [
                element for element in matches if step.saying in self.text(element)
            ]
        if step.holding:
            matches = [
                element for element in matches if self._inside(element, step.holding)
            ]
        return matches

    def text(self, element: int) -> str:
        """Return an element's text content."""
        return "".join(self.texts[element : self.ends[element]])

    def lines(self, element: int) -> str:
        """Return an element's text content, with a newline for each ``<br>``."""
        indices = range(element, self.ends[element])
        return "".join(
            "\n" * (self.tokens[i][0] == "br") + self.texts[i] for i in indices
        )

    def attribute(self, element: int, name: str) -> str | None:
        return self.tokens[element][-1].get(name)


class Field(NamedTuple):
    """A field to extract from a page: its data type, reader function and selector steps."""

    data_type: DataType
    read: Callable[[Page, int], Any]
    steps: tuple[Element, ...]


def _first_match_reader(
    path: Sequence[Element], read: Callable[[Page, int], Any]
) -> Callable:
    def read_first(page: Page, scope: int) -> Any:
        matches = page.find(path, scope)
        return read(page, matches[0]) if matches else None

    def read_first_fast(page: Page, scope: int) -> Any:
        candidates = page.fitting[path[0]]
        index = bisect(candidates, scope)
        in_scope = index < len(candidates) and candidates[index] < page.ends[scope]
        return read(page, candidates[index]) if in_scope else None

    # Fast path: if matching depends only on the start tag, avoid collecting every match.
    if len(path) == 1 and not (path[0].child or path[0].saying or path[0].holding):
        return read_first_fast
    return read_first if path else read


def _string_field(
    path: tuple[Element, ...], read: Callable[[Page, int], str | None]
) -> Field:
    return Field(StringType(), _first_match_reader(path, read), path)


def text(*path: Element) -> Field:
    """Extract the first match's text with whitespace collapsed, or null if it is blank."""
    return _string_field(
        path, lambda page, element: " ".join(page.text(element).split()) or None
    )


def lines(*path: Element) -> Field:
    """Extract the first match's text, preserving whitespace, with a newline for each ``<br>``."""
    return _string_field(path, Page.lines)


def attribute(name: str, *path: Element) -> Field:
    """Extract an attribute of the first match."""
    return _string_field(path, lambda page, element: page.attribute(element, name))


def count(*path: Element) -> Field:
    """Count the matching elements."""
    return Field(IntegerType(), lambda page, scope: len(page.find(path, scope)), path)


def first(*path: Element, **fields: Field) -> Field:
    """Extract a struct of ``fields`` from the first match, or null if nothing matches."""
    readers = [field.read for field in fields.values()]
    return Field(
        StructType(
            [StructField(name, field.data_type) for name, field in fields.items()]
        ),
        _first_match_reader(
            path, lambda page, element: tuple([read(page, element) for read in readers])
        ),
        sum((field.steps for field in fields.values()), path),
    )


def select_all(*path: Element, **fields: Field) -> Field:
    """Extract an array with one struct of ``fields`` per match."""
    item = first(**fields)
    return Field(
        ArrayType(item.data_type),
        lambda page, scope: [
            item.read(page, element) for element in page.find(path, scope)
        ],
        path + item.steps,
    )


def select_from_html(html: Column | str, **fields: Field) -> Column:
    """Extract a struct column of ``fields`` and ``error``, parsing each page once.

    Null HTML and pages that fail to parse yield no matches. On failure, ``error`` holds the
    exception type name.
    """
    selection = first(**fields)
    data_type = StructType([*selection.data_type, StructField("error", StringType())])
    arrow_type = to_arrow_type(data_type)
    steps = defaultdict(list)
    for step in {
        *selection.steps,
        *(step.holding for step in selection.steps if step.holding),
    }:
        steps[step.tag].append(step)

    def read_pages(html_batch: pa.Array) -> pa.Array:
        # Cache parsed tokens, since pages from one site repeat the same few tags.
        parse_token = lru_cache(maxsize=4096)(partial(_parse_token, steps))
        empty_result = selection.read(Page("", parse_token), DOCUMENT_ROOT)

        def read_page(source: pa.Scalar) -> tuple:
            try:
                return (
                    *selection.read(
                        Page(source.as_py() or "", parse_token), DOCUMENT_ROOT
                    ),
                    None,
                )
            except MemoryError:
                raise
            except Exception as exc:
                return *empty_result, type(exc).__name__

        return pa.array(list(map(read_page, html_batch)), arrow_type)

    return arrow_udf(read_pages, data_type)(html)
