"""HTML element extraction. This needs a UDF because Spark's built-in functions can't parse nested markup.

An ``Extractor`` describes the text and links to extract from a page. ``extract`` applies it to a column in
batches and returns a nested column. The extracted values are interpreted downstream, in Spark expressions.

Malformed markup never raises an error. As in a browser, comments, scripts and text areas contain no elements,
unmatched end tags are ignored, and an unclosed element ends with its parent or at a tag that implicitly closes it.
Unlike in a browser, a self-closing script tag ends immediately instead of consuming the rest of the page.
"""

import re
import sys
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from heapq import merge
from html import unescape
from itertools import groupby, islice
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(script|style|textarea)(?=[\s>])(?![^>]*/>).*?(?:</\1\s*>|\Z)"""
    r"""|(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?)""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_ENTITY_PATTERN = re.compile(r"&#?\w+;")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SELF_CLOSING_SUFFIXES = ("/", " /", '"/', "'/")
_BLOCK_TAGS = "article aside div dl footer form h1 h2 h3 h4 h5 h6 header main nav ol p section table ul".split()
# Maps a start tag to the elements it implicitly closes when they are the innermost open element.
_IMPLIED_END_TAGS = {
    **{name: ("p",) for name in _BLOCK_TAGS},
    "a": ("a",),
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
}
ROOT = 0


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:  # Numeric character reference too long for Python to convert
        return text


class HtmlPage:
    """A tokenized HTML page. An element is identified by its start tag's index and spans the tags up to its end."""

    def __init__(self, html: str):
        parts = _MARKUP_PATTERN.split(html)
        self.texts = parts[::4]
        self.sources = ["", *parts[3::4]]
        self.parents = {}
        self.ends = {}
        self.deleted = set()
        # Elements in document order, indexed by "tag", "tag.class" and ".class".
        self.by_kind = defaultdict(list)
        # Cache of page-wide results for expensive selectors.
        self.selected = {}

        tags = ["", *(tag and tag.lower() for tag in parts[2::4])]
        current = ROOT
        open_counts = defaultdict(int)
        for index, tag in enumerate(tags):
            if not tag:
                continue
            if tag[0] == "/":
                tag, closed_tag = tag[1:], None
                while open_counts[tag] and closed_tag != tag:
                    closed_tag = tags[current]
                    open_counts[closed_tag] -= 1
                    self.ends[current], current = index, self.parents[current]
                continue
            while tags[current] in _IMPLIED_END_TAGS.get(tag, ()):
                open_counts[tags[current]] -= 1
                self.ends[current], current = index, self.parents[current]
            self.parents[index] = current
            self.by_kind[tag].append(index)
            if "class" in self.sources[index].lower():
                for css_class in set((self.attribute(index, "class") or "").split()):
                    self.by_kind[f".{css_class}"].append(index)
                    self.by_kind[f"{tag}.{css_class}"].append(index)
            if tag in _VOID_TAGS or self.sources[index][-2:] in _SELF_CLOSING_SUFFIXES:
                self.ends[index] = index
            else:
                open_counts[tag] += 1
                current = index

    def end(self, element: int) -> int:
        return self.ends.get(element, len(self.texts))

    def inside(self, scope: int, elements: Sequence[int]) -> Iterator[int]:
        """Yield the sorted ``elements`` that are descendants of ``scope``. Lazy, so taking only the first is cheap."""
        indices = range(
            bisect_right(elements, scope), bisect_left(elements, self.end(scope))
        )
        return (
            elements[index] for index in indices if elements[index] not in self.deleted
        )

    def attribute(self, element: int, name: str) -> str | None:
        for key, *values in _ATTRIBUTE_PATTERN.findall(self.sources[element]):
            if key.lower() == name:
                return _ENTITY_PATTERN.sub(
                    lambda entity: _decode_entities(entity[0]), "".join(values)
                )
        return None

    def pieces(self, element: int) -> Iterator[str]:
        """Yield the text nodes inside the element, with entities decoded."""
        return map(
            _decode_entities,
            filter(
                None, map(self.texts.__getitem__, range(element, self.end(element)))
            ),
        )

    def delete(self, element: int) -> None:
        self.deleted.update([element], range(element, self.end(element)))
        self.texts[element : self.end(element)] = [""] * (self.end(element) - element)


# Returns the matching descendants of an element, in document order.
Selector = Callable[[HtmlPage, int], Iterable[int]]


def kind(*patterns: str) -> Selector:
    """Select elements that match any of the patterns, each of the form ``tag``, ``tag.class`` or ``.class``."""

    def select(page: HtmlPage, scope: int) -> Iterable[int]:
        matches = [
            page.inside(scope, page.by_kind.get(pattern, ())) for pattern in patterns
        ]
        return (
            matches[0]
            if len(matches) == 1
            else (element for element, _ in groupby(merge(*matches)))
        )

    return select


def inside(outer: Selector, inner: Selector) -> Selector:
    """Select the descendants matching ``inner`` of each element matching ``outer``."""
    return lambda page, scope: (
        element
        for container in outer(page, scope)
        for element in inner(page, container)
    )


def select_first(selector: Selector) -> Selector:
    return lambda page, scope: islice(selector(page, scope), 1)


def _filter_selector(
    selector: Selector, predicate: Callable[[HtmlPage, int], Any]
) -> Selector:
    return lambda page, scope: (
        element for element in selector(page, scope) if predicate(page, element)
    )


def with_attribute(selector: Selector, name: str, value: str) -> Selector:
    return _filter_selector(
        selector, lambda page, element: page.attribute(element, name) == value
    )


def with_text(selector: Selector, pattern: str) -> Selector:
    """Filter to elements whose text, with whitespace collapsed, contains a match for ``pattern``.

    Results are cached per page, so each element is tested once even if it falls within several scopes.
    """
    search = re.compile(pattern).search

    def select(page: HtmlPage, scope: int) -> Iterable[int]:
        if (selector, pattern) not in page.selected:
            texts = (
                (element, "".join(page.pieces(element)))
                for element in selector(page, ROOT)
            )
            page.selected[selector, pattern] = [
                element for element, text in texts if search(" ".join(text.split()))
            ]
        return page.inside(scope, page.selected[selector, pattern])

    return select


def with_leading_phrase(selector: Selector, phrase: str, within: int) -> Selector:
    """Filter to elements whose lowercased text contains ``phrase`` in its first ``within`` characters."""

    def has_leading_phrase(page: HtmlPage, element: int) -> bool:
        lines = filter(
            None,
            (
                line.strip()
                for text_node in page.pieces(element)
                for line in text_node.split("\n")
            ),
        )
        return phrase in " ".join(islice(lines, within))[:within].lower()

    return _filter_selector(selector, has_leading_phrase)


class Extractor(NamedTuple):
    """A function that extracts a value from an element, paired with the value's Spark data type."""

    data_type: DataType
    take: Callable[[HtmlPage, int], Any]


def text(separator: str = "") -> Extractor:
    """Extract the element's text, decoding entities and joining text nodes with ``separator``."""
    return Extractor(
        StringType(), lambda page, element: separator.join(page.pieces(element))
    )


def href() -> Extractor:
    return Extractor(
        StringType(), lambda page, element: page.attribute(element, "href")
    )


def record(**fields: Extractor) -> Extractor:
    """Combine named extractors into one that returns a struct."""
    data_type = StructType(
        [StructField(name, field.data_type) for name, field in fields.items()]
    )
    return Extractor(
        data_type,
        lambda page, element: {
            name: field.take(page, element) for name, field in fields.items()
        },
    )


def first(selector: Selector, extractor: Extractor) -> Extractor:
    """Apply ``extractor`` to the first matching descendant, or return null if there is none."""

    def extract_first(page: HtmlPage, scope: int) -> Any:
        for element in selector(page, scope):
            return extractor.take(page, element)
        return None

    return Extractor(extractor.data_type, extract_first)


def every(selector: Selector, extractor: Extractor) -> Extractor:
    """Apply ``extractor`` to all matching descendants and return the results as an array."""
    data_type = ArrayType(extractor.data_type)
    return Extractor(
        data_type,
        lambda page, scope: [
            extractor.take(page, element) for element in selector(page, scope)
        ],
    )


def from_parent(extractor: Extractor) -> Extractor:
    return Extractor(
        extractor.data_type,
        lambda page, element: extractor.take(page, page.parents[element]),
    )


def extract(
    html: Column | str, extractor: Extractor, exclude: Sequence[Selector] = ()
) -> Column:
    """Apply ``extractor`` to each page after deleting the ``exclude`` matches in order. Null pages count as empty."""
    arrow_type = to_arrow_type(extractor.data_type)

    def extract_page(source: str | None) -> Any:
        page = HtmlPage(source or "")
        for selector in exclude:
            for element in selector(page, ROOT):
                page.delete(element)
        return extractor.take(page, ROOT)

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page(source) for source in pages.to_pylist()], arrow_type
        )

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into filters, which would parse every page twice.
    return F.arrow_udf(extract_batch, extractor.data_type).asNondeterministic()(
        F.make_valid_utf8(html)
    )
