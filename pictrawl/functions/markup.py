"""Match CSS selectors against a single HTML page. ``functions.html`` runs this code on the executors.

A page is represented as a list of tags, each with its trailing text, and an element as the index of its start tag.
A single regex tokenizes the page, several times faster than ``html.parser``. Attributes and nesting are
parsed lazily, only as far as a rule requires.
"""

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from html.entities import html5
from typing import NamedTuple

TEXT = "#text"
FIRST_TEXT = "#first-text"

# Element categories from the HTML standard that determine where an element ends.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = ("iframe", "noembed", "noframes", "script", "style", "xmp")
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ROW_GROUP_TAGS = frozenset({"tbody", "tfoot", "thead"})
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form header "
    "hr main menu nav ol p pre section table ul".split()
)
_CONTAINER_TAGS = (
    _BLOCK_TAGS
    | _ROW_GROUP_TAGS
    | frozenset("body button dd dt html li noscript td template th tr".split())
)
_FORMATTING_TAGS = frozenset("a b code em font i s small strong u".split())
_FOREIGN_TAGS = ("math", "svg")
# Tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS, ({"p"}, {"button", "table"})),
    **dict.fromkeys(_HEADING_TAGS, ({"p", *_HEADING_TAGS}, {"button", *_BLOCK_TAGS})),
    **dict.fromkeys((f"/{tag}" for tag in _HEADING_TAGS), (_HEADING_TAGS, {"table"})),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt", "p"}, {"dl", "table"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    **dict.fromkeys(_ROW_GROUP_TAGS, ({"td", "th", "tr", *_ROW_GROUP_TAGS}, {"table"})),
    "tr": ({"td", "th", "tr"}, {"table"}),
    "li": ({"li", "p"}, {"menu", "ol", "table", "ul"}),
    "a": ({"a"}, _BLOCK_TAGS),
    "body": ({"head"}, set()),
    "button": ({"button"}, {"table"}),
    "option": ({"option"}, {"select"}),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_TOKEN = re.compile(
    rf"""<(?: ((?i:({"|".join(_RAW_TEXT_TAGS)}|textarea|title))(?=[\s/>]) | /?[A-Za-z][^\s/>]*+) ({_ATTRIBUTES})>   # tag
            | !--(?:-?>|.*?(?:--!?>|\Z)) | /?[A-Za-z].* | [!?/][^>]*>? )   # comment, cut tag or declaration
         ((?:[^<]++|<(?(2)(?!/(?i:\2)[\s/>])|(?![A-Za-z!?/])))*+)          # text up to the next markup""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_SELF_CLOSING_TAG = re.compile(
    rf"<([A-Za-z][^\s/>]*+)({_ATTRIBUTES})(?<=/)>((?:[^<]++|<(?![A-Za-z!?/]))*+)",
    re.ASCII,
)
_ATTRIBUTE_ENTITY = re.compile(
    r"&(?:#[0-9]+;?|#[xX][0-9A-Fa-f]+;?|([A-Za-z0-9]++(?:;|(?!=))))"
)
_SELECTOR_CONDITION = re.compile(r'([.#])([\w-]+)|\[([\w-]+)(?:([*^$]?=)"([^"]*)")?\]')
_SELECTOR_STEP = re.compile(
    rf"(\A|\s*>\s*|\s+)(?=[\w.#\[])([\w-]*)((?:{_SELECTOR_CONDITION.pattern})*)"
)
_OPERATOR_PATTERNS = {
    ".": r"(?<!\S){}(?!\S)",
    "#": r"\A{}\Z",
    "=": r"\A{}\Z",
    "^=": r"\A{}",
    "$=": r"{}\Z",
}


class _SelectorStep(NamedTuple):
    is_child: bool
    tag: str
    conditions: list[tuple[re.Pattern, re.Pattern]]


class Rule:
    """A CSS selector and the value to extract from each matching element.

    ``selector`` may use tag names, ``.class``, ``#id``, ``[name]``, ``[name="value"]`` (also with ``*=``,
    ``^=`` and ``$=``) and the descendant and child combinators. ``value`` is an attribute name, ``TEXT`` or
    ``FIRST_TEXT``. If ``inner`` is set, the value is read from the match's first descendant with that tag.
    """

    def __init__(self, selector: str, value: str = TEXT, inner: str | None = None):
        parts = list(_SELECTOR_STEP.finditer(selector.strip()))
        if (
            not parts
            or parts[0][1]
            or "".join(part[0] for part in parts) != selector.strip()
        ):
            raise ValueError(f"unsupported selector: {selector!r}")
        self.steps = [
            _SelectorStep(">" in part[1], part[2].lower(), _parse_conditions(part[3]))
            for part in parts
        ]
        self.value = value
        self.finder = _compile_attribute_pattern(value)
        self.inner = inner


def _parse_conditions(source: str) -> list[tuple[re.Pattern, re.Pattern]]:
    conditions = []
    for prefix, identifier, name, operator, value in _SELECTOR_CONDITION.findall(
        source
    ):
        pattern = _OPERATOR_PATTERNS.get(prefix or operator, "{}").format(
            re.escape(identifier or value)
        )
        conditions.append(
            (
                _compile_attribute_pattern({".": "class", "#": "id"}.get(prefix, name)),
                re.compile(pattern, re.ASCII),
            )
        )
    return conditions


def _compile_attribute_pattern(attribute: str) -> re.Pattern:
    """Compile a regex that skips to the first occurrence of ``attribute`` and captures its value in one of three groups."""
    target_attr = rf"(?i:{re.escape(attribute)})(?![^\s/=])"
    other_attr = (
        rf"""(?!{target_attr})[^\s/][^\s/=]*(?:\s*=\s*(?:"[^"]*"|'[^']*'|\S*))?"""
    )
    return re.compile(
        rf"""(?:[\s/]*+{other_attr})*+[\s/]*{target_attr}(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""",
        re.ASCII,
    )


def _unescape_text(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:  # Raised for numeric entities with thousands of digits
        return text


def _unescape_attribute(value: str) -> str:
    """Unescape an attribute value. Unlike in text, ``&copy=1`` is not treated as an entity, which preserves URLs."""
    if value.count("&") == value.count("&amp;"):
        return value.replace("&amp;", "&")
    return _ATTRIBUTE_ENTITY.sub(
        lambda m: html5.get(m[1], m[0]) if m[1] else _unescape_text(m[0]), value
    )


def _tokenize_with_foreign_content(html: str) -> Iterator[tuple[str, ...]]:
    """Tokenize a page containing SVG or MathML, where XML-style self-closing tags are allowed."""
    position = depth = 0
    while token := (depth and _SELF_CLOSING_TAG.match(html, position)) or _TOKEN.search(
        html, position
    ):
        position = token.end()
        tag = (token[1] or "").lower()
        if token.re is _SELF_CLOSING_TAG:
            yield from ((tag, "", token[2], ""), (f"/{tag}", "", "", token[3]))
        elif tag in _FOREIGN_TAGS and token[3].endswith("/"):
            yield from ((tag, "", token[3], ""), (f"/{tag}", "", "", token[4]))
        else:
            yield token.groups("")
            depth_delta = (tag in _FOREIGN_TAGS) - (
                tag[:1] == "/" and tag[1:] in _FOREIGN_TAGS
            )
            depth = 0 if tag in _CONTAINER_TAGS else max(depth + depth_delta, 0)


class Document:
    """A tokenized HTML page. Accepts any input, however malformed."""

    def __init__(self, html: str):
        self.tokens = _TOKEN.findall(html)
        self.tags = [token[0].lower() for token in self.tokens]
        if "svg" in self.tags or "math" in self.tags:
            self.tokens = list(_tokenize_with_foreign_content(html))
            self.tags = [token[0].lower() for token in self.tokens]
        self._unread = enumerate(self.tags)
        self._open = [-1]
        self._open_by_tag = defaultdict(list)
        self._parents, self._ends = {}, {}

    def values(self, rule: Rule) -> list[str | None]:
        """Return one value per matching element in document order, with ``None`` for missing values."""
        matches = None
        for step in rule.steps:
            if step.tag:
                elements = [
                    index for index, tag in enumerate(self.tags) if tag == step.tag
                ]
            else:
                elements = [
                    index for index, tag in enumerate(self.tags) if tag[:1].isalpha()
                ]
            if matches is not None:
                elements = (
                    self._below(matches, elements, step.is_child)
                    if matches and elements
                    else []
                )
            for attr_pattern, value_pattern in step.conditions:
                values = (
                    (element, self._attribute(element, attr_pattern))
                    for element in elements
                )
                elements = [
                    element
                    for element, value in values
                    if value is not None and value_pattern.search(value)
                ]
            matches = elements
        return [self._value(element, rule) for element in matches]

    def _below(
        self, ancestors: list[int], elements: list[int], children_only: bool
    ) -> list[int]:
        descendants, max_end = set(), 0
        for ancestor in ancestors:
            descendants.update(
                range(max(ancestor + 1, max_end), end := self._end(ancestor))
            )
            max_end = max(max_end, end)
        if children_only:
            parents = set(ancestors)
            return [
                element for element in elements if self._parents.get(element) in parents
            ]
        return [element for element in elements if element in descendants]

    def _value(self, element: int, rule: Rule) -> str | None:
        if rule.inner:
            descendants = range(element + 1, self._end(element))
            element = next(
                (index for index in descendants if self.tags[index] == rule.inner), None
            )
        if element is None:
            return None
        if rule.value not in (TEXT, FIRST_TEXT):
            return self._attribute(element, rule.finder)
        texts = filter(None, map(self._text_after, range(element, self._end(element))))
        return "".join(texts) if rule.value == TEXT else next(texts, None)

    def _text_after(self, index: int) -> str:
        text = self.tokens[index][3]
        return text if self.tags[index] in _RAW_TEXT_TAGS else _unescape_text(text)

    def _attribute(self, element: int, attr_pattern: re.Pattern) -> str | None:
        match = attr_pattern.match(self.tokens[element][2])
        if match is None:
            return None
        value = match[1] or match[2] or match[3] or ""
        return _unescape_attribute(value) if "&" in value else value

    def _end(self, element: int) -> int:
        """Return the index of the tag that closes the element, resolving nesting only up to that point."""
        parents = self._parents
        ends = self._ends
        stack = self._open
        open_by_tag = self._open_by_tag
        for index, tag in () if element in ends else self._unread:
            is_end_tag = tag[:1] == "/"
            if is_end_tag or tag in _IMPLIED_END_TAGS:
                closes_innermost = (
                    is_end_tag and stack[-1] >= 0 and tag[1:] == self.tags[stack[-1]]
                )
                outermost = (
                    stack[-1] if closes_innermost else self._outermost_ended(tag, index)
                )
                while stack[-1] >= outermost or stack[-1] in ends:
                    if (closed := stack.pop()) not in ends:
                        ends[open_by_tag[self.tags[closed]].pop()] = index
            parents[index] = stack[-1]
            if tag in _VOID_TAGS:
                ends[index] = index
            elif tag and not is_end_tag:
                stack.append(index)
                open_by_tag[tag].append(index)
            if element in ends:
                break
        return ends.get(element, len(self.tags))

    def _outermost_ended(self, tag: str, index: int) -> int:
        """Return the open element that the tag at ``index`` closes along with its descendants, or ``index`` if none."""
        name, open_by_tag = tag[1:], self._open_by_tag
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag) or (
            {name},
            {"table"} if name in _CONTAINER_TAGS else _CONTAINER_TAGS,
        )
        candidates = list(filter(None, map(open_by_tag.get, tags_to_close)))
        if not candidates:
            return index
        scope_start = max(
            (
                elements[-1]
                for elements in map(open_by_tag.get, scope_tags - tags_to_close)
                if elements
            ),
            default=-1,
        )
        in_scope = [elements for elements in candidates if elements[-1] > scope_start]
        if tag[0] != "/":
            return min(
                (elements[bisect(elements, scope_start)] for elements in in_scope),
                default=index,
            )
        if not in_scope and name in _FORMATTING_TAGS:
            # An out-of-scope formatting element (e.g. <a> or <em>) still closes here, but blocks inside it stay open.
            self._ends[open_by_tag[name].pop()] = index
        return max((elements[-1] for elements in in_scope), default=index)
