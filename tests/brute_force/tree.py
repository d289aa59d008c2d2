"""Parse HTML into an element tree using the standard library's parser."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

_VOID_TAGS = {"br", "hr", "img", "input", "link", "meta", "source"}
# Maps each tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "td": {"td", "tr"},
    "tr": {"tr"},
    "p": {"p", "div", "h1", "h2", "ul", "table", "footer"},
}


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    ancestors: list[Element] = field(default_factory=list)
    descendants: list[Element] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)

    def __getitem__(self, name: str) -> str | None:
        return self.attributes.get(name)

    def has_class(self, name: str) -> bool:
        return name in (self["class"] or "").split()

    def all(self, tag: str) -> list[Element]:
        return [element for element in self.descendants if element.tag == tag]

    def above(self, tag: str) -> list[Element]:
        return [element for element in self.ancestors if element.tag == tag]

    @property
    def parent(self) -> Element:
        return self.ancestors[-1]

    @property
    def text(self) -> str:
        return "".join(self.texts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("")]

    def handle_starttag(self, tag, attrs):
        while tag in _IMPLICITLY_CLOSED_BY.get(self.open[-1].tag, ()):
            self.open.pop()
        element = Element(
            tag, {name: value or "" for name, value in reversed(attrs)}, list(self.open)
        )
        for ancestor in self.open:
            ancestor.descendants.append(element)
        if tag not in _VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        for element in self.open:
            element.texts.append(data)


@cache
def parse(html: str) -> Element:
    parser = _TreeBuilder()
    parser.feed(html)
    parser.close()
    return parser.open[0]
