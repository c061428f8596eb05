"""Parse HTML into a tree of visible elements, inferring omitted tags."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

from tillwatch.llm.style_sheets import HiddenSelectorRules

# Element categories, based on the HTML standard and its default style sheet.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LIST_TAGS = {"ul", "ol", "menu", "dir"}
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"thead", "tbody", "tfoot"}
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption", "colgroup"}
PARAGRAPH_TAGS = (
    HEADING_TAGS | LIST_TAGS | set("blockquote dl figure hr p pre table".split())
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header"
    " hgroup legend li main nav section summary".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = set(
    "audio canvas datalist desc iframe noembed noframes noscript rp script style template title"
    " video".split()
)
DOCUMENT_TAGS = {"html", "head", "body"}
SCOPE_TAGS = CELL_TAGS | {"table", "caption", "template", "button", "object"}

# Each rule is (start tags, open elements they implicitly close, scope boundaries for the search).
IMPLIED_END_TAG_RULES = (
    ({"li"}, {"li"}, SCOPE_TAGS | LIST_TAGS),
    ({"dt", "dd"}, {"dt", "dd"}, SCOPE_TAGS | {"dl"}),
    (BLOCK_TAGS, {"p"}, SCOPE_TAGS),
    (HEADING_TAGS, HEADING_TAGS, SCOPE_TAGS | BLOCK_TAGS),
    ({"option", "optgroup"}, {"option"}, {"select", "datalist"}),
    ({"rt", "rp"}, {"rt", "rp"}, {"ruby"}),
    (TABLE_PART_TAGS, CELL_TAGS | {"caption", "colgroup"}, {"table", "template"}),
    (TABLE_PART_TAGS - CELL_TAGS, {"tr"}, {"table", "template"}),
    (ROW_GROUP_TAGS, ROW_GROUP_TAGS, {"table", "template"}),
)

# As in browsers, elements nested deeper than this become siblings. Their text is preserved.
MAX_DEPTH = 100

TAG_OPEN_PATTERN = re.compile(r"<[A-Za-z/!?]")
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")
STYLE_RULE_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)"
)


@dataclass
class Element:
    """An HTML element with its child elements, text nodes, and own or inherited ``style``."""

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def parse(html: str) -> Element:
    """Parse ``html`` into a tree. As in browsers, a tag or comment cut off by EOF is dropped."""
    html = (
        html.removeprefix("\N{BYTE ORDER MARK}").replace("\r\n", "\n").replace("\0", "")
    )
    html = OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
    if unterminated_tag := TAG_OPEN_PATTERN.search(html, html.rfind(">") + 1):
        html = html[: unterminated_tag.start()]
    builder = _TreeBuilder()
    builder.feed(html + "<!-- -->" * (html.rfind("<!--") > html.rfind("-->")))
    builder.close()
    return builder.open[0]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("body")]
        self._depths = defaultdict(list)
        self._sheets = HiddenSelectorRules()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in DOCUMENT_TAGS:
            return
        for start_tags, tags_to_close, boundary_tags in IMPLIED_END_TAG_RULES:
            if tag in start_tags:
                self._end(tags_to_close, boundary_tags)
        if tag in CELL_TAGS and (
            self.open[-1].tag in ROW_GROUP_TAGS or self.open[-1].tag == "table"
        ):
            self.handle_starttag("tr", [])

        attributes = dict(reversed(attrs))
        style = _compute_style(tag, attributes, self.open[-1].style, self._sheets)
        element = Element(tag, attributes, style)
        if element.style.get("display") != "none":
            self._add(element)
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self.open))
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in HIDDEN_TAGS or self._depths["svg"] or self._depths["math"]:
            self._end({tag}, SCOPE_TAGS)

    def handle_endtag(self, tag: str) -> None:
        if tag == "table" or tag in TABLE_PART_TAGS:
            self._end({tag}, {"table", "template"})
        elif tag in HIDDEN_TAGS:
            self._end({tag}, set())
        elif not self._end(
            HEADING_TAGS if tag in HEADING_TAGS else {tag}, SCOPE_TAGS
        ) and tag in ("p", "br"):
            self.handle_starttag(tag, [])
            self._end({tag}, SCOPE_TAGS)

    def handle_data(self, data: str) -> None:
        style = self.open[-1].style
        is_inert = self._depths["noscript"] or self._depths["template"]
        if self.open[-1].tag == "style" and not is_inert:
            self._sheets.read(data, self.open[-1].attributes.get("media"))
        if self.open[-1].tag == "pre" and not self.open[-1].children:
            data = data.removeprefix("\n")
        if style.get("display") != "none":
            is_invisible = style.get("visibility") in ("hidden", "collapse")
            self._add(" " if is_invisible else data)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. Some ``HTMLParser`` versions raise."""
        return self.parse_bogus_comment(i)

    def _add(self, child: Element | str) -> None:
        self.open[min(len(self.open), MAX_DEPTH) - 1].children.append(child)

    def _end(self, tags: set[str], boundary_tags: set[str]) -> bool:
        """Close the innermost open element in ``tags``, unless a boundary tag is open inside it."""
        depth = self._innermost(tags)
        if not depth or (
            depth < len(self.open) - 1 and self._innermost(boundary_tags) > depth
        ):
            return False
        while len(self.open) > depth:
            self._depths[self.open.pop().tag].pop()
        return True

    def _innermost(self, tags: set[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for depths in map(self._depths.get, tags) if depths], default=0
        )


def _compute_style(
    tag: str, attributes: dict, parent_style: dict, hidden_rules: HiddenSelectorRules
) -> dict[str, str]:
    if parent_style.get("display") == "none" or tag in HIDDEN_TAGS:
        return {"display": "none"}
    style = {name: value for name, value in parent_style.items() if name != "display"}
    if tag in ("pre", "textarea"):
        style["white-space"] = "pre"
    is_closed_dialog = tag == "dialog" and "open" not in attributes
    if is_closed_dialog or "hidden" in attributes or hidden_rules.hide(attributes):
        style["display"] = "none"
    if attributes.get("style"):
        style.update(STYLE_RULE_PATTERN.findall(attributes["style"].lower()))
    return style
