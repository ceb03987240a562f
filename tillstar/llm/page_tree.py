"""Parse HTML into a tree of block elements and text runs, with the counts needed for text density."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by category.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset(
    "b big code em font i nobr s small strike strong tt u".split()
)
_INLINE_TAGS = _FORMATTING_TAGS | set(
    "a abbr bdi bdo br button cite data del dfn img input ins kbd label mark picture q rp rt ruby samp "
    "script span style sub sup svg time var wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())

# Maps a start tag to the open elements that it implicitly closes.
_IMPLICIT_CLOSE_RULES = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "option": {"option"},
}
_IMPLICIT_CLOSE_RULES |= {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)
_MODIFIER_KEYWORDS = frozenset("category has no tag with".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Node:
    """A block element, or a text run if `tag` is None. `parent` is an index into the page's node list.

    Counts exclude descendants: a text run counts its characters and inline tags, a block its line breaks.
    """

    tag: str | None
    parent: int
    furniture: bool = False
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0


def parse_page(html: str) -> list[Node]:
    """Return the nodes in document order, starting with the body. Skip scripts, styles and hidden elements."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    builder.close()
    builder.end_run()
    return builder.nodes


class _OpenElement(NamedTuple):
    tag: str
    block: int
    unread: bool


class _TreeBuilder(HTMLParser):
    """A non-recursive parser that tolerates deep nesting and missing or unmatched end tags."""

    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", -1)]
        self._open = [_OpenElement("body", 0, False)]
        self._open_tags = Counter()
        self._run, self._pieces = Node(None, 0), []

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        is_block = tag not in _INLINE_TAGS
        if is_block and (self._open[-1].tag == "p" or not self._open[-1].unread):
            self.handle_endtag("p")
        while self._open[-1].tag in _IMPLICIT_CLOSE_RULES.get(tag, ()):
            self.handle_endtag(self._open[-1].tag)

        _, block_index, is_skipped = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        has_marker = _has_boilerplate_marker(attributes)
        skips_content = (
            tag in _IGNORED_TAGS
            or _is_hidden(attributes)
            or has_marker
            and not is_block
        )
        if is_skipped or skips_content:
            is_skipped = True
        elif is_block:
            self.end_run()
            is_article_header = tag == "header" and (
                self._open_tags["article"] or self._open_tags["main"]
            )
            self.nodes.append(
                Node(
                    tag,
                    block_index,
                    has_marker or tag in _BOILERPLATE_TAGS and not is_article_header,
                )
            )
            block_index = len(self.nodes) - 1
        elif tag == "br":
            self.end_run()
            self.nodes[block_index].tags += 1
        else:
            self._run.tags += 1
            self._run.link_tags += tag == "a"
        if tag not in _VOID_TAGS and (skips_content or tag not in _FORMATTING_TAGS):
            self._open.append(_OpenElement(tag, block_index, is_skipped))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            if self._open[-1].block != self._open[-2].block:
                self.end_run()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data):
        if not self._open[-1].unread:
            self._pieces.append(data)
            self._run.link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i, report=True):
        """Parse `<![...` as a comment, as browsers do. Some Python versions would otherwise raise an error."""
        return self.parse_bogus_comment(i, report)

    def end_run(self):
        run = self._run
        run.parent, run.text = self._open[-1].block, " ".join(
            "".join(self._pieces).split()
        )
        run.chars = len(run.text)
        run.link_chars = min(run.link_chars, run.chars)
        if run.text or run.tags:
            self.nodes.append(run)
            self._run = Node(None, 0)
        self._pieces = []


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_attribute = (
        "hidden" in attributes or attributes.get("aria-hidden") == "true"
    )
    return has_hidden_attribute or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _has_boilerplate_marker(attributes: dict[str, str]) -> bool:
    """Check class, id and role for boilerplate keywords, ignoring modifiers like `has-sidebar` or `tag-social`."""
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)}
        if words & _BOILERPLATE_KEYWORDS and not words & _MODIFIER_KEYWORDS:
            return True
    return False
