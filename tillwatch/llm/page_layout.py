"""Parse a web page into a tree of layout nodes and a list of text blocks.

Layout nodes are container elements and block elements with a class or id. Plain paragraphs, headings and list
items are treated as content of the enclosing node. A node's key is a hash of its path from the root, so the
same part of a site's template has the same key on every page.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from xxhash import xxh64_intdigest

from tillwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML tag names, grouped by role.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main nav section".split()
)
LIST_AND_TABLE_TAGS = frozenset("dl menu ol table td tr ul".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption figure hgroup hr li p pre summary th".split()
)
BLOCK_TAGS = CONTAINER_TAGS | LIST_AND_TABLE_TAGS | PROSE_TAGS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Start tag -> (open tags it implicitly closes, scope tags that stop the search for them).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Markup that identifies boilerplate: a tag, an ARIA role, or a keyword in a class or id.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    footer masthead menu nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sidebar social sponsor sponsored subscribe""".split()
)
# Classes such as "has-sidebar" describe what an element contains, not what it is.
MODIFIER_WORDS = frozenset("has no with without".split())

MAX_DEPTH = 256

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DIGITS_PATTERN = re.compile(r"\d+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class _Element:
    tag: str
    label: str = ""
    parent: int = -1
    in_article: bool = False
    declared_aside: bool = False
    named_aside: bool = False
    children: list[str] = field(default_factory=list)
    n_chars: int = 0
    n_link_chars: int = 0


def parse_layout(html: str) -> tuple[list[tuple], list[tuple]]:
    """Return a page's layout nodes (parents before children) and its text blocks in document order.

    A node is (key, parent index, hash of child labels, is boilerplate, in article, character count, link character
    count). A block is (node index, text hash, text). Malformed HTML is repaired much as a browser would.
    """
    parser = _LayoutParser()
    # HTMLParser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()

    keys, nodes, seen_counts = [], [], Counter()
    sibling_counts = Counter(
        (element.parent, element.label) for element in parser.elements
    )
    for element in parser.elements:
        sibling_key = (element.parent, element.label)
        seen_counts[sibling_key] += 1
        keys.append(
            _hash(
                f"{element.label} {seen_counts[sibling_key]}/{sibling_counts[sibling_key]}",
                keys[element.parent] if keys else 0,
            )
        )
        is_boilerplate = element.declared_aside or element.named_aside
        children_hash = _hash(" ".join(element.children))
        char_counts = (element.n_chars, element.n_link_chars)
        nodes.append(
            (
                keys[-1],
                element.parent,
                children_hash,
                is_boilerplate,
                element.in_article,
                *char_counts,
            )
        )
    return nodes, [
        (node_index, _hash(text), text) for node_index, text in parser.blocks
    ]


def _hash(text: str, seed: int = 0) -> int:
    return xxh64_intdigest(text.encode(), seed) >> 1


class _LayoutParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [_Element("body")]
        self.blocks: list[tuple[int, str]] = []
        # Stack of open tags as (tag name, layout node index, is skipped, is inside a link).
        self._open: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
        self._n_open: Counter[str] = Counter()
        self._words: list[str] = []
        self._n_link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_implied(tag)
        _, node_index, is_skipped, in_link = self._open[-1]
        if is_block and not is_skipped:
            self._end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS or (
            len(self._open) > MAX_DEPTH and tag not in SKIPPED_TAGS
        ):
            return

        attributes = dict(attrs)
        is_skipped = (
            is_skipped
            or tag in SKIPPED_TAGS
            or (bool(attrs) and _is_hidden(attributes))
        )
        if is_block and not is_skipped:
            node_index = self._node_for(tag, attributes, node_index)
        elif attrs and not is_skipped:
            is_skipped = _has_boilerplate_keyword(_get_classes_and_id(tag, attributes))
        self._open.append(
            (
                tag,
                node_index,
                is_skipped,
                in_link or (tag == "a" and "href" in attributes),
            )
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            if tag == "p" and not self._open[-1][2]:
                self._end_block()
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag, _, is_skipped, _ = self._open[-1]
            if closed_tag in BLOCK_TAGS and not is_skipped:
                self._end_block()
            self._open.pop()
            self._n_open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        _, _, is_skipped, in_link = self._open[-1]
        if not is_skipped:
            self._words.append(data)
            self._n_link_chars += len(data) if in_link else 0

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._words).split()):
            node_index = self._open[-1][1]
            self.blocks.append((node_index, text))
            self.elements[node_index].n_chars += len(text)
            self.elements[node_index].n_link_chars += min(self._n_link_chars, len(text))
        self._words, self._n_link_chars = [], 0

    def _end_implied(self, tag: str) -> None:
        if self._n_open["p"]:
            self._end_nearest({"p"}, SKIPPED_TAGS)
        if tag in IMPLIED_END_TAGS:
            self._end_nearest(*IMPLIED_END_TAGS[tag])

    def _end_nearest(self, tags_to_close: set[str], scope_tags: set[str]) -> None:
        nearest = next(
            (
                entry[0]
                for entry in reversed(self._open)
                if entry[0] in tags_to_close or entry[0] in scope_tags
            ),
            None,
        )
        if nearest in tags_to_close:
            self.handle_endtag(nearest)

    def _node_for(
        self, tag: str, attributes: dict[str, str | None], parent_index: int
    ) -> int:
        """Return the index of the layout node that owns a block element's text: either a new node or the parent."""
        parent = self.elements[parent_index]
        names, role = (
            (_get_classes_and_id(tag, attributes), attributes.get("role"))
            if attributes
            else ([], None)
        )
        is_main = tag == "main" or role == "main"
        if is_main or (tag == "h1" and parent.in_article):
            self._clear_wrappers(parent_index, within_article=is_main)
        if not (
            names
            or role
            or tag in CONTAINER_TAGS
            or (tag in LIST_AND_TABLE_TAGS and not parent.in_article)
        ):
            return parent_index

        label = _DIGITS_PATTERN.sub("", ".".join([tag, *names]))
        parent.children.append(label)
        is_header = not parent.in_article and (
            tag == "header" or _has_boilerplate_keyword(names, {"header"})
        )
        element = _Element(
            tag,
            label,
            parent_index,
            in_article=parent.in_article or is_main or tag == "article",
            declared_aside=(tag in BOILERPLATE_TAGS and tag != "form")
            or role in BOILERPLATE_ROLES,
            named_aside=tag == "form" or is_header or _has_boilerplate_keyword(names),
        )
        self.elements.append(element)
        return len(self.elements) - 1

    def _clear_wrappers(self, node_index: int, within_article: bool) -> None:
        """Clear the name-based boilerplate flag on nodes that enclose the main element or an article with a title."""
        while node_index > 0:
            element = self.elements[node_index]
            within_article = (
                within_article
                or element.tag in ("article", "main")
                or not element.in_article
            )
            element.named_aside = element.named_aside and not within_article
            node_index = element.parent


def _get_classes_and_id(tag: str, attributes: dict[str, str | None]) -> list[str]:
    """Return an element's classes and id, sorted. Heading ids are ignored, as they are anchors derived from the text."""
    element_id = None if tag in HEADING_TAGS else attributes.get("id")
    return sorted(f"{attributes.get('class') or ''} {element_id or ''}".split())


def _has_boilerplate_keyword(
    names: list[str], keywords: frozenset[str] | set[str] = BOILERPLATE_KEYWORDS
) -> bool:
    word_sets = (
        {word.lower() for word in _WORD_PATTERN.findall(name)} for name in names
    )
    return any(words & keywords and not words & MODIFIER_WORDS for words in word_sets)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
    )
