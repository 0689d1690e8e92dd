"""Tokenize HTML into a flat sequence of tags and text runs. Accepts any string and runs in linear time."""

import functools
import html as entities
import re
from collections import Counter
from typing import NamedTuple

# Tag names by element kind. Unlisted tags are inline.
TAGS_BY_KIND = {
    "paragraph": "p h1 h2 h3 h4 h5 h6 br hr blockquote pre address figure figcaption",
    "list": "ul ol li dl dt dd",
    "table": "table caption thead tbody tfoot tr th td",
    "section": "html head body main article section div header footer nav aside menu form fieldset details summary "
    "dialog center hgroup",
    "link": "a",
}
# Elements without an end tag, those whose content is not markup, and those that are never main text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("script style title textarea noscript iframe".split())
BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form button select dialog svg template".split()
)
# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs pagination header masthead footer contentinfo sidebar complementary related share social "
    "newsletter subscribe cookie cookies consent notice popup modal comment comments reply replies".split()
)
# Keywords indicating that such a class describes the main text or its layout, as in "has-sidebar" or "tag-social".
LAYOUT_KEYWORDS = frozenset("has with no without layout tag category".split())

_KIND_BY_TAG = {
    name: kind for kind, names in TAGS_BY_KIND.items() for name in names.split()
}
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


class Token(NamedTuple):
    """A tag or a run of decoded ``text``. The ``name`` of an end tag begins with a slash."""

    kind: str
    start: int
    hidden: bool
    name: str = ""
    breaks: bool = False
    text: str = ""
    words: int = 0


class _OpenElementStack:
    """Tracks the open elements and whether the current position is inside boilerplate."""

    def __init__(self):
        self.stack = []
        self.counts = Counter()
        self.hidden_by = None

    def open(self, name: str, is_boilerplate: bool) -> None:
        self.stack.append((name, self.hidden_by))
        self.counts[name] += 1
        if is_boilerplate and (name != "form" or not self.hidden_by):
            self.hidden_by = name
        elif name == "main" or name == "article" and self.hidden_by == "form":
            # Some sites wrap the whole page in one form, or leave a menu unclosed.
            self.hidden_by = None

    def close(self, name: str) -> None:
        """Close the innermost element with this name, if any, along with its unclosed descendants."""
        closed_name = None
        while self.counts[name] and closed_name != name:
            closed_name, self.hidden_by = self.stack.pop()
            self.counts[closed_name] -= 1


def tokenize(html: str) -> list[Token]:
    """Return tokens in document order. Boilerplate content is marked hidden; comments and raw text are skipped."""
    tokens = []
    open_elements = _OpenElementStack()
    pos = 0
    while pos < len(html):
        markup = _MARKUP_PATTERN.search(html, pos)
        start = markup.start() if markup else len(html)
        if start > pos:
            text = entities.unescape(
                _OVERLONG_CHAR_REF_PATTERN.sub(
                    "\N{REPLACEMENT CHARACTER}", html[pos:start]
                )
            )
            kind = (
                "link word"
                if open_elements.counts["a"]
                else "title word" if open_elements.counts["h1"] else "word"
            )
            tokens.append(
                Token(
                    kind,
                    pos,
                    bool(open_elements.hidden_by),
                    text=text,
                    words=len(text.split()),
                )
            )
        pos = markup.end() if markup else start
        if not markup or not markup[2]:
            continue
        slash = markup[1]
        name = markup[2].lower()
        attributes = markup[3]
        if name not in RAW_TEXT_TAGS:
            tokens.append(_process_tag(open_elements, start, slash, name, attributes))
        elif not slash and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{name}\b", re.IGNORECASE).search(html, pos)
            pos = end_tag.start() if end_tag else len(html)
    return tokens


def find_article_span(tokens: list[Token]) -> tuple[int, int] | None:
    """Return the span inside the page's primary article or main element, or None if there is none.

    The element with the most words is selected, but an article is preferred over a main element of up
    to twice its size. Elements with at most a tenth of the page's words are ignored as teasers.
    """
    open_tags, elements, word_count = [], [], 0
    for token in tokens:
        if token.hidden:
            continue
        if token.kind in ("word", "title word"):
            word_count += token.words
        elif token.name in ("article", "main") and token.kind != "clutter":
            open_tags.append((token, word_count))
        elif token.name in ("/article", "/main") and open_tags:
            elements.append((*open_tags.pop(), word_count, token.start))
    elements += [
        (tag, words_at_start, word_count, tokens[-1].start + 1)
        for tag, words_at_start in open_tags
    ]
    candidates = [
        (
            (words_at_end - words_at_start) * (2 if tag.name == "article" else 1),
            -tag.start,
            (tag.start + 1, end),
        )
        for tag, words_at_start, words_at_end, end in elements
        if 10 * (words_at_end - words_at_start) > word_count
    ]
    return max(candidates)[2] if candidates else None


def _process_tag(
    open_elements: _OpenElementStack, start: int, slash: str, name: str, attributes: str
) -> Token:
    """Update the open element stack for a tag and return its token."""
    kind = _KIND_BY_TAG.get(name, "inline")
    is_block_boundary = kind not in ("inline", "link")
    if not slash and is_block_boundary and name != "br":
        open_elements.close("p")
        if (
            open_elements.stack
            and open_elements.stack[-1][0] == name
            and name in ("li", "dt", "dd", "th", "td")
        ):
            open_elements.close(name)
    is_hidden = bool(open_elements.hidden_by)
    if slash:
        open_elements.close(name)
    elif name not in VOID_TAGS and not attributes.endswith("/"):
        is_boilerplate = _is_boilerplate(
            name,
            attributes,
            bool(open_elements.counts["article"] or open_elements.counts["main"]),
        )
        open_elements.open(name, is_boilerplate)
        kind = "clutter" if is_boilerplate else kind
        is_hidden = is_hidden and bool(open_elements.hidden_by)
    return Token(kind, start, is_hidden, slash + name, is_block_boundary)


@functools.lru_cache(maxsize=1024)
def _is_boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    """Return whether an element is boilerplate. A header inside an article is exempt because it holds the title."""
    if name in ("html", "body", "main"):
        return False
    markers = {name} & BOILERPLATE_TAGS
    for attribute, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if (
            attribute == "hidden"
            or attribute == "style"
            and "display:none" in value.replace(" ", "")
        ):
            return True
        if attribute in ("class", "id", "role"):
            for label in value.split():
                words = set(re.findall("[a-z]+", label))
                markers |= (
                    words & BOILERPLATE_KEYWORDS
                    if words.isdisjoint(LAYOUT_KEYWORDS)
                    else set()
                )
    return bool(markers - {"header"} if in_article else markers)
