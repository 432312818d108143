"""Fault-tolerant HTML parsing into a flat sequence of tag and text tokens."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE_BLOCKS = HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption address summary hr".split()
)
CONTAINERS = set(
    "html body div section article main header table thead tbody tfoot tr td th center details".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = {"li", "dt", "dd", "tr", "td", "th"}
# Raw text elements, whose content is neither parsed as markup nor rendered as page text.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe noframes".split()
}
# Boilerplate is detected by tag, by keywords in the class, id or role attribute, or by link density.
BOILERPLATE_BLOCKS = set("nav aside footer form menu dialog fieldset".split())
BOILERPLATE_TAGS = BOILERPLATE_BLOCKS | set(
    "button select label svg canvas audio video object template".split()
)
BOILERPLATE_NAMES = set(
    """ad ads adv adsbygoogle advert adverts advertisement advertising sponsor sponsored promo promotion banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead search login signup
    footer foot contentinfo copyright colophon sidebar aside complementary rail widget related recommended
    share sharing social newsletter subscribe cookie cookies consent gdpr notice alert modal popup dialog
    comment comments commentlist disqus reply replies respond responses""".split()
)
LINK_CONTAINERS = {"div", "section", "td", "ul", "ol"}
ARTICLE_NAMES = {"article", "entry", "post", "story"}
BLOCKS = PROSE_BLOCKS | CONTAINERS | BOILERPLATE_BLOCKS

MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*+>?
    | <(?P<closing>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate long numeric references: int() rejects thousands of digits, and eight already exceed the maximum code point.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `declares` is "article" or "main" if the markup identifies it as the page content.

    `words` counts all non-link words in the element. `prose` and `linked` count non-link and link words respectively,
    excluding descendants flagged as boilerplate (`furniture`).
    """

    tag: str
    parent: Element | None = None
    classes: str = ""
    furniture: bool = False
    declares: str = ""
    in_content: bool = False
    in_link: bool = False
    holds_headline: bool = False
    holds_content: bool = False
    words: int = 0
    prose: int = 0
    linked: int = 0


class Token(NamedTuple):
    """A text node directly inside `element`, or its start or end tag if `text` is None."""

    element: Element
    text: str | None = None
    n_words: int = 0


def tokenize_page(page: str) -> list[Token]:
    """Return the page's tokens, wrapped in a root element's tags. Each boilerplate element collapses to one tag."""
    tokens, elements = _parse_html(
        LONG_CHAR_REF_PATTERN.sub(r"&#\1", page.removeprefix("\N{BYTE ORDER MARK}"))
    )
    root = elements[0]
    for element in reversed(elements[1:]):
        element.holds_content |= (
            element.declares == "main"
            or bool(element.declares)
            and element.holds_headline
        )
        element.parent.holds_content |= element.holds_content
        element.parent.holds_headline |= element.holds_headline
        element.parent.words += element.words
    for element in reversed(elements[1:]):
        # A form or a class such as "has-sidebar" may wrap the whole page.
        is_page_wrapper = (
            element.holds_headline
            and element.tag != "header"
            and 2 * element.words > root.words
        )
        is_menu = (
            element.tag in LINK_CONTAINERS
            and element.linked > 2 * element.prose
            and not element.holds_headline
        )
        element.furniture = (element.furniture or is_menu) and not (
            element.holds_content or is_page_wrapper
        )
        if not element.furniture:
            element.parent.prose += element.prose
            element.parent.linked += element.linked

    filtered_tokens, skipped_element = [], None
    for token in tokens:
        if skipped_element is None:
            filtered_tokens.append(token)
            skipped_element = token.element if token.element.furniture else None
        elif token.element is skipped_element and token.text is None:
            skipped_element = None
    return filtered_tokens


def render_text(tokens: list[Token]) -> str:
    """Render tokens as plain text, collapsing whitespace within blocks and separating blocks with a blank line.

    A single `<br>` counts as whitespace; two in a row start a new block.
    """
    blocks, after_break = [[]], False
    for element, text, n_words in tokens:
        if text is not None:
            blocks[-1].append(text)
            after_break &= not n_words
        elif element.tag in BLOCKS or element.tag == "br" and after_break:
            blocks.append([])
        elif element.tag == "br":
            blocks[-1].append(" ")
            after_break = True
    return "\n\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def _parse_html(page: str) -> tuple[list[Token], list[Element]]:
    """Return all tokens and elements in document order, adding missing end tags and dropping unmatched ones."""
    current = Element("html")
    tokens, elements, open_tags = [Token(current)], [current], Counter()

    def close_tag(tag: str | None) -> None:
        nonlocal current
        while current.parent:
            closed, current = current, current.parent
            tokens.append(Token(closed))
            open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return

    position = 0
    while position < len(page):
        match = MARKUP_PATTERN.search(page, position)
        if text := html.unescape(page[position : match.start() if match else None]):
            tokens.append(Token(current, text, len(text.split())))
            if current.in_link:
                current.linked += tokens[-1].n_words
            else:
                current.words = current.prose = current.words + tokens[-1].n_words
        position = match.end() if match else len(page)
        if not match or not match["tag"]:
            continue
        tag, self_closing = match["tag"].lower(), match["attributes"][-2:] in (
            "/",
            " /",
            "'/",
            '"/',
        )
        if match["closing"]:
            if open_tags[tag]:
                close_tag(tag)
        elif tag in RAW_TEXT_END_PATTERNS:
            position = (
                position
                if self_closing
                else RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
            )
        else:
            if tag in BLOCKS and open_tags["p"]:
                close_tag("p")
            if (
                tag == "a"
                and open_tags["a"]
                or tag == current.tag
                and tag in IMPLICITLY_CLOSED_TAGS
            ):
                close_tag(tag)
            if tag in VOID_TAGS or self_closing:
                tokens.append(Token(Element(tag, current)))
                continue
            current = _build_element(tag, match["attributes"], current)
            tokens.append(Token(current))
            elements.append(current)
            open_tags[tag] += 1
    close_tag(None)
    return [*tokens, Token(current)], elements


def _build_element(tag: str, attribute_text: str, parent: Element) -> Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    name_text = (
        " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        if attributes
        else ""
    )
    # Ignore names on headings, whose ids repeat their text, and on html/body, whose classes describe the page layout.
    names = (
        set()
        if tag in HEADINGS or tag in ("html", "body")
        else set(map(str.lower, NAME_PART_PATTERN.findall(name_text)))
    )
    role = (
        "article"
        if attributes.get("itemprop") == "articleBody"
        else attributes.get("role", tag)
    )
    content_role = role if role in ("article", "main") else ""
    in_content = bool(parent.in_content or content_role or names & ARTICLE_NAMES)

    is_page_header = (tag == "header" or "header" in names) and not in_content
    is_hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    # Exempt code blocks, where syntax highlighters use a "comment" class.
    has_boilerplate_name = names & BOILERPLATE_NAMES and parent.tag not in (
        "pre",
        "code",
    )
    is_boilerplate = bool(
        tag in BOILERPLATE_TAGS or has_boilerplate_name or is_page_header or is_hidden
    )
    in_link = parent.in_link or tag == "a" and "href" in attributes
    return Element(
        tag,
        parent,
        attributes.get("class", ""),
        is_boilerplate,
        content_role,
        in_content,
        in_link,
        tag == "h1",
    )
