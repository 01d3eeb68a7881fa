"""Tokenize HTML, including malformed markup, into a flat sequence of tag and text tokens."""

import html
import re
from collections import Counter
from typing import NamedTuple

BLOCK_TAGS = frozenset("""
    address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul
    """.split())
# Void elements, and elements whose end tag may be omitted before a sibling.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())
_SELF_CLOSING_SUFFIXES = ("/", " /", '"/', "'/")

# Boilerplate is detected by tag name, ARIA role, or a keyword in the class or id.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright crumbs footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo promoted related replies reply share sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget
    """.split())
# Keywords that distinguish an article header, such as "entry-header", from a site header.
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (iframe|noscript|script|style|template|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
           | [!?][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE = re.compile(r"\s(?:class|hidden|id|role|style)\b", re.IGNORECASE)
# Modifier classes such as "has-sidebar" describe a wrapper and do not indicate boilerplate.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#0*+\d{8,};?|&#0{99,}\d*;?")


class Token(NamedTuple):
    """A tag (such as ``<p>``, ``</p>`` or ``<nav furniture>``) or a text node.

    For text nodes, ``kind`` is ``a`` inside a link and the enclosing block's tag name otherwise.
    ``article`` and ``main`` are the ids of the outermost enclosing elements of those types, or 0 if there is none.
    ``depth`` is the number of enclosing elements.
    """

    kind: str
    text: str | None
    article: int = 0
    main: int = 0
    depth: int = 0


class _Element(NamedTuple):
    name: str = "html"
    block_depth: int = 0
    is_furniture: bool = False
    in_link: bool = False
    article: int = 0
    main: int = 0


def tokenize(page: str) -> list[Token]:
    """Tokenize a page in linear time, dropping code and comments and collapsing each boilerplate element to one tag."""
    tokens, stack, open_counts, position, has_headline = (
        [],
        [_Element()],
        Counter(),
        0,
        False,
    )

    def close_element(name: str) -> None:
        while open_counts[name]:
            closed_name = stack.pop().name
            open_counts[closed_name] -= 1
            if closed_name == name:
                break

    # Append an empty comment as a sentinel to flush any trailing text.
    for match in _MARKUP.finditer(page + "<!>"):
        parent = stack[-1]
        block = stack[parent.block_depth].name
        was_boilerplate = parent.is_furniture
        if match.start() > position and not was_boilerplate:
            text = _unescape_html(page[position : match.start()])
            tokens.append(
                Token(
                    "a" if parent.in_link else block,
                    text,
                    parent.article,
                    parent.main,
                    len(stack),
                )
            )
        position = match.end()
        if not match["name"]:
            continue

        name = match["name"].lower()
        if match["end"]:
            close_element(name)
        elif (block == "p" and name in BLOCK_TAGS and name != "br") or (
            block in _IMPLICITLY_CLOSED_TAGS and name in _IMPLICITLY_CLOSED_TAGS
        ):
            close_element(block)
        if name == "h1" and not has_headline and _is_in_main_content(open_counts):
            # The headline's ancestors are wrappers, not boilerplate, even if they are forms or have sidebar names.
            stack, has_headline = [
                element._replace(is_furniture=False) for element in stack
            ], True
        parent = stack[-1]
        depth = len(stack)
        kind = f"<{match['end']}{name}>"
        if not (
            match["end"]
            or name in _VOID_TAGS
            or match["attributes"][-2:] in _SELF_CLOSING_SUFFIXES
        ):
            stack.append(
                _build_element(name, match["attributes"], parent, depth, position)
            )
            open_counts[name] += 1
            kind = f"<{name} furniture>" if stack[-1].is_furniture else kind
        if not (parent.is_furniture or (match["end"] and was_boilerplate)):
            tokens.append(Token(kind, None, parent.article, parent.main, depth))
    return tokens


def _is_in_main_content(open_counts: Counter) -> bool:
    in_wrapper = open_counts["article"] or (
        open_counts["form"] and not open_counts["header"]
    )
    return bool(in_wrapper) and not (
        open_counts["aside"] or open_counts["footer"] or open_counts["nav"]
    )


def _unescape_html(text: str) -> str:
    # References with thousands of digits exceed Python's int conversion limit and are not valid characters anyway.
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )


def _build_element(
    name: str, raw_attrs: str, parent: _Element, depth: int, element_id: int
) -> _Element:
    matches = (
        _ATTRIBUTE.findall(raw_attrs)
        if raw_attrs and _RELEVANT_ATTRIBUTE.search(raw_attrs)
        else ()
    )
    attrs = {key.lower(): "".join(value) for key, *value in matches}
    is_main = name == "main" or attrs.get("role") == "main"
    is_boilerplate = parent.is_furniture or _is_boilerplate(
        name, attrs, in_article=bool(parent.article or parent.main)
    )
    return _Element(
        name,
        depth if name in BLOCK_TAGS else parent.block_depth,
        is_boilerplate and not is_main and name not in ("html", "body"),
        parent.in_link or name == "a",
        parent.article or (element_id if "article" in (name, attrs.get("role")) else 0),
        parent.main or (element_id if is_main else 0),
    )


def _is_boilerplate(name: str, attrs: dict[str, str], in_article: bool) -> bool:
    """Return whether an element is boilerplate. Article headers hold the headline, so only site headers count."""
    if name in _BOILERPLATE_TAGS:
        return True
    if not attrs:
        return name == "header" and not in_article
    class_and_id = _DESCRIPTIVE_NAME.sub(
        "", f"{attrs.get('class', '')} {attrs.get('id', '')}"
    )
    words = {word.lower() for word in _NAME_WORD.findall(class_and_id)}
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_site_header = (
        "header" in {name, *words}
        and not in_article
        and _ARTICLE_KEYWORDS.isdisjoint(words)
    )
    has_boilerplate_name = is_site_header or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
    return is_hidden or has_boilerplate_name or attrs.get("role") in _BOILERPLATE_ROLES
