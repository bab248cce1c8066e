"""HTML pages as streams of structural tokens and text blocks."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

# Elements whose content is never text of the page.
_DROPPED = "script|style|noscript|template|textarea|select|button|iframe|svg|title|object|canvas|audio|video|annotation(?:-xml)?"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{_DROPPED})\b(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?][^>]*>",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# The id of a section or heading is an anchor named after its content, such as "discussion", unless it holds comments.
_ANCHORED = frozenset("section h1 h2 h3 h4 h5 h6".split())
_COMMENTS = frozenset("comment comments reply replies respond disqus".split())

# Elements that hold blocks, and elements that are blocks themselves and end at the next one.
CONTAINERS = frozenset(
    "html head body main article section div nav header footer aside form fieldset ul ol dl menu table thead tbody "
    "tfoot figure details dialog blockquote center address".split()
)
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre hr caption figcaption legend summary".split())


@lru_cache(10_000)
def _named(tag: str, rest: str) -> str:
    """The tag and its names, each as words with hyphens: `div.related-posts.wide`."""
    names = []
    for kind, *values in _NAMES.findall(rest) if "=" in rest else ():
        for value in "".join(values).split():
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())
            if words and (kind.lower() != "id" or tag not in _ANCHORED or not _COMMENTS.isdisjoint(words)):
                names.append("-".join(words))
    return ".".join([tag, *dict.fromkeys(names)])


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """(path, text, characters inside links) of each text block, in page order.

    The path names the open containers and the block element with the words
    of their class, id and role.  Character references are decoded and white
    space is one space; an empty text stands for a block without any.
    """
    stack: list[str] = []
    leaf, parts, linked, in_link = "", [], 0, False
    end = 0

    def block() -> tuple[tuple[str, ...], str, int]:
        return (*stack, leaf) if leaf else tuple(stack), " ".join(html.unescape("".join(parts)).split()), linked

    for found in _TOKEN.finditer(page):
        if found.start() > end:
            piece = page[end : found.start()]
            parts.append(piece)
            linked += len(piece) if in_link else 0
        end = found.end()
        tag = found["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not found["close"]
        elif tag == "br":
            parts.append(" ")
        elif tag in CONTAINERS or tag in BLOCKS:
            yield block()
            parts, linked, leaf = [], 0, ""
            if tag in BLOCKS:
                leaf = "" if found["close"] else _named(tag, found["rest"])
            elif found["close"]:
                at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].split(".")[0] == tag), None)
                if at is not None:
                    del stack[at:]
            else:
                if tag == "body":
                    stack = [s for s in stack if s.split(".")[0] == "html"]
                stack.append(_named(tag, found["rest"]))
    parts.append(page[end:])
    yield block()
