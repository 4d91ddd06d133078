"""Text blocks of an HTML page, from one pass over its tags."""

from __future__ import annotations

import hashlib
import re
from html.parser import HTMLParser

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is never text for a reader.
HIDDEN_TAGS = frozenset("head script style noscript template iframe object svg math canvas audio video select textarea button".split())
# Elements around the main text, by tag and by whole names in their class, id or role.
SIDE_TAGS = frozenset("nav header footer aside form dialog menu".split())
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner sponsor sponsored promo promotion "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead footer sidebar aside widget "
    "comment comments commentlist disqus reply replies respond cookie cookies consent notice notices alert "
    "newsletter subscribe signup popup modal share sharing social related search form contentinfo complementary".split()
)
# Inside the main text these hold its title.
HEADERS = frozenset(["header", "masthead"])
_WHITE = re.compile(r"\s+")


class _Blocks(HTMLParser):
    """Collects text blocks in page order, with the hashes of the elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Text, hashes, beside the main text or not, inside the main element or not.
        self.blocks: list[tuple[str, list[int], bool, bool]] = []
        # The text of the current block, and what stands in side elements within it.
        self.text: tuple[list[str], list[str]] = ([], [])
        # Open elements: tag, index of their first block, without text or not, side element or not, inside the main element or not.
        self.open: list[tuple[str, int, bool, bool, bool]] = [("", 0, False, False, False)]

    def end_block(self) -> None:
        for side, parts in enumerate(self.text):
            text = _WHITE.sub(" ", "".join(parts)).strip()
            if text:
                self.blocks.append((text, [], bool(side), self.open[-1][4]))
        self.text = ([], [])

    def close(self) -> None:
        super().close()
        while len(self.open) > 1:
            self.pop()
        self.end_block()

    def pop(self) -> None:
        tag, first, _, side, _ = self.open[-1]
        if tag in BLOCK_TAGS:
            self.end_block()
            # What the article holds is never a repeated part of a page.
            held = [block for block in self.blocks[first:] if block[2] == side and not block[3]]
            if held and tag not in ("article", "main"):
                content = "\n".join([tag, *(block[0] for block in held)])
                mark = int.from_bytes(hashlib.blake2b(content.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
                for block in held:
                    block[1].append(mark)
        self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag == "hr":
                self.end_block()
            elif tag == "br":
                for parts in self.text:
                    parts.append(" ")
            return
        if tag in BLOCK_TAGS:
            # A paragraph ends where the next block starts, also inside unclosed inline elements.
            names = [x[0] for x in self.open]
            if "p" in names and not any(x in BLOCK_TAGS for x in names[len(names) - names[::-1].index("p") :]):
                while self.open[-1][0] != "p":
                    self.pop()
                self.pop()
            self.end_block()
        names = {tag} & SIDE_TAGS
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                names |= SIDE_NAMES.intersection(value.lower().split())
        _, _, hidden, side, main = self.open[-1]
        if main:
            names -= HEADERS
        hidden = hidden or tag in HIDDEN_TAGS
        side = side or (tag not in ("body", "html") and bool(names))
        main = main or (tag in ("article", "main") and not hidden and not side)
        self.open.append((tag, len(self.blocks), hidden, side, main))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if any(x[0] == tag for x in self.open):
            while self.open[-1][0] != tag:
                self.pop()
            self.pop()

    def handle_data(self, data: str) -> None:
        _, _, hidden, side, _ = self.open[-1]
        if not hidden:
            self.text[side].append(data)


def blocks(html: str | None) -> list[tuple[str, list[int], bool]]:
    """The page's text blocks, each with the hashes of the elements that hold it, and whether it can be main text.

    White space inside a block becomes one space.  Menus, headers, sidebars,
    adverts, forms, comments and the like cannot be main text, and if the page
    has article or main elements, nor can anything around those.  What such an
    element holds belongs to the text, however often it recurs, and has no hashes.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    marked = any(main and not side for _, _, side, main in parser.blocks)
    return [(text, marks, not side and main >= marked) for text, marks, side, main in parser.blocks]
