"""A one-pass reader for stored listing pages.

The standard library's ``html.parser`` tokenizes a page; a few counters and
stacks collect what the listing jobs need. Index pages give the ``href`` of
each listing card's last description anchor. Detail pages give the first
address text, the ``content`` attributes of the first price and currency
spans, and the text of every table cell. Everything that interprets those
values is left to Spark expressions.

Cells close at the next cell, row or table end even without ``</td>``, as
browsers do. Script and style text is never markup and is not page text. A
body cut off inside an anchor tag drops the card that anchor belonged to.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

CARD_CLASS = "row property-list"
DESCRIPTION_CLASS = "description hidden-xs"
# Class of the free-text description block of a detail page.
DETAIL_TEXT_CLASS = "description"
_CELL_TAGS = ("td", "th")
_ROW_ENDS = ("tr", "tbody", "thead", "tfoot")
_RAW_TEXT = ("script", "style")


def _attr_map(attrs) -> dict:
    """Attributes by name; the first of repeated names wins and a bare name is ''."""
    out: dict = {}
    for name, value in attrs:
        out.setdefault(name, "" if value is None else value)
    return out


class _ListingPageReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.address_parts: list[str] | None = None
        self._address_depth = 0
        self._address_done = False
        self.price: str | None = None
        self._price_seen = False
        self.currency: str | None = None
        self._currency_seen = False
        self.cells: list[list[str]] = []
        self._open_cells: list[tuple[int, int]] = []  # (cell index, table depth)
        self._table_depth = 0
        self._raw_depth = 0
        self.cards: list[dict] = []
        self._divs: list[dict] = []
        self.detail_text: list[str] | None = None
        self._detail_depth = 0

    # cells -----------------------------------------------------------------
    def _close_cells(self, min_depth: int) -> None:
        while self._open_cells and self._open_cells[-1][1] >= min_depth:
            self._open_cells.pop()

    # tags ------------------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if tag in _RAW_TEXT:
            self._raw_depth += 1
            return
        if tag in _CELL_TAGS:
            self._close_cells(self._table_depth)
            if tag == "td":
                self.cells.append([])
                self._open_cells.append((len(self.cells) - 1, self._table_depth))
            else:
                self._open_cells.append((-1, self._table_depth))
            return
        if tag == "tr":
            self._close_cells(self._table_depth)
            return
        if tag == "table":
            self._table_depth += 1
            return
        if tag == "address":
            if not self._address_done:
                if self.address_parts is None:
                    self.address_parts = []
                self._address_depth += 1
            return
        if tag == "span":
            a = _attr_map(attrs)
            if "price" in a.get("class", "").split():
                prop = a.get("itemprop")
                if prop == "price" and not self._price_seen:
                    self._price_seen = True
                    self.price = a.get("content")
                elif prop == "priceCurrency" and not self._currency_seen:
                    self._currency_seen = True
                    self.currency = a.get("content")
            return
        if tag == "div":
            cls = _attr_map(attrs).get("class")
            entry = {"card": None, "desc_for": [], "detail": False}
            if cls == DETAIL_TEXT_CLASS and self.detail_text is None:
                self.detail_text = []
                entry["detail"] = True
                self._detail_depth = 1
            elif self._detail_depth:
                self._detail_depth += 1
            if cls == CARD_CLASS:
                self.cards.append({"desc": "none", "anchors": 0, "first": None, "href": None})
                entry["card"] = len(self.cards) - 1
            if cls == DESCRIPTION_CLASS:
                for div in self._divs:
                    card = div["card"]
                    if card is not None and self.cards[card]["desc"] == "none":
                        self.cards[card]["desc"] = "open"
                        entry["desc_for"].append(card)
            self._divs.append(entry)
            return
        if tag == "a":
            href = _attr_map(attrs).get("href")
            for card in self.cards:
                if card["desc"] == "open":
                    if not card["anchors"]:
                        card["first"] = href
                    card["anchors"] += 1
                    card["href"] = href

    def handle_startendtag(self, tag, attrs):
        # HTML ignores the self-closing slash on ordinary elements.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in _RAW_TEXT:
            self._raw_depth = max(0, self._raw_depth - 1)
            return
        if tag in _CELL_TAGS:
            if self._open_cells:
                self._open_cells.pop()
            return
        if tag in _ROW_ENDS:
            self._close_cells(self._table_depth)
            return
        if tag == "table":
            self._close_cells(self._table_depth)
            self._table_depth = max(0, self._table_depth - 1)
            return
        if tag == "address":
            if self._address_depth > 0:
                self._address_depth -= 1
                if self._address_depth == 0:
                    self._address_done = True
            return
        if tag == "div" and self._divs:
            entry = self._divs.pop()
            for card in entry["desc_for"]:
                self.cards[card]["desc"] = "done"
            if self._detail_depth:
                self._detail_depth -= 1

    def handle_data(self, data):
        if self._raw_depth:
            return
        if self._address_depth > 0 and self.address_parts is not None:
            self.address_parts.append(data)
        if self._detail_depth and self.detail_text is not None:
            self.detail_text.append(data)
        for index, _ in self._open_cells:
            if index >= 0:
                self.cells[index].append(data)


_CUT_ANCHOR = re.compile(r"<a(\s|/|$)", re.IGNORECASE)


def _read(html: str) -> _ListingPageReader:
    reader = _ListingPageReader()
    reader.feed(html)
    if _CUT_ANCHOR.match(reader.rawdata):
        # The body ends inside an anchor tag: the open cards lose that anchor.
        for card in reader.cards:
            if card["desc"] == "open":
                card["anchor_cut"] = True
    reader.close()
    return reader


def listing_fields(html: str | None) -> tuple:
    """(address text or None, price content or None, currency content or None, cell texts)."""
    if html is None:
        return (None, None, None, None)
    reader = _read(html)
    address = None if reader.address_parts is None else "".join(reader.address_parts)
    return (address, reader.price, reader.currency, ["".join(parts) for parts in reader.cells])


def _linked_cards(html: str) -> list[dict]:
    return [c for c in _read(html).cards if c["desc"] != "none" and c["href"] is not None and not c.get("anchor_cut")]


def card_links(html: str | None) -> list[str] | None:
    """The href of each listing card's last description anchor, cards in document order."""
    return None if html is None else [c["href"] for c in _linked_cards(html)]


def card_agents(html: str | None) -> list[tuple[str, str]] | None:
    """(listing href, agent href) of the cards whose description names an agent, in its first of several anchors."""
    if html is None:
        return None
    return [(c["href"], c["first"]) for c in _linked_cards(html) if c["anchors"] > 1 and c["first"] is not None]


def description_text(html: str | None) -> str | None:
    """Text of the first ``<div class="description">`` block, or None when the page has none."""
    if html is None:
        return None
    reader = _read(html)
    return None if reader.detail_text is None else " ".join(reader.detail_text)
