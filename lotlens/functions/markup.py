"""Read captured auction pages with a streaming HTML parser.

Markup in captures is uneven: end tags are left out, attributes come without
quotes, elements nest, and commented-out markup stays in the page. A parser
that follows the element structure copes with all of it in one pass per page.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Element ids and classes of the auction site's markup.
ASK_ID = "tempMinPrice"
WAIT_MODAL_ID = "modelWaitRequest"
HISTORY_ID = "contentHistoryLoots"
CATALOG_ITEM_CLASS = "contentItem"
CATALOG_NAME_CLASS = "nameItemText"

# Elements without content, and table parts that end where a like one starts.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ENDED_BY = {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
            "tbody": {"td", "th", "tr", "thead", "tbody"}, "tfoot": {"td", "th", "tr", "thead", "tbody"}}


class Element:
    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag, self.attrs = tag, attrs
        self.text: list[str] | None = None
        self.cells: list[Element] = []

    @property
    def words(self) -> str:
        """Text inside the element without outer white space."""
        return "".join(self.text or []).strip()

    def has_class(self, name: str) -> bool:
        return name in self.attrs.get("class", "").split()


class _Reader(HTMLParser):
    """Keeps the stack of open elements; ``opened`` picks what to record."""

    def __init__(self, page: str | None):
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        # Marked sections such as <![if ...]> are comments in a page.
        self.feed((page or "").replace("<![", "<!-["))
        self.close()

    def handle_starttag(self, tag, attrs):
        ends = ENDED_BY.get(tag)
        while ends and (last := next((e for e in reversed(self.open) if e.tag in ends or e.tag == "table"), None)) \
                and last.tag != "table":
            self._close(last)
        element = Element(tag, {k: v or "" for k, v in reversed(attrs)})  # the first of equal names holds
        self.opened(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag):
        last = next((e for e in reversed(self.open) if e.tag == tag), None)
        if last:
            self._close(last)

    def _close(self, element):
        while self.open.pop() is not element:
            pass

    def handle_data(self, data):
        for element in self.open:
            if element.text is not None:
                element.text.append(data)


class ItemPage(_Reader):
    """The lowest ask, the throttling notice and the sales history of an item page."""

    def __init__(self, page: str | None):
        self.ask = self.modal = self.history = None
        self.rows: list[Element] = []
        super().__init__(page)

    def opened(self, element):
        name = element.attrs.get("id")
        if name == ASK_ID and not self.ask:
            self.ask, element.text = element, []
        elif name == WAIT_MODAL_ID and not self.modal:
            self.modal = element
        elif name == HISTORY_ID and not self.history:
            self.history = element
        elif self.history in self.open:
            if element.tag == "tr":
                self.rows.append(element)
            elif element.tag == "td" and (row := next((e for e in reversed(self.open) if e.tag == "tr"), None)):
                row.cells.append(element)
                element.text = []

    def record(self) -> dict:
        modal = self.modal.attrs if self.modal else {}
        shown = re.search(r"display\s*:\s*block", modal.get("style", ""), re.I) or "show" in modal.get("class", "").split()
        return {"throttled": bool(shown), "ask_text": self.ask.words if self.ask else None,
                "rows": [{"info_text": r.cells[0].words, "price_text": r.cells[1].words,
                          "style": r.cells[0].attrs.get("style")} for r in self.rows if len(r.cells) > 1]}


class CatalogPage(_Reader):
    """The listed items of a catalog page, each with its name element."""

    def __init__(self, page: str | None):
        self.items: list[Element] = []
        super().__init__(page)

    def opened(self, element):
        if element.has_class(CATALOG_ITEM_CLASS):
            self.items.append(element)
        elif element.has_class(CATALOG_NAME_CLASS):
            item = next((e for e in reversed(self.open) if e.has_class(CATALOG_ITEM_CLASS)), None)
            if item and not item.cells:
                item.cells.append(element)
                element.text = []

    def record(self) -> list[dict]:
        found = [(pos, re.search(r"selectItem\(\s*(['\"])(.*?)\1\s*\)", item.attrs.get("onclick", "")), item)
                 for pos, item in enumerate(self.items, 1)]
        return [{"pos": pos, "item_id": m[2], "name": item.cells[0].words if item.cells else ""}
                for pos, m, item in found if m]
