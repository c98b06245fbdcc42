"""A brute-force page reader built on the standard library's HTML parser.

Used only by the tests, as an independent statement of what the regex-based
Spark extraction must return.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class Node:
    def __init__(self, tag, attrs, parent=None):
        self.tag, self.attrs, self.parent, self.children = tag, dict(attrs), parent, []

    def text(self):
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def find(self, pred):
        if pred(self):
            return self
        for c in self.children:
            if isinstance(c, Node):
                hit = c.find(pred)
                if hit is not None:
                    return hit
        return None

    def all(self, pred):
        out = [self] if pred(self) else []
        for c in self.children:
            if isinstance(c, Node):
                out += c.all(pred)
        return out


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", [])
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, [(k.lower(), v or "") for k, v in attrs], self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_endtag(self, tag):
        n = self.cur
        while n is not self.root and n.tag != tag:
            n = n.parent
        if n is not self.root:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html):
    b = _Builder()
    b.feed(html or "")
    b.close()
    return b.root


def by_id(root, element_id):
    return root.find(lambda n: n.attrs.get("id") == element_id)


def history(root):
    body = by_id(root, "contentHistoryLoots")
    if body is None:
        return []
    rows = []
    for tr in body.all(lambda n: n.tag == "tr"):
        tds = [c for c in tr.children if isinstance(c, Node) and c.tag == "td"]
        if len(tds) >= 2:
            rows.append((tds[0].text().strip(), tds[1].text().strip(), tds[0].attrs.get("style")))
    return rows


def status(html):
    root = parse(html)
    modal = by_id(root, "modelWaitRequest")
    if modal is not None:
        style = modal.attrs.get("style", "")
        classes = modal.attrs.get("class", "").split()
        if re.search(r"display\s*:\s*block", style, re.I) or "show" in classes:
            return "throttled"
    ask = by_id(root, "tempMinPrice")
    if ask is None or ask.text().strip() == "":
        return "no_quote"
    if not history(root):
        return "no_history"
    return "ok"


def ask_text(html):
    ask = by_id(parse(html), "tempMinPrice")
    return None if ask is None else ask.text().strip()


def catalog(html):
    root = parse(html)
    out = []
    items = root.all(lambda n: "contentItem" in n.attrs.get("class", "").split())
    for pos, item in enumerate(items, start=1):
        m = re.search(r"selectItem\(\s*['\"]([^'\"]*)['\"]\s*\)", item.attrs.get("onclick", ""))
        if not m:
            continue
        name = item.find(lambda n: "nameItemText" in n.attrs.get("class", "").split())
        out.append((pos, m.group(1), name.text().strip() if name else ""))
    return out
