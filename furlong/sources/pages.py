"""Extraction of captured HTML pages into rows.

Pages are parsed with the standard library's ``html.parser`` inside
``mapInPandas``: Spark spreads the pages over tasks, each task walks its
pages one by one and yields plain text fields. Dates, keys and prices are
then typed with Spark expressions, so the Python side stays a small helper.
Captured pages are not guaranteed to be well-formed XML, which rules out
Spark's ``xpath`` functions.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
         "param", "source", "track", "wbr"}


class Node:
    __slots__ = ("tag", "classes", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.classes = set((attrs.get("class") or "").split())
        self.children: list = []
        self.parent = parent

    def text(self) -> str:
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def iter(self) -> Iterator["Node"]:
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node))

    def find_all(self, tag: str | None = None, cls: str | None = None) -> list["Node"]:
        return [n for n in self.iter() if n is not self
                and (tag is None or n.tag == tag) and (cls is None or cls in n.classes)]

    def find(self, tag: str | None = None, cls: str | None = None) -> "Node | None":
        found = self.find_all(tag, cls)
        return found[0] if found else None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in _VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, {k: (v or "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.cur = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse_html(html: str | None) -> Node | None:
    """A tolerant element tree of ``html``; None when it cannot be read."""
    if not html:
        return None
    builder = _TreeBuilder()
    try:
        builder.feed(html)
        builder.close()
    except Exception:
        return None
    return builder.root


def _t(node: Node | None) -> str | None:
    return None if node is None else node.text().strip()


# --------------------------------------------------------------------------
# index pages

_BOOKMAKER_LINK = re.compile(r"/\d{4}-\d{2}-\d{2}-([^/]+)/(\d{1,2}:\d{2})/[^/]+/?$")
_CLOCK = re.compile(r"^\d{1,2}:\d{2}$")


def index_links(source: str, html: str) -> list[tuple]:
    """(city, time, going, link) per race link of an index page, in order."""
    root = parse_html(html)
    if root is None:
        return []
    out = []
    if source == "bookmaker":
        for block in root.find_all(cls="race-details"):
            flag = _t(block.find(cls="flag-wrap"))
            if flag not in ("UK", "IRE"):
                continue
            for a in block.find_all(cls="race-time"):
                link = a.attrs.get("href", "")
                m = _BOOKMAKER_LINK.search(link)
                city = m.group(1).replace("-", " ") if m else None
                out.append((city, m.group(2) if m else None, None, link))
    elif source == "exchange":
        block = root.find(cls="country-content")
        if block is None:
            return []
        for meeting in block.find_all(cls="meeting-item"):
            label = _t(meeting.find(cls="meeting-label"))
            city = label.lower().strip() if label is not None else None
            going = _t(meeting.find(cls="racetrack-conditions"))
            for a in meeting.find_all(cls="race-link"):
                clock = _t(a)
                out.append((city, clock if clock and _CLOCK.match(clock) else None,
                            going, a.attrs.get("href", "")))
    elif source == "results":
        for cell in root.find_all("td"):
            if _t(cell) == "Full result":
                a = cell if cell.tag == "a" else cell.find("a")
                if a is not None:
                    out.append((None, None, None, a.attrs.get("href", "")))
    return out


# --------------------------------------------------------------------------
# race pages

def bookmaker_rows(html: str) -> list[tuple]:
    """(row_pos, horse, cells) per ``diff-row``; cells from the third on."""
    root = parse_html(html)
    if root is None:
        return []
    out = []
    for pos, row in enumerate(root.find_all(cls="diff-row"), start=1):
        link = row.find("a")
        cells = [_t(td) for td in row.find_all("td")][2:]
        out.append((pos, _t(link), cells))
    return out


def _price(text: str | None, missing: float = 999.0) -> float:
    try:
        return float(text) if text is not None else missing
    except ValueError:
        return missing


def exchange_rows(html: str) -> list[tuple]:
    """(row_pos, venue, market_name, horse, jockey, back, lay) per runner line."""
    root = parse_html(html)
    if root is None:
        return []
    info = root.find(cls="event-info")
    venue = _t(info.find(cls="venue-name")) if info is not None else None
    market = _t(info.find(cls="market-name")) if info is not None else None
    out = []
    for pos, line in enumerate(root.find_all(cls="runner-line"), start=1):
        buttons = line.find_all(cls="mv-bet-button")
        prices = [_t(b.find(cls="mv-bet-button-info")) or _t(b) for b in buttons]
        back = _price(prices[2]) if len(prices) > 2 else 999.0
        lay = _price(prices[3]) if len(prices) > 3 else 999.0
        out.append((pos, venue, market, _t(line.find(cls="runner-name")),
                    _t(line.find(cls="jockey-name")), back, lay))
    return out


def results_header(root: Node) -> dict | None:
    """Header fields of a results page; None when any field is missing."""
    h1 = root.find("h1", "gel-trafalgar")
    spans = h1.find_all("span") if h1 is not None else []
    buttons = root.find_all("button", "sp-c-filter-nav__link")
    head = {
        "city": _t(spans[0]).lower() if spans else None,
        "date_text": _t(spans[-1]) if spans else None,
        "time": _t(buttons[1]) if len(buttons) > 1 else None,
        "title": _t(root.find("h3", "qa-title")),
        "going": _t(root.find("dd", "qa-going")),
        "distance": _t(root.find("dd", "qa-distance")),
        "horses_race": _t(root.find("dd", "qa-runners")),
    }
    if any(v is None or v == "" for v in head.values()):
        return None
    return head


RESULT_FIELDS = ["finished", "horse", "odds", "horse_age", "horse_weight", "gap",
                 "trainer", "jockey"]


def results_rows(html: str) -> list[dict]:
    """One dict per complete group of eight result cells, header copied in."""
    root = parse_html(html)
    if root is None:
        return []
    head = results_header(root)
    if head is None:
        return []
    cells = [_t(td) for td in root.find_all("td", "gs-o-table__cell")]
    out = []
    for g in range(len(cells) // 8):
        group = dict(zip(RESULT_FIELDS, cells[8 * g: 8 * g + 8]))
        tokens = group["finished"].split()
        group["finished"] = tokens[0] if tokens else ""
        out.append({"row_pos": g + 1, **head, **group})
    return out


def date_header(html: str) -> str | None:
    root = parse_html(html)
    if root is None:
        return None
    h1 = root.find("h1", "gel-trafalgar")
    spans = h1.find_all("span") if h1 is not None else []
    return _t(spans[-1]) if spans else None


# --------------------------------------------------------------------------
# batch adapters for mapInPandas

INDEX_SCHEMA = ("page_id long, source string, link_pos int, date date, city string, "
                "time string, going string, link string")
BOOKMAKER_SCHEMA = "page_id long, row_pos int, date date, url string, horse string, cells array<string>"
EXCHANGE_SCHEMA = ("page_id long, row_pos int, date date, venue string, market_name string, "
                   "horse string, jockey string, betfair_back double, betfair_lay double")
RESULTS_SCHEMA = ("page_id long, row_pos int, date_text string, time string, city string, "
                  "title string, going string, distance string, horses_race string, "
                  "finished string, horse string, odds string, horse_age string, "
                  "horse_weight string, gap string, trainer string, jockey string")
CALENDAR_SCHEMA = "page_id long, date_text string"


def index_batches(batches):
    for pdf in batches:
        rows = []
        for page_id, source, date, html in zip(pdf.page_id, pdf.source, pdf.date, pdf.html):
            for pos, (city, clock, going, link) in enumerate(index_links(source, html), 1):
                rows.append((page_id, source, pos, date, city, clock, going, link))
        yield pd.DataFrame(rows, columns=["page_id", "source", "link_pos", "date", "city",
                                          "time", "going", "link"])


def bookmaker_batches(batches):
    for pdf in batches:
        rows = []
        for page_id, date, url, html in zip(pdf.page_id, pdf.date, pdf.url, pdf.html):
            for pos, horse, cells in bookmaker_rows(html):
                rows.append((page_id, pos, date, url, horse, cells))
        yield pd.DataFrame(rows, columns=["page_id", "row_pos", "date", "url", "horse", "cells"])


def exchange_batches(batches):
    cols = ["page_id", "row_pos", "date", "venue", "market_name", "horse", "jockey",
            "betfair_back", "betfair_lay"]
    for pdf in batches:
        rows = []
        for page_id, date, html in zip(pdf.page_id, pdf.date, pdf.html):
            for r in exchange_rows(html):
                rows.append((page_id, r[0], date, *r[1:]))
        yield pd.DataFrame(rows, columns=cols)


def results_batches(batches):
    cols = [f.split()[0] for f in RESULTS_SCHEMA.split(", ")]
    for pdf in batches:
        rows = []
        for page_id, html in zip(pdf.page_id, pdf.html):
            for r in results_rows(html):
                rows.append({"page_id": page_id, **r})
        yield pd.DataFrame(rows, columns=cols)


def calendar_batches(batches):
    for pdf in batches:
        yield pd.DataFrame({"page_id": pdf.page_id,
                            "date_text": [date_header(h) for h in pdf.html]})


# The batch functions above only need the standard library and pandas, so
# they are shipped to Python workers by value: executors need not have this
# package installed for page extraction to run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
