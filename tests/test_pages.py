"""Rows rendered into pages and extracted again come back unchanged.

All pages here are made up for the test; they only follow the markup the
extractors read.
"""

import datetime as dt
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from furlong.plans import pages

DAY = dt.date(2021, 8, 21)
TS = dt.datetime(2021, 8, 21, 9, 0)


def _table(spark, pages_rows):
    folder = tempfile.mkdtemp(prefix="pages-")
    cols = ["page_id", "source", "kind", "url", "date", "captured_at", "html"]
    data = {c: [r[i] for r in pages_rows] for i, c in enumerate(cols)}
    schema = pa.schema([("page_id", pa.int64()), ("source", pa.string()), ("kind", pa.string()),
                        ("url", pa.string()), ("date", pa.date32()),
                        ("captured_at", pa.timestamp("us")), ("html", pa.string())])
    pq.write_table(pa.table(data, schema=schema), f"{folder}/captured_pages.parquet")
    return folder


BOOKMAKER_RUNNERS = [("Kit's Lantern", ["5/2", "11", "", "SP", "9/4"]),
                     ("Moor Song (IRE)", ["Evens", "1/1", "6/5", " ", "5/4"]),
                     ("Quiet Harbour", ["", "", "", "", ""])]


def _bookmaker_page():
    rows = "".join(
        f'<tr class="diff-row"><td><a href="/h/{i}">{h}</a></td><td>form</td>'
        + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"
        for i, (h, cells) in enumerate(BOOKMAKER_RUNNERS))
    return f"<html><body><table>{rows}</table><p>unclosed<br></body></html>"


EXCHANGE_RUNNERS = [("Kits Lantern", "A. Rowe", "3.5", "3.6"),
                    ("Moor Song", None, None, None),
                    ("Quiet Harbour", "B Stone", "12", "13.5")]


def _exchange_page():
    lines = []
    for h, j, back, lay in EXCHANGE_RUNNERS:
        jockey = f'<span class="jockey-name">{j}</span>' if j else ""
        buttons = "" if back is None else "".join(
            f'<button class="mv-bet-button"><span class="mv-bet-button-info">{p}</span></button>'
            for p in ["1.1", "1.2", back, lay])
        lines.append(f'<div class="runner-line"><h3 class="runner-name">{h}</h3>{jockey}'
                     f'{buttons}</div>')
    return ('<div class="event-info"><span class="venue-name">14:30 Wolverleigh</span>'
            '<span class="market-name">2m4f Hcap Chs</span></div>' + "".join(lines))


RESULT_GROUPS = [["1st", "Moor Song (IRE)", "5/2f", "6", "11-2", "", "T. Hale", "Ann Rowe"],
                 ["2", "Kit's Lantern", "Evens", "5", "10-12", "1 1/2", "P. Moss", "Ben Stone"]]


def _results_page(header=True, truncated=True):
    cells = [c for g in RESULT_GROUPS for c in g]
    if truncated:
        cells += ["3", "Quiet Harbour", "9/1", "4", "10-0", "nk", "P. Moss"]
    tds = "".join(f'<td class="gs-o-table__cell">{c}</td>' for c in cells)
    head = ('<h1 class="gel-trafalgar"><span>Wolverleigh</span> <span>21st August 2021</span></h1>'
            '<button class="sp-c-filter-nav__link">13:55</button>'
            '<button class="sp-c-filter-nav__link">14:30</button>'
            '<h3 class="qa-title">The Long Handicap Chase</h3>'
            '<dl><dd class="qa-going">Good to Soft</dd><dd class="qa-distance">2m 4f 110y</dd>'
            '<dd class="qa-runners">3</dd></dl>') if header else "<h1>No header</h1>"
    return f"<html>{head}<table><tr>{tds}</tr></table></html>"


@pytest.fixture(scope="module")
def base(spark):
    url = "https://odds.example/racing/2021-08-21-wolverleigh/14:30/winner"
    return _table(spark, [
        (1, "bookmaker", "race", url, DAY, TS, _bookmaker_page()),
        (2, "exchange", "race", "https://exchange.example/m/1", DAY, TS, _exchange_page()),
        (3, "results", "race", "https://results.example/r/1", DAY, TS, _results_page()),
        (4, "results", "race", "https://results.example/r/2", DAY, TS,
         _results_page(header=False)),
        (5, "bookmaker", "index", "https://odds.example/racing", DAY, TS,
         '<div class="race-details"><span class="flag-wrap">UK</span>'
         '<a class="race-time" href="/racing/2021-08-21-wolverleigh/14:30/winner">14:30</a>'
         '<a class="race-time" href="/racing/2021-08-21-wolverleigh/15:05/winner">15:05</a></div>'
         '<div class="race-details"><span class="flag-wrap">FR</span>'
         '<a class="race-time" href="/racing/2021-08-21-chantilly/13:00/winner">13:00</a></div>'),
        (6, "results", "index", "https://results.example", DAY, TS,
         '<table><tr><td><a href="/r/1">Full result</a></td><td>Other</td></tr></table>'),
    ])


def test_bookmaker_rows_round_trip(spark, base):
    got = pages.bookmaker_extract(spark, base).orderBy("row_pos").collect()
    assert [(r.row_pos, r.horse, list(r.cells)) for r in got] == [
        (i + 1, h, [c.strip() for c in cells]) for i, (h, cells) in enumerate(BOOKMAKER_RUNNERS)]
    assert {(r.city, r.time, r.date) for r in got} == {("wolverleigh", "14:30", DAY)}


def test_exchange_rows_round_trip(spark, base):
    got = pages.exchange_extract(spark, base).orderBy("row_pos").collect()
    want = [(h, j, float(b) if b else 999.0, float(l) if l else 999.0)
            for h, j, b, l in EXCHANGE_RUNNERS]
    assert [(r.horse, r.jockey, r.betfair_back, r.betfair_lay) for r in got] == want
    assert {(r.city, r.time, r.market_name) for r in got} == {
        ("wolverleigh", "14:30", "2m4f Hcap Chs")}


def test_results_rows_round_trip_and_bad_pages_rejected(spark, base):
    got = pages.results_extract(spark, base).orderBy("row_pos").collect()
    assert {r.page_id for r in got} == {3}
    assert [(r.finished, r.horse, r.odds, r.gap, r.jockey) for r in got] == [
        ("1st", "Moor Song (IRE)", "5/2f", "", "Ann Rowe"),
        ("2", "Kit's Lantern", "Evens", "1 1/2", "Ben Stone")]
    assert {(r.date, r.time, r.city, r.going, r.horses_race) for r in got} == {
        (DAY, "14:30", "wolverleigh", "Good to Soft", "3")}


def test_index_links(spark, base):
    got = pages.race_index_extract(spark, base).collect()
    book = sorted((r.city, r.time) for r in got if r.source == "bookmaker")
    assert book == [("wolverleigh", "14:30"), ("wolverleigh", "15:05")]
    assert [r.link for r in got if r.source == "results"] == ["/r/1"]


def test_calendar(spark, base):
    got = {r.page_id: r for r in pages.normalise_calendar(spark, base).collect()}
    assert got[3].parsed_date == DAY and got[3].weekday == 5
