"""Stage CSV files are typed by name, whatever their date style."""

import datetime as dt
import tempfile

from furlong.sources.tables import read_stage_csv


def _write(text):
    folder = tempfile.mkdtemp(prefix="stage-")
    with open(f"{folder}/part.csv", "w") as fh:
        fh.write(text)
    return folder


def test_results_stage_with_legacy_price_name_and_both_date_styles(spark):
    # made-up stage rows, saved under the old name of the price column
    header = ("result_id,ingest_seq,captured_at,date,time,city,horse,finished,jockey,trainer,"
              "oddschecker,horse_age,horse_weight,gap,title,going,horses_race,distance\n")
    rows = ('1,10,2021-08-21 17:00:00.000001,2021.08.21,14:30,wolverleigh,Moor Song (IRE),1,'
            'Ann Rowe,T. Hale,5/2f,6,11-2,"","The Long Handicap, Chase",Good,3,2m 4f 110y\n'
            '2,11,2021-08-21T17:00:00,2021-08-22,15:05,wolverleigh,Kit\'s Lantern,PU,,P. Moss,'
            'Evens,x,10-12,,Title,Soft,,2m\n')
    got = read_stage_csv(spark, _write(header + rows), "race_results").orderBy("result_id") \
        .collect()
    assert [r.date for r in got] == [dt.date(2021, 8, 21), dt.date(2021, 8, 22)]
    assert [r.odds for r in got] == ["5/2f", "Evens"]
    assert got[0].title == "The Long Handicap, Chase"
    assert got[0].captured_at == dt.datetime(2021, 8, 21, 17, 0, 0, 1)
    assert got[1].jockey is None and got[1].horses_race is None


def test_list_text_and_bad_numbers(spark):
    header = "rating_id,snapshot,captured_at,date,time,city,names\n"
    rows = ('7,live,2021-08-21 12:00:00,2021.08.21,14:30,wolverleigh,"[\'Kits Lantern\', '
            '\'Moor Song\']"\nnot-a-number,early,,bad-date,15:05,wolverleigh,[]\n')
    got = read_stage_csv(spark, _write(header + rows), "exchange_ratings").collect()
    by_time = {r.time: r for r in got}
    assert list(by_time["14:30"].names) == ["Kits Lantern", "Moor Song"]
    assert by_time["15:05"].rating_id is None and by_time["15:05"].date is None
    assert list(by_time["15:05"].names) == []
