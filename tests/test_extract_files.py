"""Reading CSV extract files from a folder."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest

from cinelake import jobs
from cinelake.plans import silver
from cinelake.schemas import EXTRACT_COLUMNS
from cinelake.sources.extract_files import (
    DamagedFile,
    csv_records,
    extract_file_report,
    read_extract_files,
)


def _write(path, header, rows, **how):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, **how)
        w.writerow(header)
        w.writerows(rows)


def _row(i, title, overview="plain"):
    cells = {"adult": "False", "budget": "100.0", "genres": "['Drama']", "id": str(i),
             "overview": overview, "popularity": "1.5",
             "production_countries": "[\"Côte d'Ambrelle\"]", "release_date": "2020-01-02",
             "revenue": "250", "runtime": "90", "spoken_languages": "[]", "status": "Released",
             "title": title, "video": "nan", "vote_average": "6.5", "vote_count": "3"}
    return cells


@pytest.fixture(scope="module")
def folder():
    # Made-up extract files: quoting, other headers, a partial file, damaged and empty files.
    root = tempfile.mkdtemp(prefix="extracts-")
    run = os.path.join(root, "run=2024-09-05", "p00")
    os.makedirs(run)
    a = [_row(1, "  Padded "), _row(2, "Quote \"q\"", "line one\nline two, with comma"),
         _row(3, "", "")]
    _write(os.path.join(run, "movies_data_2020.csv"), EXTRACT_COLUMNS,
           [[r[c] for c in EXTRACT_COLUMNS] for r in a])
    reordered = list(reversed(EXTRACT_COLUMNS))
    _write(os.path.join(run, "movies_data_2019 (1).csv"), reordered,
           [[_row(4, "\\N")[c] for c in reordered]], lineterminator="\n")
    _write(os.path.join(run, "movies_data_2018.csv.tmp"), EXTRACT_COLUMNS, [])
    open(os.path.join(run, "movies_data_2017.csv"), "w").close()
    other = [c for c in EXTRACT_COLUMNS if c != "video"] + ["tagline"]
    _write(os.path.join(run, "movies_data_2016.csv"), other,
           [[(_row(5, "Wide") | {"tagline": "extra"})[c] for c in other]])
    for year, text in {2015: 'adult,id\nTrue,"7', 2014: "id,title\n8,No flag\n",
                       2013: "adult,id\nTrue,9\nTrue,10,more\n", 2012: "adult,id\n"}.items():
        with open(os.path.join(run, f"movies_data_{year}.csv"), "w") as fh:
            fh.write(text)
    return root


def test_rows_of_a_folder(spark, folder):
    got = read_extract_files(spark, folder)
    rows = {r.id: r for r in got.collect()}
    assert set(rows) == {"1", "2", "3", "4", "5"}
    assert rows["5"].title == "Wide" and rows["5"].video is None
    assert [rows[k].line_no for k in ("1", "2", "3")] == [2, 3, 4]
    assert rows["2"].overview == "line one\nline two, with comma"
    assert rows["2"].title == 'Quote "q"'
    assert rows["1"].title == "  Padded "
    assert rows["3"].title is None
    assert rows["4"].title == "\\N" and rows["4"].line_no == 2
    assert rows["4"].file_name == "run=2024-09-05/p00/movies_data_2019 (1).csv"
    assert {r.id for r in silver.silver_films(got, jobs.AS_OF).collect()} == {1, 2, 4, 5}


def test_report_of_a_folder(spark, folder):
    report = {os.path.basename(r.file_name)[12:]: r
              for r in extract_file_report(spark, folder).collect()}
    assert {k: (r.reason, r.row_count) for k, r in report.items()} == {
        "2020.csv": (None, 3), "2019 (1).csv": (None, 1), "2018.csv.tmp": ("name", 0),
        "2017.csv": ("empty", 0), "2016.csv": (None, 1), "2015.csv": ("unclosed_quote", 0),
        "2014.csv": ("no_adult", 0), "2013.csv": ("long_record", 0), "2012.csv": (None, 0)}
    assert report["2016.csv"].missing_columns == ["video"]
    assert report["2016.csv"].extra_columns == ["tagline"]
    assert report["2019 (1).csv"].missing_columns == report["2019 (1).csv"].extra_columns == []
    assert report["2014.csv"].missing_columns is None


def test_load_stores_bronze_and_the_report(spark, folder):
    out = tempfile.mkdtemp(prefix="loaded-")
    for _ in range(2):
        assert jobs.load_extract_folder(spark, folder, out).count() == 5
    assert spark.read.parquet(f"{out}/files").filter("not loaded").count() == 5


@pytest.mark.parametrize("text, records", [
    ("", []),
    ("a,b\r\n\r\n1,2", [["a", "b"], ["1", "2"]]),
    ("a,\n", [["a", ""]]),
    ("a,", [["a", ""]]),
    ('"x ""y"" z","1\r\n2"\n""\n', [['x "y" z', "1\r\n2"], [""]]),
    ('"back\\",5" wide\n', [["back\\", '5" wide']]),
])
def test_records(text, records):
    assert list(csv_records(text)) == records


@pytest.mark.parametrize("text", ['"', 'a,"b\n', 'a\n"b""'])
def test_unclosed_quote(text):
    with pytest.raises(DamagedFile, match="unclosed_quote"):
        list(csv_records(text))


def test_a_byte_order_mark_is_no_part_of_the_text(spark):
    # A made-up file as a spreadsheet saves it; the second title really starts with the mark.
    root = tempfile.mkdtemp(prefix="edited-")
    with open(os.path.join(root, "movies_data_2020.csv"), "w", encoding="utf-8-sig", newline="") as fh:
        fh.write("adult,id,title\r\nTRUE,1,One\r\nFALSE,2,\ufeffTwo\r\n")
    with open(os.path.join(root, "movies_data_2021.csv"), "w", encoding="utf-8-sig") as fh:
        fh.write("")
    with open(os.path.join(root, "movies_data_2022.csv"), "wb") as fh:
        fh.write(b"\xef\xbb\xbf")
    assert [(r.adult, r.id, r.title) for r in read_extract_files(spark, root).orderBy("id").collect()] \
        == [("TRUE", "1", "One"), ("FALSE", "2", "\ufeffTwo")]
    assert {r.file_name: r.reason for r in extract_file_report(spark, root).collect()} \
        == {"movies_data_2020.csv": None, "movies_data_2021.csv": "empty", "movies_data_2022.csv": "empty"}
