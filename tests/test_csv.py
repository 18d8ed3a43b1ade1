"""CSV exports with a decimal comma: Cyrillic text, quoting, malformed rows kept and flagged."""

from __future__ import annotations

import os
import tempfile

from vitrina.sources.csv import load_csv


def test_semicolon_csv_with_decimal_comma(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "rows.csv")
    # made-up rows: a quoted field holding ';' and '"', a malformed number and an empty one
    with open(path, "w", encoding="utf-8") as f:
        f.write('name;value\nПушкин;1,5\n"a;b ""c""";2\nx;45.3 м²\ny;\n')
    rows = load_csv(spark, path, "name string, value double", sep=";", decimal=",").collect()
    assert [tuple(r) for r in rows] == [
        ("Пушкин", 1.5, False),
        ('a;b "c"', 2.0, False),
        ("x", None, True),
        ("y", None, False),
    ]


def test_write_and_load_keep_microseconds_and_nulls(spark):
    import datetime as dt

    from vitrina.sources.csv import write_csv

    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "export")
    stamps = [dt.datetime(2021, 9, 14, 3, 37, 2, 495072), dt.datetime(2021, 1, 1), None]
    df = spark.createDataFrame([(i, s, "Приморский;") for i, s in enumerate(stamps)], "id bigint, at timestamp_ntz, d string")
    write_csv(df, path, sep=";")
    back = load_csv(spark, path, "id bigint, at timestamp_ntz, d string", sep=";").orderBy("id").collect()
    assert [tuple(r) for r in back] == [(i, s, "Приморский;", False) for i, s in enumerate(stamps)]
