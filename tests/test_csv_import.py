"""Made-up CSV files with the awkward cases of quoting, order and wrong values."""

import datetime as dt

import pytest

from shelfcast.sources import load_tables
from shelfcast.sources.csv_import import scan_csv
from shelfcast.sources.schemas import HOLIDAY_EVENTS, STORE_SALES, STORES

LINES = b'''cluster,state,type,extra,store_nbr,city
7,"Santo Domingo, norte",A,x,1,Quer\xc3\xa9taro
,"say ""hi""",,x,2,""
-3," outer ","line
break\r\n",x,3,"back\\slash"
'''


def read(spark, path, text, schema, **options):
    (path / "t.csv").write_bytes(text)
    return [tuple(r) for r in scan_csv(spark, str(path / "t.csv"), schema, **options).collect()]


def test_columns_by_name_and_texts_unchanged(spark, tmp_path):
    assert read(spark, tmp_path, LINES, STORES) == [
        (1, "Querétaro", "Santo Domingo, norte", "A", 7),
        (2, "", 'say "hi"', None, None),
        (3, "back\\slash", " outer ", "line\nbreak\r\n", -3)]
    assert read(spark, tmp_path, b"".join(LINES.splitlines(True)[:3]), STORES, line_breaks=False)[1][1] == ""


def test_typed_values(spark, tmp_path):
    text = b"sales,onpromotion,date,id,family,store_nbr\n1e-3,,2016-02-29,9007199254740993,F,1\n0.1,2,2016-01-01,-1,,1\n"
    assert read(spark, tmp_path, text, STORE_SALES) == [
        (9007199254740993, dt.date(2016, 2, 29), 1, "F", 0.001, None), (-1, dt.date(2016, 1, 1), 1, None, 0.1, 2)]
    text = b"transferred,date,type,locale,locale_name,description\nTrue,2016-01-01,a,b,c,d\nfalse,2016-01-01,a,b,c,d\n"
    assert [r[-1] for r in read(spark, tmp_path, text, HOLIDAY_EVENTS)] == [True, False]


@pytest.mark.parametrize("row", [
    "x,0,2016-01-01,1,F,1", "1.5d,0,2016-01-01,1,F,1", '"",0,2016-01-01,1,F,1', "1,0.5,2016-01-01,1,F,1",
    "1,3000000000,2016-01-01,1,F,1", "1,0,2016-13-01,1,F,1", "1,0,2016-02-30,1,F,1", "1,0,2016,1,F,1", "1,0,2016-01-01, 1,F,1",
    "1,0,2016-01-01,1,F", "1,0,2016-01-01,1,F,1,9"])
def test_wrong_values_end_the_read(spark, tmp_path, row):
    good = "sales,onpromotion,date,id,family,store_nbr\n1,0,2016-01-01,1,F,1\n"
    with pytest.raises(Exception, match="not a |MALFORMED|FAILED_READ_FILE"):
        read(spark, tmp_path, f"{good}{row}\n".encode(), STORE_SALES)


def test_missing_column(spark, tmp_path):
    with pytest.raises(KeyError, match="cluster"):
        read(spark, tmp_path, b"store_nbr,city,state,type\n1,a,b,c\n", STORES)


def test_jobs_read_csv_tables_directly(spark, tmp_path):
    (tmp_path / "stores.csv").write_bytes(LINES)
    assert load_tables(spark, str(tmp_path), "csv").stores.count() == 3
