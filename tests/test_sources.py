"""Readers and writers: raw text survives a round trip exactly."""

import os
import tempfile

from parcelscope.schemas import DOCUMENT_SCHEMA, text_schema
from parcelscope.sources import (append_documents, mask_columns, query_documents, read_delimited,
                                 read_documents, read_masked, read_text_lines, write_text_lines)


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_delimited_keeps_raw_text(spark):
    # Made-up export rows with markers, quotes, spaces and empty fields.
    folder = _scratch()
    with open(os.path.join(folder, "orders.csv"), "w", encoding="utf-8") as fh:
        fh.write("a,b,c,d\n")
        fh.write('1,"",\\N, x \n')
        fh.write("2,,\"\\N\",\n")
        fh.write("3,ü,,last\n")
    schema = text_schema(["a", "b", "c", "d"])
    rows = sorted(tuple(r) for r in read_delimited(spark, folder, schema).collect())
    assert rows == [("1", '""', "\\N", " x "), ("2", "", '"\\N"', ""), ("3", "ü", "", "last")]
    masked = read_masked(spark, folder, schema, "01")
    assert masked.columns == ["b"]
    assert sorted(r.b for r in masked.collect()) == ["", '""', "ü"]
    assert mask_columns(schema, "0101000") == ["b", "d"]


def test_masked_scan_reads_only_masked_columns(spark):
    folder = _scratch()
    with open(os.path.join(folder, "x.csv"), "w") as fh:
        fh.write("a,b,c\n1,2,3\n")
    df = read_masked(spark, folder, text_schema(["a", "b", "c"]), "001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<c:string,_damaged:string>" in plan


def test_documents_round_trip_and_append(spark):
    folder = _scratch() + "/collection"
    rows = [("d1", "Hub ß", "Weg", None, "1", "C", "S", "GERMANY", "50.9", "10.5"),
            ("d2", "Lager", "Allee", "2", "1", "C", "S", "Germany", "1", "2"),
            ("d3", "Depot", "x", "3", "1", "C", "S", "GERMANY ", "1", "2")]
    df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    append_documents(df, folder)
    back = read_documents(spark, folder)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    german = query_documents(spark, folder, {"country": "GERMANY"})
    assert [r.doc_id for r in german.collect()] == ["d1"]
    append_documents(df, folder)
    assert read_documents(spark, folder).count() == 6
    # absent fields are left out of the stored documents
    text = "".join(open(os.path.join(folder, f)).read() for f in os.listdir(folder)
                   if f.endswith(".json"))
    assert '"house_number":null' not in text


def test_document_query_is_pushed_to_the_scan(spark):
    folder = _scratch() + "/c"
    append_documents(spark.createDataFrame(
        [("d1",) + ("x",) * 6 + ("GERMANY", "1", "2")], DOCUMENT_SCHEMA), folder)
    plan = query_documents(spark, folder, {"country": "GERMANY"})._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,GERMANY)]" in plan


def test_text_lines_round_trip(spark):
    folder = _scratch() + "/lines"
    df = spark.createDataFrame([("a b", 1), ("ø é", 2)], "t string, n int")
    write_text_lines(df, folder, sep=",")
    assert sorted(r.line for r in read_text_lines(spark, folder).collect()) == ["a b,1", "ø é,2"]
