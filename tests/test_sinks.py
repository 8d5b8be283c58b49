"""Sink round trips without external servers: text, Derby JDBC, file-backed index."""

import json
import os

import pytest
from pyspark.sql import functions as F

from shopstream.plans import logs, reports
from shopstream.sinks import text
from shopstream.sinks.index import (
    ACCEPTED,
    BulkIndexError,
    FolderTransport,
    IndexSettings,
    deliver,
    Action,
    index_documents,
    read_folder_index,
)
from shopstream.sources.tables import read_table
from tests.transports import PickyTransport

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_text_export_round_trip_and_refuses_existing_folder(spark, sf001, scratch):
    out = os.path.join(scratch, "export")
    written = logs.ad_totals_export(spark, sf001, out_path=out)
    lines = sorted(r.line for r in text.read_lines(spark, out + "/lines").collect())
    assert lines == sorted(r.line for r in written.collect())
    assert all(line.startswith("AdvertisementMonitorData{") for line in lines)
    with pytest.raises(Exception):
        text.write_lines(written, "line", out + "/lines")


def test_visits_export_reports_total(spark, sf001, scratch):
    total, written = logs.export_visits_by_age(
        spark, read_table(spark, sf001, "face_log_lines"), os.path.join(scratch, "v"))
    assert total == sum(r.visits for r in written.collect())
    assert all(r.line == f"({r.ageRange if r.ageRange is not None else 'null'},{r.visits})"
               for r in written.collect())


def test_jdbc_append_twice_inserts_twice(spark, sf001):
    url = logs.local_report_database()
    first = logs.age_report_jdbc(spark, sf001, as_of="2026-03-31T01:00:00", url=url,
                                 driver=DERBY).count()
    second = logs.age_report_jdbc(spark, sf001, as_of="2026-03-31T01:00:00", url=url,
                                  driver=DERBY)
    assert second.count() == 2 * first
    row = second.first()
    assert row.date == "20260330" and row.add_time == 1774918800000


def test_report_upsert_rerun_gives_same_table(spark, sf001, scratch):
    path = os.path.join(scratch, "age_report")
    once = reports.age_report_upsert(spark, sf001, as_of="2026-03-05T10:00:00", table_path=path)
    assert dict(once.dtypes)["date"] == "string"
    rows_once = sorted(map(tuple, once.collect()), key=str)
    twice = reports.age_report_upsert(spark, sf001, as_of="2026-03-05T10:00:00", table_path=path)
    assert sorted(map(tuple, twice.collect()), key=str) == rows_once
    existing = read_table(spark, sf001, "age_report")
    new_rows = reports.age_report_rows(spark, sf001, as_of="2026-03-05T10:00:00")
    assert len(rows_once) == existing.where("date <> '20260304'").count() + new_rows.count()
    assert {r.date for r in once.where("date = '20260304'").collect()} == {"20260304"}


def test_visitor_upsert_keeps_text_days_and_other_rows(spark, sf001, scratch):
    table = reports.visitor_report_upsert(spark, sf001, as_of="2026-03-05T10:00:00",
                                          table_path=os.path.join(scratch, "people"))
    assert table.dtypes == [("year_month_day", "string"), ("age_range", "string"),
                            ("people_number", "bigint"), ("add_time", "timestamp")]
    existing = read_table(spark, sf001, "people_report")
    others = existing.where("year_month_day <> '20260305'")
    assert table.where("year_month_day <> '20260305'").exceptAll(others).count() == 0
    assert table.count() == others.count() + reports.visitor_report_rows(
        spark, sf001, as_of="2026-03-05T10:00:00").count()


def test_delivery_resends_overloaded_documents(tmp_path):
    # Made-up documents for the test.
    transport = PickyTransport(str(tmp_path), overload_first={"a": 2, "c": 1})
    actions = [Action("idx", {"v": i}, doc_id=k) for i, k in enumerate("abcd")]
    assert deliver(actions, transport, flush_size=2, max_retries=3, backoff_seconds=0) == 4
    assert sorted(transport.held) == ["a", "b", "c", "d"]


def test_delivery_gives_up_after_retries_and_fails_on_errors(tmp_path):
    stubborn = PickyTransport(str(tmp_path), overload_first={"a": 10})
    with pytest.raises(BulkIndexError, match="overload"):
        deliver([Action("idx", {}, doc_id="a")], stubborn, max_retries=2, backoff_seconds=0)
    broken = PickyTransport(str(tmp_path), fail_ids=frozenset({"b"}))
    with pytest.raises(BulkIndexError, match="400"):
        deliver([Action("idx", {}, doc_id="b")], broken, backoff_seconds=0)


def test_index_documents_from_spark_replay_overwrites(spark, sf001, scratch):
    from shopstream.plans.orders import order_documents
    docs = order_documents(spark, sf001).select(F.col("seq").cast("string").alias("doc_id"),
                                                "data")
    settings = IndexSettings(PickyTransport("file://" + scratch, overload_first={"0": 1}), flush_size=50,
                             backoff_seconds=0)
    for version in (1, 2):
        index_documents(docs, settings, ["data"], index="orders", id_col="doc_id",
                        version=version)
    held = read_folder_index(spark, "file://" + scratch, "orders", "data STRING")
    assert held.count() == docs.select("doc_id").distinct().count()
    assert sorted(map(tuple, held.collect())) == sorted(map(tuple, docs.distinct().collect()))


@pytest.mark.parametrize("where", [{"index": "fixed"}, {"index_col": "day"}])
def test_documents_keep_null_ids_and_fields_and_go_to_their_index(spark, scratch, where):
    rows = [("a", "x", "d1"), ("a", "x", "d1"), (None, None, "d2"), (None, "", "d2"), ("b", None, None)]
    docs = spark.createDataFrame(rows, "id STRING, text STRING, day STRING")
    settings = IndexSettings(FolderTransport(scratch), flush_size=2, doc_type="note")
    assert index_documents(docs, settings, ["text"], id_col="id", version=3, **where) == len(rows)
    assert index_documents(docs.where("false"), settings, ["text"], id_col="id", **where) == 0
    held = spark.read.schema(ACCEPTED).parquet(scratch).select("_index", "_id", "_doc", "_type", "_version")
    want = [(where.get("index", day), key, json.dumps({"text": text}, separators=(",", ":")), "note", 3)
            for key, text, day in rows]
    assert sorted(map(tuple, held.collect()), key=str) == sorted(want, key=str)


def test_sql_job_prints_every_row(spark, sf001, capsys):
    result = logs.unique_visitors_sql(spark, sf001, show=False)
    printed = logs.print_rows(result)
    out = capsys.readouterr().out.splitlines()
    assert printed == result.count() == len(out) - 1
    assert out[0] == "ageRange | total"


def test_versioned_loads_keep_null_days_and_newest_load(spark, scratch):
    from pyspark.sql import types as T

    from shopstream.sinks.tables import append_load, read_latest_loads
    # Made-up report rows for the test.
    schema = T.StructType([T.StructField("day", T.StringType()),
                           T.StructField("n", T.LongType())])
    path = os.path.join(scratch, "t")
    first = [("20260301", 1), (None, 2), ("20260302", 3), ("2026/03/01", 4), ("2026-03-02 10:00", 5), ("", 6),
             ("none", 7), ("20260305", 8)]
    append_load(spark, spark.createDataFrame(first, schema), path, "day")
    append_load(spark, spark.createDataFrame([("20260302", 30)], schema), path, "day")
    append_load(spark, spark.createDataFrame([], schema), path, "day", days=("20260305",))
    got = sorted(map(tuple, read_latest_loads(spark, path, schema).collect()), key=str)
    assert got == sorted([*first[:2], ("20260302", 30), *first[3:7]], key=str)


def test_a_report_without_rows_empties_its_day(spark, sf001, scratch):
    os.makedirs(os.path.join(scratch, "tables"))
    for name in ("face_sightings", "people_report"):
        read_table(spark, sf001, name).where("people_number is not null" if name == "people_report" else "false"
                                             ).write.parquet(os.path.join(scratch, "tables", f"{name}.parquet"))
    old = read_table(spark, sf001, "people_report")
    day = old.agg(F.max("year_month_day")).first()[0]
    merged = reports.visitor_report_upsert(spark, os.path.join(scratch, "tables"),
                                           as_of=f"{day[:4]}-{day[4:6]}-{day[6:]}T10:00:00")
    assert merged.count() == old.where(F.col("year_month_day") != day).count() < old.count()


class _FakeReply:
    """A made-up ``_bulk`` reply for the test, as a search server would send."""

    def __init__(self, statuses):
        self.body = json.dumps({"items": [{"index": {"status": s}} for s in statuses]})

    def read(self):
        return self.body.encode()

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_http_transport_resends_refused_requests_and_counts_answers(monkeypatch):
    import urllib.error
    import urllib.request

    from shopstream.sinks.index import HttpBulkTransport
    # Made-up answers for the test: overload of the whole request, then one
    # newer version and one new document, then an answer that lacks a document.
    answers = [429, [409, 201], [201]]

    def fake_urlopen(request, timeout):
        answer = answers.pop(0)
        if isinstance(answer, int):
            raise urllib.error.HTTPError(request.full_url, answer, "overload", None, None)
        return _FakeReply(answer)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpBulkTransport(["http://up:9200"])
    actions = [Action("orders", {}, doc_id=n, version=1) for n in "ab"]
    assert deliver(actions, transport, flush_size=2, backoff_seconds=0) == 2
    with pytest.raises(BulkIndexError, match="2 documents sent, 1 answered"):
        deliver(actions, transport, flush_size=2, backoff_seconds=0)


def test_http_transport_frames_bulk_requests(monkeypatch):
    import urllib.request

    from shopstream.sinks.index import HttpBulkTransport
    sent = []

    def fake_urlopen(request, timeout):
        if request.full_url.startswith("http://down"):
            raise OSError("connection refused")
        sent.append((request.full_url, request.data.decode()))
        return _FakeReply([201, 429])

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpBulkTransport(["http://down:9200", "http://up:9200"])
    actions = [Action("orders", '{"data":"41 | kettle | 6"}', doc_id="7", version=2),
               Action("orders", {"data": "2 | pen | 1"})]
    assert transport.send(actions) == [(201, ""), (429, "")]
    url, body = sent[0]
    assert url == "http://up:9200/_bulk"
    lines = body.splitlines()
    assert json.loads(lines[0]) == {"index": {"_index": "orders", "_id": "7", "version": 2,
                                              "version_type": "external_gte"}}
    assert lines[1] == '{"data":"41 | kettle | 6"}'
    assert json.loads(lines[2]) == {"index": {"_index": "orders"}}
    assert json.loads(lines[3]) == {"data": "2 | pen | 1"}
    assert body.endswith("\n")
