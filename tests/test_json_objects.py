"""Which texts count as one JSON event, with results worked out by hand. All records are made up."""

import datetime as dt
import json

import pytest

from eventide.operators import ingest
from eventide.plans import batch
from eventide.schema import ENVELOPE_SCHEMA

VIEW = '{"event_id":"e1","ts":"2024-03-04T10:00:00Z","user_id":"u","session_id":"s","event_type":"page_view","page_type":%s}'


def prepared(spark, *texts):
    at = dt.datetime(2024, 3, 4, 10, 1)
    rows = [(b"u", None if t is None else t.encode(), "t", 0, n, at) for n, t in enumerate(texts)]
    log = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    return log, sorted(ingest.prepare(log).collect(), key=lambda r: r.offset)


def test_only_one_whole_object_is_an_event(spark):
    good = VIEW % '"home"'
    bad = [good + " xyz", good + good, "{'a':1}", "   ", "[1]", "7", "null", good[:-1]]
    bad += [good + ',"x":1', good + "}", good + ',"x":{}} {', '{"price":NaN}', '{"sdk":-Infinity}', good + ',"1":0} {']
    log, rows = prepared(spark, good, f" {good} ", None, "", *bad)
    assert [r.reasons for r in rows] == [[], []] + [["malformed_json"]] * (2 + len(bad))
    assert [r.corrupt_record for r in rows] == [None] * 4 + bad
    assert [r.is_object for r in sorted(batch.raw_timed(log).collect(), key=lambda r: r.offset)] == [True, True] + [False] * (2 + len(bad))


def test_type_errors_keep_the_other_fields(spark):
    _, (row,) = prepared(spark, '{"event_id":"e1","price":"12 TL","user_id":"u"}')
    assert (row.event_id, row.user_id, row.price) == ("e1", "u", None)
    assert row.reasons[0] == "type_mismatch" and row.corrupt_record.startswith('{"event_id"')


@pytest.mark.parametrize(
    ("sent", "page_type"),
    [('["home"]', "home"), ('"[\\"home"', '["home'), ('"[\\"home\\"] x"', '["home"] x'), ('"[ \\"home\\" ]"', "home"), ("[1]", "[1]"), ('"home"', "home")],
)
def test_page_type_is_unwrapped_from_whole_lists_only(spark, sent, page_type):
    _, (row,) = prepared(spark, VIEW % sent)
    assert row.page_type == page_type


@pytest.mark.parametrize("unit", ["x", 'say "x" ', "é"])
def test_long_texts_in_a_list_are_read(spark, unit):
    text = unit * (1_000_000 // len(unit))
    sent = [json.dumps([text, 1]), json.dumps(json.dumps([text])), json.dumps(json.dumps([text])[:-1])]
    _, rows = prepared(spark, *(VIEW % s for s in sent))
    assert [r.page_type for r in rows] == [text, text, json.dumps([text])[:-1]]
    assert [r.reasons for r in rows] == [["bad_page_type"]] * 3


def test_a_newline_is_neither_blank_nor_part_of_a_number(spark):
    search = '{"event_id":"e1","ts":"2024-03-04T10:00:00Z","user_id":"u","session_id":"s","event_type":"search_query","query":"%s","filters":{"min_price":"500%s"}}'
    log, rows = prepared(spark, search % ("\\n", "\\n"), search % ("  ", ""))
    assert [r.reasons for r in rows] == [[], ["missing_query"]]
    lifted = ingest.with_filter(ingest.prepare(log)).orderBy("offset").collect()
    assert [r.min_price for r in lifted] == [None, 500.0]


def test_text_after_the_object_cannot_pass_for_its_end(spark):
    good = VIEW % '"home"'
    _, rows = prepared(spark, good + ',"#end":0} {', good + ',"\\u0023end":0} {', VIEW % '"home","#end":0', VIEW % '"home","x":"\\u0131"')
    assert [r.reasons for r in rows] == [["malformed_json"]] * 2 + [[]] * 2


def test_documented_members_are_told_by_name_without_reading_values(spark):
    log, _ = prepared(spark, VIEW % '"home","filters":{"a":1,"a":2}')
    assert [r.extra for r in ingest.with_extra(ingest.prepare(log)).collect()] == [{}]
