import collections

import pyarrow.parquet as pq
import pytest

from ingestkit.operators.deadletter import classify
from ingestkit.plans import ingest
from tests import brute

# Payloads made up for this test, deliberately malformed in places, covering each rule
# and the coercions.
CASES = [
    ('{"by":"a","score":1,"title":"t"}', None, ("a", 1, "t")),
    ('{"by":"a"}', None, ("a", None, None)),
    ("{}", None, (None, None, None)),
    ('{"by":null,"score":null,"title":null}', None, (None, None, None)),
    ('{"score":"12"}', None, (None, 12, None)),
    ('{"score":"+12"}', None, (None, 12, None)),
    ('{"score":1.9}', None, (None, 1, None)),
    ('{"score":-1.9}', None, (None, -1, None)),
    ('{"score":""}', None, (None, None, None)),
    ('{"score":"null"}', None, (None, None, None)),
    ('{"score":2147483647}', None, (None, 2147483647, None)),
    ('{"score":2147483647.9}', None, (None, 2147483647, None)),
    ('{"by":7}', None, ("7", None, None)),
    ('{"by":true}', None, ("true", None, None)),
    ('{"by":1.50}', None, ("1.50", None, None)),
    ('{"by":1.0,"title":1e2}', None, ("1.0", None, "1e2")),
    ('{"score":1.9, "title": "\\"by\\":3, }{", "by" : -0.10\n}', None, ("-0.10", 1, '"by":3, }{')),
    ('{"by":' + "1234567890" * 5 + '}', None, ("1234567890" * 5, None, None)),
    ('{"title":"' + 'x\\n' * 100_000 + '","by":1E+05}', None, ("1E+05", None, "x\n" * 100_000)),
    ('{"by":"a"} x', None, ("a", None, None)),
    ('  \n{"title":"caf\\u00e9 \\ud83d\\ude00"}', None, (None, None, "café 😀")),
    ('{"score":2147483648}', "TYPE_MISMATCH", None),
    ('{"score":"abc"}', "TYPE_MISMATCH", None),
    ('{"score":"1.9"}', "TYPE_MISMATCH", None),
    ('{"score":true}', "TYPE_MISMATCH", None),
    ('{"score":[1]}', "TYPE_MISMATCH", None),
    ('{"by":{"x":1}}', "TYPE_MISMATCH", None),
    ('{"title":[]}', "TYPE_MISMATCH", None),
    ('{"by":"a","k":1}', "UNKNOWN_FIELD", None),
    ('{"BY":"a"}', "UNKNOWN_FIELD", None),
    ('{"score":"abc","k":1}', "UNKNOWN_FIELD", None),
    ('{"by":"a"', "MALFORMED_JSON", None),
    ("{'by':'a'}", "MALFORMED_JSON", None),
    ('{"by":"a",}', "MALFORMED_JSON", None),
    ('{"score":1,"score":2}', "MALFORMED_JSON", None),
    ("tru", "MALFORMED_JSON", None),
    ("-", "MALFORMED_JSON", None),
    ("free text", "MALFORMED_JSON", None),
    ('[{"by":"a"}]', "NOT_AN_OBJECT", None),
    ("42", "NOT_AN_OBJECT", None),
    ("123-45", "NOT_AN_OBJECT", None),
    ("nulls", "NOT_AN_OBJECT", None),
    ("null", "NOT_AN_OBJECT", None),
    ('"just a string" tail', "NOT_AN_OBJECT", None),
    ("", "EMPTY_PAYLOAD", None),
    (" \t\r\n", "EMPTY_PAYLOAD", None),
    (None, "EMPTY_PAYLOAD", None),
]


def _run(spark, rows):
    df = spark.createDataFrame(rows, "payload binary")
    out = classify(df).select("_decode.error_class", "_decode.error_field", "_decode.value.by",
                              "_decode.value.score", "_decode.value.title")
    return out.collect()


def test_decode_cases(spark):
    rows = [(None if p is None else p.encode("utf-8"),) for p, _, _ in CASES]
    got = _run(spark, rows)
    for (payload, cls, values), row in zip(CASES, got):
        assert row.error_class == cls, payload
        if values is not None:
            assert (row.by, row.score, row.title) == values, payload
        assert brute.decode(None if payload is None else payload.encode())[0] == cls, payload


def test_invalid_utf8_and_utf16(spark):
    # Made-up corrupted payloads: a stray 0xFF byte and a UTF-16 body.
    bad = [(b'{"by":"\xff"}',), ('{"by":"a"}'.encode("utf-16"),)]
    assert [r.error_class for r in _run(spark, bad)] == ["INVALID_ENCODING"] * 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcome_matches_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = ingest.decode_outcome(spark, path).groupBy("error_class").count().collect()
    got = {r.error_class: r["count"] for r in got}
    payloads = pq.read_table(f"{path}/broker_messages.parquet", columns=["payload"]).column(0)
    want = collections.Counter(brute.decode(p)[0] for p in payloads.to_pylist())
    assert got == dict(want)


def test_decoded_values_match_brute_force(spark, odd):
    df = ingest.classified_messages(spark, odd).select(
        "payload", "_decode.error_class", "_decode.error_field", "_decode.value.*")
    for row in df.collect():
        cls, field, values = brute.decode(row.payload)
        assert (row.error_class, row.error_field) == (cls, field)
        if cls is None:
            assert (row.by, row.score, row.title) == (values["by"], values["score"], values["title"])
