"""Property test: the Spark decode agrees with the brute-force decoder on random payloads."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ingestkit.operators.deadletter import classify
from tests import brute

# Made-up payload material: field names near the schema, and values of every JSON type.
KEYS = st.sampled_from(["by", "score", "title", "BY", "Score", "url", "", "by "])
INTS = st.one_of(st.integers(-5, 5), st.integers(-(2 ** 40), 2 ** 40),
                 st.sampled_from([2 ** 31 - 1, 2 ** 31, -(2 ** 31), -(2 ** 31) - 1]))
TEXT = st.one_of(st.text(max_size=12), st.sampled_from(["", "null", "12", "-7", "+3", "1.5", " 4",
                                                        "007", "9" * 12, "é😀"]))
SCALAR = st.one_of(st.none(), st.booleans(), INTS, TEXT,
                   st.decimals(-1000, 1000, places=2, allow_nan=False).map(float))
VALUE = st.recursive(SCALAR, lambda inner: st.one_of(st.lists(inner, max_size=2),
                                                     st.dictionaries(KEYS, inner, max_size=2)),
                     max_leaves=4)
OBJECT = st.dictionaries(KEYS, VALUE, max_size=4)


@st.composite
def payloads(draw):
    kind = draw(st.sampled_from(["object", "object", "object", "value", "text"]))
    if kind == "text":
        return draw(st.text(max_size=20)).encode("utf-8")
    doc = draw(OBJECT) if kind == "object" else draw(VALUE)
    text = json.dumps(doc, ensure_ascii=draw(st.booleans()),
                      indent=draw(st.sampled_from([None, 2])))
    text = draw(st.sampled_from(["", " ", "\n\t"])) + text
    cut = draw(st.sampled_from(["none", "none", "tail", "truncate"]))
    if cut == "tail":
        text += draw(st.sampled_from([" x", "}", ",", "-45", "  "]))
    elif cut == "truncate" and len(text) > 2:
        text = text[: draw(st.integers(1, len(text) - 1))]
    return text.encode("utf-8")


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payloads(), min_size=40, max_size=80))
def test_decode_agrees_with_brute_force(spark, batch):
    df = spark.createDataFrame([(p,) for p in batch], "payload binary")
    got = classify(df).select("payload", "_decode.error_class", "_decode.error_field",
                              "_decode.value.by", "_decode.value.score",
                              "_decode.value.title").collect()
    for row in got:
        cls, field, values = brute.decode(row.payload)
        assert (row.error_class, row.error_field) == (cls, field), row.payload
        if cls is None:
            assert (row.by, row.score, row.title) == (
                values["by"], values["score"], values["title"]), row.payload
