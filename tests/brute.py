"""Brute-force Python versions of the jobs, used to check the Spark plans.

They follow the documented rules one row at a time with the standard library,
independently of the Spark expressions under test.
"""

import base64
import json
import math
import re

SPACE = b" \t\r\n"
DIGITS = re.compile(r"[+-]?[0-9]+\Z")


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise ValueError("repeated key")
    return dict(pairs)


class _Int(int):
    """A number that remembers how it was written."""

    def __new__(cls, text):
        self = super().__new__(cls, text)
        self.text = text
        return self


class _Float(float):
    """As above, with a fraction or an exponent."""

    def __new__(cls, text):
        self = super().__new__(cls, text)
        self.text = text
        return self


def _no_constants(name):
    raise ValueError(f"{name} isn't JSON")


_DECODER = json.JSONDecoder(object_pairs_hook=_no_repeats, parse_int=_Int, parse_float=_Float,
                            parse_constant=_no_constants)
NEWS = (("by", "str"), ("score", 32), ("title", "str"))


def _first_value(text):
    """The first complete JSON value of ``text`` after white space; the rest is ignored."""
    return _DECODER.raw_decode(text.lstrip(" \t\r\n"))[0]


def _as_int(v, bits):
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        raise ValueError
    if isinstance(v, str):
        if v in ("", "null"):
            return None
        if not DIGITS.match(v):
            raise ValueError
        n = int(v)
    elif isinstance(v, float):
        if math.isinf(v) or math.isnan(v):
            raise ValueError
        n = int(v)
    else:
        n = int(v)
    if not -(2 ** (bits - 1)) <= n < 2 ** (bits - 1):
        raise ValueError
    return n


def _as_str(v):
    if isinstance(v, (dict, list)):
        raise ValueError
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else v.text


def decode(payload, fields=NEWS, is_text=False):
    """Return (error_class, field, values) for one payload."""
    if payload is None:
        return "EMPTY_PAYLOAD", None, None
    raw = payload.encode("utf-8") if is_text else bytes(payload)
    if raw.strip(SPACE) == b"":
        return "EMPTY_PAYLOAD", None, None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "INVALID_ENCODING", None, None
    try:
        obj = _first_value(text)
    except ValueError:
        return "MALFORMED_JSON", None, None
    if not isinstance(obj, dict):
        return "NOT_AN_OBJECT", None, None
    names = [f for f, _ in fields]
    for k in obj:
        if k not in names:
            return "UNKNOWN_FIELD", k, None
    values = {}
    for name, kind in fields:
        v = obj.get(name)
        if v is None:
            values[name] = None
            continue
        try:
            values[name] = _as_str(v) if kind == "str" else _as_int(v, kind)
        except ValueError:
            return "TYPE_MISMATCH", name, None
    return None, None, values


MESSAGES = {
    "EMPTY_PAYLOAD": "payload is empty",
    "INVALID_ENCODING": "payload is not UTF-8",
    "MALFORMED_JSON": "payload is not valid JSON",
    "NOT_AN_OBJECT": "payload is not a JSON object",
    "UNKNOWN_FIELD": "unknown field: ",
    "TYPE_MISMATCH": "bad value for field: ",
}


def dead_letter(payload):
    cls, field, _ = decode(payload)
    if cls is None:
        return None
    msg = MESSAGES[cls] + (field or "")
    stack = "\ndecode\n" + cls + ("\n$." + field if field else "")
    b64 = None if payload is None else base64.b64encode(bytes(payload)).decode()
    return cls, msg, stack, b64


FEED = (("id", 64), ("score", 32))


def load_messages(folder):
    """broker_messages as pandas, with the brute-force decode of every payload."""
    import pyarrow.parquet as pq

    df = pq.read_table(f"{folder}/broker_messages.parquet").to_pandas()
    out = [decode(p) for p in df["payload"]]
    df["error_class"] = [o[0] for o in out]
    df["error_field"] = [o[1] for o in out]
    for name in ("by", "score", "title"):
        df[name] = [o[2][name] if o[2] else None for o in out]
    return df


def micros(ts):
    """Epoch microseconds of a pandas/py timestamp column (naive or UTC)."""
    import pandas as pd

    s = pd.to_datetime(ts, utc=True)
    return (s - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(microseconds=1)


def bucket(ts, seconds):
    import pandas as pd

    m = micros(ts)
    span = seconds * 1_000_000
    return pd.to_datetime(m - m % span, unit="us")


def utc_date(ts):
    import pandas as pd

    return pd.to_datetime(ts, utc=True).dt.tz_localize(None).dt.date
