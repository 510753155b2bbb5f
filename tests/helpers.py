import datetime as dt
import math

import pandas as pd


def norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo is not None else v
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str, bytes)):
        return v.item()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()),
                  key=repr)


def pandas_rows(pdf, cols):
    return sorted((tuple(norm(v) for v in row) for row in pdf[cols].itertuples(index=False)),
                  key=repr)


def assert_same(df, pdf, cols=None):
    cols = cols or df.columns
    got = spark_rows(df, cols)
    want = pandas_rows(pdf, cols)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
