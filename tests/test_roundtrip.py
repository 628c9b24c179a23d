"""Property test: encoding an observation as a message and parsing it back gives the same values."""

import math
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from isobar.operators.messages import parse_observations
from isobar.operators.responses import encode_messages

records = st.lists(st.tuples(
    st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64)),
    st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64)),
    st.one_of(st.none(), st.integers(-2 ** 31, 2 ** 31 - 1)),
    st.one_of(st.none(), st.integers(0, 1)),
    st.one_of(st.none(), st.text(max_size=20)),
), min_size=1, max_size=30)


def _value(v):
    # numeric equality (so -0.0 equals 0.0); NaN equals NaN
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


@settings(max_examples=10, deadline=None)
@given(records)
def test_encode_then_parse_is_identity(spark, rows):
    df = spark.createDataFrame(rows, "timestamp double, temperature double, weathercode int, is_day int, raw_time string")
    back = parse_observations(encode_messages(df, key_col=None)).collect()
    assert Counter(tuple(_value(v) for v in r) for r in back) == Counter(tuple(_value(v) for v in r) for r in rows)
