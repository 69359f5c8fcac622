"""UTF-8 repair agrees with Python's decoder on random bytes, biased toward broken sequences."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.functions import decode_utf8, is_valid_utf8

# Pieces of valid and broken UTF-8: lead bytes without continuations, stray
# continuations, overlong forms, surrogates, values past U+10FFFF, FE and FF.
PIECES = st.sampled_from(
    [b"a", b" ", b"\n", b"\xc3\xa9", b"\xe6\x97\xa5", b"\xf0\x9f\x98\x80", b"\x80", b"\xbf",
     b"\xc0\xaf", b"\xe0\x80\xaf", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"\xe2\x82", b"\xf0\x9f",
     b"\xfe", b"\xff", b"\x00", b"\xef\xbf\xbd"]
)
VALUES = st.lists(st.lists(PIECES, max_size=12).map(b"".join) | st.binary(max_size=24), min_size=1, max_size=60)


@settings(max_examples=5, deadline=None)
@given(VALUES)
def test_decode_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, b binary")
    rows = df.select("i", decode_utf8("b").alias("s"), is_valid_utf8("b").alias("ok")).collect()
    for r in rows:
        v = values[r["i"]]
        assert r["s"] == v.decode("utf-8", "replace")
        try:
            v.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert r["ok"] == valid
