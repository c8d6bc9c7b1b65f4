"""Generated inputs: the envelope codec and the frame checks against plain-Python expectations."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from tradestream.sources.avro import decode_envelope_bytes, encode_envelope_value

text = st.text(max_size=6)
trade = st.fixed_dictionaries(
    {
        "c": st.none() | st.lists(st.none() | text, max_size=4),
        "p": st.floats(allow_nan=False, allow_infinity=False, width=64),
        "s": text,
        "t": st.integers(-(2**63), 2**63 - 1),
        "v": st.floats(allow_nan=False, allow_infinity=False, width=64),
    }
)


@settings(max_examples=300, deadline=None)
@given(data=st.lists(trade, max_size=5), type_=text)
def test_envelopes_round_trip(data, type_):
    raw = encode_envelope_value(data, type_)
    assert decode_envelope_bytes(raw) == {"ok": True, "data": data, "type": type_}
    assert decode_envelope_bytes(raw + b"\x00")["ok"] is False
    for cut in range(len(raw)):
        assert decode_envelope_bytes(raw[:cut])["ok"] is False


@settings(max_examples=300, deadline=None)
@given(raw=st.binary(max_size=64))
def test_arbitrary_bytes_never_raise(raw):
    out = decode_envelope_bytes(raw)
    assert set(out) == {"ok", "data", "type"}
    if out["ok"]:
        assert encode_envelope_value(out["data"], out["type"]) is not None


json_scalar = st.none() | st.booleans() | st.integers(-(10**15), 10**15) | st.floats(allow_nan=False, allow_infinity=False) | text
json_value = st.recursive(json_scalar, lambda inner: st.lists(inner, max_size=3) | st.dictionaries(text, inner, max_size=3), max_leaves=6)
trade_like = st.fixed_dictionaries(
    {},
    optional={
        "c": st.none() | st.lists(st.none() | text | st.integers(), max_size=3) | json_value,
        "p": st.integers(-1000, 1000) | st.floats(-1e6, 1e6) | text | st.none(),
        "s": text | st.integers(0, 99) | st.none(),
        "t": st.integers(0, 2**40) | st.floats(0, 1e12) | text,
        "v": st.integers(0, 1000) | st.floats(0, 1e6) | st.booleans(),
        "x": json_value,
    },
)
frame_like = st.fixed_dictionaries(
    {},
    optional={
        "data": st.lists(trade_like | json_scalar, max_size=4) | json_value,
        "type": text | json_scalar,
        "extra": json_value,
    },
)
