"""Property test: decode and contract checks agree with the model on generated payloads."""

from __future__ import annotations

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import model
from ticklake.operators import contract, ingest
from ticklake.schemas import MESSAGE_SCHEMA

# Values of every JSON kind, including the odd ones a feed produces.
scalars = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=True, allow_infinity=True),
    st.sampled_from(["", " 12 ", "1_000", "1.5", "NaN", "Infinity", "-Infinity", "inf", "lots",
                     "2500", "1e3", "it's", 'say "hi"', "AAPL", "2026-03-02T00:00:00Z"]),
    st.text(max_size=8),
)
values = st.one_of(scalars, st.lists(scalars, max_size=2), st.dictionaries(st.text(max_size=3), scalars, max_size=2))
field_names = st.sampled_from(model.FIELDS + ["Symbol", "venue_code", "trace"])
payloads = st.dictionaries(field_names, values, max_size=14)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payloads, min_size=50, max_size=120))
def test_generated_payloads(spark, batch):
    t0 = dt.datetime(2026, 3, 2)
    # Payloads generated for the test, encoded as a producer would (NaN allowed).
    rows = [(None, bytearray(json.dumps(p).encode()), "t", 0, i, t0 + dt.timedelta(seconds=i))
            for i, p in enumerate(batch)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got_decoded = {r.offset: r for r in ingest.decode_messages(df).collect()}
    checked = contract.with_checked_values(contract.with_raw_payload(df))
    got_errors = {r.offset: list(r.errors) for r in checked.select("offset", contract.contract_errors().alias("errors")).collect()}
    for (_, value, _, _, offset, ts) in rows:
        msg = {"value": bytes(value), "timestamp": ts.replace(tzinfo=dt.timezone.utc), "partition": 0, "offset": offset}
        exp = model.decode(msg)
        got = got_decoded[offset]
        p = json.loads(bytes(value))
        for f in model.FIELDS:
            if f in ("price", "bid", "ask", "market_cap_billions") and isinstance(p.get(f), str) and p[f] in ("NaN", "Infinity", "-Infinity"):
                continue
            if f in model.STRING_FIELDS and p.get(f) is not None and not isinstance(p.get(f), str):
                continue
            assert _same(got[f], exp[f]), (f, p.get(f), got[f], exp[f])
        exp_errors = model.contract_errors(bytes(value))
        shown_exactly = all(isinstance(p.get(k), (str, int, float, bool, type(None))) and
                            (not isinstance(p.get(k), str) or p[k].isprintable()) for k in ("price", "volume"))
        if shown_exactly:
            assert got_errors[offset] == exp_errors, (p, got_errors[offset], exp_errors)
        else:
            # Objects, arrays and non-printable characters are shown in their JSON or raw
            # form rather than as escaped literals; the errors themselves still agree.
            prefix = lambda errs: [e.split(", got: ")[0] for e in errs]
            assert prefix(got_errors[offset]) == prefix(exp_errors)
