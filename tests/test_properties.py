"""Properties of the rule on random inputs, against the sequential replay."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linger.operators.dwell import dwell_trace
from linger.operators.extent import key_batch_extent

from .sequential_model import replay

T0 = 1700000040
KEYS = [("ag1", "m1"), ("ag1", "m2"), ("ag2", "m1"), (None, "m1"), ("ag1", None)]

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(KEYS),
        st.integers(min_value=0, max_value=40),
        st.one_of(st.integers(min_value=-3000, max_value=6000), st.just(-T0)),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_rule_equals_replay_and_ignores_order_and_copies(spark, rows):
    data = [(k[0], k[1], b, T0 + 120 * (b + 1), T0 + s) for k, b, s in rows]
    schema = "asset_group_id string, client_mac string, batch_id long, batch_time long, timestamp long"
    expected, _ = replay(((a, m), b, bt, ts) for a, m, b, bt, ts in data)
    shuffled = list(reversed(data)) + data[: len(data) // 2]
    trace = dwell_trace(key_batch_extent(spark.createDataFrame(shuffled, schema))).collect()
    got = {((r.asset_group_id, r.client_mac), r.batch_id): (r.min_ts, r.max_ts, r.prev, r.increment) for r in trace}
    assert got == expected
    for r in trace:
        assert r.increment >= 0
        if r.branch != "overlap":
            assert r.increment <= 1800
