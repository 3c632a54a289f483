"""Properties that must hold for any input and any partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.operators import grouping

SETTINGS = dict(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 50), st.text(max_size=3)),
                         max_size=40)


@settings(**SETTINGS)
@given(rows_strategy, st.integers(1, 7))
def test_keep_first_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, pos int, v string")
    once = sorted(map(tuple, grouping.keep_first(df, ["k"], ["pos", "v"]).collect()), key=repr)
    again = sorted(map(tuple, grouping.keep_first(df.repartition(parts), ["k"], ["pos", "v"]).collect()), key=repr)
    expected = {}
    for k, pos, v in sorted(rows, key=lambda r: (r[1], r[2])):
        expected.setdefault(k, (k, pos, v))
    assert once == again == sorted(expected.values(), key=repr)
