"""Properties: results do not depend on partitioning; generated rides obey the rollup laws."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from hailcast import jobs
from hailcast.operators import demand, drivers, revenue, surge
from hailcast.operators.features import demand_series, feature_frame
from hailcast.schemas import RIDES_SCHEMA
from tests.conftest import rows, sf_dir


def test_results_ignore_partitioning(spark):
    rides = jobs.read_rides(spark, sf_dir("odd"))
    scattered = rides.repartition(13, "rider_id")
    for op in (demand.hourly_demand, revenue.revenue_trend, surge.surge_analysis_detail,
               lambda r: feature_frame(demand_series(demand.hourly_demand(r)))):
        assert rows(op(rides).collect()) == rows(op(scattered).collect())
    roster = jobs.read_drivers(spark, sf_dir("odd"))
    assert rows(drivers.driver_performance_all(roster, rides).collect()) == \
        rows(drivers.driver_performance_all(roster, scattered).collect())


ride = st.tuples(
    st.sampled_from(["Velmora", "velmora", "Sāketpur", "Port Halvern", " Port Halvern"]),
    st.integers(min_value=0, max_value=72 * 60 - 1),
    st.one_of(st.none(), st.integers(min_value=100, max_value=280)),
    st.integers(min_value=100, max_value=99999),
    st.sampled_from(["completed", "cancelled", "no_driver", "Completed"]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(ride, min_size=1, max_size=60))
def test_rollup_laws_on_generated_rides(spark, generated):
    start = dt.datetime(2026, 3, 1)
    data = [
        (i + 1, None, None, city, Decimal("1.000000"), Decimal("1.000000"), Decimal("1.000000"), Decimal("1.000000"),
         start + dt.timedelta(minutes=m), Decimal("1.00"), Decimal("46.00"),
         None if s is None else Decimal(s) / 100, Decimal(f) / 100, None, "Go", status, None, None)
        for i, (city, m, s, f, status) in enumerate(generated)
    ]
    rides = spark.createDataFrame(data, RIDES_SCHEMA)
    hourly = demand.hourly_demand(rides).collect()
    assert sum(r["ride_requests"] for r in hourly) == len(generated)
    assert all(r["completed_rides"] <= r["ride_requests"] for r in hourly)
    completed = sum(1 for g in generated if g[4] == "completed")
    assert sum(r["completed_rides"] for r in hourly) == completed
    revenue_total = sum((Decimal(g[3]) / 100 for g in generated if g[4] == "completed"), Decimal("0"))
    assert sum((r["revenue"] or Decimal("0")) for r in hourly) == revenue_total
    daily = demand.daily_demand(rides).collect()
    assert sum(r["total_requests"] for r in daily) == len(generated)
