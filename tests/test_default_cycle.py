"""The cycle asked for when the day or hour is left out."""

from datetime import datetime

import pytest

from deluge.operators.forecast import default_cycle


@pytest.mark.parametrize("rng,now,date,hour,want", [
    ("short", datetime(2020, 1, 2, 10, 30), None, None, ("2020-01-02", 9)),
    ("short_range", datetime(2020, 1, 2, 10, 50), None, None, ("2020-01-02", 10)),
    ("short", datetime(2020, 1, 2, 0, 10), None, None, ("2020-01-02", 0)),
    ("medium", datetime(2020, 1, 2, 10, 30), None, None, ("2020-01-02", 9)),
    ("long_range", datetime(2020, 1, 2, 23, 59), None, None, ("2020-01-02", 18)),
    ("medium", datetime(2020, 1, 2, 10, 30), "2016-10-09", None, ("2016-10-09", 9)),
    ("long", datetime(2020, 1, 2, 10, 30), "2016-10-09", 23, ("2016-10-09", 18)),
    ("short", datetime(2020, 1, 2, 10, 30), None, 30, ("2020-01-02", 23)),
])
def test_default_cycle(rng, now, date, hour, want):
    assert default_cycle(rng, date, hour, now) == want


def test_default_cycle_rejects_unknown_range():
    with pytest.raises(ValueError):
        default_cycle("weekly")


def test_snapshots_without_day_or_hour_follow_the_clock(spark, small):
    from deluge.plans import forecasts
    explicit = forecasts.forecast_snapshots(spark, small, date="2016-10-09", hour=20, write=False)
    clock = forecasts.forecast_snapshots(spark, small, date=None, hour=None, now=datetime(2016, 10, 9, 20, 50),
                                         write=False)
    assert sorted(map(tuple, clock.collect())) == sorted(map(tuple, explicit.collect()))
