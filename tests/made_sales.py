"""Small sales feeds made up for the tests."""

import datetime as dt

FEED_SCHEMA = "date date, store int, item int, sales int, file_name string, loaded_at timestamp_ntz"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def daily_rows(store, item, first, days, units, skip=(), loaded_at=dt.datetime(2018, 1, 1)):
    """One feed row for each day from ``first`` on; ``units`` gives the sales of a date."""
    dates = [day(first) + dt.timedelta(days=n) for n in range(days)]
    return [(d, store, item, units(d), f"feed/store_{store}", loaded_at) for d in dates if d not in skip]


def weekly_pattern(level, swing=0):
    """Sales that repeat every week around ``level``."""
    return lambda d: level + swing * (d.weekday() - 3)


def feed(spark, *series):
    """A feed of all rows of the given series, in no useful order."""
    rows = [row for one in series for row in one]
    return spark.createDataFrame(rows[::2] + rows[1::2][::-1], FEED_SCHEMA).repartition(3)
