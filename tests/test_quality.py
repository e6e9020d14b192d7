import pytest

from tests.compare import assert_matches_sql
from tests.conftest import folder
from tidecast.operators import quality as Q
from tidecast.sources.tables import read_table


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "fn,sql",
    [
        (Q.sales_quality_report, Q.SALES_QUALITY_REPORT_SQL),
        (Q.quarantine_bad_sales_rows, Q.QUARANTINED_SALES_ROWS_SQL),
        (Q.dedupe_sales_rows, Q.DISTINCT_SALES_ROWS_SQL),
        (Q.late_arrivals, Q.ROWS_LOADED_OVER_14_DAYS_LATE_SQL),
        (Q.file_load_summary, Q.FILE_LOAD_SUMMARY_SQL),
        (Q.series_coverage, Q.SERIES_COVERAGE_SQL),
        (Q.series_gaps, Q.SERIES_GAPS_SQL),
        (Q.degenerate_series, Q.DEGENERATE_SERIES_SQL),
    ],
)
def test_matches_sql_statement(spark, name, fn, sql):
    df = fn(read_table(spark, folder(name), "daily_sales"))
    assert_matches_sql(df, folder(name), sql)


def test_gaps_sum_to_missing_days(spark):
    s = read_table(spark, folder("odd"), "daily_sales")
    cov = {(r.store, r.item): r.days_missing for r in Q.series_coverage(s).collect()}
    gaps = {}
    for r in Q.series_gaps(s).collect():
        gaps[(r.store, r.item)] = gaps.get((r.store, r.item), 0) + r.gap_days
    assert all(gaps.get(k, 0) == v for k, v in cov.items())


def test_empty_feed_report_is_zero(spark):
    s = read_table(spark, folder("sf0.001"), "daily_sales").limit(0)
    r = Q.sales_quality_report(s).collect()
    assert [tuple(x) for x in r] == [(0, 0, 0, 0, 0, 0, 0, 0)]


def test_quarantine_round_trip(spark, tmp_path):
    s = read_table(spark, folder("odd"), "daily_sales")
    q = Q.quarantine_bad_sales_rows(s)
    Q.write_quarantine(q, str(tmp_path / "q"))
    back = spark.read.parquet(str(tmp_path / "q"))
    assert back.count() == q.count()
    assert set(r.reason for r in back.select("reason").distinct().collect()) <= {
        "null_date", "null_store", "null_item", "null_sales", "negative_sales"}


def test_a_clean_feed_has_an_empty_quarantine(spark, tmp_path):
    from tidecast import jobs

    clean = spark.read.parquet(folder("sf0.001") + "/daily_sales.parquet").where(
        "date is not null and store is not null and item is not null and sales >= 0"
    ).limit(50)
    clean.write.parquet(str(tmp_path / "daily_sales.parquet"))
    assert jobs.quarantine_bad_sales_rows(spark, str(tmp_path)).count() == 0
