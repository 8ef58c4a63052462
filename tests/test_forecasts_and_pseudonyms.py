"""City forecasts against held-out days, and the shareable log against plain Python and SQL."""

import hmac
from datetime import date, timedelta

import duckdb
import pytest

from log_samples import data_dir, make_log
from shipflow.operators import forecasts, pseudonyms
from shipflow.plans import jobs
from shipflow.sources.tables import shipment_log

#: Made up for these tests.
SECRET = b"only for these tests"


def test_forecast_beats_the_repeated_week(spark):
    volumes = forecasts.daily_volumes(shipment_log(spark, data_dir("sf0.01"))).persist()
    first, last = date(2017, 12, 1), date(2017, 12, 31)
    expected = jobs.forecast_city_volume(spark, data_dir("sf0.01"), first, last)
    cities = volumes.filter(volumes.ship_date < first).select("area_city").distinct().count()
    assert expected.count() == expected.distinct().count() == 31 * cities
    assert expected.filter("expected is null or expected < 0").count() == 0
    error = forecasts.forecast_error(expected, volumes, first).first()
    assert error.error <= 0.8 * error.repeated_week_error


def test_forecast_of_a_steady_city(spark):
    """Two shipments on weekdays and none on weekends; the last days do not count."""
    start = date(2017, 7, 3)
    days = [start + timedelta(d) for d in range(70)]
    rows = [{"src_area_city": c, "ship_timestamp": f"{d} 10:00:00"} for c in ("A", None) for d in days if d.weekday() < 5 for _ in "ab"]
    volumes = forecasts.daily_volumes(make_log(spark, rows + rows[-10:]))
    found = forecasts.forecast(forecasts.learn_volumes(volumes, days[56]), days[56], days[69]).collect()
    assert {(r.area_city, r.ship_date): round(r.expected, 6) for r in found} == {
        (c, d): 2.0 * (d.weekday() < 5) for c in ("A", "") for d in days[56:]}


def test_forecast_from_one_day_or_none(spark):
    volumes = forecasts.daily_volumes(make_log(spark, [{"ship_timestamp": "2017-07-03 10:00:00"}] * 3))
    found = forecasts.forecast(forecasts.learn_volumes(volumes, date(2017, 7, 4)), date(2017, 7, 4), date(2017, 7, 10)).collect()
    assert [round(r.expected, 6) for r in found] == [3.0] * 7
    assert forecasts.learn_volumes(volumes, date(2017, 7, 3)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shareable_log(spark, folder):
    log = shipment_log(spark, data_dir(folder))
    rows = jobs.shareable_log(spark, data_dir(folder), SECRET).collect()
    name = lambda i: hmac.new(SECRET, (i or "").encode(), "sha256").hexdigest()
    assert sorted((r.src_party, r.trg_party) for r in rows) == sorted((name(r.src_id), name(r.trg_id)) for r in log.collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW shipment_log AS FROM read_parquet('{data_dir(folder)}/shipment_log.parquet')")
    places = con.execute(pseudonyms.SHAREABLE_PLACES_SQL).fetchall()
    assert sorted((r.src_city, r.src_industry, r.trg_city, r.trg_industry) for r in rows) == sorted(places)


def test_secret_is_needed_and_stays_out_of_plans(spark):
    with pytest.raises(ValueError, match="16 bytes"):
        pseudonyms.secret_keys(spark, b"short")
    log = make_log(spark, [{"src_id": "a", "trg_id": "b"}])
    shared = pseudonyms.shareable_log(log, pseudonyms.secret_keys(spark, SECRET))
    plan = shared._jdf.queryExecution().toString()
    assert bytes(b ^ 0x36 for b in SECRET).hex().upper() not in plan.upper()
