"""The temperature forecaster: split by time, and better than repeating a reading."""

from tidemark.plans import climate


def test_forecasts_of_the_latest_months(spark, small):
    rows = climate.temperature_forecast_model(spark, small).collect()
    table = [(r.dt, r) for r in climate.temperatures(spark, small).collect()]
    months = sorted({dt for dt, _ in table})
    first = months[len(months) // 2 + len(months) // 4]
    assert min(r.target_dt.isoformat() for r in rows) == first and max(r.target_dt.isoformat() for r in rows) == months[-1]
    reading = {(r.city, r.country, r.latitude, r.longitude, dt): r.average_temperature for dt, r in table}
    series = lambda r: (r.city, r.country, r.latitude, r.longitude)
    assert all(reading[*series(r), r.target_dt.isoformat()] == r.target for r in rows)
    year_before = lambda r: reading[*series(r), r.target_dt.replace(year=r.target_dt.year - 1).isoformat()]
    missed = lambda guess: sum(abs(guess(r) - r.target) for r in rows)
    own = missed(lambda r: r.predicted)
    assert own <= 0.9 * missed(lambda r: r.naive) and own <= 0.9 * missed(year_before)


def test_an_odd_number_of_months(spark, tmp_path):
    rows = [(f"{1950 + i // 12}-{i % 12 + 1:02}-01", float(i % 12), None, "A", "B", "1.0N", "2.0E") for i in range(87)]
    spark.createDataFrame(rows, "dt string, average_temperature double, average_temperature_uncertainty double, city string,"
                          " country string, latitude string, longitude string").write.parquet(f"{tmp_path}/temperatures.parquet")
    found = [r.target_dt.isoformat() for r in climate.temperature_forecast_model(spark, str(tmp_path)).collect()]
    assert sorted(found) == [dt for dt, *_ in rows[87 // 2 + 87 // 4:]]
