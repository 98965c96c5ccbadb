"""Panel and series jobs against NumPy and pandas on the same rows."""

import numpy as np
import pandas as pd
import pytest

from tidemark.plans import channels, climate


def test_granger_matches_numpy(spark, medium):
    weekly = channels.weekly_channel_spend(spark, medium).toPandas().sort_values("week")
    x, y = weekly["x"].to_numpy(), weekly["y"].to_numpy()
    got = {r["lag"]: r for r in channels.weekly_channel_granger(spark, medium).collect()}
    for lag in range(1, 6):
        rows = range(lag, len(y))
        Y = y[lag:]
        R = np.column_stack([np.ones(len(Y))] + [y[lag - i:len(y) - i] for i in range(1, lag + 1)])
        U = np.column_stack([R] + [x[lag - i:len(x) - i] for i in range(1, lag + 1)])
        ssr_r = np.sum((Y - R @ np.linalg.lstsq(R, Y, rcond=None)[0]) ** 2)
        ssr_u = np.sum((Y - U @ np.linalg.lstsq(U, Y, rcond=None)[0]) ** 2)
        n = len(rows)
        f = ((ssr_r - ssr_u) / lag) / (ssr_u / (n - 2 * lag - 1))
        assert got[lag]["n"] == n and np.isclose(got[lag]["f_value"], f, rtol=1e-6)


@pytest.fixture(scope="module")
def temps(spark, small):
    t = climate.temperatures(spark, small).toPandas()
    t["dt"] = pd.to_datetime(t["dt"]).dt.date
    return t.sort_values(climate.SERIES + ["dt"])


def test_interpolation_matches_pandas(spark, small, temps):
    got = climate.temperature_interpolation(spark, small).toPandas().set_index(climate.SERIES + ["dt"])
    for _, g in temps.groupby(climate.SERIES):
        s = g["average_temperature"].reset_index(drop=True)
        want = s.interpolate(method="linear", limit_area=None).where(s.ffill().notna())
        key = [tuple(r) for r in g[climate.SERIES + ["dt"]].itertuples(index=False)]
        have = got.loc[key, "filled_temperature"].to_numpy()
        assert np.allclose(have.astype(float), want.to_numpy(float), equal_nan=True)


def test_forecast_windows_match_pandas(spark, small, temps):
    got = {(*r[:4], r["start_dt"]): r for r in climate.temperature_forecast_windows(spark, small).collect()}
    want = 0
    for key, g in temps.groupby(climate.SERIES):
        v = g["average_temperature"].to_numpy()
        d = g["dt"].to_numpy()
        for i in range(len(v) - 12):
            win, tgt = v[i:i + 12], v[i + 12]
            if np.isnan(win).any() or np.isnan(tgt):
                continue
            want += 1
            r = got[(*key, d[i])]
            assert np.allclose(r["inputs"], win) and np.isclose(r["target"], tgt)
    assert want == len(got)


def test_thank_you_prompts_format(spark, small):
    got = {r["user_id"]: r["prompt"] for r in channels.subscriber_thank_you_prompts(spark, small).collect()}
    subs = spark.read.parquet(f"{small}/subscribers.parquet").toPandas()
    buys = spark.read.parquet(f"{small}/shop_purchases.parquet").toPandas()
    from decimal import Decimal, ROUND_HALF_UP
    buys["amt"] = buys["purchase_amount"].map(lambda v: Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_UP))
    for _, s in subs.dropna(subset=["email"]).iterrows():
        mine = buys[buys["user_id"] == s["user_id"]]
        if mine.empty:
            assert s["user_id"] not in got
            continue
        online = sum(mine.loc[mine["channel"] == "web", "amt"], Decimal("0.00"))
        store = sum(mine.loc[mine["channel"] == "store", "amt"], Decimal("0.00"))
        want = (f"Write a short thank-you note to the reader at {s['email'].strip().lower()}. They made {len(mine)} "
                f"purchases worth {online + store:.2f} ({online:.2f} online, {store:.2f} in store). "
                f"Mention the newsletter.")
        assert got[s["user_id"]] == want
