"""Comparables against brute force, a planted superhost effect, and hand-worked survival."""

from __future__ import annotations

import itertools
import json
import math
import random

import numpy as np
import pytest

from staylens.operators import bundles, comparables, price_index

RAW = "id long, city string, room_type string, accommodates string, latitude string, longitude string, host_is_superhost string, number_of_reviews string"


def km(a, b):
    (la, lo), (lb, ln) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - ln) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_comparables_match_brute_force(spark):
    rng = random.Random(6)
    # Made-up listings: a crowded centre, one shared address, a few far away and some on both sides of the date line.
    place = lambda: rng.choice([
        (38 + rng.gauss(0, 0.004), -9 + rng.gauss(0, 0.004)), (38.001, -9.002), (38 + rng.uniform(-3, 3), -9 + rng.uniform(-3, 3)),
        (-17 + rng.gauss(0, 0.01), rng.choice([179.999, -179.999, 180.0])), (89.9, rng.uniform(-180, 180)),
    ])
    rows = {n: (rng.choice("ab"), rng.choice(["Private room", "Hotel room"]), rng.choice(["2", "4.0"]), *place(), rng.choice([50.0, 80.0, 99.0])) for n in range(700)}
    rows |= {700: ("c", "x", "2", 1.0, 1.0, 5.0), 701: ("d", "x", "2", 1.0, 1.0, 5.0), 702: ("d", "x", "2", 2.0, 2.0, 7.0)}
    raw = spark.createDataFrame([(n, c, r, g, str(y), str(x), "t", "0") for n, (c, r, g, y, x, _) in rows.items()] + [(703, "d", "x", "2", None, "1", "t", "0")], RAW)
    current = spark.createDataFrame([(n, r[-1]) for n, r in rows.items()] + [(703, 9.0), (704, 0.0)], "id long, price double")
    found = {r["id"]: r for r in comparables.comparable_listing_prices(raw.union(raw.limit(99)), current, 10).collect()}
    assert len(found) == 702 and 700 not in found
    for n, (*kind, y, x, price) in rows.items():
        near = sorted((km((y, x), r[3:5]), m) for m, r in rows.items() if m != n and list(r[:3]) == kind)[:10]
        if not near:
            continue
        row, prices = found[n], sorted(rows[m][-1] for _, m in near)
        assert (row["comparables"], row["farthest_km"]) == (len(near), pytest.approx(near[-1][0], abs=1e-6))
        if len({round(d, 6) for d, _ in near}) == len(near):
            assert row["median_price"] == prices[(len(prices) - 1) // 2]
            assert row["price_gap_pct"] == pytest.approx(100 * (price / row["median_price"] - 1))


def test_a_planted_superhost_effect_is_recovered_and_a_confounder_is_not(spark):
    rng = np.random.default_rng(2)
    guests = rng.choice([1, 2, 4, 8], 6000)
    is_super = rng.random(6000) < 1 / (1 + np.exp(2 - 1.5 * np.log(guests)))
    price = 40 * guests * np.where(is_super, 1.2, 1.0) * np.exp(rng.normal(0, 0.1, 6000))
    raw = spark.createDataFrame([(n, "a", "r", str(g), "0", "0", "ft"[int(s)], "3") for n, (g, s) in enumerate(zip(guests, is_super))] + [(-1, "b", "r", "1", "0", "0", "t", "3")], RAW)
    current = spark.createDataFrame([(n, float(p)) for n, p in enumerate(price)] + [(-1, 5.0)], "id long, price double")
    (row,) = comparables.superhost_price_effect(raw, current).collect()
    assert (row["superhost_listings"], row["other_listings"]) == (is_super.sum(), 6000 - is_super.sum())
    assert row["raw_ratio"] > 1.8 and abs(row["adjusted_ratio"] - 1.2) < 0.02
    # The same regression solved by Newton's method; city and room type are constant but for one listing.
    x = np.column_stack([np.append(np.ones(6000), 1), np.append(np.ones(6000), 0), np.append(np.zeros(6000), 1), np.ones(6001), np.append(np.log(guests), 0), np.full(6001, np.log(4))])
    y, beta, ridge = np.append(is_super, True).astype(float), np.zeros(6), np.diag([0, 1, 1, 1, 1, 1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ beta)
    weight = np.exp(x @ beta)[:6000] * ~is_super
    expected = np.exp(np.log(price[is_super]).mean() - (weight * np.log(price)).sum() / weight.sum())
    assert row["adjusted_ratio"] == pytest.approx(expected, rel=1e-6)
    assert comparables.superhost_price_effect(raw.limit(0), current).count() == 0


def test_price_index_recovers_planted_months_and_equals_least_squares(spark):
    rng = np.random.default_rng(4)
    # Made-up nights: dear listings are open in later months, and the last two months share no listing with the others.
    planted, nights = np.array([1.0, 1.1, 0.9, 1.3, 1.0, 1.2]), []
    for listing in range(60):
        months = rng.choice([4, 5], 1) if listing % 10 == 0 else np.flatnonzero(rng.random(4) < 0.3 + 0.01 * listing * np.arange(4) / 3)
        nights += [(listing, month, day, (30 + 5 * listing) * planted[month]) for month in months for day in range(1, rng.integers(2, 28))]
    noisy = [(*night[:3], night[3] * np.exp(rng.normal(0, 0.2))) for night in nights]
    for rows, exact in ((nights, True), (noisy, False)):
        days = spark.createDataFrame([("a", n, f"2025-{m + 1:02d}-{d:02d}", float(p), True) for n, m, d, p in rows] + [("a", 1, "2025-01-01", 9.0, False), (None, 1, "2025-01-01", 9.0, True)],
                                     "city string, listing_id long, day string, price double, available boolean")
        found = price_index.repeat_listing_price_index(days.withColumn("calendar_date", days.day.cast("date"))).orderBy("month").collect()
        assert [r["nights"] for r in found] == [sum(m == month for _, m, *_ in rows) for month in range(6)]
        assert [r["price_index"] for r in found[4:]] == [None, None]
        rows = [row for row in rows if row[1] < 4]
        x = np.zeros((len(rows), 64))
        for at, (listing, month, *_) in enumerate(rows):
            x[at, [listing, 60 + month]] = 1
        level = np.linalg.lstsq(x, np.log([row[3] for row in rows]), rcond=None)[0][60:]
        expected = 100 * planted[:4] if exact else 100 * np.exp(level - level[0])
        assert [r["price_index"] for r in found[:4]] == pytest.approx(list(expected), rel=1e-9)


def test_amenity_bundles_match_brute_force(spark):
    rng = random.Random(4)
    # Amenities made up for the test; some come together, and one name needs an escape.
    names = ["Wifi", "Pool", "Hot \u2013 tub", "wifi", "Desk", "Oven", "Crib"]
    homes = {n: {a for a in names if rng.random() < 0.4} | ({"Pool", "Desk", "Oven"} if n % 3 == 0 else set()) for n in range(100)}
    rows = [(n, json.dumps(sorted(has)[:3])) for n, has in homes.items()] + [(n, json.dumps(sorted(has)[2:] * 2)) for n, has in homes.items()]
    rows += [(200, None), (201, "[]"), (202, "not a list")]
    homes = [has for has in homes.values() if has]
    count = lambda wanted: sum(set(wanted) <= has for has in homes)
    expected = {}
    for size in range(2, 8):
        for bundle in itertools.combinations(sorted(names), size):
            if 100 * (n := count(bundle)) >= 12 * len(homes):
                for amenity in bundle:
                    others = tuple(a for a in bundle if a != amenity)
                    share = n / count(others)
                    expected[amenity, others] = (n, pytest.approx(share), pytest.approx(share / (count([amenity]) / len(homes))))
    found = bundles.amenity_bundles(spark.createDataFrame(rows, "id long, amenities string"), 12).collect()
    assert len(expected) > 50 and {(r["amenity"], tuple(r["others"])): tuple(r)[2:] for r in found} == expected
    assert len(found) == len(expected)
