"""Sites of distribution centres against known best places and a plain search."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import sites
from marketlens.sources.tables import load_marketplace
from tests.conftest import data_dir


def mean_km(places, found):
    """Mean haversine distance to the nearest site, worked out apart from the library."""
    a, b = np.radians(places[:, None, :2]), np.radians(np.asarray(found)[None, :, :2])
    h = np.sin((a - b)[..., 0] / 2) ** 2 + np.cos(a[..., 0]) * np.cos(b[..., 0]) * np.sin((a - b)[..., 1] / 2) ** 2
    return np.average((2 * 6371 * np.arcsin(np.sqrt(h))).min(axis=1), weights=places[:, 2])


@pytest.mark.parametrize("k", [1, 2, 3])
def test_no_choice_of_places_is_better(k):
    rng = np.random.default_rng(k)
    places = np.column_stack([rng.uniform(-30, 0, 25), rng.uniform(-60, -35, 25), rng.integers(1, 50, 25)])
    best = min(mean_km(places, places[list(some)]) for some in itertools.combinations(range(25), k))
    assert mean_km(places, sites.best_sites(places, k)) <= best * 1.0001


def test_a_site_may_lie_between_its_places():
    # Three equal places around the north pole: it is nearer to all than any of them.
    places = np.array([[89.0, lng, 1.0] for lng in (0, 120, -120)])
    assert mean_km(places, sites.best_sites(places, 1)) == pytest.approx(6371 * np.pi / 180, rel=1e-3)


def test_a_sample_leads_to_sites_as_good_as_all_places(spark):
    rng = np.random.default_rng(4)
    towns = np.column_stack([rng.uniform(-30, 0, 8), rng.uniform(-60, -35, 8)])
    at = towns[rng.choice(8, 6000, p=np.array([60, 20, 10, 4, 2, 2, 1, 1]) / 100)] + rng.normal(0, 0.3, (6000, 2))
    places = np.column_stack([at, rng.integers(1, 9, 6000)])
    rows = spark.createDataFrame(places.tolist(), "lat double, lng double, orders double")
    sample = sites.weighted_sample(rows, 1000)
    assert 500 < len(sample) < 1300
    assert mean_km(places, sites.best_sites(sample, 5)) <= 1.03 * mean_km(places, sites.best_sites(places, 5))


def test_every_placed_order_is_served_by_the_nearest_site(spark):
    m = load_marketplace(spark, data_dir("odd"))
    found = sites.distribution_centre_sites(spark, m).collect()
    places = np.array(sites.order_places(m).collect(), float)
    assert [r["site"] for r in sorted(found)] == [1, 2, 3, 4, 5]
    assert sum(r["orders"] for r in found) == places[:, 2].sum() > 0
    total = sum(r["orders"] * (r["mean_km"] or 0) for r in found)
    assert total / places[:, 2].sum() == pytest.approx(mean_km(places, [(r["lat"], r["lng"]) for r in found]), rel=1e-6)
    empty = m.replace(order_headers=m.order_headers.where(F.lit(False)))
    assert sites.distribution_centre_sites(spark, empty).collect() == []
