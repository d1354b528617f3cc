"""Stage tables without a fixed output, checked by the invariants they promise."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import features as C
from quarry.operators import profile as D
from quarry.operators import stats as M
from quarry.plans import incidents as I
from quarry.plans import listing_features as L


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_clean_incidents(spark, root):
    raw = spark.read.parquet(f"{root}/incidents.parquet")
    out = I.clean_incidents(spark, root)
    sparse = {r.column_name for r in D.sparsest_columns(raw, I.SPARSE_K).collect()}
    redacted = {r.column_name for r in D.redacted_columns(raw, I.REDACTION_MARKER).collect()}
    assert not (set(out.columns) & (sparse | redacted))
    assert out.count() == out.select("report_id").distinct().count()
    assert out.count() == raw.filter(F.col("report_id").isNotNull()).select("report_id").distinct().count()
    if "incident_time" in out.columns:
        assert out.filter(F.col("incident_time").isNull()).count() == 0


def test_prepared_listings(spark, root):
    raw = spark.read.parquet(f"{root}/listings.parquet")
    out = L.prepare_listings(spark, root)
    assert out.count() == raw.count()
    assert not {"amenities", "host_verifications", "bathrooms_text"} & set(out.columns)
    hot = [c for c in out.columns if c.startswith("amenity_") and c != "amenity_count"]
    ver = [c for c in out.columns if c.startswith("verification_")]
    assert 0 < len(hot) <= L.AMENITY_TOP_K and 0 < len(ver) <= L.VERIFICATION_TOP_K
    bad = out.filter(" OR ".join(f"`{c}` NOT IN (0, 1)" for c in hot + ver)).count()
    assert bad == 0
    assert dict(out.dtypes)["price"] == "double"
    assert out.filter("room_type = 'Private room' AND beds IS DISTINCT FROM 1").count() == 0
    for rate in L.HOST_RATES:
        assert out.filter(F.col(rate).isNull() & (F.col("availability_365") == 365)).count() == 0


def test_gaps_filled_by_rules(spark):
    # listings made up for the test
    rows = [("private", "Private room", "Condo", None, 3, 365), ("private known", "Private room", "Condo", 2, None, 10),
            ("camper", "Private room", "Camper/RV", 2, 2, 10), ("one bed", "Entire home/apt", "Condo", None, 1, 10),
            ("two beds", "Entire home/apt", "Condo", None, 2, 365)]
    df = spark.createDataFrame(rows, "id string, room_type string, property_type string, bedrooms int, beds int, availability_365 int").selectExpr(
        "*", "if(id = 'camper', DATE'2024-05-06', NULL) AS first_review", "first_review AS last_review", "CAST(NULL AS double) AS reviews_per_month",
        "CAST(NULL AS double) AS host_response_rate", "if(id = 'private', 0.5D, NULL) AS host_acceptance_rate")
    got = {r.id: r for r in L.fill_listing_gaps(df).collect()}
    assert {k: (r.bedrooms, r.beds) for k, r in got.items()} == {
        "private": (1, 1), "private known": (2, 1), "camper": (0, 1), "one bed": (1, 1), "two beds": (None, 2)}
    assert {k: (r.host_response_rate, r.host_acceptance_rate) for k, r in got.items()} == {
        "private": (0, 0.5), "private known": (None, None), "camper": (None, None), "one bed": (None, None), "two beds": (0, 0)}
    assert str(got["private"].first_review) == L.NO_REVIEW_DATE and got["private"].reviews_per_month == 0
    assert str(got["camper"].last_review) == "2024-05-06" and got["camper"].reviews_per_month is None


def test_items_that_normalise_alike_keep_their_own_columns(spark):
    df = spark.createDataFrame([(["Wifi"],), (["wifi"],), (None,)], "items array<string>")
    out = C.multi_hot_wide(df, "items", ["Wifi", "wifi"], "has_").drop("items")
    assert out.columns == ["has_wifi", "has_wifi_2"]
    assert sorted(map(tuple, out.collect())) == [(0, 0), (0, 1), (1, 0)]


def test_explored_and_model_matrix(spark, root):
    explored = L.explore_listings(spark, root)
    prices = spark.read.parquet(f"{root}/listings.parquet").select(
        F.regexp_replace("price", r"[$,]", "").try_cast("double").alias("p")).agg(
        (F.avg("p") + 3 * F.stddev_samp("p")).alias("cut")).first().cut
    assert explored.filter(F.expm1("log_price") > prices + 1e-6).count() == 0
    assert explored.filter(F.col("room_type").isin(*L.EXCLUDED_ROOM_TYPES)).count() == 0
    assert {f"log_{c}" for c in ["price"] + L.LOG_COLUMNS} <= set(explored.columns)
    assert not {"price", *L.LOG_COLUMNS} & set(explored.columns)
    assert explored.filter("log_review_scores_rating IS NULL OR log_host_response_rate IS NULL").count() == 0
    each = explored.groupBy("district", "bedroom_band").agg(F.avg(F.expm1("log_price")).alias("m"), F.min("district_band_price_avg").alias("d"))
    assert each.filter("district IS NOT NULL AND bedroom_band IS NOT NULL AND abs(m - d) > 1e-6").count() == 0


def test_model_matrix(spark, root):
    matrix = L.listing_model_matrix(spark, root)
    assert matrix.count() == L.explore_listings(spark, root).count()
    assert not [c for c, t in matrix.dtypes if t == "string"]
    assert matrix.filter("host_response_time_code IS NULL").count() == 0
    encoded = ("host_response_time_code", *L.ONE_HOT.values())
    assert all(any(c.startswith(p) for c in matrix.columns) for p in encoded)
    plain = [c for c in L.model_features(matrix) if not c.startswith(encoded)]
    assert M.prune_collinear(matrix, "log_price", plain, 0.7).count() == 0
