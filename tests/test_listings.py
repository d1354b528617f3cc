"""Listing revenue, features and statistics."""

from __future__ import annotations

import math
import os
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from quarry.operators import features as C
from quarry.operators import stats as M
from quarry.plans import listing_features as L
from quarry.plans import rentals as R

CASES = [
    (R, "clean_listings", R.CLEAN_LISTINGS_SQL, 9),
    (R, "host_revenue", R.HOST_REVENUE_SQL, 9),
    (R, "top_hosts_by_revenue", R.TOP_HOSTS_BY_REVENUE_SQL, 9),
    (R, "revenue_review_correlation", R.REVENUE_REVIEW_CORRELATION_SQL, 7),
    (R, "area_revenue", R.AREA_REVENUE_SQL, 9),
    (R, "best_layouts", R.BEST_LAYOUTS_SQL, 9),
    (R, "let_versus_rent", R.LET_VERSUS_RENT_SQL, 9),
    (L, "listing_presence_flags", L.LISTING_PRESENCE_FLAGS_SQL, 9),
    (L, "bedroom_text_inference", L.BEDROOM_TEXT_INFERENCE_SQL, 9),
    (L, "group_mean_fill", L.GROUP_MEAN_FILL_SQL, 9),
    (L, "bathroom_text_parse", L.BATHROOM_TEXT_PARSE_SQL, 9),
    (L, "amenity_counts", L.AMENITY_COUNTS_SQL, 9),
    (L, "amenity_multi_hot", L.AMENITY_MULTI_HOT_SQL, 9),
    (L, "verification_multi_hot", L.VERIFICATION_MULTI_HOT_SQL, 9),
    (L, "host_rate_flags", L.HOST_RATE_FLAGS_SQL, 9),
    (L, "binary_flag_columns", L.BINARY_FLAG_COLUMNS_SQL, 9),
    (L, "response_time_ordinal", L.RESPONSE_TIME_ORDINAL_SQL, 9),
    (L, "room_type_one_hot", L.ROOM_TYPE_ONE_HOT_SQL, 9),
    (L, "listing_bands", L.LISTING_BANDS_SQL, 9),
    (L, "partial_null_groups", L.PARTIAL_NULL_GROUPS_SQL, 9),
    (L, "room_type_value_counts", L.ROOM_TYPE_VALUE_COUNTS_SQL, 9),
    (L, "rating_mean_fill", L.RATING_MEAN_FILL_SQL, 9),
    (L, "listing_describe", L.LISTING_DESCRIBE_SQL, 7),
    (L, "price_sigma_filter", L.PRICE_SIGMA_FILTER_SQL, 9),
    (L, "price_box_stats", L.PRICE_BOX_STATS_SQL, 9),
    (L, "price_histogram", L.PRICE_HISTOGRAM_SQL, 9),
    (L, "price_density_curve", L.PRICE_DENSITY_CURVE_SQL, 7),
    (L, "listing_geo_density", L.LISTING_GEO_DENSITY_SQL, 9),
    (L, "listing_corr_matrix", L.LISTING_CORR_MATRIX_SQL, 6),
    (L, "top_price_correlates", L.TOP_PRICE_CORRELATES_SQL, 6),
    (L, "linear_fit", L.LINEAR_FIT_SQL, 6),
    (L, "prune_collinear", L.PRUNE_COLLINEAR_SQL, 6),
    (L, "price_normal_qq", L.PRICE_NORMAL_QQ_SQL, 9),
]


@pytest.mark.parametrize("mod,name,sql,digits", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, mod, name, sql, digits, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(getattr(mod, name)(spark, root), duck(root, sql), digits=digits)


def _numeric(sf01):
    pdf = duck(sf01, L._PRICED + "SELECT " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in L.NUMERIC) + " FROM l")
    return pdf


def test_vif_against_numpy(spark, sf01):
    x = _numeric(sf01)[L.FEATURES].dropna().to_numpy()
    g = x.T @ x
    expect = np.diag(g) * np.diag(np.linalg.inv(g))
    got = {r.column_name: r.vif for r in L.listing_vif(spark, sf01).collect()}
    for c, v in zip(L.FEATURES, expect):
        assert math.isclose(got[c], v, rel_tol=1e-6)


def test_eigenvalues_against_numpy(spark, sf01):
    x = _numeric(sf01)[L.NUMERIC].dropna()
    x = x.loc[:, x.std() > 0]
    vals = sorted(np.linalg.eigvalsh(np.corrcoef(x.to_numpy().T)), reverse=True)
    got = [r.eigenvalue for r in L.corr_eigenvalues(spark, sf01).orderBy("position").collect()]
    assert len(got) == len(vals)
    for a, b in zip(got, vals):
        assert abs(a - round(b, 4)) < 2e-4
    assert abs(sum(got) - x.shape[1]) < 1e-2


def test_two_column_closed_forms(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, 5.0), (4.0, 3.0), (5.0, 6.0)], "a double, b double")
    r = M.corr_matrix(df, ["a", "b"]).first().r
    eig = sorted(x.eigenvalue for x in M.corr_eigenvalues(df, ["a", "b"]).collect())
    assert abs(eig[0] - round(1 - abs(r), 4)) < 1e-9 and abs(eig[1] - round(1 + abs(r), 4)) < 1e-9
    v = {x.column_name: x.vif for x in M.vif(df, ["a", "b"], centred=True).collect()}
    assert math.isclose(v["a"], 1 / (1 - r * r), rel_tol=1e-9)


def test_p_values_against_integration(spark):
    # p-values of t statistics checked against a numerical integral of the t density
    df = spark.createDataFrame([(float(t), float(n)) for t, n in [(0.5, 10), (2.1, 30), (-3.0, 7), (1.0, 200)]],
                               "t double, dof double")
    got = [r.p for r in df.select(M.student_t_p_value("t", "dof").alias("p")).collect()]
    for (t, v), p in zip([(0.5, 10), (2.1, 30), (-3.0, 7), (1.0, 200)], got):
        xs = np.linspace(abs(t), abs(t) + 200, 400001)
        dens = math.gamma((v + 1) / 2) / (math.sqrt(v * math.pi) * math.gamma(v / 2)) * (1 + xs ** 2 / v) ** (-(v + 1) / 2)
        tail = np.trapezoid(dens, xs)
        assert abs(p - 2 * tail) < 1e-6


def test_corr_significance_shape(spark, sf01):
    rows = {r.column_name: r for r in L.corr_significance(spark, sf01).collect()}
    assert set(rows) == set(L.FEATURES)
    for r in rows.values():
        if r.r is not None and abs(r.r) < 1:
            assert math.isclose(r.t, r.r * math.sqrt((r.n - 2) / (1 - r.r ** 2)), rel_tol=1e-9)
            assert 0 <= r.p <= 1


def test_normal_qq(spark, sf01):
    prices = _numeric(sf01)["price"].dropna().to_numpy()
    got = {round(r.p, 2): r for r in L.price_normal_qq(spark, sf01).collect()}
    m, sd = prices.mean(), prices.std()
    for p in (0.01, 0.25, 0.5, 0.99):
        assert math.isclose(got[p].sample_quantile, float(np.quantile(prices, p)), rel_tol=1e-9)
        assert math.isclose(got[p].theoretical_quantile, m + sd * NormalDist().inv_cdf(p), rel_tol=1e-9)


def test_approx_quantiles_within_rank_error(spark, sf01):
    pdf = duck(sf01, L._PRICED + "SELECT room_type, price FROM l WHERE price IS NOT NULL")
    for r in L.price_quantiles_approx(spark, sf01).collect():
        vals = np.sort(pdf[pdf.room_type.isna()].price.to_numpy() if r.room_type is None
                       else pdf[pdf.room_type == r.room_type].price.to_numpy())
        assert r.n == len(vals) and r.price_q in vals
        ranks = np.nonzero(vals == r.price_q)[0] + 1
        target = math.ceil(r.q * r.n)
        assert np.min(np.abs(ranks - target)) <= r.n * 0.01 + 1e-9


def test_text_rules_on_small_frame(spark):
    # made-up listing texts for the test
    rows = [(1, "Cozy Studio near park", None), (2, "Loft, 2 bdr", "three bedrooms in the house"),
            (3, "Flat", "one block away, two bedrooms"), (4, None, "12bds!"), (5, "4 bd house", "5 BEDROOMS"),
            (6, "nothing here", None)]
    df = spark.createDataFrame(rows, "id long, name string, description string")
    got = {r.id: r.b for r in df.select("id", C.infer_count_from_text(["name", "description"]).alias("b")).collect()}
    assert got == {1: 0, 2: 2, 3: 2, 4: 12, 5: 5, 6: None}
    baths = spark.createDataFrame(
        [(1, "1.5 shared baths", "Private room", 1), (2, "Shared half-bath", "Private room", 2),
         (3, "1 private bath", "Private room", 3), (4, "Half-bath", "Entire home/apt", None),
         (5, None, "Private room", None), (6, "2 baths", "Private room", 2)],
        "id long, t string, room_type string, bedrooms int")
    b, t = C.parse_quantity_text(F.col("t"), F.col("room_type"), F.col("bedrooms"))
    out = {r.id: (r.b, r.ty) for r in baths.select("id", b.alias("b"), t.alias("ty")).collect()}
    assert out == {1: (1.5, "private"), 2: (0.5, "shared"), 3: (1.0, "private"), 4: (None, "private"),
                   5: (None, "shared"), 6: (2.0, "private")}


def test_group_mean_half_even(spark):
    df = spark.createDataFrame([(1, "a", 2), (2, "a", 3), (3, "a", None), (4, "b", None), (5, None, None)],
                               "id long, property_type string, bedrooms int")
    got = {r.id: r.bedrooms for r in C.fill_group_mean(df, "bedrooms", "property_type").collect()}
    assert got == {1: 2, 2: 3, 3: 2, 4: None, 5: None}


def test_multi_hot_whole_items(spark):
    df = spark.createDataFrame([(1, ["work_email", "phone"]), (2, ["email"]), (3, [])], "id long, items array<string>")
    got = {(r.id, r.item): r.has_item for r in C.multi_hot_long(df, "id", "items", ["email"]).collect()}
    assert got == {(1, "email"): 0, (2, "email"): 1, (3, "email"): 0}
