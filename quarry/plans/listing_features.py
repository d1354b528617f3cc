"""Listing features and diagnostics: presence flags, text inference, group
fills, parsed host fields, list encodings, bands, distribution summaries and
correlation diagnostics, and the three stage tables (prepared, explored,
model matrix) built from them.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quarry.functions.dates import date_parts
from quarry.functions.parse import parse_flag, parse_percent
from quarry.functions.text import json_string_list
from quarry.operators import features as C
from quarry.operators import profile as D
from quarry.operators import stats as M
from quarry.plans.rentals import with_price
from quarry.session import new_workspace, read_table

# Numeric listing columns used by the correlation diagnostics, price first.
NUMERIC = ["price", "accommodates", "bedrooms", "beds", "availability_30", "availability_60", "availability_90",
           "availability_365", "number_of_reviews", "number_of_reviews_ltm", "review_scores_rating",
           "reviews_per_month", "minimum_nights", "host_listings_count"]
FEATURES = NUMERIC[1:]
DESCRIBED = ["price", "accommodates", "bedrooms", "beds", "availability_365", "number_of_reviews",
             "reviews_per_month", "review_scores_rating"]
FREE_TEXT = ["description", "neighborhood_overview", "host_about"]
HOST_FLAGS = ["host_is_superhost", "host_has_profile_pic", "host_identity_verified", "instant_bookable"]
HOST_RATES = ["host_response_rate", "host_acceptance_rate"]
# Host response times from fastest to slowest; the position is the code.
RESPONSE_TIME_ORDER = ["within an hour", "within a few hours", "within a day", "a few days or more"]
ROOM_TYPE_QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]
AVAILABILITY_BANDS = [(90, "0-3 Months"), (180, "3-6 Months"), (270, "6-9 Months")]
AVAILABILITY_TOP_BAND = "9-12 Months"
BEDROOM_BAND_LABELS = ["Studio", "One Bedroom", "2-3 Bedrooms", "Many Bedrooms"]


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings")


def _priced(spark: SparkSession, root: str) -> DataFrame:
    return with_price(_listings(spark, root))


# --------------------------------------------------------------------------- row features


def listing_presence_flags(spark: SparkSession, root: str) -> DataFrame:
    """Free-text fields replaced by presence flags."""
    return C.presence_flags(_listings(spark, root).select("id", *FREE_TEXT), FREE_TEXT)


def bedroom_text_inference(spark: SparkSession, root: str) -> DataFrame:
    """Bedroom counts inferred from name and description where bedrooms are missing."""
    l = _listings(spark, root).filter(F.col("bedrooms").isNull())
    return l.select("id", C.infer_count_from_text(["name", "description"]).alias("bedrooms_inferred"))


def group_mean_fill(spark: SparkSession, root: str) -> DataFrame:
    """Missing bedrooms and beds filled with the rounded mean of their property type."""
    l = _listings(spark, root).select("id", "property_type", "bedrooms", "beds")
    l = C.fill_group_mean(l, "bedrooms", "property_type", out="bedrooms_filled")
    l = C.fill_group_mean(l, "beds", "property_type", out="beds_filled")
    return l.select("id", "property_type", F.col("bedrooms_filled").cast("int"), F.col("beds_filled").cast("int"))


def bathroom_text_parse(spark: SparkSession, root: str) -> DataFrame:
    """Bathroom text to a number and a shared or private type."""
    l = _listings(spark, root)
    baths, typ = C.parse_quantity_text(F.col("bathrooms_text"), F.col("room_type"), F.col("bedrooms"))
    return l.select("id", baths.alias("bathrooms"), typ.alias("bathroom_type"))


def amenity_lists(l: DataFrame) -> DataFrame:
    return l.select("id", json_string_list("amenities").alias("items"))


def amenity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Listings holding each amenity."""
    a = amenity_lists(_listings(spark, root))
    return (a.select("id", F.explode(F.array_distinct("items")).alias("amenity"))
            .groupBy("amenity").agg(F.count(F.lit(1)).alias("listings")))


def amenity_multi_hot(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """0/1 values of the ``k`` commonest amenities for every listing (long form)."""
    a = amenity_lists(_listings(spark, root))
    vocab = C.top_items(a, "items", k)
    return C.multi_hot_long(a, "id", "items", vocab, "amenity", "has_amenity")


def verification_items(col: str = "host_verifications"):
    """Host verification methods as an array: a bracketed list of quoted
    names, or ``None`` (an empty list)."""
    body = F.regexp_replace(F.regexp_replace(F.col(col), r"^\s*\[", ""), r"\]\s*$", "")
    items = F.transform(F.split(body, ","), lambda x: F.regexp_replace(x, r"^[\s'\"]+|[\s'\"]+$", ""))
    items = F.filter(items, lambda x: x != "")
    none = F.col(col).isNull() | (F.trim(F.col(col)) == "None")
    return F.when(none, F.array().cast("array<string>")).otherwise(items)


def verification_lists(l: DataFrame) -> DataFrame:
    return l.select("id", verification_items().alias("items"))


def verification_multi_hot(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """0/1 values of the ``k`` commonest host verification methods (long form)."""
    v = verification_lists(_listings(spark, root))
    vocab = C.top_items(v, "items", k)
    return C.multi_hot_long(v, "id", "items", vocab, "method", "has_method")


def host_fields(l: DataFrame) -> DataFrame:
    return l.select("id", *[parse_percent(c).alias(c) for c in HOST_RATES],
                    *[parse_flag(c).alias(c) for c in HOST_FLAGS])


def host_rate_flags(spark: SparkSession, root: str) -> DataFrame:
    """Host rates to numbers and t/f flags to 1/0."""
    return host_fields(_listings(spark, root))


def binary_flag_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which parsed host columns hold only 0 and 1 with no NULL."""
    h = host_fields(_listings(spark, root))
    return D.binary_columns(h, [c for c in h.columns if c != "id"])


def response_time_codes(spark: SparkSession) -> DataFrame:
    """The code table of host response times."""
    return spark.createDataFrame(list(enumerate(RESPONSE_TIME_ORDER)), "response_time_code int, host_response_time string")


def response_time_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Ordinal code of host response time; the code table is ``response_time_codes``."""
    return _listings(spark, root).select(
        "id", "host_response_time",
        C.ordinal_encode("host_response_time", RESPONSE_TIME_ORDER).cast("int").alias("response_time_code"))


def room_type_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """One-hot room type (sorted levels, normalised names, last dropped), long form."""
    return C.one_hot_long(_listings(spark, root).select("id", "room_type"), "id", "room_type", "room_type_")


def availability_band(col: str = "availability_365"):
    expr = None
    for hi, lab in AVAILABILITY_BANDS:
        expr = F.when(F.col(col) <= hi, lab) if expr is None else expr.when(F.col(col) <= hi, lab)
    return expr.otherwise(AVAILABILITY_TOP_BAND)


def listing_bands(spark: SparkSession, root: str) -> DataFrame:
    """Right-closed bands of yearly availability and bedrooms."""
    l = _listings(spark, root)
    mx = l.agg((F.max("bedrooms") + 1).alias("__top"))
    j = M.attach_scalars(l.select("id", "availability_365", "bedrooms"), mx)
    band = C.bucketize(F.col("bedrooms"), [-1, 0, 1, 3, F.col("__top")], BEDROOM_BAND_LABELS)
    return j.select("id", availability_band().alias("availability_band"), band.alias("bedroom_band"))


def partial_null_groups(spark: SparkSession, root: str) -> DataFrame:
    """Known bedroom values of property types that also have listings without bedrooms."""
    return D.partial_null_groups(_listings(spark, root), "bedrooms", "property_type")


def listing_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every listing column, most first."""
    return D.null_profile(_listings(spark, root))


def room_type_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency and percent of each room type, most frequent first."""
    from quarry.operators.relational import value_counts
    return value_counts(_listings(spark, root), "room_type").select("room_type", "frequency", "percent", "position")


def rating_mean_fill(spark: SparkSession, root: str) -> DataFrame:
    """Missing ratings filled with the mean rating; log transforms of skewed counts."""
    l = _priced(spark, root).select("id", "review_scores_rating", "price", "number_of_reviews", "reviews_per_month",
                                    "minimum_nights")
    f = C.fill_mean(l, ["review_scores_rating"])
    f = C.log1p_columns(f, ["price", "number_of_reviews", "reviews_per_month", "minimum_nights"])
    return f.select("id", F.col("review_scores_rating").alias("rating_filled"), "log_price", "log_number_of_reviews",
                    "log_reviews_per_month", "log_minimum_nights")


# --------------------------------------------------------------------------- distributions


def listing_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of numeric listing columns."""
    p = _priced(spark, root).select(*[F.col(c).cast("double").alias(c) for c in DESCRIBED])
    return M.describe(p, DESCRIBED)


def price_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price percentiles per room type, rank error at most 1 in 10,000."""
    q = M.approx_quantiles(_priced(spark, root), "price", ROOM_TYPE_QUANTILES, ["room_type"])
    probs = F.array(*[F.lit(float(x)) for x in ROOM_TYPE_QUANTILES])
    return q.select("room_type", "n", F.inline(F.arrays_zip(probs.alias("q"), F.col("q").alias("price_q")))) \
        .select("room_type", "q", "n", "price_q")


def price_sigma_filter(spark: SparkSession, root: str) -> DataFrame:
    """Listings priced at most three sample deviations above the mean."""
    return M.sigma_filter(_priced(spark, root).select("id", "price"), "price", 3.0)


def price_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outliers of price per room type."""
    return M.box_stats(_priced(spark, root).select("room_type", "price"), "price", ["room_type"])


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width histogram of price, 20 bins."""
    return M.histogram(_priced(spark, root).select("price"), "price", 20)


def price_density_curve(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of price on 50 grid points."""
    return M.density_curve(_priced(spark, root).select("price"), "price", 50)


def price_normal_qq(spark: SparkSession, root: str) -> DataFrame:
    """Sample against fitted-normal price quantiles at p = 0.01 .. 0.99."""
    return M.normal_qq(_priced(spark, root).select("price"), "price")


def listing_geo_density(spark: SparkSession, root: str) -> DataFrame:
    """Listings per 0.01-degree cell and the centre of all listings."""
    return M.geo_density(_listings(spark, root).select("latitude", "longitude"))


# --------------------------------------------------------------------------- correlation diagnostics


def _numeric(spark: SparkSession, root: str) -> DataFrame:
    return _priced(spark, root).select(*[F.col(c).cast("double").alias(c) for c in NUMERIC])


def listing_corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every pair of numeric listing columns (pairwise complete rows)."""
    return M.corr_matrix(_numeric(spark, root), NUMERIC)


def top_price_correlates(spark: SparkSession, root: str) -> DataFrame:
    """Ten strongest positive and three strongest negative correlates of price."""
    return M.top_correlates(_numeric(spark, root), "price", NUMERIC, 10, 3)


def corr_significance(spark: SparkSession, root: str) -> DataFrame:
    """r with price, t statistic and two-sided p-value of each numeric column."""
    return M.corr_significance(_numeric(spark, root), "price", FEATURES)


def prune_collinear_job(df: DataFrame, path: str | None = None) -> tuple[DataFrame, list[str]]:
    """Collinear pairs and the feature table without the dropped members."""
    pairs = M.prune_collinear(df, "price", FEATURES, 0.7)
    dropped = sorted({r.dropped for r in pairs.select("dropped").collect()})
    pruned = df.drop(*dropped)
    if path:
        pruned.write.mode("overwrite").parquet(path)
    return pairs, dropped


def prune_collinear(spark: SparkSession, root: str) -> DataFrame:
    """Highly correlated feature pairs and which member is dropped; the pruned
    feature table is written beside the run."""
    ws = new_workspace(spark, "prune_collinear")
    pairs, _ = prune_collinear_job(_numeric(spark, root), f"{ws}/features")
    return pairs


def corr_eigenvalues(spark: SparkSession, root: str) -> DataFrame:
    """Eigenvalues of the correlation matrix of numeric listing columns."""
    return M.corr_eigenvalues(_numeric(spark, root), NUMERIC, 0.1)


def listing_vif(spark: SparkSession, root: str) -> DataFrame:
    """Uncentred variance inflation factor of each feature, flagged above five."""
    return M.vif(_numeric(spark, root), FEATURES, centred=False, limit=5.0)


def linear_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of price on each numeric feature."""
    return M.linear_fit(_numeric(spark, root), "price", FEATURES)


# --------------------------------------------------------------------------- stage tables

AMENITY_TOP_K = 30
VERIFICATION_TOP_K = 10
# Skewed columns that the exploration table holds as logarithms, besides the price.
LOG_COLUMNS = ["host_response_rate", "host_acceptance_rate", "host_listings_count", "host_total_listings_count",
               "accommodates", "bedrooms", "beds", "bathrooms", "minimum_nights", "maximum_nights",
               "availability_30", "availability_60", "availability_90", "availability_365", "number_of_reviews",
               "number_of_reviews_ltm", "reviews_per_month", "review_scores_rating"]
EXCLUDED_ROOM_TYPES = ["Shared room", "Hotel room"]
DATE_COLUMNS = ["host_since", "first_review", "last_review"]
# Stands for the review dates of a listing without reviews.
NO_REVIEW_DATE = "1900-01-01"
# Figures and bands that summarise other columns; a model would read its own target from some of them.
SUMMARIES = ["district", "bedroom_band", "area_price_avg", "area_reviews_avg", "area_rating_avg", "district_band_price_avg"]
ONE_HOT = {"room_type": "room_type_", "bathroom_type": "bathroom_is_", "neighbourhood_cleansed": "area_", "property_type": "property_"}


def fill_listing_gaps(df: DataFrame) -> DataFrame:
    """What other columns tell about missing reviews, host rates, bedrooms and beds.

    Without reviews, both review dates are 1900-01-01 and reviews per month 0.  A
    missing host rate is 0 only if the place is free all year.  A private room has
    one bed and, if unknown, one bedroom; a camper has no bedroom; an entire place
    with one bed has one bedroom if unknown.
    """
    unreviewed = F.col("first_review").isNull() & F.col("last_review").isNull()
    df = df.withColumns({c: F.when(unreviewed, F.lit(NO_REVIEW_DATE).cast("date")).otherwise(F.col(c)) for c in ("first_review", "last_review")})
    never = F.col("reviews_per_month").isNull() & (F.col("first_review") == F.lit(NO_REVIEW_DATE).cast("date"))
    df = df.withColumn("reviews_per_month", F.when(never, 0.0).otherwise(F.col("reviews_per_month")))
    df = df.withColumns({c: F.when(F.col(c).isNull() & (F.col("availability_365") == 365), 0.0).otherwise(F.col(c)) for c in HOST_RATES})
    private, unknown = F.col("room_type") == "Private room", F.col("bedrooms").isNull()
    df = C.fill_by_rules(df, "beds", [(private, F.lit(1))])
    return C.fill_by_rules(df, "bedrooms", [
        (unknown & private, F.lit(1)),
        (F.col("property_type") == "Camper/RV", F.lit(0)),
        (unknown & (F.col("beds") == 1) & F.col("room_type").contains("Entire"), F.lit(1))])


def gap_fills(raw: DataFrame) -> DataFrame:
    """Raw listings with host rates parsed and every gap filled that text, rules or the property type can fill.

    Bedrooms are first read from name and description, then come the rules of
    ``fill_listing_gaps``, then the rounded mean of the property type.  A missing
    response time is ``unknown``.
    """
    df = raw.withColumns({c: parse_percent(c) for c in HOST_RATES})
    df = df.withColumn("bedrooms", F.coalesce(F.col("bedrooms"), C.infer_count_from_text(["name", "description"])))
    df = fill_listing_gaps(df)
    for c in ("bedrooms", "beds"):
        df = C.fill_group_mean(df, c, "property_type")
    return df.withColumn("host_response_time", F.coalesce(F.nullif("host_response_time", F.lit("N/A")), F.lit("unknown")))


def listing_gap_fills(spark: SparkSession, root: str) -> DataFrame:
    """Bedrooms, beds, review dates and rates, host rates and response time of every listing, without their gaps."""
    filled = gap_fills(_listings(spark, root))
    return filled.select("id", F.col("bedrooms").cast("int"), F.col("beds").cast("int"), "first_review", "last_review",
                         "reviews_per_month", *HOST_RATES, "host_response_time")


def prepare(raw: DataFrame) -> DataFrame:
    """Feature preparation of raw listings.

    Price, host rates and t/f flags parsed; bedrooms inferred from name and
    description where missing; the rules of ``fill_listing_gaps``; bedrooms and
    beds filled with the rounded mean of their property type, then bathrooms with
    the mean of their bedroom count; presence flags for free text; bathroom text
    split into number and type; the commonest amenities and verification methods
    as 0/1 columns.
    """
    df = raw.withColumn("price", F.regexp_replace("price", r"[$,]", "").try_cast("double"))
    df = gap_fills(df.withColumns({c: parse_flag(c) for c in HOST_FLAGS}))
    baths, typ = C.parse_quantity_text(F.col("bathrooms_text"), F.col("room_type"), F.col("bedrooms"))
    df = df.withColumn("bathrooms", baths).withColumn("bathroom_type", typ)
    df = C.fill_group_mean(df, "bathrooms", "bedrooms", digits=1)
    df = C.presence_flags(df, ["name"] + FREE_TEXT)
    # vocabularies from one-column scans of the raw table: bounded lists of names
    amen_vocab = C.top_items(raw.select(json_string_list("amenities").alias("i")), "i", AMENITY_TOP_K)
    ver_vocab = C.top_items(raw.select(verification_items().alias("i")), "i", VERIFICATION_TOP_K)
    df = df.withColumn("__amen", json_string_list("amenities")).withColumn("amenity_count", F.size("__amen"))
    df = C.multi_hot_wide(df, "__amen", amen_vocab, "amenity_")
    df = df.withColumn("__ver", verification_items())
    df = C.multi_hot_wide(df, "__ver", ver_vocab, "verification_")
    return df.drop("__amen", "__ver", "amenities", "host_verifications", "bathrooms_text")


def _stage(df: DataFrame, path: str) -> DataFrame:
    """Write a stage table and read it back, cutting the lineage between stages."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def prepare_listings(spark: SparkSession, root: str) -> DataFrame:
    """Prepared listing features, written and read back."""
    return _stage(prepare(_listings(spark, root)), f"{new_workspace(spark, 'prepare_listings')}/listings_prepared")


def explore(prepared: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Exploration table of prepared listings.

    Prices above three deviations, shared rooms and hotel rooms go.  Each listing
    gets the mean price, reviews and rating of its neighbourhood, and the mean
    price of its district and bedroom band.  Missing host rates and ratings take
    the mean; ``log_`` columns replace the price and 18 skewed columns.
    """
    df = M.sigma_filter(prepared, "price", 3.0).filter(
        ~F.coalesce(F.col("room_type").isin(*EXCLUDED_ROOM_TYPES), F.lit(False)))
    df = df.withColumn("bedroom_band", C.bucketize(F.col("bedrooms"), [-1, 0, 1, 3, 1e9], BEDROOM_BAND_LABELS))
    districts = neighbourhoods.groupBy(F.col("neighbourhood").alias("neighbourhood_cleansed")).agg(F.min("district").alias("district"))
    df = df.join(districts, "neighbourhood_cleansed", "left")
    area = df.groupBy("neighbourhood_cleansed").agg(
        F.avg("price").alias("area_price_avg"), F.avg("number_of_reviews").alias("area_reviews_avg"),
        F.avg("review_scores_rating").alias("area_rating_avg"))
    band = df.groupBy("district", "bedroom_band").agg(F.avg("price").alias("district_band_price_avg"))
    df = df.join(area, "neighbourhood_cleansed", "left").join(band, ["district", "bedroom_band"], "left")
    df = C.fill_mean(df, HOST_RATES + ["review_scores_rating"])
    return C.log1p_columns(df, ["price"] + LOG_COLUMNS)


def _explored(spark: SparkSession, root: str, workspace: str) -> DataFrame:
    prepared = _stage(prepare(_listings(spark, root)), f"{workspace}/listings_prepared")
    return _stage(explore(prepared, read_table(spark, root, "neighbourhoods")), f"{workspace}/listings_explored")


def explore_listings(spark: SparkSession, root: str) -> DataFrame:
    """Exploration table of prepared listings, each stage written and read back."""
    return _explored(spark, root, new_workspace(spark, "explore_listings"))


def model_features(df: DataFrame) -> list[str]:
    """The numeric columns that a model may read: all but the keys and the price."""
    return [f.name for f in df.schema if isinstance(f.dataType, NumericType) and f.name not in ("id", "host_id", "log_price")]


def model_matrix(explored: DataFrame, workspace: str) -> DataFrame:
    """Model matrix without text columns.

    Dates become their parts.  Of each pair of numeric features correlated above
    0.7, the one that tells less about the price goes.  The response time becomes
    its rank (0 if unknown), every other category 0/1 columns.  The pairs, the
    eigenvalues and the inflation factors are written beside the matrix.
    """
    df = explored.drop(*SUMMARIES)
    for c in DATE_COLUMNS:
        df = date_parts(df, c).drop(c)
    pairs = M.prune_collinear(df, "log_price", model_features(df), 0.7)
    pairs.write.mode("overwrite").parquet(f"{workspace}/collinear_pairs")
    df = df.drop(*{r.dropped for r in pairs.select("dropped").collect()})
    kept = model_features(df)
    M.corr_eigenvalues(df, ["log_price"] + kept).write.mode("overwrite").parquet(f"{workspace}/eigenvalues")
    M.vif(df, kept).write.mode("overwrite").parquet(f"{workspace}/vif")
    df = df.withColumn("host_response_time_code", F.coalesce(C.ordinal_encode("host_response_time", ["unknown"] + RESPONSE_TIME_ORDER), F.lit(0)))
    for c, prefix in ONE_HOT.items():
        df = C.one_hot_wide(df, c, prefix).drop(c)
    return df.drop("host_response_time")


def listing_model_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Model matrix of explored listings, written with its diagnostics and read back."""
    ws = new_workspace(spark, "listing_model_matrix")
    return _stage(model_matrix(_explored(spark, root, ws), ws), f"{ws}/model_matrix")


# --------------------------------------------------------------------------- DuckDB statements of the same results

_PRICED = "WITH l AS (SELECT * REPLACE (TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS price) " \
          "FROM listings)\n"
# Unicode white space, spelled out for an engine whose \s is ASCII only.
_WS = r"\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def _has_text_sql(c: str) -> str:
    return f"CAST(coalesce(regexp_matches({c}, '[^{_WS}]'), false) AS INT)"


LISTING_PRESENCE_FLAGS_SQL = "SELECT id, " + ", ".join(
    f"{_has_text_sql(c)} AS has_{c}" for c in FREE_TEXT) + " FROM listings"

def _words_sql(c: str) -> str:
    words = "|".join(C.NUMBER_WORDS)
    m = f"lower(nullif(regexp_extract({c}, '(?i)\\b({words})\\s*{C.WORD_KEYWORD}\\b', 1), ''))"
    return "CASE " + m + " " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in C.NUMBER_WORDS.items()) + " END"


def _digits_sql(c: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({c}, '(?i)(\\d+)\\s*{C.DIGIT_KEYWORD}\\b', 1), '') AS INT)"


BEDROOM_TEXT_INFERENCE_SQL = f"""
SELECT id, CAST(CASE WHEN coalesce(regexp_matches(name, '(?i)\\bstudio\\b'), false)
                       OR coalesce(regexp_matches(description, '(?i)\\bstudio\\b'), false) THEN 0
                  ELSE coalesce(greatest({_digits_sql('name')}, {_digits_sql('description')}),
                                greatest({_words_sql('name')}, {_words_sql('description')})) END AS INT)
       AS bedrooms_inferred
FROM listings WHERE bedrooms IS NULL
"""

GROUP_MEAN_FILL_SQL = """
WITH m AS (SELECT property_type, avg(bedrooms) AS mb, avg(beds) AS mbe FROM listings
           WHERE property_type IS NOT NULL GROUP BY 1)
SELECT l.id, l.property_type, CAST(coalesce(l.bedrooms, round_even(m.mb, 0)) AS INT) AS bedrooms_filled,
       CAST(coalesce(l.beds, round_even(m.mbe, 0)) AS INT) AS beds_filled
FROM listings l LEFT JOIN m ON l.property_type = m.property_type
"""

BATHROOM_TEXT_PARSE_SQL = """
WITH b AS (SELECT id, room_type, bedrooms, bathrooms_text AS t,
                  TRY_CAST(nullif(regexp_extract(bathrooms_text, '(\\d+(?:\\.\\d+)?)', 1), '') AS DOUBLE) AS num
           FROM listings),
c AS (SELECT *, coalesce(num, CASE WHEN t IN ('Shared half-bath', 'Private half-bath') THEN 0.5 END) AS baths,
             CASE WHEN num IS NOT NULL AND
                       contains(lower(regexp_extract(t, '(?s)\\d+(?:\\.\\d+)?\\s*(.*)', 1)), 'private')
                  THEN 'private' ELSE 'shared' END AS t1 FROM b)
SELECT id, baths AS bathrooms,
       CASE WHEN baths IS NOT NULL AND bedrooms IS NOT NULL AND baths >= bedrooms THEN 'private'
            WHEN room_type = 'Entire home/apt' THEN 'private' ELSE t1 END AS bathroom_type
FROM c
"""

_AMENITY_ITEMS = f"""
a AS (SELECT id, CASE WHEN json_valid(amenities) AND json_type(amenities) = 'ARRAY'
                      THEN CAST(amenities AS JSON)::VARCHAR[] END AS items FROM listings),
e AS (SELECT DISTINCT id, regexp_replace(x, '^[{_WS}]+|[{_WS}]+$', '', 'g') AS item
      FROM (SELECT id, unnest(items) AS x FROM a)),
i AS (SELECT * FROM e WHERE item IS NOT NULL AND item <> '')
"""

AMENITY_COUNTS_SQL = "WITH " + _AMENITY_ITEMS + "SELECT item AS amenity, count(*) AS listings FROM i GROUP BY 1"

AMENITY_MULTI_HOT_SQL = "WITH " + _AMENITY_ITEMS + """,
top AS (SELECT item FROM (SELECT item, count(*) AS n FROM i GROUP BY 1) ORDER BY n DESC, item LIMIT 30),
ids AS (SELECT id FROM listings)
SELECT ids.id, top.item AS amenity,
       CAST(EXISTS (SELECT 1 FROM i WHERE i.id = ids.id AND i.item = top.item) AS INT) AS has_amenity
FROM ids, top
"""

_VERIFICATIONS = """
v AS (SELECT id, CASE WHEN host_verifications IS NULL OR trim(host_verifications) = 'None' THEN []
                      ELSE string_split(regexp_replace(regexp_replace(host_verifications, '^\\s*\\[', ''),
                                                       '\\]\\s*$', ''), ',') END AS parts FROM listings),
i AS (SELECT DISTINCT id, item FROM (
        SELECT id, regexp_replace(unnest(parts), '^[\\s''"]+|[\\s''"]+$', '', 'g') AS item FROM v)
      WHERE item <> '')
"""

VERIFICATION_MULTI_HOT_SQL = "WITH " + _VERIFICATIONS + """,
top AS (SELECT item FROM (SELECT item, count(*) AS n FROM i GROUP BY 1) ORDER BY n DESC, item LIMIT 10),
ids AS (SELECT id FROM listings)
SELECT ids.id, top.item AS method,
       CAST(EXISTS (SELECT 1 FROM i WHERE i.id = ids.id AND i.item = top.item) AS INT) AS has_method
FROM ids, top
"""


def _rate_sql(c: str) -> str:
    return f"TRY_CAST(trim(replace({c}, '%', '')) AS DOUBLE) AS {c}"


def _flag_sql(c: str) -> str:
    return f"CASE {c} WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS {c}"


HOST_RATE_FLAGS_SQL = "SELECT id, " + ", ".join([_rate_sql(c) for c in HOST_RATES] + [_flag_sql(c) for c in HOST_FLAGS]) \
    + " FROM listings"

BINARY_FLAG_COLUMNS_SQL = "WITH h AS (" + HOST_RATE_FLAGS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = 0) AS zeros, count(*) FILTER (WHERE {c} = 1) AS ones, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"(count(*) FILTER (WHERE {c} = 0) + count(*) FILTER (WHERE {c} = 1) = count(*) "
    f"AND count(*) FILTER (WHERE {c} = 0) > 0 AND count(*) FILTER (WHERE {c} = 1) > 0) AS is_binary FROM h"
    for c in HOST_RATES + HOST_FLAGS)

RESPONSE_TIME_ORDINAL_SQL = "SELECT id, host_response_time, CAST(CASE host_response_time " + " ".join(
    f"WHEN '{v}' THEN {i}" for i, v in enumerate(RESPONSE_TIME_ORDER)) + " END AS INT) AS response_time_code FROM listings"

ROOM_TYPE_ONE_HOT_SQL = """
WITH lv AS (SELECT DISTINCT room_type AS level FROM listings WHERE room_type IS NOT NULL),
kept AS (SELECT level FROM lv WHERE level <> (SELECT max(level) FROM lv))
SELECT l.id, 'room_type_' || trim(regexp_replace(lower(k.level), '[^a-z0-9]+', '_', 'g'), '_') AS column_name,
       CAST(coalesce(l.room_type = k.level, false) AS INT) AS value
FROM listings l, kept k
"""

LISTING_BANDS_SQL = """
WITH m AS (SELECT max(bedrooms) + 1 AS top FROM listings)
SELECT id,
       CASE WHEN availability_365 <= 90 THEN '0-3 Months' WHEN availability_365 <= 180 THEN '3-6 Months'
            WHEN availability_365 <= 270 THEN '6-9 Months' ELSE '9-12 Months' END AS availability_band,
       CASE WHEN bedrooms > -1 AND bedrooms <= 0 THEN 'Studio' WHEN bedrooms > 0 AND bedrooms <= 1 THEN 'One Bedroom'
            WHEN bedrooms > 1 AND bedrooms <= 3 THEN '2-3 Bedrooms'
            WHEN bedrooms > 3 AND bedrooms <= (SELECT top FROM m) THEN 'Many Bedrooms' END AS bedroom_band
FROM listings
"""

PARTIAL_NULL_GROUPS_SQL = """
SELECT property_type, bedrooms, count(*) AS listings FROM listings
WHERE property_type IS NOT NULL AND bedrooms IS NOT NULL
  AND property_type IN (SELECT property_type FROM listings WHERE bedrooms IS NULL AND property_type IS NOT NULL)
GROUP BY 1, 2
"""

ROOM_TYPE_VALUE_COUNTS_SQL = """
WITH g AS (SELECT room_type, count(*) AS frequency FROM listings GROUP BY 1)
SELECT room_type, frequency, round_even(100.0 * frequency / (SELECT count(*) FROM listings), 2) AS percent,
       CAST(row_number() OVER (ORDER BY frequency DESC, room_type) AS INT) AS position
FROM g WHERE room_type IS NOT NULL
"""

RATING_MEAN_FILL_SQL = _PRICED + """
SELECT id, coalesce(review_scores_rating, (SELECT avg(review_scores_rating) FROM l)) AS rating_filled,
       CASE WHEN price > -1 THEN ln(price + 1) END AS log_price,
       CASE WHEN number_of_reviews > -1 THEN ln(number_of_reviews + 1) END AS log_number_of_reviews,
       CASE WHEN reviews_per_month > -1 THEN ln(reviews_per_month + 1) END AS log_reviews_per_month,
       CASE WHEN minimum_nights > -1 THEN ln(minimum_nights + 1) END AS log_minimum_nights
FROM l
"""

LISTING_DESCRIBE_SQL = _PRICED + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM l" for c in DESCRIBED)

PRICE_SIGMA_FILTER_SQL = _PRICED + """
SELECT id, price FROM l WHERE price <= (SELECT avg(price) + 3 * stddev_samp(price) FROM l)
"""

PRICE_BOX_STATS_SQL = _PRICED + """
, q AS (SELECT room_type, count(price) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
               quantile_cont(price, 0.75) AS q3 FROM l WHERE price IS NOT NULL GROUP BY 1),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.room_type, n, q1, median, q3, iqr,
       min(price) FILTER (WHERE price >= lo) AS lower_whisker, max(price) FILTER (WHERE price <= hi) AS upper_whisker,
       count(*) FILTER (WHERE price < lo OR price > hi) AS outliers
FROM f JOIN l ON l.room_type IS NOT DISTINCT FROM f.room_type AND l.price IS NOT NULL
GROUP BY f.room_type, n, q1, median, q3, iqr
"""

PRICE_HISTOGRAM_SQL = _PRICED + """
, s AS (SELECT min(price) AS lo, max(price) AS hi, (max(price) - min(price)) / 20 AS w FROM l),
b AS (SELECT least(CAST(floor((price - lo) / w) AS INT), 19) AS bin FROM l, s WHERE price IS NOT NULL),
g AS (SELECT unnest(range(20)) AS bin)
SELECT CAST(g.bin AS INT) AS bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS count
FROM g, s
"""

PRICE_DENSITY_CURVE_SQL = _PRICED + """
, s AS (SELECT count(price) AS n, stddev_samp(price) AS sd, min(price) AS lo, max(price) AS hi FROM l),
h AS (SELECT *, sd * pow(n, -0.2) AS h FROM s),
g AS (SELECT CAST(unnest(range(50)) AS INT) AS grid_index),
x AS (SELECT grid_index, CASE WHEN grid_index = 49 THEN hi ELSE lo + grid_index * (hi - lo) / 49 END AS x, n, h
      FROM g, h)
SELECT grid_index, x, sum(exp(-0.5 * pow((x - price) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM x, l WHERE l.price IS NOT NULL GROUP BY grid_index, x, n, h
"""

LISTING_GEO_DENSITY_SQL = """
WITH p AS (SELECT * FROM listings WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT CAST(floor(latitude / 0.01) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.01) AS BIGINT) AS cell_lon,
       count(*) AS listings, (SELECT avg(latitude) FROM p) AS center_lat, (SELECT avg(longitude) FROM p) AS center_lon
FROM p GROUP BY 1, 2
"""


def _pair_sql(a: str, b: str, extra: str = "") -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND var_pop({a}) FILTER (WHERE {both}) > 0 "
            f"AND var_pop({b}) FILTER (WHERE {both}) > 0 THEN greatest(-1.0, least(1.0, corr({a}, {b}))) END AS r, "
            f"count(*) FILTER (WHERE {both}) AS n{extra} FROM l")


LISTING_CORR_MATRIX_SQL = _PRICED + "\nUNION ALL\n".join(
    _pair_sql(a, b) for i, a in enumerate(sorted(NUMERIC)) for b in sorted(NUMERIC)[i + 1:])

_WITH_PRICE = _PRICED + ", rp AS (" + "\nUNION ALL\n".join(_pair_sql(c, "price") for c in NUMERIC) + ")\n"

TOP_PRICE_CORRELATES_SQL = _WITH_PRICE + """
, k AS (SELECT col_a AS column_name, r FROM rp WHERE r IS NOT NULL)
SELECT 'positive' AS side, CAST(position AS INT) AS position, column_name, r FROM (
  SELECT *, row_number() OVER (ORDER BY r DESC, column_name) AS position FROM k) WHERE position <= 10
UNION ALL
SELECT 'negative', CAST(position AS INT), column_name, r FROM (
  SELECT *, row_number() OVER (ORDER BY r ASC, column_name) AS position FROM k) WHERE position <= 3
"""

LINEAR_FIT_SQL = _PRICED + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, regr_count(price, {c}) AS n, "
    f"CASE WHEN regr_count(price, {c}) >= 2 AND regr_sxx(price, {c}) > 0 THEN regr_slope(price, {c}) END AS slope, "
    f"CASE WHEN regr_count(price, {c}) >= 2 AND regr_sxx(price, {c}) > 0 THEN regr_intercept(price, {c}) END "
    f"AS intercept, "
    f"CASE WHEN regr_count(price, {c}) >= 2 AND regr_sxx(price, {c}) > 0 THEN regr_r2(price, {c}) END AS r2 FROM l"
    for c in FEATURES)

PRUNE_COLLINEAR_SQL = _WITH_PRICE + ", pairs AS (" + "\nUNION ALL\n".join(
    _pair_sql(a, b) for i, a in enumerate(sorted(FEATURES)) for b in sorted(FEATURES)[i + 1:]) + """)
SELECT p.col_a, p.col_b, p.r,
       CASE WHEN coalesce(abs(ra.r), -1) < coalesce(abs(rb.r), -1) THEN p.col_a ELSE p.col_b END AS dropped
FROM pairs p LEFT JOIN rp ra ON ra.col_a = p.col_a LEFT JOIN rp rb ON rb.col_a = p.col_b
WHERE p.r IS NOT NULL AND abs(p.r) > 0.7
"""

# The listing table's columns, in table order.
LISTING_COLUMNS = [
    "id", "host_id", "name", "description", "neighborhood_overview", "host_about", "host_since", "host_response_time",
    "host_response_rate", "host_acceptance_rate", "host_is_superhost", "host_listings_count",
    "host_total_listings_count", "host_verifications", "host_has_profile_pic", "host_identity_verified",
    "neighbourhood_cleansed", "latitude", "longitude", "property_type", "room_type", "accommodates", "bathrooms_text",
    "bedrooms", "beds", "amenities", "price", "minimum_nights", "maximum_nights", "availability_30",
    "availability_60", "availability_90", "availability_365", "number_of_reviews", "number_of_reviews_ltm",
    "first_review", "last_review", "review_scores_rating", "reviews_per_month", "instant_bookable"]
LISTING_NULL_PROFILE_SQL = D.null_profile_sql("listings", LISTING_COLUMNS)

# (position, p, standard normal quantile) for the Q-Q grid, generated from the normal distribution.
_QQ_VALUES = ", ".join(f"({i + 1}, {p!r}, {NormalDist().inv_cdf(p)!r})" for i, p in enumerate(M.QQ_PROBABILITIES))
_QQ_LIST = ", ".join(repr(p) for p in M.QQ_PROBABILITIES)
PRICE_NORMAL_QQ_SQL = _PRICED + f"""
, g(i, p, z) AS (VALUES {_QQ_VALUES}),
s AS (SELECT avg(price) AS m, stddev_pop(price) AS sd, quantile_cont(price, [{_QQ_LIST}]) AS qs FROM l)
SELECT g.p, s.qs[g.i] AS sample_quantile, s.m + s.sd * g.z AS theoretical_quantile
FROM g, s
"""
