"""Short-term rental revenue: price cleaning, revenue per listing, host,
neighbourhood and layout, and a let-versus-rent comparison.

Revenue of a listing is the yearly estimate ``(365 - availability_365) * price``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parse import parse_money
from quarry.operators import stats
from quarry.operators.relational import top_k
from quarry.session import read_table

CLEAN_COLUMNS = ["id", "host_id", "price", "bedrooms", "accommodates", "room_type", "neighbourhood_cleansed",
                 "availability_30", "availability_365", "reviews_per_month", "review_scores_rating"]

# Average monthly rent by (downtown, bedrooms), the comparison basis of short lets.
RENTS = [(True, 1, 2451.00), (True, 3, 4484.44), (False, 1, 2076.92), (False, 3, 3221.00)]


def with_price(listings: DataFrame) -> DataFrame:
    """Listings with ``price`` parsed to a number (NULL when unparseable)."""
    return listings.withColumn("price", parse_money("price"))


def clean(listings: DataFrame, max_price: float = 20000, luxury_price: float = 5000,
          luxury_min_bedrooms: int = 3) -> DataFrame:
    """Parsed prices up to ``max_price``; ids with a row priced above
    ``luxury_price`` and fewer than ``luxury_min_bedrooms`` bedrooms removed."""
    priced = with_price(listings).filter(F.col("price") <= max_price)
    suspicious = priced.filter((F.col("price") > luxury_price) & (F.col("bedrooms") < luxury_min_bedrooms)) \
        .select("id").distinct()
    return priced.join(suspicious, "id", "left_anti")


def revenue(df: DataFrame) -> DataFrame:
    return df.withColumn("revenue", (F.lit(365) - F.col("availability_365")) * F.col("price"))


def clean_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings with parsed prices, price outliers and implausible luxury listings removed."""
    return clean(read_table(spark, root, "listings")).select(*CLEAN_COLUMNS)


def host_revenue_rows(cleaned: DataFrame) -> DataFrame:
    return revenue(cleaned).groupBy("host_id").agg(
        F.sum("revenue").alias("revenue_per_host"), F.count(F.lit(1)).alias("nb_properties"))


def host_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue estimate summed per host, with the host's number of listings."""
    return host_revenue_rows(clean(read_table(spark, root, "listings")))


def top_hosts_by_revenue(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` hosts with the highest yearly revenue estimate."""
    h = host_revenue_rows(clean(read_table(spark, root, "listings")))
    return top_k(h, [F.col("revenue_per_host").desc_nulls_last(), F.col("host_id").asc()], k).select(
        "position", "host_id", "revenue_per_host", "nb_properties")


def revenue_review_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of revenue with reviews per month and with rating (missing values as 0)."""
    r = revenue(clean(read_table(spark, root, "listings"))).select(
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
          for c in ["revenue", "reviews_per_month", "review_scores_rating"]])
    m = stats.pair_moments(r, [("revenue", "reviews_per_month"), ("revenue", "review_scores_rating")])
    return m.select(F.col("col_b").alias("measure"),
                    stats._r(F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")).alias("r"), "n")


def area_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per listing by neighbourhood (known bedrooms) and mean availability (all rows)."""
    r = revenue(clean(read_table(spark, root, "listings")))
    known = F.col("bedrooms").isNotNull()
    g = r.groupBy("neighbourhood_cleansed").agg(
        F.sum(F.when(known, F.col("revenue"))).alias("revenue_grouped"),
        F.count_if(known).alias("nb_properties"),
        F.round(F.avg("availability_365"), 2).alias("availability_365_avg"))
    return g.select("neighbourhood_cleansed", "revenue_grouped", "nb_properties",
                    F.try_divide(F.col("revenue_grouped"), F.col("nb_properties")).alias("revenue"),
                    "availability_365_avg")


def best_layouts_rows(cleaned: DataFrame, room_types=("Entire home/apt", "Private room"), top: int = 3) -> DataFrame:
    r = revenue(cleaned).filter(F.col("bedrooms").isNotNull() & F.col("room_type").isin(*room_types)
                                & (F.col("accommodates") <= 2 * F.col("bedrooms")))
    g = r.groupBy("neighbourhood_cleansed", "room_type", "bedrooms", "accommodates").agg(
        F.sum("revenue").alias("revenue_grouped"), F.count(F.lit(1)).alias("nb_properties"))
    g = g.withColumn("revenue_per_head",
                     F.try_divide(F.try_divide(F.col("revenue_grouped"), F.col("accommodates")), F.col("nb_properties")))
    w = Window.partitionBy("room_type", "bedrooms", "accommodates").orderBy(
        F.col("revenue_per_head").desc_nulls_last(), F.col("neighbourhood_cleansed").asc_nulls_last())
    ranked = g.withColumn("rank_in_layout", F.row_number().over(w).cast("int")).filter(F.col("rank_in_layout") <= top)
    return ranked.select("room_type", "bedrooms", "accommodates", "rank_in_layout", "neighbourhood_cleansed",
                         "revenue_per_head", "nb_properties")


def best_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Top three neighbourhoods by revenue per guest for each bedroom and guest layout."""
    return best_layouts_rows(clean(read_table(spark, root, "listings")))


def let_versus_rent(spark: SparkSession, root: str) -> DataFrame:
    """Expected monthly short-let income against average rent, 1 and 3 bedrooms, downtown or not."""
    c = clean(read_table(spark, root, "listings")).filter(F.col("bedrooms").isin(1, 3))
    c = c.withColumn("is_downtown", F.coalesce(F.col("neighbourhood_cleansed") == "Downtown", F.lit(False)))
    g = c.groupBy("is_downtown", "bedrooms").agg(
        F.round(F.avg("availability_30"), 2).alias("availability_30_avg"),
        F.round(F.avg("price"), 2).alias("price_avg"))
    g = g.withColumn("income_avg", (F.lit(30) - F.col("availability_30_avg")) * F.col("price_avg"))
    rents = spark.createDataFrame(RENTS, "is_downtown boolean, bedrooms int, rent_avg double")
    j = g.join(rents, ["is_downtown", "bedrooms"])
    return j.select("is_downtown", "bedrooms", "availability_30_avg", "price_avg", "income_avg", "rent_avg",
                    (F.col("income_avg") > F.col("rent_avg")).alias("is_let_better"))


# --------------------------------------------------------------------------- DuckDB statements of the same results

_CLEAN = """
WITH p AS (SELECT *, TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS p FROM listings),
k AS (SELECT * FROM p WHERE p <= 20000),
c AS (SELECT * EXCLUDE (price, p), p AS price FROM k
      WHERE id NOT IN (SELECT id FROM k WHERE p > 5000 AND bedrooms < 3)),
r AS (SELECT *, (365 - availability_365) * price AS revenue FROM c)
"""

CLEAN_LISTINGS_SQL = _CLEAN + """
SELECT id, host_id, price, bedrooms, accommodates, room_type, neighbourhood_cleansed, availability_30,
       availability_365, reviews_per_month, review_scores_rating FROM c
"""

HOST_REVENUE_SQL = _CLEAN + """
SELECT host_id, sum(revenue) AS revenue_per_host, count(*) AS nb_properties FROM r GROUP BY 1
"""

TOP_HOSTS_BY_REVENUE_SQL = _CLEAN + """
, h AS (SELECT host_id, sum(revenue) AS revenue_per_host, count(*) AS nb_properties FROM r GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue_per_host DESC NULLS LAST, host_id) AS INT) AS position,
       host_id, revenue_per_host, nb_properties
FROM h ORDER BY revenue_per_host DESC NULLS LAST, host_id LIMIT 5
"""

REVENUE_REVIEW_CORRELATION_SQL = _CLEAN + """
, z AS (SELECT coalesce(revenue, 0) AS rv, coalesce(reviews_per_month, 0) AS rpm,
               coalesce(review_scores_rating, 0) AS rating FROM r)
SELECT 'reviews_per_month' AS measure,
       CASE WHEN var_pop(rv) > 0 AND var_pop(rpm) > 0 THEN corr(rv, rpm) END AS r, count(*) AS n FROM z
UNION ALL
SELECT 'review_scores_rating', CASE WHEN var_pop(rv) > 0 AND var_pop(rating) > 0 THEN corr(rv, rating) END,
       count(*) FROM z
"""

AREA_REVENUE_SQL = _CLEAN + """
SELECT neighbourhood_cleansed,
       sum(revenue) FILTER (WHERE bedrooms IS NOT NULL) AS revenue_grouped,
       count(*) FILTER (WHERE bedrooms IS NOT NULL) AS nb_properties,
       sum(revenue) FILTER (WHERE bedrooms IS NOT NULL) / nullif(count(*) FILTER (WHERE bedrooms IS NOT NULL), 0)
         AS revenue,
       round(avg(availability_365), 2) AS availability_365_avg
FROM r GROUP BY 1
"""

BEST_LAYOUTS_SQL = _CLEAN + """
, g AS (SELECT neighbourhood_cleansed, room_type, bedrooms, accommodates, sum(revenue) AS revenue_grouped,
               count(*) AS nb_properties
        FROM r WHERE bedrooms IS NOT NULL AND room_type IN ('Entire home/apt', 'Private room')
             AND accommodates <= 2 * bedrooms
        GROUP BY 1, 2, 3, 4),
h AS (SELECT *, revenue_grouped / nullif(accommodates, 0) / nb_properties AS revenue_per_head FROM g),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY room_type, bedrooms, accommodates
                     ORDER BY revenue_per_head DESC NULLS LAST, neighbourhood_cleansed ASC NULLS LAST) AS INT)
                AS rank_in_layout FROM h)
SELECT room_type, bedrooms, accommodates, rank_in_layout, neighbourhood_cleansed, revenue_per_head, nb_properties
FROM ranked WHERE rank_in_layout <= 3
"""

LET_VERSUS_RENT_SQL = _CLEAN + """
, g AS (SELECT coalesce(neighbourhood_cleansed = 'Downtown', false) AS is_downtown, bedrooms,
               round(avg(availability_30), 2) AS availability_30_avg, round(avg(price), 2) AS price_avg
        FROM c WHERE bedrooms IN (1, 3) GROUP BY 1, 2),
rents(is_downtown, bedrooms, rent_avg) AS (VALUES (true, 1, 2451.00::DOUBLE), (true, 3, 4484.44::DOUBLE),
                                                  (false, 1, 2076.92::DOUBLE), (false, 3, 3221.00::DOUBLE))
SELECT g.is_downtown, g.bedrooms, availability_30_avg, price_avg, (30 - availability_30_avg) * price_avg AS income_avg,
       rent_avg, (30 - availability_30_avg) * price_avg > rent_avg AS is_let_better
FROM g JOIN rents ON g.is_downtown = rents.is_downtown AND g.bedrooms = rents.bedrooms
"""
