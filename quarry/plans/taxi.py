"""City trips: bronze to silver to gold layers over month partitions, zone
lookups, folder audits, transcoding and a streaming daily window count.

Trips are stored under ``year=YYYY/month=MM`` folders.  The silver layer is a
typed, renamed copy rewritten one month partition at a time (only the months
loaded are replaced); the gold layer summarises each pickup day per borough
and is also replaced month by month.  Folder labels stay text (``01``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import minutes_between, weekend_flag
from quarry.functions.text import collated
from quarry.operators.profile import max_lengths
from quarry.session import new_workspace, read_table
from quarry.sources import tables as T
from quarry.streaming.jobs import file_stream, land_feed, stream_windows_to_table

PARTITIONS = ["year", "month"]
SILVER_RENAMES = {"VendorID": "vendor_id", "RatecodeID": "rate_code_id", "PULocationID": "pu_location_id",
                  "DOLocationID": "do_location_id"}
SILVER_TYPES = [("vendor_id", "int"), ("lpep_pickup_datetime", "timestamp_ntz"),
                ("lpep_dropoff_datetime", "timestamp_ntz"), ("store_and_fwd_flag", "string"),
                ("rate_code_id", "int"), ("pu_location_id", "int"), ("do_location_id", "int"),
                ("passenger_count", "int"), ("trip_distance", "double"), ("fare_amount", "double"),
                ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"), ("tolls_amount", "double"),
                ("ehail_fee", "int"), ("improvement_surcharge", "double"), ("total_amount", "double"),
                ("payment_type", "int"), ("trip_type", "int"), ("congestion_surcharge", "double"),
                ("year", "string"), ("month", "string")]
# Payment and trip-type codes counted by the gold layer.
PAYMENT_CARD, PAYMENT_CASH = 1, 2
TRIP_STREET_HAIL, TRIP_DISPATCH = 1, 2
ZONE_QUERY = "saint-eloi park"


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trips")


def _zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "taxi_zones")


def folder_filter(months: list[tuple[str, str]] | None):
    """Predicate on the folder labels for a list of (year, month) folders."""
    if months is None:
        return F.lit(True)
    cond = F.lit(False)
    for y, m in months:
        cond = cond | ((F.col("year") == y) & (F.col("month") == m))
    return cond


def silver_rows(bronze: DataFrame, months: list[tuple[str, str]] | None = None) -> DataFrame:
    """Typed, renamed trip rows of the listed folders (all when None)."""
    b = bronze.filter(folder_filter(months)).withColumnsRenamed(SILVER_RENAMES)
    return b.select(*[F.col(c).cast(t).alias(c) for c, t in SILVER_TYPES])


def trips_silver_job(bronze: DataFrame, path: str, months: list[tuple[str, str]] | None = None,
                     view: str | None = "silver_trips") -> DataFrame:
    """Rewrite the silver month partitions of the loaded folders only; other
    months keep their files.  A view stored in the catalog is (re)declared over them."""
    spark = bronze.sparkSession
    T.overwrite_partitions(silver_rows(bronze, months), path, PARTITIONS)
    schema = ", ".join(f"{c} {t}" for c, t in SILVER_TYPES)
    if view:
        T.store_view(spark, view, path, schema, PARTITIONS)
        return spark.table(view)
    return spark.read.schema(schema).parquet(path)


def trips_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver trip layer of every folder, partitioned by year and month."""
    ws = new_workspace(spark, "trips_silver")
    return trips_silver_job(_trips(spark, root), f"{ws}/silver/trips")


def gold_rows(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Per folder month, pickup borough and pickup date: day name, weekend flag,
    payment and trip-type counts, distance, minutes and fare totals."""
    s = silver.filter(F.col("payment_type").isNotNull() & F.col("trip_type").isNotNull())
    z = zones.select(F.col("location_id").cast("int").alias("pu_location_id"), "borough")
    j = s.join(z, "pu_location_id").withColumn("trip_date", F.to_date("lpep_pickup_datetime"))
    g = j.groupBy("year", "month", "borough", "trip_date").agg(
        F.count_if(F.col("payment_type") == PAYMENT_CARD).cast("int").alias("card_trip_count"),
        F.count_if(F.col("payment_type") == PAYMENT_CASH).cast("int").alias("cash_trip_count"),
        F.count_if(F.col("trip_type") == TRIP_STREET_HAIL).cast("int").alias("street_hail_trip_count"),
        F.count_if(F.col("trip_type") == TRIP_DISPATCH).cast("int").alias("dispatch_trip_count"),
        F.sum("trip_distance").alias("trip_distance"),
        F.sum(minutes_between("lpep_pickup_datetime", "lpep_dropoff_datetime")).cast("int").alias("trip_duration"),
        F.sum("fare_amount").alias("fare_amount"))
    day = F.date_format("trip_date", "EEEE")
    return g.select("year", "month", "borough", "trip_date", day.alias("trip_day"),
                    weekend_flag(day).alias("trip_day_weekend_ind"), "card_trip_count", "cash_trip_count",
                    "street_hail_trip_count", "dispatch_trip_count", "trip_distance", "trip_duration", "fare_amount")


def gold_job(silver: DataFrame, zones: DataFrame, path: str, view: str | None = None) -> DataFrame:
    """Writes the gold summary of the silver rows' months, and stores a view over it if named."""
    rows = gold_rows(silver, zones)
    T.overwrite_partitions(rows, path, PARTITIONS)
    if view:
        T.store_view(silver.sparkSession, view, path, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema), PARTITIONS)
    return silver.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def layer_audit(silver: DataFrame, gold: DataFrame, zones: DataFrame) -> DataFrame:
    """Every silver trip of a month is in the gold layer, lacks a code, or starts in no known zone; with both layers' fares."""
    known = zones.select(F.col("location_id").cast("int").alias("pu_location_id"), F.lit(True).alias("__zone")).distinct()
    missing = F.col("payment_type").isNull() | F.col("trip_type").isNull()
    unknown = ~missing & F.col("__zone").isNull()
    months = silver.join(known, "pu_location_id", "left").groupBy(*PARTITIONS).agg(
        F.count("*").alias("silver_trips"), F.count_if(~missing & ~unknown).alias("gold_trips"),
        F.count_if(missing).alias("missing_codes"), F.count_if(unknown).alias("unknown_zone"),
        F.coalesce(F.sum("fare_amount"), F.lit(0.0)).alias("silver_fare_amount"))
    fares = gold.groupBy(*PARTITIONS).agg(F.sum("fare_amount").alias("gold_fare_amount"))
    return months.join(fares, PARTITIONS, "left").fillna(0.0, ["gold_fare_amount"])


def trip_layer_audit(spark: SparkSession, root: str) -> DataFrame:
    """Both trip layers written and published as stored views, and what the gold layer leaves out in each month."""
    ws = new_workspace(spark, "trip_layers")
    silver = trips_silver_job(_trips(spark, root), f"{ws}/silver/trips")
    gold_job(silver, _zones(spark, root), f"{ws}/gold/trips_daily", "gold_trips_daily")
    return layer_audit(silver, spark.table("gold_trips_daily"), _zones(spark, root))


def trips_gold_daily(spark: SparkSession, root: str) -> DataFrame:
    """Gold daily trip summary per borough, each month partition replaced alone."""
    ws = new_workspace(spark, "trips_gold")
    return gold_job(silver_rows(_trips(spark, root)), _zones(spark, root), f"{ws}/gold/trips_daily")


def route_rows(trips: DataFrame) -> DataFrame:
    """Trip count and fare total per folder month, pickup and drop-off zone.

    Fares are summed as decimals so the total does not depend on row order."""
    return trips.groupBy("year", "month", F.col("PULocationID").alias("pu_location_id"),
                         F.col("DOLocationID").alias("do_location_id")).agg(
        F.count(F.lit(1)).alias("total_trip_count"),
        F.round(F.sum(F.col("fare_amount").cast("decimal(18,4)")), 2).cast("double").alias("total_fare_amount"))


def trips_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Trip count and fare per month and route, written partitioned by year and month."""
    path = f"{new_workspace(spark, 'trips_by_route')}/trips_by_route"
    out = T.write_partitioned(route_rows(_trips(spark, root)), path, PARTITIONS)
    return out.select("year", "month", "pu_location_id", "do_location_id", "total_trip_count", "total_fare_amount")


def passengers_rows(trips: DataFrame, months: list[tuple[str, str]], start: dt.datetime,
                    end: dt.datetime) -> DataFrame:
    """Trips per pickup year and passenger count within folders and an
    inclusive pickup range (the folder filter prunes before reading)."""
    t = trips.filter(folder_filter(months)).filter(
        F.col("lpep_pickup_datetime").between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")))
    return t.groupBy(F.year("lpep_pickup_datetime").alias("trip_year"), "passenger_count").agg(
        F.count(F.lit(1)).alias("trip_count"))


def trips_by_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Trips per year and passenger count, folders 2020-01..03, pickups to 31 March 00:00 inclusive."""
    months = [("2020", "01"), ("2020", "02"), ("2020", "03")]
    return passengers_rows(_trips(spark, root), months, dt.datetime(2020, 1, 1), dt.datetime(2020, 3, 31))


def trip_counts_by_folder(spark: SparkSession, root: str) -> DataFrame:
    """Row count per source folder."""
    return _trips(spark, root).groupBy("year", "month").agg(F.count(F.lit(1)).alias("trip_count"))


def folder_violations(trips: DataFrame) -> DataFrame:
    """Rows per folder breaking basic invariants, and repeated rows.

    Identical rows are first collapsed with their count (one shuffle, combined
    map-side), so a heavily repeated row costs one group, not one task."""
    cols = [F.col(f"`{c}`") for c in trips.columns]
    d = trips.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    n = F.col("__n")

    def count(cond):
        return F.sum(F.when(F.coalesce(cond, F.lit(False)), n).otherwise(0)).cast("bigint")

    pickup_ym = F.date_format("lpep_pickup_datetime", "yyyy-MM")
    return d.groupBy("year", "month").agg(
        F.sum(n).cast("bigint").alias("rows"),
        count(pickup_ym != F.concat_ws("-", "year", "month")).alias("outside_folder"),
        count(F.col("lpep_dropoff_datetime") < F.col("lpep_pickup_datetime")).alias("dropoff_before_pickup"),
        count(F.col("fare_amount") < 0).alias("negative_fare"),
        count(F.col("trip_distance") == 0).alias("zero_distance"),
        count(F.col("payment_type").isNull()).alias("missing_payment"),
        F.sum(n - 1).cast("bigint").alias("repeated"))


def trips_folder_violations(spark: SparkSession, root: str) -> DataFrame:
    """Invariant violations per folder month."""
    return folder_violations(_trips(spark, root))


def zone_lookup(zones: DataFrame, trips: DataFrame, name: str) -> DataFrame:
    """Zones whose name equals ``name`` ignoring case and accents, with pickup counts."""
    z = zones.filter(collated("zone") == F.lit(name).cast("string collate UNICODE_CI_AI")) \
        .select("location_id", "borough", "zone")
    ids = z.select(F.col("location_id").cast("int").alias("PULocationID"))
    # the matched zones are a handful of lookup rows
    picked = trips.select("PULocationID").join(ids, "PULocationID", "left_semi") \
        .groupBy("PULocationID").agg(F.count(F.lit(1)).alias("pickups"))
    j = z.join(picked, z["location_id"].cast("int") == picked["PULocationID"], "left")
    return j.select("location_id", "borough", "zone", F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups"))


def zone_name_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Zones named like ``saint-eloi park`` (case and accents ignored) and their pickups."""
    return zone_lookup(_zones(spark, root), _trips(spark, root), ZONE_QUERY)


def zone_max_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Longest value of each text column of the zone lookup."""
    return max_lengths(_zones(spark, root))


def taxi_zone_silver(spark: SparkSession, root: str) -> DataFrame:
    """Zone lookup materialised as a Parquet table registered in the silver layer."""
    ws = new_workspace(spark, "taxi_zone_silver")
    T.create_layer(spark, "silver", f"{ws}/silver")
    out = T.materialize({"taxi_zone": _zones(spark, root).select("location_id", "borough", "zone", "service_zone")},
                        f"{ws}/silver", database="silver")
    return out["taxi_zone"]


def trips_transcode(spark: SparkSession, root: str, codec: str = "gzip") -> DataFrame:
    """Trip files copied to another Parquet codec; the copy as read back."""
    dst = f"{new_workspace(spark, 'trips_transcode')}/trips"
    return T.transcode_parquet(spark, f"{root.rstrip('/')}/trips.parquet", dst, codec)


def trips_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Trips, mean fare and mean distance per pickup weekday and hour of day."""
    t = _trips(spark, root)
    return t.groupBy(F.date_format("lpep_pickup_datetime", "EEEE").alias("pickup_day"),
                     F.hour("lpep_pickup_datetime").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("fare_amount_avg"),
        F.avg("trip_distance").alias("trip_distance_avg"))


def daily_windows(stream: DataFrame) -> DataFrame:
    """Trips and fares per 24-hour window of pickup wall-clock time, from midnight."""
    g = stream.groupBy(F.window("lpep_pickup_datetime", "24 hours").alias("w")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("fare_amount").cast("decimal(18,4)")).alias("fare"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips",
                    F.col("fare").cast("double").alias("fare_amount"))


def trips_daily_windows_job(spark: SparkSession, landing: str, schema, sink: str, checkpoint: str,
                            max_files: int | None = None) -> DataFrame:
    s = file_stream(spark, landing, schema, max_files).select("lpep_pickup_datetime", "fare_amount")
    stream_windows_to_table(spark, daily_windows(s), sink, checkpoint)
    return spark.read.parquet(sink)


def stream_trip_daily_windows(spark: SparkSession, root: str) -> DataFrame:
    """Streaming trip counts and fares per day window over the month folders as they arrive."""
    ws = new_workspace(spark, "stream_trip_windows")
    trips = _trips(spark, root)
    landing = f"{ws}/landing/trips"
    land_feed(trips, landing, PARTITIONS)
    return trips_daily_windows_job(spark, landing, trips.schema, f"{ws}/windows", f"{ws}/_checkpoints/windows")


# --------------------------------------------------------------------------- DuckDB statements of the same results

TRIP_LAYER_AUDIT_SQL = """
WITH t AS (
  SELECT year, month, fare_amount, payment_type IS NULL OR trip_type IS NULL AS missing,
         PULocationID IN (SELECT location_id FROM taxi_zones) AS known
  FROM trips)
SELECT year, month, count(*) AS silver_trips, count(*) FILTER (NOT missing AND known) AS gold_trips,
       count(*) FILTER (missing) AS missing_codes, count(*) FILTER (NOT missing AND NOT known) AS unknown_zone,
       sum(fare_amount) AS silver_fare_amount, coalesce(sum(fare_amount) FILTER (NOT missing AND known), 0) AS gold_fare_amount
FROM t GROUP BY 1, 2
"""

TRIPS_SILVER_SQL = """
SELECT VendorID AS vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
       RatecodeID AS rate_code_id, PULocationID AS pu_location_id, DOLocationID AS do_location_id, passenger_count,
       trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
       total_amount, payment_type, trip_type, congestion_surcharge, year, month
FROM trips
"""

TRIPS_GOLD_DAILY_SQL = """
WITH j AS (
  SELECT t.*, z.borough, CAST(t.lpep_pickup_datetime AS DATE) AS trip_date
  FROM trips t JOIN taxi_zones z ON z.location_id = t.PULocationID
  WHERE t.payment_type IS NOT NULL AND t.trip_type IS NOT NULL)
SELECT year, month, borough, trip_date, dayname(trip_date) AS trip_day,
       CASE WHEN dayname(trip_date) IN ('Saturday', 'Sunday') THEN 'Y' ELSE 'N' END AS trip_day_weekend_ind,
       CAST(count(*) FILTER (WHERE payment_type = 1) AS INT) AS card_trip_count,
       CAST(count(*) FILTER (WHERE payment_type = 2) AS INT) AS cash_trip_count,
       CAST(count(*) FILTER (WHERE trip_type = 1) AS INT) AS street_hail_trip_count,
       CAST(count(*) FILTER (WHERE trip_type = 2) AS INT) AS dispatch_trip_count,
       sum(trip_distance) AS trip_distance,
       CAST(sum(date_diff('minute', date_trunc('minute', lpep_pickup_datetime),
                          date_trunc('minute', lpep_dropoff_datetime))) AS INT) AS trip_duration,
       sum(fare_amount) AS fare_amount
FROM j GROUP BY year, month, borough, trip_date
"""

TRIPS_BY_ROUTE_SQL = """
SELECT year, month, PULocationID AS pu_location_id, DOLocationID AS do_location_id, count(*) AS total_trip_count,
       CAST(round(sum(CAST(fare_amount AS DECIMAL(18, 4))), 2) AS DOUBLE) AS total_fare_amount
FROM trips GROUP BY 1, 2, 3, 4
"""

TRIPS_BY_PASSENGERS_SQL = """
SELECT CAST(year(lpep_pickup_datetime) AS INT) AS trip_year, passenger_count, count(*) AS trip_count
FROM trips
WHERE year = '2020' AND month IN ('01', '02', '03')
  AND lpep_pickup_datetime BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2020-03-31 00:00:00'
GROUP BY 1, 2
"""

TRIP_COUNTS_BY_FOLDER_SQL = "SELECT year, month, count(*) AS trip_count FROM trips GROUP BY 1, 2"

TRIPS_FOLDER_VIOLATIONS_SQL = """
SELECT year, month, count(*) AS rows,
       count(*) FILTER (WHERE strftime(lpep_pickup_datetime, '%Y-%m') <> year || '-' || month) AS outside_folder,
       count(*) FILTER (WHERE lpep_dropoff_datetime < lpep_pickup_datetime) AS dropoff_before_pickup,
       count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
       count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
       count(*) FILTER (WHERE payment_type IS NULL) AS missing_payment,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips d WHERE d.year = t.year AND d.month = t.month))
         AS repeated
FROM trips t GROUP BY year, month
"""

ZONE_MAX_LENGTHS_SQL = """
SELECT 'borough' AS column_name, CAST(max(length(rtrim(borough))) AS INT) AS max_length, count(*) AS row_count
FROM taxi_zones
UNION ALL SELECT 'zone', CAST(max(length(rtrim(zone))) AS INT), count(*) FROM taxi_zones
UNION ALL SELECT 'service_zone', CAST(max(length(rtrim(service_zone))) AS INT), count(*) FROM taxi_zones
"""

TAXI_ZONE_SILVER_SQL = "SELECT location_id, borough, zone, service_zone FROM taxi_zones"

TRIPS_TRANSCODE_SQL = "SELECT * FROM trips"

ZONE_NAME_LOOKUP_SQL = """
SELECT z.location_id, z.borough, z.zone, count(t.PULocationID) AS pickups
FROM taxi_zones z LEFT JOIN trips t ON t.PULocationID = z.location_id
WHERE lower(strip_accents(z.zone)) = 'saint-eloi park'
GROUP BY 1, 2, 3
"""

STREAM_TRIP_DAILY_WINDOWS_SQL = """
SELECT date_trunc('day', lpep_pickup_datetime) AS window_start,
       date_trunc('day', lpep_pickup_datetime) + INTERVAL 1 DAY AS window_end, count(*) AS trips,
       CAST(sum(CAST(fare_amount AS DECIMAL(18, 4))) AS DOUBLE) AS fare_amount
FROM trips GROUP BY 1, 2
"""

PAYMENT_ELEMENT = "sub_type smallint, value string"


def payment_type_lookup(lines: DataFrame) -> DataFrame:
    """A JSON-lines payment-type lookup (``payment_type`` and an array
    ``payment_type_desc`` of ``{sub_type, value}``) to one typed row per
    sub-type; a type with an empty array yields no row."""
    from quarry.functions.json import json_explode, json_value
    rows = lines.select(json_value("value", "$.payment_type", "smallint").alias("payment_type"),
                        F.get_json_object("value", "$.payment_type_desc").alias("desc"))
    return json_explode(rows, "desc", PAYMENT_ELEMENT).withColumnRenamed("value", "payment_type_desc")

TRIPS_HOURLY_PROFILE_SQL = """
SELECT dayname(lpep_pickup_datetime) AS pickup_day, CAST(hour(lpep_pickup_datetime) AS INT) AS pickup_hour,
       count(*) AS trips, avg(fare_amount) AS fare_amount_avg, avg(trip_distance) AS trip_distance_avg
FROM trips GROUP BY 1, 2
"""
