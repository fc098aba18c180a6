"""Declared schemas of the raw items, the clean table and the marts."""

from __future__ import annotations

from pyspark.sql import types as T

_ID_NAME = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

# One vacancy item as the search API returns it.
ITEM_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("employer", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("trusted", T.BooleanType()),
    ])),
    T.StructField("area", _ID_NAME),
    T.StructField("salary", T.StructType([
        T.StructField("from", T.LongType()),
        T.StructField("to", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("gross", T.BooleanType()),
    ])),
    T.StructField("experience", _ID_NAME),
    T.StructField("employment", _ID_NAME),
    T.StructField("schedule", _ID_NAME),
    T.StructField("professional_roles", T.ArrayType(_ID_NAME)),
    T.StructField("snippet", T.StructType([
        T.StructField("requirement", T.StringType()),
        T.StructField("responsibility", T.StringType()),
    ])),
    T.StructField("published_at", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("address", T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("building", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
    ])),
    T.StructField("alternate_url", T.StringType()),
])

ITEM_COLUMNS = [f.name for f in ITEM_SCHEMA.fields]

# Columns the crawler adds when it lands an item.
LANDING_COLUMNS = ["run_date", "crawl_id", "keyword", "page", "fetched_at"]

LANDING_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])

RECORD_SCHEMA = T.StructType(ITEM_SCHEMA.fields + LANDING_SCHEMA.fields)

# The flat clean table, in the column order downstream readers rely on.
CLEAN_SCHEMA = T.StructType([
    T.StructField("vacancy_id", T.LongType()),
    T.StructField("vacancy_name", T.StringType()),
    T.StructField("employer_name", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("average_salary", T.DoubleType()),
    T.StructField("experience", T.IntegerType()),
    T.StructField("employment", T.StringType()),
    T.StructField("publish_date", T.StringType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
])

CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# The first five clean columns as the mart job reads them back from CSV.
MART_INPUT_SCHEMA = T.StructType([
    T.StructField("vacancy_id", T.StringType()),
    T.StructField("vacancy_name", T.StringType()),
    T.StructField("employer_name", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("average_salary", T.DoubleType()),
])

AVERAGE_SALARY_SCHEMA = T.StructType([
    T.StructField("vacancy_name", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("average_salary", T.DoubleType()),
])

DEMAND_SCHEMA = T.StructType([
    T.StructField("vacancy_name", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("demand_count", T.LongType()),
])

WEEKDAY_ACTIVITY_SCHEMA = T.StructType([
    T.StructField("weekday", T.IntegerType()),
    T.StructField("vacancy_count", T.LongType()),
])

RATE_SCHEMA = T.StructType([
    T.StructField("rate_date", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("rate", T.DoubleType()),
])
