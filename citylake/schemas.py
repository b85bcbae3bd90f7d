"""Table schemas, payload key lists, CSV header maps and NA tokens."""

from __future__ import annotations

from pyspark.sql import types as T

# Text that pandas' CSV reader turns into a missing value by default (exact, case-sensitive).
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

WEATHER_SOURCE = "open-meteo"
POI_SOURCE = "TomTom API"

# Keys each forecast block must carry for the silver jobs to use a payload.
DAILY_KEYS = ["time", "temperature_2m_max", "temperature_2m_min", "wind_speed_10m_max", "weather_code"]
HOURLY_KEYS = [
    "time", "temperature_2m", "relative_humidity_2m", "rain", "showers", "snowfall",
    "visibility", "wind_speed_10m", "weather_code",
]
CURRENT_KEYS = [
    "time", "temperature_2m", "is_day", "rain", "snowfall", "showers", "weather_code",
    "wind_speed_10m", "relative_humidity_2m", "precipitation",
]

# Variables requested from the forecast API per block, in the order sent.
FORECAST_REQUEST = {
    "daily": ["weather_code", "temperature_2m_max", "temperature_2m_min", "rain_sum", "showers_sum",
              "snowfall_sum", "wind_speed_10m_max", "sunset", "daylight_duration"],
    "hourly": ["temperature_2m", "relative_humidity_2m", "rain", "showers", "snowfall", "weather_code",
               "wind_speed_10m", "visibility"],
    "current": ["temperature_2m", "is_day", "rain", "snowfall", "showers", "weather_code", "wind_speed_10m",
                "relative_humidity_2m", "precipitation"],
}

BRONZE_PAYLOAD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("raw_data", T.StringType()),
])

LOCATIONS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

RECORDED_RESPONSES = T.StructType([
    T.StructField("api", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("params", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

API_RESPONSES = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("api", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# CSV headers and the text columns they land in, in file order.
RESTAURANT_HEADERS = [
    ("Restaurant ID", "restaurant_id"),
    ("Restaurant Name", "restaurant_name"),
    ("Category", "category"),
    ("City", "city"),
    ("Area", "area"),
    ("Longitude", "longitude"),
    ("Latitude", "latitude"),
]

HOTEL_HEADERS = [
    ("Type", "type"),
    ("Name", "name"),
    ("Link", "link"),
    ("Latitude", "latitude"),
    ("Longitude", "longitude"),
    ("Check-In Time", "check_in_time"),
    ("Check-Out Time", "check_out_time"),
    ("Overall Rating", "overall_rating"),
    ("Reviews", "reviews"),
    ("Location Rating", "location_rating"),
    ("Amenities", "amenities"),
    ("Excluded Amenities", "excluded_amenities"),
    ("Essential Info", "essential_info"),
    ("Nearby Places", "nearby_places"),
    ("Ratings Breakdown", "ratings_breakdown"),
    ("Reviews Breakdown", "reviews_breakdown"),
    ("Rate per Night (Lowest)", "rate_per_night_lowest"),
    ("Rate per Night (Before Taxes and Fees)", "rate_per_night_before_taxes_and_fees"),
    ("Total Rate (Lowest)", "total_rate_lowest"),
    ("Total Rate (Before Taxes and Fees)", "total_rate_before_taxes_and_fees"),
]

HOTEL_NUMERIC = ["latitude", "longitude", "overall_rating", "location_rating"]
HOTEL_PRICE_COLUMNS = [
    "rate_per_night_lowest", "rate_per_night_before_taxes_and_fees",
    "total_rate_lowest", "total_rate_before_taxes_and_fees",
]


def csv_text_schema(headers: list[tuple[str, str]]) -> T.StructType:
    """Snapshot rows as text: source file, record number and one string per header."""
    fields = [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    fields += [T.StructField(col, T.StringType()) for _, col in headers]
    return T.StructType(fields)


# Characters that the warehouse's text columns take.
RESTAURANT_TEXT_LIMITS = {"restaurant_name": 100, "category": 255, "city": 100, "area": 100}
HOTEL_TEXT_LIMITS = {"type": 100, "name": 250, "check_in_time": 100, "check_out_time": 100,
                     **{price: 150 for price in HOTEL_PRICE_COLUMNS}}

RESTAURANT_CSV = csv_text_schema(RESTAURANT_HEADERS)
HOTEL_CSV = csv_text_schema(HOTEL_HEADERS)

_TYPES = {"long": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(),
          "boolean": T.BooleanType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType()}


def _table(columns: str) -> T.StructType:
    """Schema from ``name type, ...``, which needs no session."""
    return T.StructType([T.StructField(name, _TYPES[type_]) for name, type_ in map(str.split, columns.split(","))])


# The silver tables.
SILVER_DAILY = _table(
    "id long, city string, date date, temp_max double, temp_min double, wind_speed_max double, weather_code int, "
    "ingested_at timestamp_ntz")
SILVER_HOURLY = _table(
    "id long, city string, date timestamp_ntz, temp double, humidity int, rain boolean, showers boolean, "
    "snowfall boolean, visibility int, wind_speed double, weather_code int, ingested_at timestamp_ntz")
SILVER_CURRENT = _table(
    "id long, city string, date timestamp_ntz, temperature double, is_day boolean, rain boolean, snowfall boolean, "
    "showers boolean, weather_code int, wind_speed double, humidity double, precipitation boolean, ingested_at date")
SILVER_LANDMARKS = _table(
    "id long, city string, score double, distance double, latitude double, longitude double, address string, "
    "category string, landmark_name string, ingested_at timestamp_ntz")

# Published (warehouse) names of the six landing tables.
PUBLISHED_NAMES = {
    "bronze_hotels": "Bronze_hotel_data",
    "bronze_restaurants": "Bronze_restaurant_data",
    "silver_landmarks": "Silver_famous_landmark_data",
    "silver_current": "Bronze_current_weather_data",
    "silver_daily": "Bronze_daily_weather_data",
    "silver_hourly": "Bronze_hourly_weather_data",
}
