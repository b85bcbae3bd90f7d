"""Parsing and validation of stored API payloads (forecast and POI search JSON).

Each payload is parsed once with ``from_json`` into only the fields a job needs, typed on the
way in: times as text, every measure as double (numbers may be written as 24140, 24140.0 or
24140.00; reading them as int would null the whole array). A payload that is not a JSON object
lands in the corrupt-record field.

Current conditions may be null but their keys must exist. Both read as NULL, so a payload with a
null among them has its keys listed in a second look at the text; others are parsed once. A place's
name is read with its JSON type, since a number is no name.

Flattening builds one struct per array index with ``transform`` and ``inline``s it, so each
output row carries only its own items, never a copy of the whole payload.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylake.functions import nonzero_flag, text_to_double, truncate_to_int
from citylake.schemas import CURRENT_KEYS, DAILY_KEYS, HOURLY_KEYS

_CORRUPT = "_corrupt"
_CURRENT_FOUND = "_current_keys"
BLOCK_KEYS = {"daily": DAILY_KEYS, "hourly": HOURLY_KEYS, "current": CURRENT_KEYS}


def _block_type(block: str) -> T.StructType:
    """Typed schema of one forecast block: ``time`` as text, measures as double."""
    if block == "current":
        return T.StructType([T.StructField(k, T.StringType() if k == "time" else T.DoubleType())
                             for k in CURRENT_KEYS])
    return T.StructType([T.StructField(k, T.ArrayType(T.StringType() if k == "time" else T.DoubleType()))
                         for k in BLOCK_KEYS[block]])

POI_RESULT = T.StructType([
    T.StructField("poi", T.StructType([
        T.StructField("name", T.VariantType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
    ])),
    T.StructField("address", T.StructType([T.StructField("freeformAddress", T.StringType())])),
    T.StructField("position", T.StructType([
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ])),
    T.StructField("dist", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
])


def _parse(df: DataFrame, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField(_CORRUPT, T.StringType())])
    parsed = F.from_json("raw_data", full, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    out = df.withColumn("_payload", parsed)
    # A corrupt record can still be a JSON object whose values have unexpected types;
    # only then is the (cheap, rare) key scan needed to tell it from broken text.
    is_object = F.col("_payload").isNotNull() & (
        F.col(f"_payload.{_CORRUPT}").isNull() | F.json_object_keys("raw_data").isNotNull()
    )
    cols = [F.col(f"_payload.{f.name}").alias(f.name) for f in schema.fields]
    if "current" in schema.fieldNames():
        some_null = F.lit(False)
        for k in CURRENT_KEYS:
            some_null = some_null | F.col(f"_payload.current.{k}").isNull()
        keys = F.json_object_keys(F.get_json_object("raw_data", "$.current"))
        cols.append(F.when(some_null, keys).otherwise(F.array(*map(F.lit, CURRENT_KEYS))).alias(_CURRENT_FOUND))
    return out.select(*[c for c in df.columns if c != "raw_data"], is_object.alias("is_object"), *cols)


def parse_forecasts(bronze: DataFrame, blocks: Sequence[str] = ("daily", "hourly", "current")) -> DataFrame:
    """Bronze forecast rows with ``is_object`` and one typed struct column per requested block."""
    fields = [T.StructField(b, _block_type(b)) for b in blocks]
    return _parse(bronze, T.StructType(fields))


def _missing(block: str) -> Column:
    m = F.col(block)
    if block == "current":
        required = F.array(*map(F.lit, CURRENT_KEYS))
        return F.coalesce(F.size(F.array_except(required, _CURRENT_FOUND)) > 0, F.lit(True))
    absent = [m[k].isNull() for k in BLOCK_KEYS[block]]
    out = m.isNull()
    for a in absent:
        out = out | a
    return F.coalesce(out, F.lit(True))


def _short(block: str) -> Column:
    m = F.col(block)
    n = F.size(m["time"])
    out = F.lit(False)
    for k in BLOCK_KEYS[block]:
        out = out | (F.size(m[k]) < n)
    return F.coalesce(out, F.lit(False))


def forecast_reason(blocks: Sequence[str]) -> Column:
    """First fault of a parsed forecast for the given blocks, or NULL when usable.

    'bad_json' (not a JSON object), then 'missing_key' (a block or required key absent or
    null), then 'short_array' (a required array shorter than its block's time array).
    """
    missing = F.lit(False)
    for b in blocks:
        missing = missing | _missing(b)
    short = F.lit(False)
    for b in blocks:
        if b != "current":
            short = short | _short(b)
    return (
        F.when(~F.col("is_object"), F.lit("bad_json"))
        .when(missing, F.lit("missing_key"))
        .when(short, F.lit("short_array"))
    )


def _items(block: str, keys: Sequence[str]) -> Column:
    m = F.col(block)
    return F.transform(
        m["time"],
        lambda t, i: F.struct(i.alias("idx"), t.alias("time"), *[F.get(m[k], i).alias(k) for k in keys if k != "time"]),
    )


def daily_rows(valid: DataFrame, keep: Sequence[str] = ("id", "city", "ingested_at")) -> DataFrame:
    """One typed row per index of ``daily.time`` of usable payloads."""
    flat = valid.select(*keep, F.inline(_items("daily", DAILY_KEYS)))
    return flat.select(
        *keep,
        "idx",
        F.col("time").try_cast("date").alias("date"),
        text_to_double(F.col("temperature_2m_max")).alias("temp_max"),
        text_to_double(F.col("temperature_2m_min")).alias("temp_min"),
        text_to_double(F.col("wind_speed_10m_max")).alias("wind_speed_max"),
        truncate_to_int(F.col("weather_code")).alias("weather_code"),
    )


def _hour(item: Column) -> dict[str, Column]:
    """Typed columns of one item of an hourly block."""
    return {
        "date": item["time"].try_cast("timestamp_ntz"),
        "temp": text_to_double(item["temperature_2m"]),
        "humidity": truncate_to_int(item["relative_humidity_2m"]),
        "rain": nonzero_flag(item["rain"]),
        "showers": nonzero_flag(item["showers"]),
        "snowfall": nonzero_flag(item["snowfall"]),
        "visibility": truncate_to_int(item["visibility"]),
        "wind_speed": text_to_double(item["wind_speed_10m"]),
        "weather_code": truncate_to_int(item["weather_code"]),
    }


def hourly_rows(valid: DataFrame, keep: Sequence[str] = ("id", "city", "ingested_at")) -> DataFrame:
    """One typed row per index of ``hourly.time`` of usable payloads."""
    flat = valid.select(*keep, F.explode(_items("hourly", HOURLY_KEYS)).alias("_item"))
    return flat.select(*keep, "_item.idx", *[c.alias(n) for n, c in _hour(F.col("_item")).items()])


def hourly_days(valid: DataFrame, keep: Sequence[str] = ("id", "city", "ingested_at")) -> DataFrame:
    """One row per payload and day of ``hourly.time``, partitioned by city and day.

    A payload's successive hours of one day travel as one row with an array per item, which takes a
    fraction of the room that a row per hour does. ``idx`` is the place of the first hour. See
    :func:`hours_of_days`.
    """
    measures = [k for k in HOURLY_KEYS if k != "time"]
    days = F.transform(F.col("hourly")["time"], lambda t: F.to_date(t.try_cast("timestamp_ntz")))
    # Each day beside the one before it.
    pairs = F.arrays_zip(days.alias("day"), F.concat(F.array(F.lit(None).cast("date")), days).alias("before"))
    begins = lambda p, i: (i == 0) | ~p["day"].eqNullSafe(p["before"])
    starts = F.array_compact(F.transform(F.slice(pairs, 1, F.size(days)), lambda p, i: F.when(begins(p, i), i)))
    stretches = valid.select(
        *keep, forecast_times("hourly").alias("time"), *[F.col("hourly")[k].alias(k) for k in measures],
        starts.alias("_starts")).select("*", F.posexplode("_starts").alias("_n", "idx"))
    length = F.coalesce(F.get("_starts", F.col("_n") + 1), F.size("time")) - F.col("idx")
    packed = stretches.withColumn("_length", length).select(
        *keep, F.to_date(F.get("time", F.col("idx"))).alias("day"), "idx",
        *[F.slice(k, F.col("idx") + 1, F.col("_length")).alias(k) for k in ("time", *measures)])
    # With a number given, Spark does not merge partitions by their compressed size, a fraction of what they take in memory.
    return packed.repartition(int(valid.sparkSession.conf.get("spark.sql.shuffle.partitions")), "city", "day")


def hours_of_days(days: DataFrame, keep: Sequence[str] = ("id", "city", "ingested_at")) -> DataFrame:
    """:func:`hourly_rows` with their ``day``, from the rows of :func:`hourly_days`."""
    items = F.arrays_zip("time", *[k for k in HOURLY_KEYS if k != "time"])
    hours = days.select(*keep, "day", F.col("idx").alias("_start"), F.posexplode(items).alias("_n", "_item"))
    return hours.select(*keep, "day", (F.col("_start") + F.col("_n")).alias("idx"),
                        *[c.alias(n) for n, c in _hour(F.col("_item")).items()])


def forecast_times(block: str) -> Column:
    """All times of a parsed ``daily`` or ``hourly`` block, typed as the ``date`` of its rows."""
    return F.transform(F.col(block)["time"], lambda t: t.try_cast("date" if block == "daily" else "timestamp_ntz"))


def current_row(valid: DataFrame) -> dict[str, Column]:
    """Typed current-conditions columns of a usable payload, in silver order."""
    m = F.col("current")
    return {
        "date": m["time"].try_cast("timestamp_ntz"),
        "temperature": text_to_double(m["temperature_2m"]),
        "is_day": nonzero_flag(m["is_day"]),
        "rain": nonzero_flag(m["rain"]),
        "snowfall": nonzero_flag(m["snowfall"]),
        "showers": nonzero_flag(m["showers"]),
        "weather_code": truncate_to_int(m["weather_code"]),
        "wind_speed": text_to_double(m["wind_speed_10m"]),
        "humidity": text_to_double(m["relative_humidity_2m"]),
        "precipitation": nonzero_flag(m["precipitation"]),
    }


def parse_pois(bronze: DataFrame) -> DataFrame:
    """Bronze POI rows with ``is_object`` and the typed ``results`` array."""
    return _parse(bronze, T.StructType([T.StructField("results", T.ArrayType(POI_RESULT))]))


def poi_reason() -> Column:
    """'bad_json', then 'missing_key' when ``results`` is absent or an element lacks a string
    poi.name, an address object or position.lat/lon; NULL when usable (empty results are fine)."""
    r = F.col("results")
    element_ok = F.forall(
        r,
        lambda e: F.coalesce(F.schema_of_variant(e["poi"]["name"]) == "STRING", F.lit(False)) & e["address"].isNotNull()
        & e["position"]["lat"].isNotNull() & e["position"]["lon"].isNotNull(),
    )
    return (
        F.when(~F.col("is_object"), F.lit("bad_json"))
        .when(r.isNull() | ~F.coalesce(element_ok, F.lit(False)), F.lit("missing_key"))
    )


def poi_rows(valid: DataFrame, keep: Sequence[str] = ("id", "city", "ingested_at")) -> DataFrame:
    """One row per search result of usable payloads; empty results give no rows."""
    items = F.transform(
        F.col("results"),
        lambda e, i: F.struct(
            i.alias("pos"),
            e["score"].alias("score"),
            e["dist"].alias("distance"),
            e["position"]["lat"].alias("latitude"),
            e["position"]["lon"].alias("longitude"),
            e["address"]["freeformAddress"].alias("address"),
            F.get(e["poi"]["categories"], 0).alias("category"),
            F.try_variant_get(e["poi"]["name"], "$", "string").alias("landmark_name"),
        ),
    )
    return valid.select(*keep, F.inline(items))
