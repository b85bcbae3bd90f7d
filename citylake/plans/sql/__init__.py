"""SQL statements (DuckDB dialect) stating what several jobs return, over the raw tables
registered as views under their names. Used to test the Spark jobs; a statement may build on
another one, which is then inlined as a common table expression."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Job name -> the statement (file stem) that states its result.
STATEMENT_OF = {
    "fetch_failures": "failed_fetch_attempts",
    "fetch_success_rate": "fetch_outcomes_by_hour",
    "guard_violations": "repeated_ingests_per_day",
    "repeated_bronze_rows": "bronze_id_copies",
    "cities_due_for_fetch": "locations_due_today",
    "stale_locations": "stale_location_feeds",
    "ingest_gaps": "missing_ingest_days",
    "late_arrivals": "late_bronze_rows",
    "load_restaurants": "typed_restaurant_snapshot",
    "stg_restaurants": "staged_restaurants",
    "restaurant_category_counts": "restaurants_per_city_category",
    "restaurant_duplicate_groups": "repeated_restaurant_ids",
    "unmatched_restaurant_cities": "restaurant_cities_without_location",
    "hotel_price_errors": "unparsable_hotel_prices",
    "silver_daily": "last_day_daily_forecasts",
    "forecast_revisions": "daily_forecast_revisions",
    "load_hotels": "typed_hotel_snapshot",
    "stg_hotels": "staged_hotels",
    "stg_daily_weather": "staged_daily_forecasts",
    "today_forecast": "run_day_forecasts",
}

# Statements that read other statements.
_BUILDS_ON = {
    "staged_restaurants": ["typed_restaurant_snapshot"],
    "restaurants_per_city_category": ["staged_restaurants"],
    "repeated_restaurant_ids": ["typed_restaurant_snapshot"],
    "restaurant_cities_without_location": ["staged_restaurants"],
    "staged_hotels": ["typed_hotel_snapshot"],
    "staged_daily_forecasts": ["full_history_daily_forecasts"],
    "run_day_forecasts": ["staged_daily_forecasts"],
}


def _text(stem: str) -> str:
    return (_HERE / f"{stem}.sql").read_text()


def _closure(stem: str, seen: list[str]) -> list[str]:
    for dep in _BUILDS_ON.get(stem, []):
        if dep not in seen:
            _closure(dep, seen)
            seen.append(dep)
    return seen


def statement(stem: str) -> str:
    """A self-contained statement: its dependencies become leading CTEs."""
    deps = _closure(stem, [])
    body = _text(stem)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def statements_by_job() -> dict[str, str]:
    """Job name -> self-contained statement."""
    return {job: statement(stem) for job, stem in STATEMENT_OF.items()}
