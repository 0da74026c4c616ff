"""Parse the scheduler's JSON job listings into DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    get,
    min_by,
    posexplode,
    size,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType

from petalake.functions.binding import let
from petalake.functions.strict_json import (
    ANY_JSON,
    json_integer,
    json_string,
    parse_object,
)
from petalake.schemas import STRING, build_schema

# Read array elements as strings and parse them individually, since one type mismatch would invalidate a typed array.
_JOB_LIST_SCHEMA = build_schema(jobs=ArrayType(STRING))
_SETTINGS_SCHEMA = build_schema(
    name=ANY_JSON,
    tags=build_schema(layer=ANY_JSON, cost_center=ANY_JSON),
    tasks=ArrayType(STRING),
)
_JOB_SCHEMA = build_schema(job_id=ANY_JSON, settings=_SETTINGS_SCHEMA)
_TASK_SCHEMA = build_schema(timeout_seconds=ANY_JSON)


def _parse_jobs(body: Column) -> Column:
    """Parse a listing into job structs, preserving order. A null, truncated or non-JSON body yields an empty array."""

    def build_job_struct(entry: Column) -> Column:
        settings = entry["settings"]
        first_task = from_json(get(settings["tasks"], 0), _TASK_SCHEMA)
        return struct(
            json_integer(entry["job_id"]).alias("job_id"),
            json_string(settings["name"]).alias("job_name"),
            json_string(settings["tags"]["layer"]).alias("layer"),
            json_string(settings["tags"]["cost_center"]).alias("cost_center"),
            json_integer(first_task["timeout_seconds"]).alias("timeout_seconds"),
        )

    raw_jobs = coalesce(parse_object(body, _JOB_LIST_SCHEMA)["jobs"], array())
    return transform(
        raw_jobs,
        lambda job_json: let(from_json(job_json, _JOB_SCHEMA), build_job_struct),
    )


def extract_job_definitions(listings: DataFrame) -> DataFrame:
    """Return the first definition for each environment and job name, ranked by listing ID and then array position."""
    jobs = listings.select(
        "listing_id",
        "environment",
        posexplode(_parse_jobs(col("body"))).alias("place", "job"),
    )
    return (
        jobs.where(col("job.job_name").isNotNull())
        .groupBy("environment", "job.job_name")
        .agg(min_by("job", struct("listing_id", "place")).alias("job"))
        .select("environment", "job.*")
    )


def find_job(listings: DataFrame, name_substring: str) -> DataFrame:
    """Search job names for ``name_substring``, and return each listing's job count, match count and first match."""
    parsed_df = listings.select("listing_id", _parse_jobs(col("body")).alias("jobs"))
    matches_df = parsed_df.withColumn(
        "matches",
        F.filter("jobs", lambda job: job["job_name"].contains(name_substring)),
    )
    return matches_df.select(
        "listing_id",
        size("jobs").cast("long").alias("job_count"),
        size("matches").cast("long").alias("match_count"),
        get("matches", 0)["job_id"].alias("job_id"),
        get("matches", 0)["job_name"].alias("job_name"),
    )
