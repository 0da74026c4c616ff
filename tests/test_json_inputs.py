"""Tests comparing JSON delivery and job list parsing with Python's parser. The malformed inputs are synthetic."""

import json
from random import Random

from petalake.layers.deliveries import json_refusals, json_rows
from petalake.monitoring.job_lists import find_job, extract_job_definitions
from petalake.schemas import (
    MEASURE_TO_FEATURE,
    FEATURES,
    FLOWER_COLUMNS,
    JOB_LISTINGS,
    LANDING_FILES,
)
from tests.odd_tables import make_landing_files
from tests.support import assert_rows, frame, collect_values

NUMBERS = ("0", "-0.0", "5.1", "1E2", "1e999", "1e-999", "0." + "1" * 45, "9" * 45)
STRINGS = (
    '""',
    '"4.25" ',
    '"Infinity"',
    '"\\u00e9\\""',
    '"},:\\\\"',
    '"' + "\\n" * 3000 + '"',
)
OTHER_VALUES = ("null", "true", *STRINGS, "[]", '[1,{"a":[]}]', "{}", '{"a":1,"a":2}')


def try_parse_object(text):
    """Parse ``text`` as a JSON object, returning None if it is malformed or not an object."""
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_at_path(value, path, *types):
    """Return the value at a path of keys and indexes if its type is in ``types``, otherwise None."""
    for segment in path:
        if isinstance(segment, str):
            value = value.get(segment) if isinstance(value, dict) else None
        else:
            value = value[segment] if isinstance(value, list) and value else None
    return value if type(value) in types else None


def maybe_corrupt(random, text):
    index = random.randrange(len(text))
    extra_char = random.choice('{}[],:"')
    corrupted = (
        text[: index + 1],
        text[:index] + text[index + 1 :],
        text[:index] + extra_char + text[index:],
    )
    return random.choice(corrupted) if random.random() < 0.4 else text


def test_json_lines_parsing_matches_python_parser(spark):
    random = Random(10)

    def make_line():
        keys = random.choices(
            (*FLOWER_COLUMNS, *FEATURES, "other"), k=random.randrange(8)
        )
        fields = (f'"{key}":{random.choice(NUMBERS + OTHER_VALUES)}' for key in keys)
        return maybe_corrupt(random, "{" + ",".join(fields) + "}")

    def get_measure(flower, *names):
        numbers = (get_at_path(flower, [name], int, float) for name in names)
        return next((float(number) for number in numbers if number is not None), None)

    files = make_landing_files([make_line() for _ in range(3000)], "json")
    flowers = {file["file_id"]: try_parse_object(file["content"]) for file in files}
    expected = [
        (
            file_id,
            *(get_measure(flower, *names) for names in MEASURE_TO_FEATURE.items()),
            get_at_path(flower, ["species"], str),
        )
        for file_id, flower in flowers.items()
        if flower is not None
    ]
    landing_df = frame(spark, LANDING_FILES, files)
    assert collect_values(json_refusals(landing_df), "file_id") == [
        file_id for file_id, flower in flowers.items() if flower is None
    ]
    assert_rows(json_rows(landing_df).select("file_id", *FLOWER_COLUMNS), expected)


def test_job_list_type_mismatch_does_not_affect_other_fields(spark):
    random = Random(11)

    def maybe_replace(text):
        return text if random.random() < 0.85 else random.choice(("7", *OTHER_VALUES))

    def make_object(**fields):
        return maybe_replace(
            "{"
            + ",".join(
                f'"{key}":{maybe_replace(value)}' for key, value in fields.items()
            )
            + "}"
        )

    def make_job(job_id):
        tasks = (
            f"[{make_object(timeout_seconds='900')},{make_object(timeout_seconds='1')}]"
        )
        settings = make_object(
            name=f'"job{job_id}"', tags=make_object(layer='"gold"'), tasks=tasks
        )
        return make_object(job_id=str(job_id), settings=settings)

    bodies = [
        maybe_corrupt(
            random, make_object(jobs=f"[{make_job(2 * i)},{make_job(2 * i + 1)}]")
        )
        for i in range(1000)
    ]
    job_lists = [
        get_at_path(try_parse_object(body), ["jobs"], list) or [] for body in bodies
    ]
    definitions = {}
    for entry in (entry for jobs in job_lists for entry in jobs):
        layer = get_at_path(entry, ["settings", "tags", "layer"], str)
        timeout = get_at_path(entry, ["settings", "tasks", 0, "timeout_seconds"], int)
        definitions.setdefault(
            get_at_path(entry, ["settings", "name"], str), (layer, timeout)
        )

    listings_df = frame(
        spark,
        JOB_LISTINGS,
        [(listing_id, "dev", body) for listing_id, body in enumerate(bodies)],
    )
    assert_rows(
        find_job(listings_df, "job").select("listing_id", "job_count"),
        enumerate(map(len, job_lists)),
    )
    expected = [
        (name, *details) for name, details in definitions.items() if name is not None
    ]
    assert_rows(
        extract_job_definitions(listings_df).select(
            "job_name", "layer", "timeout_seconds"
        ),
        expected,
    )
