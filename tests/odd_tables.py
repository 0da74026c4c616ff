"""Small edge-case input tables. All content, including corrupt files and error messages, is synthetic."""

from __future__ import annotations

import json
from random import Random

from petalake.schemas import FEATURES, MEASURES, SPECIES
from tests.support import INF, NAN, Record, at, pairs

HEADER = "sepal_length,sepal_width,petal_length,petal_width,species"

TYPICAL_MEASURES = {
    "setosa": (5.0, 3.4, 1.5, 0.5),
    "versicolor": (5.9, 2.8, 4.3, 1.3),
    "virginica": (6.6, 3.0, 5.6, 2.0),
}

EDGE_CASE_NUMBERS = (None, NAN, INF, -INF, 0.0, -0.0, -999.0, 1e-9, 1e12)
MISSPELT_NAMES = (" setosa", "setosa ", "SETOSA", "virgínica")
EDGE_CASE_NAMES = (
    None,
    "",
    *MISSPELT_NAMES,
    'a,"b"\\',
    "two\r\nlines\n",
    "null",
    "\U0001f33c",
    "ｚ",
)
EDGE_CASE_FIELDS = (
    "",
    " 1.5",
    "1.5 ",
    "+2",
    "-0.0",
    "1e2",
    "1E-2",
    ".5",
    "5.",
    "NaN",
    "1.5cm",
    '"1.5"',
    "n/a",
    "1d",
    "٣",
)
LEVELS = (
    None,
    "",
    "TRACE",
    "DEBUG",
    "INFO",
    "info",
    "WARN",
    "Warning",
    "ERROR",
    "error",
    "FATAL",
    "NOTICE",
)
NUMBERED_JOBS = tuple(f"job{number}" for number in range(9))
JOBS = (
    "bronze_ingestion",
    "BRONZE_INGESTION",
    " bronze_ingestion",
    "silver_transform",
    "",
    *NUMBERED_JOBS,
)


def make_flower(random: Random, species: str) -> dict:
    measures = (
        round(max(0.1, random.gauss(mean, 0.15)), 2)
        for mean in TYPICAL_MEASURES[species]
    )
    return {**dict(zip(MEASURES, measures)), "species": species}


def make_valid_flowers(random: Random, count: int = 150) -> list[dict]:
    return [make_flower(random, SPECIES[index % 3]) for index in range(count)]


def to_csv_text(flowers: list[dict], line_ending: str = "\n") -> str:
    lines = (
        ",".join("" if value is None else str(value) for value in flower.values())
        for flower in flowers
    )
    return line_ending.join([HEADER, *lines]) + line_ending


def make_landing_files(
    contents: list[str | None], file_format: str = "csv", first_id: int = 1
) -> list[Record]:
    return [
        {
            "file_id": file_id,
            "path": f"landing/{file_id}.{file_format}",
            "source": None if file_id % 4 == 0 else "meadow",
            "batch_id": f"f{file_id}",
            "arrived_at": at(file_id % 3, microseconds=file_id),
            "file_format": file_format,
            "content": content,
        }
        for file_id, content in enumerate(contents, first_id)
    ]


def _random_timestamp(random: Random):
    """Return a timestamp near the start or end of one of a few days, so that ties are common."""
    return at(
        random.choice((0, 8, 15, 16, 43, 44, 46)),
        microseconds=random.choice((0, -1, 120, 999_999, 9 * 10**9)),
    )


def _maybe_edge_case(
    random: Random, default, edge_cases: tuple, probability: float = 0.1
):
    return random.choice(edge_cases) if random.random() < probability else default


def _with_duplicates(random: Random, records: list[Record]) -> list[Record]:
    all_records = records + random.sample(records, len(records) // 8)
    return random.sample(all_records, len(all_records))


def _make_edge_case_pairs(random: Random, names: tuple, values: tuple) -> list | None:
    entries = pairs(
        *(
            (random.choice((None, *names)), random.choice(values))
            for _ in range(random.randrange(8))
        )
    )
    return _maybe_edge_case(random, entries, (None, [None, *entries]))


def landing_files(random: Random) -> list[Record]:
    valid_csv = to_csv_text(make_valid_flowers(random))
    edge_case_lines = [
        ",".join(
            _maybe_edge_case(random, "1.5", EDGE_CASE_FIELDS, 0.3) for _ in range(5)
        )
        for _ in range(80)
    ]
    edge_case_lines += [
        "",
        "",
        " ",
        HEADER,
        "# note",
        "1,2,3",
        "1,2,3",
        "1,5,2,3,4,setosa",
    ]
    edge_case_lines += [",,,,", "1,2,3,4, a\rb", "1,2,3,4,x\r"]
    csv_files = [
        valid_csv,
        valid_csv,
        to_csv_text(make_valid_flowers(random, 100), "\r\n"),
        to_csv_text(make_valid_flowers(random, 99)),
        to_csv_text(make_valid_flowers(random, 201)),
        valid_csv + ",1,1,1,setosa\n1,1,1,1,\ncut",
        valid_csv + "0,1,1,1,setosa",
        valid_csv + "1,1,1,1,Setosa",
        "\n".join([HEADER, *edge_case_lines]),
        *(None, "", "\n", "\r\n1,2", HEADER, HEADER + "\r", HEADER.upper()),
        *("\N{BYTE ORDER MARK}" + valid_csv, "\n" + valid_csv),
        "species,petal_width,petal_length,sepal_width,sepal_length\nsetosa,x,1,,y\n1,1,z",
        "sepal_length,note,sepal_length,note,\n1,a,text,b,\n",
        "petal_width\n\nwide",
    ]
    json_lines = [
        '{"sepal_length":5.1,"sepal_width":3,"petal_length":1.4e0,"petal_width":-0.2,"species":"setosa"}',
        '{"sepal_length_cm":5.1,"sepal_length":"4.25","sepal_width":true,"petal_length":[1.5],"species":7}',
        '{"sepal_length":1,"sepal_length":2,"sepal_width":3,"sepal_width":null,"sepal_width_cm":4,"species":""}',
        '{"Sepal_Length":1,"petal_width":{"petal_width":2},"tray":{"species":"x"},"species":" a\\u00e9\\n"}',
        '{"petal_length":123456789012345678901234567890123456789012,"petal_width":0.12345678901234567890}',
        *(
            " {} ",
            "{}",
            "",
            " ",
            "null",
            "5",
            '"text"',
            "[{}]",
            "{}{}",
            "{},{}",
            "{} x",
            "{}]",
            "upload paused",
        ),
        *('{"sepal_length":5.1', '{"sepal_length":NaN}', "{'species':'a'}"),
        *('{"sepal_length":1,}', '{"sepal_length":01}'),
    ]
    json_files = ["\n".join(json_lines), "\r\n".join(json_lines) + "\r\n", None, ""]
    other_files = make_landing_files(json_files, "json", 100) + make_landing_files(
        [valid_csv], "CSV", 200
    )
    return make_landing_files(csv_files) + other_files


def measurements(random: Random) -> list[Record]:
    def make_batch(
        source: str | None, batch_id: str, day: int, flowers: list[dict]
    ) -> list[Record]:
        metadata = {
            "source": source,
            "batch_id": batch_id,
            "ingestion_timestamp": at(day),
        }
        return [
            {**flower, **metadata, "specimen_id": random.randrange(-5, 400)}
            for flower in flowers
        ]

    dirty_records = [
        {
            "specimen_id": random.randrange(60),
            **{
                name: _maybe_edge_case(
                    random, random.choice((1.5, 2.5)), EDGE_CASE_NUMBERS
                )
                for name in MEASURES
            },
            "species": random.choice((*SPECIES[:2], *EDGE_CASE_NAMES)),
            "ingestion_timestamp": _random_timestamp(random),
            "source": random.choice((None, "", "meadow", " padded ")),
            "batch_id": random.choice(("", "odd", "Odd")),
        }
        for _ in range(240)
    ]
    nan_width_flowers = [
        {**flower, "petal_width": NAN} for flower in make_valid_flowers(random, 120)
    ]
    return [
        *make_batch("meadow", "b1", 0, make_valid_flowers(random, 120)),
        *make_batch("meadow", "b2", 8, [*make_valid_flowers(random, 180), {}]),
        *make_batch("meadow", "b3", 15, make_valid_flowers(random, 99)),
        *make_batch(None, "b4", 8, make_valid_flowers(random, 100)),
        *make_batch(None, "b5", 8, make_valid_flowers(random, 183)),
        *make_batch("ridge", "b6", 0, nan_width_flowers),
        *make_batch(
            "brook",
            "b7",
            0,
            [*make_valid_flowers(random, 95), *[{"sepal_length": -1.0}] * 5],
        ),
        *make_batch("marsh", "b8", 0, [{}]),
        *_with_duplicates(random, dirty_records),
    ]


def _features(random: Random) -> dict:
    flower = make_flower(random, random.choice(SPECIES))
    return {
        feature: _maybe_edge_case(random, flower[name], EDGE_CASE_NUMBERS, 0.03)
        for name, feature in zip(MEASURES, FEATURES)
    }


def scoring_samples(random: Random) -> list[Record]:
    tied_sample = {
        "sample_id": -1,
        **dict.fromkeys(FEATURES, 0.0),
        "requested_at": at(1),
    }
    null_sample = {"sample_id": -2, "requested_at": at(2)}
    random_samples = (
        {"sample_id": i, **_features(random), "requested_at": _random_timestamp(random)}
        for i in range(200)
    )
    return [tied_sample, null_sample, *random_samples]


def scored_history(random: Random) -> list[Record]:
    return [
        {
            "prediction_id": prediction_id,
            **_features(random),
            "predictions": _maybe_edge_case(
                random, random.randrange(3), (None, -1, 3, 2**31 - 1, -(2**31)), 0.2
            ),
            "inference_timestamp": _maybe_edge_case(
                random, at(0), (_random_timestamp(random),), 0.7
            ),
            "model_name": random.choice(("forest", "Forest", "", "a/b=c")),
            "species": _maybe_edge_case(
                random, random.choice(SPECIES), EDGE_CASE_NAMES, 0.3
            ),
        }
        for prediction_id in random.sample(range(-50, 900), 400)
    ]


def model_runs(random: Random) -> list[Record]:
    metric_names = (
        "test_accuracy",
        "test_accuracy",
        "Test_Accuracy",
        "precision",
        "recall",
        "f1_score",
        "log_loss",
    )
    return [
        {
            "run_id": f"{random.getrandbits(128):032x}",
            "experiment_id": random.randrange(-2, 25),
            "run_name": random.choice((None, "run")),
            "model_name": _maybe_edge_case(
                random,
                f"model{random.randrange(30)}",
                (None, "", "forest", "Forest"),
                0.6,
            ),
            "start_time": _maybe_edge_case(
                random, _random_timestamp(random), (at(25),)
            ),
            "end_time": random.choice((None, at(50))),
            "status": _maybe_edge_case(
                random, "FINISHED", ("FAILED", "RUNNING", "finished"), 0.2
            ),
            "params": _make_edge_case_pairs(
                random, ("depth", "Depth", "", "recall"), (None, "", "10", "x" * 300)
            ),
            "metrics": _make_edge_case_pairs(
                random,
                metric_names,
                (None, NAN, INF, 0.0, 0.5, 0.5, 0.9, random.random()),
            ),
            "artifacts": random.choice(
                (
                    None,
                    [],
                    ["model"],
                    ["model", None, "model"],
                    ["Model", "model_old", None],
                )
            ),
        }
        for _ in range(300)
    ]


def stage_changes(random: Random) -> list[Record]:
    return [
        {
            "change_id": change_id,
            "model_name": random.choice(
                ("forest", "", "unknown", f"model{random.randrange(30)}")
            ),
            "version": random.choice((1, 1, 2, random.randrange(-1, 25))),
            "stage": random.choice(
                ("None", "Staging", "Production", "production", "Archived")
            ),
            "changed_at": _random_timestamp(random),
        }
        for change_id in random.sample(range(1000), 160)
    ]


def _random_message(random: Random) -> str:
    name = random.choice(("bronze", "a.b:c", "émile", "two words", "", "failed:"))
    return random.choice(
        (
            f"Pipeline {name} started",
            f"Pipeline {name} completed successfully",
            f"Pipeline {name} failed: "
            + random.choice(("", "Pipeline x started", "a - b\nc")),
            f"Data quality check for {name}: "
            + random.choice(("PASSED", "FAILED", "passed", "PASSED ")),
            f"Model metrics logged for {name}",
            random.choice(
                (
                    "",
                    " ",
                    "Pipeline x started\n",
                    "pipeline x started",
                    "restarted",
                    "x] - [y\t$1\\",
                )
            ),
            random.choice(
                (
                    "re-check",
                    "checkpoint metadata",
                    "data_quality",
                    "DATA,data",
                    "édata",
                    "\U00020000data",
                )
            ),
            random.choice(
                (
                    "rows",
                    "model.m",
                    "model.m.f1",
                    "data_quality.a.b.c",
                    "model..",
                    "Model.m.x",
                    "",
                )
            )
            + "="
            + random.choice(("True", "nan", "a=b", *EDGE_CASE_FIELDS)),
        )
    )


def log_lines(random: Random) -> list[Record]:
    truncated_timestamp = "2025-03-01 10:00:00"
    invalid_timestamps = (
        "2025-02-30 10:00:00,000",
        "2025-03-01 24:00:00,000",
        "2025-03-01 10:00:60,000",
        truncated_timestamp,
    )

    def make_line() -> str | None:
        timestamp = random.choice(
            (
                "2025-03-09 02:30:00,007",
                "2025-03-09 23:59:59,999",
                "2024-02-29 00:00:00,000",
            )
        )
        entry = "{}{} {}{} {} {}- {}".format(
            _maybe_edge_case(random, "", ("METRIC ", "METRIC ", "metric ", " "), 0.2),
            _maybe_edge_case(random, timestamp, invalid_timestamps),
            random.choice(("", "[main] ", "[] ", "[a - b\t[c] ")),
            random.choice(("INFO ", "ERROR", "error", "Fatal", "WARNING", "NOTICE  ")),
            random.choice(
                (
                    "app.monitoring",
                    "monitoring",
                    "app.metrics",
                    "metrics",
                    "app.metricsync",
                    "-",
                )
            ),
            random.choice(("", " ", "lot=1 ")),
            _random_message(random),
        )
        return _maybe_edge_case(
            random,
            entry,
            (None, "", "\tat Tray.lift(Tray.java:7) ", "=== banner ===", entry[:30]),
            0.35,
        )

    records = [
        {
            "log_file_id": log_file_id,
            "line_no": line_no,
            "environment": "dev",
            "line": make_line(),
        }
        for log_file_id, count in enumerate((600, 150, 20, 3, 1))
        for line_no in random.sample(range(1, 4 * count + 1), count)
    ]
    return _with_duplicates(random, records)


def log_documents(random: Random) -> list[Record]:
    framework_loggers = (
        "org.apache.hadoop",
        "org.apache.hadoop.fs",
        "org.apache.hadoopx",
        "org.apache.spark.scheduler",
    )
    edge_case_loggers = (None, "app.metrics.x", "app.metricsync", *framework_loggers)
    statuses = ("Started", "Success", "Failed", "Failed")
    return [
        {
            "log_id": log_id,
            "logged_at": _maybe_edge_case(
                random, _random_timestamp(random), (at(43, hours=3),), 0.4
            ),
            "received_at": _maybe_edge_case(
                random,
                _random_timestamp(random),
                (at(1), at(2), at(3, microseconds=-1)),
                0.3,
            ),
            "level": random.choice(LEVELS),
            "logger": _maybe_edge_case(
                random,
                random.choice(("app.monitoring", "app.metrics")),
                edge_case_loggers,
                0.3,
            ),
            "message": _maybe_edge_case(random, _random_message(random), (None,)),
            "pipeline_name": _maybe_edge_case(
                random, random.choice(JOBS), (None, JOBS[0]), 0.3
            ),
            "pipeline_status": _maybe_edge_case(
                random, random.choice(statuses), EDGE_CASE_NAMES, 0.3
            ),
            "table_name": random.choice(EDGE_CASE_NAMES),
            "metric_name": random.choice(
                (None, "", "Model.x", "modelx", *map("model.m{}".format, range(12)))
            ),
            "metric_value": _maybe_edge_case(
                random, random.choice((0.1, 0.2, 0.3)), EDGE_CASE_NUMBERS
            ),
            "execution_time_seconds": _maybe_edge_case(
                random, random.random() * 100, EDGE_CASE_NUMBERS[:7]
            ),
            "error_details": random.choice((None, "", "trace\né")),
            "environment": random.choice((None, "dev", "prod")),
            "host": random.choice((None, "", "host")),
        }
        for log_id in random.sample(range(-100, 5000), 900)
    ]


def monitor_calls(random: Random) -> list[Record]:
    fact_names = (
        "rows",
        "Rows",
        "Status",
        "Error",
        "Model",
        "Timestamp",
        "Table",
        "",
        "a.b",
    )
    numeric_strings = ("100", "3e-06", "-3e-06", "0.00005", "-0.99995", "2.00004999")
    fact_values = (None, "nan", *numeric_strings, "two\nlines", *EDGE_CASE_FIELDS)
    kinds = ("start", "start", "success", "error", "quality", "model_metrics", "START")

    def make_event(job_run_id: int, kind: str, parent_run_id: int | None) -> dict:
        return {
            "job_run_id": job_run_id,
            "parent_run_id": parent_run_id,
            "called_at": _random_timestamp(random),
            "kind": kind,
            "subject": random.choice(JOBS[:5]),
            "error_text": random.choice((None, "", "tray jammed\n\tat Tray.lift")),
            "passed": random.choice((None, True, False)),
            "facts": _make_edge_case_pairs(random, fact_names, fact_values),
            "environment": random.choice((None, "dev", "prod")),
        }

    events = [
        make_event(
            random.randrange(120),
            random.choice(kinds),
            random.choice((None, *range(130))),
        )
        for _ in range(420)
    ]
    events += [
        make_event(1000 + depth, "start", 999 + depth) for depth in range(20)
    ] + [make_event(1003, "error", None)]
    events += [
        make_event(run, "start", parent)
        for run, parent in ((2000, 2001), (2001, 2000), (2002, 2001), (2003, 2003))
    ]
    call_ids = random.sample(range(9000), len(events))
    return _with_duplicates(
        random,
        [{**event, "call_id": call_id} for event, call_id in zip(events, call_ids)],
    )


def telemetry_records(random: Random) -> list[Record]:
    records = [
        {
            "record_id": record_id,
            "service_name": random.choice(("imaging", "Imaging", "")),
            "recorded_at": _random_timestamp(random),
            "kind": random.choice(("span", "counter", "log", "exception", "SPAN")),
            "name": random.choice((None, "", "step", "Step")),
            "amount": random.choice((None, None, 0, -3, 2**40)),
            "ended_at": random.choice((None, _random_timestamp(random))),
            "detail": random.choice((None, "batch 42")),
        }
        for record_id in range(160)
    ]
    return _with_duplicates(random, records)


def vector_pairs(random: Random) -> list[Record]:
    short_vectors = (
        [0.0, 0.0],
        [4.0, -3.0],
        [5.0, None],
        [NAN, 1.0],
        [INF, 1.0],
        [1e200, 1e200],
    )
    vectors = (None, [], [1.0] * 10, [1.5] * 10, *short_vectors)
    records = [
        {
            "pair_id": pair_id,
            "feed": random.choice((None, "probe")),
            "created_at": _random_timestamp(random),
            "v1": v1,
            "v2": v2,
        }
        for pair_id, (v1, v2) in enumerate(
            (v1, v2) for v1 in vectors for v2 in (*vectors, [1e200, -1e200])
        )
    ]
    return _with_duplicates(random, records)


def job_listings(random: Random) -> list[Record]:
    def make_job() -> dict | None:
        settings = {
            "name": random.choice(
                (*JOBS[:6], "silver_transform_v2", "SILVER_TRANSFORM", None)
            ),
            "tags": random.choice(
                (
                    {"layer": "bronze", "cost_center": "lab"},
                    {"layer": "ml"},
                    {},
                    None,
                    "none",
                )
            ),
            "tasks": random.choice(
                (
                    [{"timeout_seconds": 9000}, {}],
                    [{}, {"timeout_seconds": 1}],
                    [],
                    None,
                    5,
                )
            ),
        }
        job = {"job_id": random.getrandbits(63), "settings": settings}
        return _maybe_edge_case(random, job, ({}, {"settings": 1}, None, 7))

    valid_bodies = [
        json.dumps(
            {"jobs": [make_job() for _ in range(6)], "has_more": False},
            indent=i % 2 or None,
        )
        for i in range(8)
    ]
    edge_case_bodies = [
        None,
        "",
        "service unavailable",
        valid_bodies[0][:-1],
        valid_bodies[1] + "x",
        f"[{valid_bodies[2]}]",
    ]
    edge_case_bodies += ["{}", '{"jobs": []}', '{"jobs": 3}']
    return [
        {
            "listing_id": listing_id,
            "environment": ("dev", "prod")[listing_id % 2],
            "body": body,
        }
        for listing_id, body in enumerate(
            [*edge_case_bodies, '{"jobs": {"job_id": 1}}', *valid_bodies]
        )
    ]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[Record]]:
    builders = (
        *(
            landing_files,
            measurements,
            scoring_samples,
            scored_history,
            model_runs,
            stage_changes,
        ),
        *(
            log_lines,
            log_documents,
            monitor_calls,
            telemetry_records,
            vector_pairs,
            job_listings,
        ),
    )
    return {builder.__name__: builder(Random(seed)) for builder in builders}
