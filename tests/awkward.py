"""Small input tables of edge-case values, skewed so that one key holds a third of the rows.

All data here, including the corrupted lines and the addresses, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import AS_OF, ago

NAN, INF = float("nan"), float("inf")

LOCATIONS = [
    "Elm Park",
    "elm park",
    "ÉCOLE Road",
    "bath",
    "other",
    "Other",
    "",
    " Elm Park",
    "Ж",
]
VARIANTS = [
    "price_check_BO2",
    "price_check_BO10",
    "price_check_CO3",
    "best_model",
    "Unknown",
]
SERVICES = ["best_model", "candidate_model", "my-CANDIDATE-2", "unknown", ""]
SESSIONS = ["a", "A", "b", "c", "", None]
FEEDBACK_TYPES = [
    "rating",
    "actual_price",
    "accurate",
    "too_high",
    "too_low",
    "comment",
    "RATING",
]
DECIMALS = [
    ".5",
    "7.",
    "1.2e3",
    " 950\t",
    "+800",
    "-5",
    "0",
    "1e-3",
    "1e999",
    "12d",
    "0x10",
    "nan",
]
DECIMALS += ["1,200", "1_000", "١٢", "", None, "900\n", "1 2", "."]
INTEGERS = [
    "02",
    " 3 ",
    "+4",
    "-1",
    "0",
    "2.0",
    "2147483647",
    "2147483648",
    "two",
    "",
    None,
]
TEXTS = ["fine", "", " ", None, 'a "quoted", comma', "two\nlines", "back\\slash\\"]
TEXTS += ["ü😀", "x" * 5000]


class RandomValueGenerator(random.Random):
    """A seeded generator of typical and edge-case values."""

    def mostly(
        self, typical: object, *edge_cases: object, share: float = 0.8
    ) -> object:
        return typical if self.random() < share else self.choice(edge_cases)

    def skewed(self, values: list) -> object:
        return self.mostly(values[0], *values, share=1 / 3)

    def number(self, low: float, high: float) -> float | None:
        return self.mostly(
            self.uniform(low, high), None, NAN, INF, -INF, 0.0, -low, share=0.85
        )

    def time(self, days: int = 12) -> datetime:
        """Return a timestamp, often within a microsecond of a day, hour or minute boundary."""
        minutes = self.choice(
            [1440 * self.randint(-1, days), 60 * self.randint(-5, 24 * days)]
        )
        minutes = self.mostly(minutes, self.randint(0, 1500), share=0.7)
        return ago(minutes=minutes, microseconds=self.choice([0, 0, 1, -1, 31_234_567]))

    def damaged(self, record: dict) -> str:
        """Return a JSON line that may have a missing field, a wrong type or invalid syntax."""
        key = self.choice(list(record))
        bad_value = self.choice(
            ["12", 7, 2.5, True, None, [1], {key: 1}, "2024-02-30 00:00:00"]
        )
        incomplete = {name: value for name, value in record.items() if name != key}
        line = json.dumps(
            self.mostly(record, {**record, key: bad_value}, incomplete, share=0.5)
        )
        malformed = [
            line[: self.randint(0, len(line))],
            line + line,
            f"[{line}]",
            "",
            "null",
            "oops",
        ]
        return self.mostly(
            line, f"  {line} ", f"\t{line}", f"{line},{line}", f"{line}]", *malformed
        )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = RandomValueGenerator(seed)
    predictions = [_make_prediction(rng, 3 * n - 30) for n in range(900)]
    requests = [_make_request(rng, n) for n in range(5000, 5300)]
    posts = [_make_feedback_post(rng, n, predictions) for n in range(7000, 7300)]
    tables = {
        "raw_listings": [_make_raw_listing(rng, n) for n in range(900)],
        "training_listings": [
            _make_training_listing(rng, 7 * n - 50) for n in range(203)
        ],
        "model_bundles": _make_bundles(rng),
        "prediction_logs": predictions,
        "prediction_requests": requests + [rng.skewed(requests) for _ in range(150)],
        "feedback_requests": posts + [rng.skewed(posts) for _ in range(150)],
        "user_feedback": [_make_feedback(rng, n, predictions) for n in range(900)],
        "feature_logs": [
            _make_snapshot(rng, n - 5, rng.skewed(predictions)) for n in range(1200)
        ],
        "backup_lines": _make_backup_lines(rng, predictions),
        "metric_samples": _make_metric_samples(rng),
        "stored_objects": _make_stored_objects(rng),
        "training_runs": [_make_run(rng, n) for n in range(80)],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_raw_listing(rng: RandomValueGenerator, listing_id: int) -> dict:
    locations = [
        *LOCATIONS,
        "\u00a0Elm Park\t",
        "NA",
        " NA",
        None,
        f"Lane {listing_id % 15}",
        "  ",
    ]
    ranges = ["1000 - 1201", "1-2-3", "a-b", "900 -", "-1e-3", "34.46Sq. Meter"]
    sizes = [" 2 BHK", "3BHK", "Studio", "3", "2\t BHK", "2147483647 BHK", "null", None]
    return {
        "listing_id": listing_id,
        "location": rng.skewed(locations),
        "size": rng.mostly(f"{rng.choice([1, 2, 2, 3, 3, 5])} BHK", *sizes, share=0.9),
        "total_sqft": rng.mostly(str(rng.randint(900, 1500)), *DECIMALS[2:7], *ranges),
        "bath": rng.mostly(2.0, None, NAN, INF, 0.0, share=0.95),
        "price": rng.number(40, 120),
        "note": rng.mostly(
            "quiet", *TEXTS, "N/A", "\r", "cr\r\nlf", '"', '\\"', "#1", "\0"
        ),
    }


def _make_training_listing(rng: RandomValueGenerator, listing_id: int) -> dict:
    area = rng.mostly(rng.uniform(500, 3000), 0.0, 1000.0)
    location = rng.skewed(LOCATIONS)
    return {
        "listing_id": listing_id,
        "location": rng.mostly(location, f"Lane {listing_id}", share=0.97),
        "total_sqft": area,
        "bath": float(rng.randint(0, 4)),
        "price": 20 + area / 20 + 4 * len(location) + rng.gauss(0, 5),
        "bhk": rng.randint(1, 5),
    }


def _make_bundles(rng: RandomValueGenerator) -> list[dict]:
    # Version 9 was saved after version 10, and version 11 after the jobs' as-of timestamp.
    ages = {("BO", 2): 10, ("BO", 10): 4, ("BO", 9): 2, ("CO", 3): 9, ("CO", 11): -0.5}
    columns = [
        "total_sqft",
        "bath",
        "bhk",
        "elm park",
        "bath",
        "école road",
        "elm park",
        "",
        "Ж",
    ]
    return [
        {
            "variant": f"price_check_{role}{version}",
            "model_role": role,
            "model_version": version,
            "saved_ts": ago(days=days),
            "data_columns": columns[:n_features],
            "weights": [rng.uniform(-1, 1) for _ in range(n_features)],
            "intercept": rng.uniform(-5, 5),
        }
        for ((role, version), days), n_features in zip(ages.items(), [3, 9, 5, 7, 8])
    ]


def _make_prediction(rng: RandomValueGenerator, prediction_id: int) -> dict:
    return {
        "id": prediction_id,
        "ts": rng.time(),
        "variant": rng.skewed([VARIANTS[2], *VARIANTS]),
        "location": rng.skewed([*LOCATIONS, None]),
        "sqft": rng.number(500, 3000),
        "bhk": rng.mostly(rng.randint(1, 5), None, 0, -1),
        "bath": rng.mostly(rng.randint(1, 4), None, 0),
        "prediction": rng.number(30, 200),
        "prediction_time_ms": rng.mostly(rng.number(0.1, 300), 5.0, 75.0, 0.0, 60000.0),
        "session_id": rng.skewed(SESSIONS),
        "user_ip": rng.choice(["192.0.2.1", "", None]),
    }


def _make_request(rng: RandomValueGenerator, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "ts": rng.time(),
        "service": rng.skewed(SERVICES),
        "total_sqft": rng.mostly("1234", *DECIMALS, share=0.5),
        "location": rng.skewed([*LOCATIONS, None]),
        "bhk": rng.mostly("2", *INTEGERS),
        "bath": rng.mostly("3", *INTEGERS),
        "session_id": rng.skewed(SESSIONS),
    }


def _make_feedback_fields(rng: RandomValueGenerator) -> dict:
    return {
        "feedback_type": rng.skewed(FEEDBACK_TYPES),
        "feedback_value": rng.number(1, 90),
        "feedback_text": rng.choice(TEXTS),
    }


def _make_feedback_post(
    rng: RandomValueGenerator, request_id: int, predictions: list[dict]
) -> dict:
    feedback = _make_feedback_fields(rng)
    return {
        **feedback,
        "request_id": request_id,
        "ts": rng.time(days=14),
        "service": rng.skewed(SERVICES),
        "prediction_id": rng.mostly(
            rng.skewed(predictions)["id"], None, 0, 1, share=0.4
        ),
        "feedback_type": rng.mostly(feedback["feedback_type"], None, "", " "),
        "session_id": rng.skewed([*SESSIONS, "stranger"]),
    }


def _make_feedback(
    rng: RandomValueGenerator, feedback_id: int, predictions: list[dict]
) -> dict:
    return {
        **_make_feedback_fields(rng),
        "id": feedback_id,
        "prediction_id": rng.mostly(rng.skewed(predictions)["id"], None, share=0.9),
        "feedback_ts": rng.mostly(rng.time(), None, share=0.9),
    }


def _make_snapshot(
    rng: RandomValueGenerator, snapshot_id: int, prediction: dict
) -> dict:
    record = {
        **_to_json_safe(prediction),
        "total_sqft": _to_json_safe(prediction)["sqft"],
    }
    features = {
        key: record[key]
        for key in ("total_sqft", "bhk", "bath", "location", "prediction")
    }
    key = rng.choice(list(features))
    edge_cases = [
        {**features, key: value} for value in ("3", 2.5, None, True, {key: 1})
    ]
    return {
        "id": snapshot_id,
        "prediction_id": rng.mostly(prediction["id"], None, share=0.9),
        "features": json.dumps(
            rng.mostly(features, *edge_cases, {}, [features], None, 5)
        ),
        "ts": rng.mostly(prediction["ts"], None, rng.time(days=30), share=0.7),
    }


def _to_json_safe(row: dict) -> dict:
    """Convert timestamps to strings and non-finite floats to None, as standard JSON requires."""
    timestamps = {
        k: f"{v:%Y-%m-%d %H:%M:%S.%f}"
        for k, v in row.items()
        if isinstance(v, datetime)
    }
    return {
        **{k: None if v != v or v in (INF, -INF) else v for k, v in row.items()},
        **timestamps,
    }


def _make_backup_lines(
    rng: RandomValueGenerator, predictions: list[dict]
) -> list[dict]:
    def make_line(log_type: str) -> str:
        prediction = rng.choice(predictions)
        record = _to_json_safe(
            prediction if log_type == "predictions" else _make_feedback_fields(rng)
        )
        timestamps = [
            "2024-01-05 10:00:00",
            "2024-01-05T10:00:00",
            "2024-01-05 10:00:00.1234567",
        ]
        record["ts"] = rng.mostly(_to_json_safe(prediction)["ts"], *timestamps)
        record["prediction_id"] = rng.mostly(
            prediction["id"], None, 1, 10**20, share=0.5
        )
        record["db_error"] = rng.choice([None, "refused: é", "", 5])
        return rng.damaged(record)

    rows = []
    for log_type in ("predictions", "feedback"):
        pool = [make_line(log_type) for _ in range(250)]
        for instance, n_lines in {"api-b": 330, "api-B": 100, "api-é": 1}.items():
            lines = [
                rng.skewed(pool) + rng.choice(["", "", " "]) for _ in range(n_lines)
            ]
            file = {"instance": instance, "log_type": log_type}
            rows += [
                {**file, "line_no": n, "line": text}
                for n, text in enumerate(lines, start=1)
            ]
    return rows


def _make_metric_samples(rng: RandomValueGenerator) -> list[dict]:
    bounds = ["0.5", ".5", "10.0", "2.5", "1e-1", "+Inf"]
    metrics = [("prediction_duration_seconds_bucket", bound) for bound in bounds]
    metrics += [("predictions_total", "predict"), ("predictions_total", "batch")]
    metrics += [
        ("prediction_errors_total", "prediction_failed"),
        ("feedback_total", "rating"),
    ]
    metrics += [("system_cpu_percent", ""), ("system_memory_percent", "")]
    metrics += [
        ("prediction_duration_seconds_sum", ""),
        ("prediction_duration_seconds_count", ""),
    ]
    rows = []
    for instance, n_scrapes in {
        "pod-a": 60,
        "pod-B": 12,
        "pod-c": 3,
        "pod-d": 1,
    }.items():
        for variant in SERVICES[:2]:
            for metric, label in metrics:
                series = dict(
                    instance=instance, metric=metric, variant=variant, label=label
                )
                for tick in rng.sample(range(150), n_scrapes):
                    value = rng.mostly(float(rng.randint(0, 50)), NAN, 0.0)
                    rows.append(
                        {**series, "ts": ago(seconds=10 * tick), "value": value}
                    )
    return rows + rng.sample(rows, 400)


def _make_stored_objects(rng: RandomValueGenerator) -> list[dict]:
    files = [
        "metadata.json",
        "validation/model_metrics.json",
        "model.json",
        "x/metadata.json",
        "",
    ]
    folders = [
        "price_check_BO{}",
        "price_check_CO{}",
        "price_check_co{}",
        "price_check_CO{}x",
    ]
    patterns = [f"models/{folder}/{file}" for folder in folders for file in files]
    patterns += [
        "data/raw/train_V{}.csv",
        "data/raw/train_V{}.csv.bak",
        "data/raw/train.csv",
    ]
    patterns += [
        "data/processed/train_V{}.csv",
        "old/data/raw/train_V{}.csv",
        "notes/{}.txt",
    ]
    report = {
        "model_type": "ridge",
        "test_score": 1,
        "data_rows": 9,
        "dataset_version": 2,
    }
    report |= {"rmse": 1.5, "mae": 0.5, "r2": -0.25}
    keys = {
        (
            rng.skewed([f"project-{n}" for n in range(90)]),
            rng.choice(patterns).format(
                rng.choice(["0", "1", "2", "02", "9", "10", "٣"])
            ),
        )
        for _ in range(500)
    }
    return [
        {
            "project": project,
            "object_key": key,
            "size_bytes": rng.randint(0, 2**40),
            "modified_ts": rng.time(),
            "body": rng.mostly(rng.damaged(report), None, json.dumps(report, indent=2)),
        }
        for project, key in sorted(keys)
    ]


def _make_run(rng: RandomValueGenerator, run_id: int) -> dict:
    def make_entries(names: list[str], values: list[str | None]) -> list[dict] | None:
        sampled = rng.sample(names, rng.randint(0, len(names)))
        return rng.mostly(
            [{"name": name, "value": rng.choice(values)} for name in sampled], None
        )

    parameters = ["alpha", "Alpha", "default_alpha", "max_depth"]
    return {
        "run_id": run_id,
        "experiment_id": rng.skewed(list(range(20))),
        "model_type": rng.choice(["lasso", "ridge", "random_forest"]),
        "started_ts": AS_OF + timedelta(minutes=rng.randint(0, 2)),
        "tuned_params": make_entries(parameters, ["1", None]),
        "all_params": make_entries(parameters, ["1", "auto", None]),
        "metrics": make_entries(
            ["r2", "R2"], ["0.5", "0.50", " -2e0 ", "nan", "inf", "1d", None]
        ),
    }
