"""Small warranty tables generated from edge-case values. All data is synthetic."""

import random
import shutil
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Synthetic texts, some intentionally malformed.
TEXTS = [
    None,
    "",
    " \t\n",
    "N/A",
    "The motor caught fire and burst into flames.",
    "THE UNIT LEAKED FUEL",
    "leak leak fire fire heat",
    "got a shock from the cord\r\n  and was zapped ",
    "<s> <|endoftext|> </s><pad>",
    "перегрев 過熱 🔥 caféfire",
    "smo�e and heat",
    "blade\x00cut finger",
    "a " * 253 + "fire " * 400,
    "overheated " * 3_000,
]
CLASS_NAMES = [
    *(
        None,
        "",
        "LABEL_",
        "LABEL_3",
        "LABEL_99",
        "7",
        "LABEL_-1",
        "LABEL_+3",
        " LABEL_5\n",
    ),
    *(
        "label_1",
        "LABEL_1.5",
        "LABEL_1_0",
        "LABEL_٣",
        "LABLABEL_EL_2",
        "1LABEL_2",
        "LABEL_4\x0b",
    ),
    *(
        "LABEL_2147483647",
        "LABEL_2147483648",
        "LABEL_-2147483648",
        "LABEL_000000000000000000006",
    ),
]
TIMESTAMPS = [
    datetime(2023, 12, 20, 8),
    datetime(2024, 1, 1),
    datetime(2024, 1, 28, 23, 59, 59, 999_999),
    datetime(2024, 1, 29),
    datetime(2024, 2, 20, 12),
    datetime(2024, 3, 10, 1, 45),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 23, 23, 59, 59, 999_999),
    datetime(2024, 3, 24),
    datetime(2024, 3, 29),
    datetime(2024, 3, 31, 23, 59, 59),
    datetime(2024, 4, 1),
]
OUTLIER_TIMESTAMPS = [None, datetime(1970, 1, 1), datetime(2099, 5, 1)]
RUN_DATES = [date(2024, 1, 8), date(2024, 3, 10), date(2024, 3, 24), date(2024, 3, 29)]
REPLY_DELAYS = [-60.000001, -60, 0, 0.5, 1_800, 3_600, 3_600.000001, 90_000]
LOSSES = [0.1, 0.2, 0.2, 0.3, 0.5, 0.5, 0.9, 0.0, nan, inf]
INVALID_LOGITS = [None, [], [None, 1.0], [nan, 0.0], [inf, 0.0], [-inf, 0.0]]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate some rows, and add skew by repeating one until it is about a third of the table."""
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _generate_claims(rng: random.Random) -> list[dict]:
    ids = [2**63 - 1, -(2**63), 0, *range(1, 120)]
    return [
        {
            "claim_id": claim_id,
            "revision": revision,
            "product_code": rng.choice([None, "", "A", "A", "A", "a"]),
            "channel": rng.choice([None, "web", "Web "]),
            "narrative": rng.choice(TEXTS),
            "technician_note": rng.choice(TEXTS),
            "failure_date": rng.choice([None, date(2024, 2, 29), date(2024, 3, 1)]),
            "rec_create_date": rng.choice(TIMESTAMPS + OUTLIER_TIMESTAMPS),
            "arrived_at": rng.choice(TIMESTAMPS),
            "amount": rng.choice([None, Decimal("-0.01"), Decimal("9999999999.99")]),
            "component_codes": rng.choice([None, [], ["C1", None]]),
            "unit_info": rng.choice([None, {"build_year": None, "usage_hours": 3}]),
        }
        for claim_id in ids
        for revision in rng.sample([1, 2, 3, 10], rng.randint(1, 3))
    ]


def _generate_scored_claims(rng: random.Random, claims: list[dict]) -> list[dict]:
    runs = [
        (day, f"models:/hazard/{version}")
        for day in RUN_DATES
        for version in (9, 13, 16)
    ]
    return [
        claim
        | {
            "narrative": rng.choice([claim["narrative"], rng.choice(TEXTS)]),
            "rec_create_date": day,
            "rec_create_by": uri,
            "label": rng.choice([0, 1, 1, 2, 12, 99]),
            "score": rng.choice([0.0, 0.5, 0.5, 0.875, 1.0, 1.5, nan]),
        }
        for claim in [*claims[::2], claims[0] | {"claim_id": 777}]
        for day, uri in rng.sample(runs, rng.randint(1, 6))
    ]


def _generate_model_replies(rng: random.Random, claims: list[dict]) -> list[dict]:
    scores = [None, 0.0625, 0.0005, 0.99951, -0.0625, 0.9, nan, inf]
    replies = []
    for reply_id in range(400):
        claim = rng.choice([claims[0], *rng.sample(claims, 2)])
        prediction = {"label": rng.choice(CLASS_NAMES), "score": rng.choice(scores)}
        replies.append(
            {
                "reply_id": reply_id,
                "claim_id": rng.choice([claim["claim_id"]] * 8 + [None, 999]),
                "revision": rng.choice([claim["revision"]] * 8 + [None]),
                "model_uri": rng.choice(["hosted/a", "hosted/b"]),
                "replied_at": claim["arrived_at"]
                + timedelta(seconds=rng.choice(REPLY_DELAYS)),
                "prediction": rng.choice([prediction] * 9 + [None]),
            }
        )
    return replies


def _generate_labeled_texts(rng: random.Random) -> list[dict]:
    return [
        {
            "example_id": example_id,
            "text": rng.choice(TEXTS),
            "target_class": rng.choice([None, -1, 0, 0, 0, *range(8)]),
            "claim_id": rng.choice([None, 0, rng.randrange(150)]),
        }
        for example_id in [2**63 - 1, -(2**63), *range(0, 600, 2)]
    ]


def _generate_training_runs(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "run_name": rng.choice([None, "sweep:20240101-000000"]),
            "started_at": TIMESTAMPS[1],
            "base_model": rng.choice([None, "base", "base"]),
            "batch_size": rng.choice([None, 8, 16]),
            "early_stopping_patience": rng.choice([None, 0, 1, 2, 5]),
        }
        for run_id in range(1, 50)
    ]


def _generate_run_metrics(rng: random.Random) -> list[dict]:
    keys = (
        ["val_loss"] * 3
        + ["train_loss"] * 2
        + ["val_accuracy", "test_accuracy", "Val_Loss"]
    )
    rows = [
        {
            "log_id": 2**62 + n * 300,
            "run_id": rng.choice([1, rng.randrange(20), rng.randrange(300)]),
            "step": n // 150 + rng.choice([0, 0, 0, -1, 1]),
            "metric_key": rng.choice(keys),
            "metric_value": rng.choice(LOSSES * 5 + [-inf]),
            "logged_at": rng.choice(TIMESTAMPS),
        }
        for n in range(1_500)
    ]
    return rng.sample(rows, len(rows))


def _generate_epoch_logits(rng: random.Random) -> list[dict]:
    def generate_logits() -> list | None:
        if rng.random() < 0.15:
            return rng.choice(INVALID_LOGITS)
        values = [0.0, -0.0, 1.0, 2.5, rng.gauss(0, 2)] * 6 + [1_000.0, -1_000.0]
        return rng.choices(values, k=rng.choice([1, 2, 4, 4, 5]))

    return [
        {
            "run_id": run_id,
            "epoch": epoch,
            "split": split,
            "batch_idx": example_id // 7,
            "example_id": example_id,
            "target_class": rng.choice([0, 1, 2, 3, 4] * 4 + [None, -100, 99, 2**32]),
            "logits": generate_logits(),
        }
        for run_id, n_examples in enumerate([80, 20, 3, 1, 1])
        for epoch in range(3)
        for split in ("train", "val", "test", "Val")
        for example_id in range(n_examples)
    ]


def write_edge_case_tables(output_dir: Path, like: str, seed: int = 0) -> None:
    """Write the edge-case tables, copying schemas and registered models from directory ``like``."""
    rng = random.Random(seed)
    claims = _generate_claims(rng)
    tables = {
        "claims": _add_duplicates(rng, claims),
        "scored_claims": _add_duplicates(rng, _generate_scored_claims(rng, claims)),
        "model_replies": _add_duplicates(rng, _generate_model_replies(rng, claims)),
        "epoch_logits": _add_duplicates(rng, _generate_epoch_logits(rng)),
        "labeled_texts": _generate_labeled_texts(rng),
        "training_runs": _generate_training_runs(rng),
        "run_metrics": _generate_run_metrics(rng),
    }
    for name, rows in tables.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    for name in ("model_versions", "model_weights"):
        shutil.copyfile(f"{like}/{name}.parquet", output_dir / f"{name}.parquet")
