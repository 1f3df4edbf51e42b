"""Test the encoder's forward pass against a pure-Python reference implementation."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimsift.models.encoder import collect_tensors
from claimsift.plans.scoring import ScoringSettings, run_scoring
from claimsift.queries.defaults import ENCODER_MODEL
from claimsift.queries.scoring import score_with_encoder
from claimsift.sources.registry import ModelRegistry, UnknownModelError
from claimsift.sources.tables import load, table_path
from tests.helpers import run_sql, encode_text


@pytest.fixture(scope="module")
def plain_logits(tiny_dir):
    (config,) = run_sql(
        tiny_dir, f"from encoder_versions where model_uri = '{ENCODER_MODEL}'"
    )
    filters = [("model_uri", "=", ENCODER_MODEL)]
    table = pq.read_table(
        table_path(tiny_dir, "encoder_weights"), filters=filters
    ).sort_by("row_idx")
    tensors = defaultdict(list)
    head_dim = config["hidden_size"] // config["num_heads"]
    for row in table.to_pylist():
        tensors[row["tensor"]].append(row["weights"])

    def linear(name, x):
        rows = zip(tensors[f"{name}.weight"], tensors[f"{name}.bias"][0])
        return [math.sumprod(weights, x) + bias for weights, bias in rows]

    def add_and_norm(name, left, right):
        x = [a + b for a, b in zip(left, right)]
        mean = sum(x) / len(x)
        std = math.sqrt(sum((a - mean) ** 2 for a in x) / len(x) + config["norm_eps"])
        terms = zip(x, tensors[f"{name}.weight"][0], tensors[f"{name}.bias"][0])
        return [(a - mean) / std * weight + bias for a, weight, bias in terms]

    def attention(query, keys, values):
        for start in range(0, len(query), head_dim):
            head = slice(start, start + head_dim)
            exps = [
                math.exp(math.sumprod(query[head], key[head]) / head_dim**0.5)
                for key in keys
            ]
            yield from (
                math.sumprod(exps, column) / sum(exps)
                for column in [*zip(*values)][head]
            )

    def encode_position(layer, x, keys, values):
        context = list(attention(linear(f"{layer}.query", x), keys, values))
        x = add_and_norm(f"{layer}.norm1", x, linear(f"{layer}.mix", context))
        hidden = [u * (1 + math.erf(u / 2**0.5)) / 2 for u in linear(f"{layer}.up", x)]
        return add_and_norm(f"{layer}.norm2", x, linear(f"{layer}.down", hidden))

    def compute_logits(text):
        tokens = zip(
            [50257, *encode_text(text)[:254], 50258], tensors["embed.position"]
        )
        xs = [
            add_and_norm("embed.norm", tensors["embed.token"][n], pos)
            for n, pos in tokens
        ]
        for layer in (f"layer{n}" for n in range(config["num_layers"])):
            keys, values = (
                [linear(f"{layer}.{proj}", x) for x in xs] for proj in ("key", "value")
            )
            xs = [encode_position(layer, x, keys, values) for x in xs]
        return linear("head.out", [math.tanh(u) for u in linear("head.dense", xs[0])])

    return compute_logits


def test_logits_match_for_empty_short_and_truncated_texts(
    spark, tiny_dir, plain_logits
):
    texts = ["", "It caught fire 🔥 <|endoftext|>", "water leaks out, " * 100]
    df = spark.createDataFrame([*texts, None], "string").coalesce(1)
    model = ModelRegistry(spark, tiny_dir).load(ENCODER_MODEL)
    actual = [row.logits for row in model.with_logits(df, F.col("value")).collect()]
    assert actual == [
        *(pytest.approx(plain_logits(text), abs=1e-10) for text in texts),
        None,
    ]


def test_recent_claims_are_scored_by_uri(spark, tiny_dir, plain_logits):
    scored = score_with_encoder(spark, tiny_dir).collect()
    recent = run_sql(tiny_dir, "from claims where rec_create_date >= '2024-03-24'")
    assert len(scored) == len(recent)
    for row in scored:
        expected = 99, 0
        if row.narrative is not None:
            exps = [math.exp(logit) for logit in plain_logits(row.narrative)]
            expected = exps.index(max(exps)), round(max(exps) / sum(exps), 3)
        assert (row.label, row.score) == pytest.approx(expected)


@pytest.mark.parametrize(
    "uri, error",
    [
        ("models:/encoder-tiny/1", ValueError),
        ("models:/hazard-encoder/2", UnknownModelError),
    ],
)
def test_headless_or_unknown_encoder_fails_without_output(
    spark, tiny_dir, tmp_path, uri, error
):
    settings = ScoringSettings(uri, table_path(tiny_dir, "claims"), f"{tmp_path}/out")
    with pytest.raises(error):
        run_scoring(spark, settings, ModelRegistry(spark, tiny_dir))
    assert not list(tmp_path.iterdir())


def test_collect_tensors_rejects_oversized_encoder(spark, tiny_dir):
    with pytest.raises(ValueError, match="too large"):
        collect_tensors(load(spark, tiny_dir, "encoder_weights"), max_weights=1_000)
