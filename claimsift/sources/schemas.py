"""Explicit schemas of the warranty tables. Streams require them; batch reads skip inference."""

_CLAIM_COLUMNS = """
    claim_id bigint, revision int, product_code string, channel string, narrative string,
    technician_note string, failure_date date, rec_create_date {date_type},
    arrived_at timestamp_ntz, amount decimal(12,2), component_codes array<string>,
    unit_info struct<build_year: int, usage_hours: int>
"""

CLAIMS = _CLAIM_COLUMNS.format(date_type="timestamp_ntz")

SCORED_CLAIMS = (
    _CLAIM_COLUMNS.format(date_type="date")
    + ", label int, score float, rec_create_by string"
)

LABELED_TEXTS = "example_id bigint, text string, target_class bigint, claim_id bigint"

MODEL_VERSIONS = (
    "model_uri string, registered_at timestamp_ntz, max_words int, bias array<double>"
)

MODEL_WEIGHTS = "model_uri string, word string, weights array<double>"

ENCODER_VERSIONS = """
    model_uri string, registered_at timestamp_ntz, num_layers int, num_heads int, hidden_size int,
    inner_size int, max_length int, num_classes int, norm_eps double
"""

ENCODER_WEIGHTS = (
    "model_uri string, tensor string, row_idx bigint, weights array<float>"
)

MODEL_REPLIES = """
    reply_id bigint, claim_id bigint, revision int, model_uri string, replied_at timestamp_ntz,
    prediction struct<label: string, score: double>
"""

TRAINING_RUNS = """
    run_id bigint, run_name string, started_at timestamp_ntz, base_model string, batch_size int,
    num_epochs int, early_stopping_patience int, learning_rate double
"""

RUN_METRICS = """
    log_id bigint, run_id bigint, step int, metric_key string, metric_value double,
    logged_at timestamp_ntz
"""

EPOCH_LOGITS = """
    run_id bigint, epoch int, split string, batch_idx int, example_id bigint, target_class bigint,
    logits array<float>
"""

EMBEDDINGS = "vec_id bigint, embedding array<float>, label int"

SCHEMAS_BY_TABLE = {
    "claims": CLAIMS,
    "scored_claims": SCORED_CLAIMS,
    "labeled_texts": LABELED_TEXTS,
    "model_versions": MODEL_VERSIONS,
    "model_weights": MODEL_WEIGHTS,
    "encoder_versions": ENCODER_VERSIONS,
    "encoder_weights": ENCODER_WEIGHTS,
    "model_replies": MODEL_REPLIES,
    "training_runs": TRAINING_RUNS,
    "run_metrics": RUN_METRICS,
    "epoch_logits": EPOCH_LOGITS,
    "embeddings": EMBEDDINGS,
}
