"""DuckDB subqueries shared by the ``*_sql`` modules."""

TOP_CLASS = "(list_position(logits, list_max(logits)) - 1)::int"
SOFTMAX_SUM = "list_sum(list_transform(logits, lambda z: exp(z - list_max(logits))))"
LOSS = f"list_max(logits) - logits[target_class + 1] + ln({SOFTMAX_SUM})"
ALL_FINITE = (
    "len(logits) > 0 and len(list_filter(logits, lambda z: isfinite(z))) = len(logits)"
)

RECENT_CLAIMS = "(from claims where rec_create_date >= timestamp '2024-03-24')"
DISTINCT_CLAIMS = "(select distinct * from claims)"

LATEST_PREDICTIONS = """(
    from scored_claims qualify row_number() over (
        partition by claim_id
        order by rec_create_date desc, revision desc, rec_create_by desc) = 1)"""


def latest_revisions_sql(claims: str) -> str:
    return f"""(
        from {claims}
        qualify row_number() over (partition by claim_id order by revision desc) = 1)"""


def with_logits(source: str, version: int, text_col: str = "narrative") -> str:
    """Build a subquery that adds a registered word model's ``logits`` for ``text_col``."""
    logit_exprs = ", ".join(
        f"bias[{k}] + coalesce(sum(weights[{k}]), 0)" for k in range(1, 9)
    )
    return f"""(
        with given as (from {source}),
        model as (from model_versions where model_uri = 'models:/hazard/{version}'),
        words as (
            select model_uri, bias, content,
                unnest(list_append(regexp_extract_all(content, '[A-Za-z]+')[:max_words], null)) word
            from (select distinct {text_col} as content from given), model),
        summed as (
            select content, [{logit_exprs}] as logits
            from words left join model_weights using (model_uri, word)
            group by content, bias)
        select given.*, logits from given left join summed on content = given.{text_col})"""


def predictions_sql(
    source: str, version: int, text_col: str = "narrative", also: str = ""
) -> str:
    """Build a subquery with the claim key, label, score and audit columns of a 2024-03-31 run."""
    return f"""(
        select claim_id, revision, {also}
            coalesce({TOP_CLASS}, 99) as label,
            coalesce(round((1 / {SOFTMAX_SUM})::float::double, 3), 0)::float as score,
            date '2024-03-31' as rec_create_date,
            'models:/hazard/{version}' as rec_create_by
        from {with_logits(source, version, text_col)})"""


def evaluated_outputs_sql(*splits: str) -> str:
    """Select the distinct, valid outputs of ``splits`` with prediction, confidence and loss."""
    return f"""(
        select *, {TOP_CLASS} as prediction, prediction = target_class as correct,
            round(1 / {SOFTMAX_SUM}, 6) as confidence, {LOSS} as loss
        from (select distinct * replace (logits::double[] as logits) from epoch_logits)
        where split in {list(splits)} and {ALL_FINITE}
            and target_class between 0 and len(logits) - 1)"""
