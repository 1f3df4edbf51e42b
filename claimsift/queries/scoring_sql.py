"""Expected results of the scoring queries, in DuckDB SQL."""

from claimsift.queries.shared_sql import (
    DISTINCT_CLAIMS,
    RECENT_CLAIMS,
    SOFTMAX_SUM,
    predictions_sql,
    with_logits,
)

_STRIPPED_NAME = "trim(replace(prediction.label, 'LABEL_', ''), e' \\t\\r\\n')"
_IS_INTEGER = f"regexp_full_match({_STRIPPED_NAME}, '[+-]?[0-9]+')"
_CLASS_NUMBER = f"try_cast(if({_IS_INTEGER}, {_STRIPPED_NAME}, null) as int)"
_DECODED_REPLIES = f"""(
    select *, {_CLASS_NUMBER} is null or prediction.score is null as is_fallback,
        if(is_fallback, 99, {_CLASS_NUMBER}) as label,
        if(is_fallback, 0, prediction.score) as raw_score,
        round(raw_score::float::double, 3)::float as score
    from model_replies)"""

_PASSTHROUGH_COLUMNS = """product_code, channel, narrative, technician_note, failure_date, arrived_at,
    amount, component_codes, unit_info,"""

RECENT_SCORES = f"""
    select claim_id, revision, product_code, channel, narrative, technician_note, failure_date,
        rec_create_date, arrived_at, amount, component_codes, unit_info, label, score, rec_create_by
    from {predictions_sql(RECENT_CLAIMS, 16, also=_PASSTHROUGH_COLUMNS)}"""

SCORES_OF_THREE_RUNS = f"""
    from {predictions_sql("(from claims where failure_date >= '2024-03-01')", 15, "technician_note")}
    union all
    from {predictions_sql("(from claims where arrived_at >= '2024-03-24')", 17)}
    union all
    select claim_id, revision, 99, 0::float, date '2024-03-31', 'models:/hazard/14'
    from claims where rec_create_date >= '2024-03-31'"""

SUBSTRING_SCORES = f"""
    with counted as (
        select *, len(string_split(nullif(narrative, ''), sign)) - 1 as n
        from {RECENT_CLAIMS}, (values ('fire', 1, 18), ('leak', 3, 19)) m(sign, hazard, version))
    select claim_id, revision,
        case when n is null then 99 when n = 0 then 0 else hazard end as label,
        coalesce(round(((n + 1) / (n + 2))::float::double, 3), 0)::float as score,
        date '2024-03-31' as rec_create_date, 'models:/hazard/' || version as rec_create_by
    from counted"""

KEYWORD_SCORES = """
    with counted as (
        select *, coalesce(narrative = '' or contains(narrative, chr(65533)), true) as fails,
            list_transform(['fire', 'shock', 'leak', 'heat'],
                lambda keyword: len(string_split(narrative, keyword)) - 1) as counts,
            list_max(counts) as top
        from claims)
    select claim_id, revision,
        case when fails then 99 when top = 0 then 0 else list_position(counts, top) end as label,
        if(fails, 0, round(((top + 1) / (list_sum(counts) + 2))::float::double, 3))::float as score
    from counted"""

TOP_THREE_CLASSES = f"""
    select claim_id, revision,
        row_number() over (partition by claim_id, revision order by logits[k] desc, k)::int place,
        (k - 1)::int as label,
        round(exp(logits[k] - list_max(logits)) / {SOFTMAX_SUM}, 6) as probability
    from (select *, generate_subscripts(logits, 1) as k from {with_logits(DISTINCT_CLAIMS, 16)})
    qualify place <= 3"""

DECODED_REPLIES = (
    f"select distinct reply_id, label, score, is_fallback from {_DECODED_REPLIES}"
)

CLAIMS_WITH_LATEST_REPLY = f"""
    with last_replies as (
        from {_DECODED_REPLIES} qualify row_number() over (
            partition by claim_id, revision order by replied_at desc, reply_id desc) = 1)
    select claim_id, revision, product_code, coalesce(label, 99) as label,
        coalesce(score, 0) as score, date '2024-03-31' as rec_create_date,
        model_uri as rec_create_by
    from claims left join last_replies using (claim_id, revision)"""

ALL_CLAIMS = "select * from claims"

CLAIMS_IN_LOOKBACK = f"select * from {RECENT_CLAIMS}"

SCORES_OF_ALL_CLAIMS = (
    f"select claim_id, revision, label, score from {predictions_sql('claims', 16)}"
)

PARSED_CLASS_NAMES = f"""
    select prediction.label as class_name, count(*) as n_rows, {_CLASS_NUMBER} as label
    from model_replies group by all"""

PREDICTIONS_WITH_FALLBACK = (
    f"select reply_id, label, raw_score as score from {_DECODED_REPLIES}"
)

FLATTENED_REPLIES = f"""
    select reply_id, claim_id, revision, model_uri, replied_at, label, score
    from {_DECODED_REPLIES}"""

CLAIMS_WITH_AUDIT_COLUMNS = """
    select * replace (date '2024-03-31' as rec_create_date), 'models:/hazard/16' as rec_create_by
    from claims"""

HISTORY_PLUS_ONE_RUN = f"""
    select claim_id, revision, label, score, rec_create_date, rec_create_by from scored_claims
    union all
    from {predictions_sql(RECENT_CLAIMS, 16)}"""
