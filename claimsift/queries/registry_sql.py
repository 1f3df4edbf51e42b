"""DuckDB SQL equivalents of the exact (non-approximate) model registry queries."""

from claimsift.queries.shared_sql import (
    LOSS,
    SOFTMAX_SUM,
    TOP_CLASS,
    latest_revisions_sql,
    with_logits,
)

_VALID_EXAMPLES = (
    "(from labeled_texts where text is not null and target_class between 0 and 7)"
)

_PER_MODEL_EVALUATIONS = " union all ".join(
    f"""select 'models:/hazard/{version}' as model_uri, target_class,
        {TOP_CLASS} as prediction, {LOSS} as loss
    from {with_logits(_VALID_EXAMPLES, version, "text")}""" for version in range(14, 18)
)


def _current_labels_sql(version: int) -> str:
    return f"""(
        select claim_id, {TOP_CLASS} as label, 1 / {SOFTMAX_SUM} as score
        from {with_logits(latest_revisions_sql("claims"), version)} where narrative is not null)"""


EVALUATED_EXAMPLES = f"""
    select example_id, target_class, logits, {TOP_CLASS} as prediction,
        round(1 / {SOFTMAX_SUM}, 6) as score, round({LOSS}, 6) as loss,
        prediction = target_class as correct
    from {with_logits(_VALID_EXAMPLES, 16, "text")}"""

MODEL_RANKING = f"""
    with evaluated as ({_PER_MODEL_EVALUATIONS}),
    class_f1 as (
        select model_uri, class, avg(correct::int) as f1
        from (
            select model_uri, target_class = prediction as correct,
                unnest([target_class, prediction]) as class
            from evaluated)
        group by all)
    select model_uri, count(*) as n_rows, avg((target_class = prediction)::int) as accuracy,
        macro_f1, avg(loss) as mean_loss,
        row_number() over (order by accuracy desc, model_uri)::int as place
    from evaluated
    join (select model_uri, avg(f1) as macro_f1 from class_f1 group by all) using (model_uri)
    group by model_uri, macro_f1"""

LABEL_TRANSITIONS = f"""
    select a.label as old_label, b.label as new_label, count(*) as n_claims,
        n_claims / sum(n_claims) over (partition by a.label) as share_of_old,
        avg(a.score) as mean_old_score, avg(b.score) as mean_new_score
    from {_current_labels_sql(16)} as a join {_current_labels_sql(17)} as b using (claim_id)
    group by a.label, b.label"""
