"""Expected results of the streaming queries after all rows have arrived, in DuckDB SQL."""

from claimsift.queries.evaluation_sql import SPLIT_TOTALS
from claimsift.queries.experiments_sql import early_stopping_states_sql
from claimsift.queries.shared_sql import (
    DISTINCT_CLAIMS,
    TOP_CLASS,
    latest_revisions_sql,
    predictions_sql,
    with_logits,
)

_IN_ORDER_VAL_LOSSES = """(
    from run_metrics where metric_key = 'val_loss'
    qualify coalesce(step > max(step) over (
        partition by run_id order by log_id
        rows between unbounded preceding and 1 preceding), true))"""

_PATIENCE_OF_TWO = (
    f"(select distinct run_id, 2 as patience from {_IN_ORDER_VAL_LOSSES})"
)

SCORES_OF_ALL_REVISIONS = f"select * from {predictions_sql(DISTINCT_CLAIMS, 16)}"

SCORES_OF_LATEST_REVISIONS = f"""
    select claim_id, revision, arrived_at, label, score
    from {predictions_sql(latest_revisions_sql("claims"), 16, also="arrived_at,")}"""

ROLLING_LABEL_COUNTS = f"""
    select rec_create_date::date - back::int as window_start, coalesce({TOP_CLASS}, 99) as label,
        count(*) as n_revisions
    from {with_logits(DISTINCT_CLAIMS, 16)}, range(7) as t(back)
    where rec_create_date is not null group by all"""

REPLIES_WITHIN_AN_HOUR = f"""
    select claim.claim_id, claim.revision, reply_id, prediction.label as raw_label,
        (epoch_us(replied_at) - epoch_us(arrived_at)) / 1e6 as wait_seconds
    from {DISTINCT_CLAIMS} as claim
    left join (select distinct * from model_replies) as reply
        on claim.claim_id = reply.claim_id and claim.revision = reply.revision
        and replied_at between arrived_at - interval 1 minute and arrived_at + interval 1 hour"""

EPOCH_METRICS = SPLIT_TOTALS

RUN_STATES = f"""
    select run_id, n_steps, last_step, if(best_step is null, null, best) as best_val_loss,
        stale as stale_steps, stopped
    from {early_stopping_states_sql(_IN_ORDER_VAL_LOSSES, _PATIENCE_OF_TWO)}"""
