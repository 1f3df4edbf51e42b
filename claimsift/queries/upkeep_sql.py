"""Expected results of the table maintenance queries, in DuckDB SQL."""

from claimsift.queries.shared_sql import (
    DISTINCT_CLAIMS,
    LATEST_PREDICTIONS,
    RECENT_CLAIMS,
    TOP_CLASS,
    latest_revisions_sql,
    predictions_sql,
    with_logits,
)

_STORED_COLUMNS = "claim_id, revision, label, score, rec_create_date, rec_create_by"
_UNSCORED_REVISIONS = (
    f"(from {DISTINCT_CLAIMS} anti join scored_claims using (claim_id, revision))"
)
_OPENED_MONTH = (
    "coalesce(strftime(rec_create_date, '%Y-%m'), 'unknown') as opened_month,"
)

COUNTS_AFTER_DAILY_RUNS = f"""
    with days as (select date '2024-03-28' + n::int as day from range(4) as t(n)),
    stored as (
        select rec_create_date, rec_create_by, label, claim_id from scored_claims
        union all
        select day, 'models:/hazard/16', coalesce({TOP_CLASS}, 99), claim_id
        from {with_logits("claims", 16)}
        join days on arrived_at::date <= day and rec_create_date >= day - 7)
    select rec_create_date, rec_create_by, label,
        count(*) as n_rows, count(distinct claim_id) as n_claims
    from stored group by all"""

SCORES_OF_UNSCORED_REVISIONS = (
    f"select * from {predictions_sql(_UNSCORED_REVISIONS, 16)}"
)

HISTORY_WITHOUT_FAULTY_MODEL = f"""
    select {_STORED_COLUMNS} from scored_claims where rec_create_by != 'models:/hazard/13'
    union all
    from {predictions_sql("(from scored_claims where rec_create_by = 'models:/hazard/13')", 16)}"""

MAINTAINED_HISTORY = f"""
    with scored as (
        from {predictions_sql("claims", 16, also="arrived_at, rec_create_date as opened_at,")}),
    daily as (
        select claim_id, revision, label, score, day, rec_create_by
        from scored join (values (date '2024-03-30'), (date '2024-03-31')) days(day)
            on arrived_at::date <= day and opened_at >= day - 7)
    select {_STORED_COLUMNS} from scored_claims where rec_create_by != 'models:/hazard/13'
    union all
    select * replace (date '2024-04-02' as rec_create_date)
    from {predictions_sql("(from scored_claims where rec_create_by = 'models:/hazard/13')", 16)}
    union all
    from daily
    union all
    select * replace (date '2024-04-01' as rec_create_date)
    from {predictions_sql(_UNSCORED_REVISIONS, 16)} anti join daily using (claim_id, revision)"""

CURRENT_PREDICTIONS = f"""
    with candidates as (
        select {_STORED_COLUMNS}, false as is_new from {LATEST_PREDICTIONS}
        union all
        select *, true from {predictions_sql(latest_revisions_sql(RECENT_CLAIMS), 16)})
    select {_STORED_COLUMNS} from candidates
    qualify row_number() over (partition by claim_id order by revision desc, is_new desc) = 1"""

COMPACTED_PREDICTIONS = f"""
    select claim_id, revision, narrative, label, score, rec_create_date, rec_create_by,
        first_scored, n_rows
    from {LATEST_PREDICTIONS}
    join (
        select claim_id, min(rec_create_date) as first_scored, count(*) as n_rows
        from scored_claims group by all
    ) using (claim_id)"""

BACKFILLED_SCORES = (
    f"select * from {predictions_sql(DISTINCT_CLAIMS, 17, also=_OPENED_MONTH)}"
)
