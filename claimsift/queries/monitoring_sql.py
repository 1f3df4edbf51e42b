"""DuckDB SQL equivalents of the exact (non-approximate) monitoring queries."""

from claimsift.queries.shared_sql import DISTINCT_CLAIMS, LATEST_PREDICTIONS

_WEEK_START = "date_trunc('week', arrived_at)::date"
_HAZARD_CLAIMS = f"""(
    from {LATEST_PREDICTIONS} where product_code is not null and label not in (0, 99))"""

MISSED_REVISIONS = f"""
    with missed as (
        select claim_id, revision, rec_create_date, arrived_at, min(run_date) as next_run
        from {DISTINCT_CLAIMS}
        anti join scored_claims using (claim_id, revision)
        join (select distinct rec_create_date as run_date from scored_claims)
            on run_date >= arrived_at::date
        group by all)
    select claim_id, revision, next_run,
        (arrived_at::date - rec_create_date::date)::int as days_late,
        case
            when rec_create_date is null then 'no_date'
            when days_late > 7 then 'late'
            when rec_create_date < next_run - 7 then 'run_gap'
            else 'unexplained'
        end as reason
    from missed"""

LOOKBACK_SWEEP = """
    with counted as (
        select lookback_days, len(list_filter(
            generate_series(date '2024-01-01', date '2024-03-31', interval 1 day),
            lambda run: arrived_at::date <= run and rec_create_date >= run::date - lookback_days
        )) as n_runs
        from claims, (select unnest([1, 3, 7, 14, 30]) as lookback_days))
    select lookback_days, count(*) filter (n_runs > 0) as n_scored,
        count(*) filter (n_runs = 0) as n_missed, sum(n_runs)::bigint as n_written
    from counted group by all"""

SCORING_RUN_SUMMARY = """
    with stored as (
        select *,
            rec_create_date = min(rec_create_date) over (partition by claim_id, revision) as is_new
        from (select *, count(*) as copies from scored_claims group by all)),
    gaps as (
        select rec_create_date, rec_create_date - lag(rec_create_date) over (
            order by rec_create_date) as gap
        from (select distinct rec_create_date from scored_claims))
    select rec_create_date, rec_create_by, sum(copies)::bigint as n_rows, count(*) as n_distinct,
        count(*) filter (is_new) as n_new, count(*) filter (label = 99) as n_fallback,
        count(narrative) filter (label = 99) as n_model_errors,
        avg(score) filter (label != 99 and score between 0 and 1) as mean_score,
        any_value(gap)::int as days_since_last
    from stored join gaps using (rec_create_date) group by all"""

LABEL_CHANGES = """
    with daily as (
        from scored_claims qualify row_number() over (
            partition by claim_id, rec_create_date order by revision desc, rec_create_by desc) = 1)
    select claim_id, rec_create_date, lag(rec_create_date) over history as previous_date,
        lag(label) over history as old_label, label as new_label,
        narrative is distinct from lag(narrative) over history as text_changed,
        rec_create_by != lag(rec_create_by) over history as model_changed
    from daily
    window history as (partition by claim_id order by rec_create_date)
    qualify old_label != new_label"""

CLASS_RECALL = """
    with truth as (
        select claim_id, arg_max(target_class, example_id) as target_class
        from labeled_texts where target_class >= 0 group by all),
    predicted as (
        from scored_claims qualify row_number() over (
            partition by claim_id, rec_create_by order by rec_create_date desc, revision desc) = 1)
    select rec_create_by, target_class, count(*) as n_claims,
        count(*) filter (label = 99) as n_fallback,
        count(*) filter (label != 99 and label = target_class) as n_correct,
        n_correct / n_claims as recall_score
    from predicted join truth using (claim_id) group by rec_create_by, target_class"""

LABEL_DRIFT = """
    with runs as (
        select rec_create_date, rec_create_by, label::bigint as label,
            count(*) / sum(count(*)) over (partition by rec_create_date, rec_create_by) as share
        from (select distinct * from scored_claims where label != 99)
        group by rec_create_date, rec_create_by, label),
    training as (
        select rec_create_date, rec_create_by, label, share
        from (select distinct rec_create_date, rec_create_by from runs), (
            select target_class as label, count(*) / sum(count(*)) over () as share
            from labeled_texts where text is not null and target_class >= 0 group by target_class))
    select rec_create_date, rec_create_by, label,
        coalesce(runs.share, 0) as run_share, coalesce(training.share, 0) as train_share,
        sum(abs(run_share - train_share) / 2) over (partition by rec_create_date, rec_create_by)
            as distance
    from runs full join training using (rec_create_date, rec_create_by, label)"""

WEEKLY_COUNTS = f"""
    select product_code, week_start, label, count(*) as n_claims,
        n_claims / sum(n_claims) over (partition by product_code, week_start) as share,
        sum(amount)::decimal(22, 2) as total_amount
    from (select *, {_WEEK_START} as week_start from {LATEST_PREDICTIONS})
    group by product_code, week_start, label"""

HIGHEST_CONFIDENCE_CLAIMS = f"""
    select product_code, label,
        row_number() over (
            partition by product_code, label order by score desc, arrived_at desc, claim_id
        )::int as place,
        claim_id, score, narrative
    from {_HAZARD_CLAIMS} where score between 0 and 1
    qualify place <= 5"""

WEEKLY_SPIKES = f"""
    with weeks as (
        select product_code, label, {_WEEK_START} as week_start, count(*) as n_claims
        from {_HAZARD_CLAIMS} group by all),
    compared as (
        select now.*, coalesce(sum(past.n_claims), 0) / 4 as baseline
        from weeks as now left join weeks as past
            on now.product_code = past.product_code and now.label = past.label
            and now.week_start - past.week_start in (7, 14, 21, 28)
        group by all)
    select *, n_claims >= 3 and n_claims >= 3 * baseline as is_spike
    from compared where week_start >= '2024-01-29'"""
