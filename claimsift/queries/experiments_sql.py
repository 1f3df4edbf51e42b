"""DuckDB SQL equivalents of the experiment queries."""

_LATEST_METRICS = """(
    from run_metrics
    qualify row_number() over (partition by run_id, step, metric_key order by log_id desc) = 1)"""

_VAL_LOSSES = f"(from {_LATEST_METRICS} where metric_key = 'val_loss')"


def early_stopping_states_sql(losses_sql: str, patience_sql: str) -> str:
    """Build a recursive query for the final early stopping state per run and patience."""
    return f"""(
        with recursive numbered as (
            select *, row_number() over (partition by run_id order by step) as nth from {losses_sql}),
        walk(run_id, patience, n_steps, last_step, best, best_step, stale, stopped) as (
            select run_id, patience, 0, null::int, 'inf'::double, null::int, 0, false
            from {patience_sql}
            union all
            select walk.run_id, patience, n_steps + 1, step, least(best, metric_value),
                if(metric_value < best, step, best_step), if(metric_value < best, 0, stale + 1),
                not metric_value < best and stale + 1 >= patience
            from walk join numbered on walk.run_id = numbered.run_id and nth = n_steps + 1
            where not stopped)
        from walk qualify n_steps = max(n_steps) over (partition by run_id, patience))"""


_CONFIGURED_PATIENCE = f"""(
    select distinct run_id, coalesce(early_stopping_patience, 3) as patience
    from {_VAL_LOSSES} left join training_runs using (run_id))"""

_PATIENCE_GRID = (
    f"(select distinct run_id, unnest([1, 2, 3, 4, 5]) as patience from {_VAL_LOSSES})"
)

EARLY_STOPPING_POINTS = f"""
    select run_id, patience, last_step, if(stopped, 'no_improvement', null) as termination_reason,
        best_step, if(best_step is null, null, best) as best_val_loss
    from {early_stopping_states_sql(_VAL_LOSSES, _CONFIGURED_PATIENCE)}"""

PATIENCE_SWEEP = f"""
    with runs as (
        select patience, ends.run_id, stopped,
            count(later.step) as saved, bool_or(later.metric_value < best) as too_soon
        from {early_stopping_states_sql(_VAL_LOSSES, _PATIENCE_GRID)} as ends
        left join {_VAL_LOSSES} as later on later.run_id = ends.run_id and later.step > last_step
        group by all)
    select patience, count(*) as n_runs, count(*) filter (stopped) as n_stopped,
        sum(saved)::bigint as epochs_saved, count(*) filter (too_soon) as n_too_soon
    from runs group by all"""

LEADERBOARD = f"""
    with finite as (from {_LATEST_METRICS} where isfinite(metric_value)),
    best as (
        select run_id, metric_value as best_val_loss, step as best_step
        from finite where metric_key = 'val_loss'
        qualify row_number() over (partition by run_id order by metric_value, step) = 1)
    select run_id, run_name, base_model, best_val_loss, best_step,
        (select metric_value from finite
         where run_id = best.run_id and step = best_step and metric_key = 'val_accuracy'
        ) as val_accuracy,
        (select arg_max(metric_value, step) from finite
         where run_id = best.run_id and metric_key = 'test_accuracy') as test_accuracy,
        row_number() over (partition by base_model order by best_val_loss, run_id)::int as place
    from best join training_runs using (run_id)"""

MEAN_LOSS_CURVES = f"""
    with steps as (
        select run_id, step, train.metric_value as train_loss, val.metric_value as val_loss,
            isfinite(train_loss) and isfinite(val_loss) as sound
        from {_LATEST_METRICS} as train join {_VAL_LOSSES} as val using (run_id, step)
        where train.metric_key = 'train_loss')
    select base_model, coalesce(batch_size, 8) as batch_size, step,
        count(*) as n_runs, count(*) filter (not sound) as n_diverged,
        avg(train_loss) filter (sound) as mean_train_loss,
        avg(val_loss) filter (sound) as mean_val_loss,
        min(val_loss) filter (sound) as min_val_loss,
        max(val_loss) filter (sound) as max_val_loss
    from steps join training_runs using (run_id) group by all"""
