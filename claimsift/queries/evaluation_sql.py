"""DuckDB SQL equivalents of the evaluation queries."""

from claimsift.queries.shared_sql import (
    ALL_FINITE,
    LOSS,
    SOFTMAX_SUM,
    TOP_CLASS,
    evaluated_outputs_sql,
)

_SANITIZED_OUTPUTS = f"""(
    select distinct * replace (if({ALL_FINITE}, logits::double[], null) as logits)
    from epoch_logits)"""

SOFTMAX_OF_OUTPUTS = f"""
    select run_id, epoch, split, example_id,
        list_transform(logits, lambda z: round(exp(z - list_max(logits)) / total, 6)) probabilities,
        {TOP_CLASS} as prediction, round(1 / total, 6) as score
    from (select *, {SOFTMAX_SUM} as total from {_SANITIZED_OUTPUTS})"""

LOSS_OF_OUTPUTS = f"""
    select run_id, epoch, split, example_id, if(target_class >= 0, round({LOSS}, 6), null) as loss
    from {_SANITIZED_OUTPUTS}"""

EPOCH_LOSSES = f"""
    with batches as (
        select run_id, epoch, split, batch_idx, count(*) as n, avg(loss) as mean
        from {evaluated_outputs_sql("train", "val")} group by all)
    select run_id, epoch, split, sum(n)::bigint as n_rows, count(*) as n_batches,
        avg(mean) as loss, sum(mean * n) / sum(n) as row_mean_loss
    from batches group by all"""

MICRO_METRICS = f"""
    select run_id, epoch, split, count(*) as n_rows, count(*) filter (correct) as n_correct,
        n_correct / n_rows as accuracy,
        accuracy as micro_precision, accuracy as micro_recall, accuracy as micro_f1
    from {evaluated_outputs_sql("train", "val", "test")} group by run_id, epoch, split"""

CLASS_REPORTS = f"""
    with tested as {evaluated_outputs_sql("test")},
    seen as (
        select distinct run_id, epoch, unnest([target_class, prediction]) as class from tested),
    classes as (
        select run_id, epoch, class,
            count(*) filter (correct and target_class = class) as hits,
            count(*) filter (target_class = class) as support,
            hits / greatest(count(*) filter (prediction = class), 1) as p,
            hits / greatest(support, 1) as r,
            if(p + r = 0, 0, 2 * p * r / (p + r)) as f
        from seen join tested using (run_id, epoch) group by run_id, epoch, class)
    select run_id, epoch, class::varchar as entry,
        p as precision_score, r as recall_score, f as f1_score, support
    from classes
    union all
    select run_id, epoch, 'macro avg', avg(p), avg(r), avg(f), sum(support)::bigint
    from classes group by all
    union all
    select run_id, epoch, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
        weighted_avg(f, support), sum(support)::bigint
    from classes group by all
    union all
    select run_id, epoch, 'accuracy', null, null, sum(hits) / sum(support), sum(support)::bigint
    from classes group by all"""

SPLIT_TOTALS = f"""
    with batches as (
        select run_id, epoch, split, batch_idx,
            count(*) as n, count(*) filter (correct) as hits, avg(loss) as mean
        from {evaluated_outputs_sql("train", "val", "test")} group by all)
    select run_id, epoch, split,
        sum(n)::bigint as n_rows, sum(hits) / sum(n) as accuracy, avg(mean) as loss
    from batches group by all"""

METRIC_SERIES = f"""
    select run_id, run_name, epoch as step, split || '_' || measure as metric_key,
        if(measure = 'loss', loss, accuracy) as metric_value
    from (
        select *, unnest(['accuracy', 'precision', 'recall', 'f1_score', 'loss']) as measure
        from ({SPLIT_TOTALS}))
    left join training_runs using (run_id)
    where metric_key != 'test_loss'"""

FINAL_CONFUSION_MATRIX = f"""
    select run_id, split, target_class, prediction, epoch, count(*) as n_rows,
        n_rows / sum(n_rows) over (partition by run_id, split, target_class) as share_of_class
    from (
        from {evaluated_outputs_sql("val", "test")}
        qualify epoch = max(epoch) over (partition by run_id, split))
    group by run_id, split, target_class, prediction, epoch"""

TOP_MISCLASSIFICATIONS = f"""
    with wrong as (
        select * replace (round(loss, 6) as loss)
        from {evaluated_outputs_sql("test")} where not correct)
    select run_id, epoch, wrong.target_class,
        row_number() over (
            partition by run_id, epoch, wrong.target_class order by loss desc, example_id
        )::int as place,
        example_id, prediction, loss, text
    from wrong left join labeled_texts using (example_id)
    qualify place <= 10"""

CALIBRATION_BINS = f"""
    select run_id, epoch, band, count(*) as n_rows,
        avg(confidence) as mean_confidence, avg(correct::int) as accuracy,
        sum(abs(accuracy - mean_confidence) * n_rows) over (partition by run_id, epoch)
            / sum(n_rows) over (partition by run_id, epoch) as calibration_error
    from (
        select *, least(floor(confidence::decimal(7, 6) * 10), 9)::int as band
        from {evaluated_outputs_sql("val")})
    group by run_id, epoch, band"""

THRESHOLD_SWEEP = f"""
    with decided as (
        select *, confidence::decimal(7, 6) * 100 >= pct as accepted
        from {evaluated_outputs_sql("test")}, range(0, 100, 5) as t(pct))
    select run_id, epoch, pct::int as threshold_pct, count(*) filter (accepted) as n_accepted,
        avg(accepted::int) as coverage, avg(correct::int) filter (accepted) as accuracy
    from decided group by all"""

CLASS_AUC = f"""
    with held_out as {evaluated_outputs_sql("val", "test")},
    valued as (
        select run_id, epoch, split, class, target_class = class as positive,
            coalesce(round(exp(logits[class + 1] - list_max(logits)) / {SOFTMAX_SUM}, 6), 0)
                as value
        from held_out
        join (select distinct run_id, epoch, split, target_class as class from held_out)
            using (run_id, epoch, split)),
    ranked as (
        select *, (rank() over by_value + count(*) over by_value) / 2 as mid_rank from valued
        window by_value as (partition by run_id, epoch, split, class order by value))
    select run_id, epoch, split, class as target_class,
        count(*) filter (positive) as n_positive, count(*) filter (not positive) as n_negative,
        (sum(mid_rank) filter (positive) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) as auc
    from ranked group by run_id, epoch, split, class"""
