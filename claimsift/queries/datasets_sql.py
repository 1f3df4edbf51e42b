"""DuckDB SQL equivalents of the dataset queries that use no tokenization or randomness."""

LABELED_TEXT = "select example_id, text, target_class from labeled_texts"

CLASS_COUNTS = """
    select target_class, count(*) as n_rows, n_rows / sum(n_rows) over () as share,
        count(*) - count(text) as n_null_text, count(target_class) over ()::int as num_classes,
        coalesce(target_class between 0 and num_classes - 1, false) as in_range
    from labeled_texts group by target_class"""

REJECTED_EXAMPLES = """
    select example_id, target_class,
        case
            when text is null then 'null_text'
            when target_class is null then 'null_class'
            when target_class < 0 then 'negative_class'
            when target_class >= num_classes then 'class_too_high'
        end as reason
    from labeled_texts, (
        select count(distinct target_class) as num_classes
        from labeled_texts where text is not null and target_class >= 0)
    where reason is not null"""
