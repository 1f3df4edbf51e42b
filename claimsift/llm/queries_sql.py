"""DuckDB equivalents of the corpus queries expressible in SQL. Assumes tables have unique IDs."""

_NORMALIZED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _ngram_columns_sql(ngram_size: str) -> str:
    """Return SQL that explodes ``words`` into one ``(start, phrase)`` row per n-gram."""
    return f"""unnest(
        list_transform(range(1, len(words) - {ngram_size} + 2), lambda n:
            {{'start': n, 'phrase': array_to_string(words[n : n + {ngram_size} - 1], ' ')}}),
        recursive := true)"""


BENCHMARK_OVERLAP = f"""
    with docs as (select doc_id, {_NORMALIZED_WORDS} as words from documents),
    items as (
        select item_id, {_NORMALIZED_WORDS} as words, least(len(words), 10) as width
        from benchmark where width > 0),
    quoted as (select item_id, width, {_ngram_columns_sql("width")} from items),
    hit as (
        select doc_id, item_id::varchar as item, unnest(range(start, start + width)) as word
        from (select doc_id, {_ngram_columns_sql("width")} from docs, (select distinct width from items))
        join (select * exclude (start) from quoted) using (phrase))
    select doc_id, any_value(n_words) as n_words,
        count(distinct word) as n_hit, count(distinct item) as n_items,
        sha256(coalesce(string_agg(distinct item, ',' order by item), '')) as items_sha256,
        n_hit > 0 as contaminated
    from (select doc_id, len(words) as n_words from docs) left join hit using (doc_id)
    group by doc_id"""

REPEATED_PASSAGES = rf"""
    with docs as (
        select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
        from documents),
    repeated as (
        from (select doc_id, {_ngram_columns_sql("35")} from docs)
        qualify count(*) over (partition by phrase) > 1),
    removed as (select distinct doc_id, unnest(range(start, start + 35)) as place from repeated),
    kept as (
        select doc_id, count(*) as n_kept, string_agg(word, ' ' order by place) as text
        from (select doc_id, unnest(words) word, generate_subscripts(words, 1) place from docs)
        anti join removed using (doc_id, place)
        group by doc_id)
    select doc_id, len(words) as n_words, n_words - coalesce(n_kept, 0) as n_removed,
        sha256(coalesce(text, '')) as kept_sha256
    from docs left join kept using (doc_id)"""

EXACT_DUPLICATES = """
    select doc_id, max(doc_id) over copies as keep_id, count(*) over copies as group_size,
        doc_id = keep_id as kept, sha256(coalesce(text, '')) as text_sha256
    from documents window copies as (partition by coalesce(text, ''))"""
