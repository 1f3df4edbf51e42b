"""Redact personally identifiable information (PII) and the terms that could disclose it.

Masking an address is not enough if a name next to it is unique in the corpus. Following
C-sanitisation (Sanchez and Batet, 2016), a term's disclosure score for an entity is their pointwise
mutual information divided by the entity's information content, -log p(entity). The score is 1 if
every document containing the term mentions the entity, and 0 if the two are independent. All
probabilities are document frequencies over the whole corpus.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.cluster.sizing import MAX_BROADCAST_ROWS
from claimsift.cluster.workspace import materialize
from claimsift.llm.corpus import select_texts
from claimsift.llm.spans import (
    Rule,
    bind,
    find_spans,
    filter_uncovered_spans,
    placeholder,
    replace_spans,
    drop_span_values,
)
from claimsift.operators.joins import lookup_join, salted_join

GENERALISED, REMOVED = "generalised", "removed"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(16, 19) & F.call_function(
        "luhn_check", _extract_digits(value)
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
BASE_RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        signs="@",
    ),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address, string.digits),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, string.digits),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, "+"),
)


def stem(term: Column) -> Column:
    """Generalise a term to a prefix of up to three characters followed by a ``*`` wildcard."""
    return F.concat(
        F.substring(term, 1, F.least(F.length(term) - 1, F.lit(3))), F.lit("*")
    )


@dataclass(frozen=True)
class RedactionPolicy:
    """Entity detection rules and disclosure thresholds for redaction.

    Each distinct match of ``rules`` is a protected entity. A term co-occurs with an entity if a
    document contains both, at any distance. A term whose disclosure score for an entity exceeds
    ``max_disclosure`` is risky wherever the two co-occur, even if only once. If they co-occur in at
    least ``min_texts`` distinct texts, it is also risky in documents without the entity.
    ``generalise`` maps a lowercase term to a broader term or null, e.g. through a taxonomy lookup.
    """

    rules: Sequence[Rule] = BASE_RULES
    max_disclosure: float = 0.98
    min_texts: int = 3
    generalise: Callable[[Column], Column] = stem

    def mentions(self, text: Column) -> Column:
        return F.concat(*(find_spans(text, rule) for rule in self.rules))


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)
    )


def _add_broader_terms(terms: Column, policy: RedactionPolicy) -> Column:
    def expand_terms(base_terms: Column) -> Column:
        return F.array_union(
            base_terms, F.transform(base_terms, lambda term: policy.generalise(term))
        )

    return bind(terms, expand_terms)


def _find_texts_with_entities(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return ``entities``, ``terms`` and ``copies`` for each distinct text containing an entity."""

    def extract_entities_and_terms(mentions: Column) -> Column:
        entities = F.transform(
            mentions, lambda span: F.xxhash64(span["kind"], F.lower(span["value"]))
        )
        terms = F.array_compact(
            _add_broader_terms(_extract_terms(F.col("text")), policy)
        )
        record = F.struct(
            F.array_distinct(entities).alias("entities"), terms.alias("terms")
        )
        return F.when(F.size(mentions) > 0, F.array(record))

    entity_texts = texts.select(
        "text_hash",
        F.inline(bind(policy.mentions(F.col("text")), extract_entities_and_terms)),
    )
    return materialize(
        entity_texts.groupBy(entity_texts.columns).agg(F.count("*").alias("copies")),
        "holders",
    )


def _compute_entity_stats(entity_texts: DataFrame, n_documents: int) -> DataFrame:
    """Return one row per (text, entity) with the entity's frequency and information content.

    Entities that occur in exactly the same texts have identical scores, so only one representative
    is kept. Otherwise a contact list would produce a cross product of its addresses and names.
    """
    mentions = entity_texts.select(
        "text_hash", "copies", F.explode("entities").alias("entity")
    )
    entity_stats = (
        mentions.groupBy("entity")
        .agg(F.sum("copies").alias("n_entity"), F.bit_xor("text_hash").alias("roster"))
        .groupBy("n_entity", "roster")
        .agg(F.min("entity").alias("entity"))
        .select(
            "entity",
            "n_entity",
            F.log(n_documents / F.col("n_entity")).alias("information"),
        )
    )
    mentions = lookup_join(
        mentions,
        materialize(entity_stats, "entities"),
        ["entity"],
        "inner",
        "text_hash",
    )
    return materialize(mentions, "mentions")


def _compute_cooccurrences(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per distinct (text, entity, term) with their document frequencies."""
    entity_texts = _find_texts_with_entities(texts, policy)
    candidate_terms = entity_texts.select("text_hash", F.explode("terms").alias("term"))
    candidate_terms = candidate_terms.withColumn("key", F.xxhash64("term"))
    corpus_terms = texts.select(
        F.explode(_add_broader_terms(_extract_terms(F.col("text")), policy)).alias(
            "term"
        )
    )
    corpus_terms = corpus_terms.select(F.xxhash64("term").alias("key"))
    candidate_keys = materialize(candidate_terms.select("key").distinct(), "keys")
    if candidate_keys.count() <= MAX_BROADCAST_ROWS:
        corpus_terms = corpus_terms.join(F.broadcast(candidate_keys), "key", "semi")
    term_counts = materialize(
        corpus_terms.groupBy("key").agg(F.count("*").alias("n_term")), "terms"
    )
    candidate_terms = lookup_join(
        candidate_terms, term_counts, ["key"], "inner", spread="text_hash"
    )
    return lookup_join(
        candidate_terms,
        _compute_entity_stats(entity_texts, texts.count()),
        ["text_hash"],
        "inner",
        "key",
    )


def _disclosure_score(n_both: Column) -> Column:
    pmi = F.col("information") + F.log(F.least(n_both / F.col("n_term"), F.lit(1.0)))
    return F.zeroifnull(F.try_divide(pmi, "information"))


def _score_entity_term_pairs(cooccurrences: DataFrame) -> DataFrame:
    return (
        cooccurrences.groupBy("entity", "information", "term", "key", "n_term")
        .agg(F.sum("copies").alias("n_both"), F.count("*").alias("n_texts"))
        .withColumn("disclosure", _disclosure_score(F.col("n_both")))
    )


def compute_term_disclosure(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the maximum ``disclosure`` score of each ``term`` that co-occurs with an entity."""
    pairs = _score_entity_term_pairs(
        _compute_cooccurrences(select_texts(docs, id_col, text_col), policy)
    )
    return pairs.groupBy("term").agg(F.max("disclosure").alias("disclosure"))


def _with_risky_terms(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Add a ``risky`` column with the sorted hashes of each text's risky terms and broader terms."""
    # A pair's document frequency is bounded by its entity's, so prune common terms before counting.
    may_disclose = _disclosure_score(F.col("n_entity")) > policy.max_disclosure
    cooccurrences = _compute_cooccurrences(texts, policy).where(may_disclose)
    risky_pairs = _score_entity_term_pairs(cooccurrences).where(
        F.col("disclosure") > policy.max_disclosure
    )
    risky_pairs = materialize(risky_pairs.select("entity", "key", "n_texts"), "risky")
    is_global = F.col("n_texts") >= policy.min_texts
    local_matches = lookup_join(
        cooccurrences,
        risky_pairs.where(~is_global),
        ["entity", "key"],
        "inner",
        "text_hash",
    )

    global_keys = materialize(
        risky_pairs.where(is_global).select("key").distinct(), "general"
    )
    term_keys = F.array(
        F.xxhash64("term"), F.xxhash64(policy.generalise(F.col("term")))
    )
    corpus_terms = texts.select(
        "text_hash", F.explode(_extract_terms(F.col("text"))).alias("term")
    )
    corpus_terms = corpus_terms.select("text_hash", F.explode(term_keys).alias("key"))
    global_matches = lookup_join(corpus_terms, global_keys, ["key"], "inner")

    matches = materialize(
        local_matches.select("text_hash", "key").unionByName(global_matches).distinct(),
        "marks",
    )
    risky_by_text = matches.groupBy("text_hash").agg(
        F.sort_array(F.collect_list("key")).alias("risky")
    )
    if matches.count() <= MAX_BROADCAST_ROWS:
        return texts.join(F.broadcast(risky_by_text), "text_hash", "left")
    return salted_join(texts, risky_by_text, ["text_hash"], "left")


def _is_in_sorted_hashes(term: Column, hashes: Column) -> Column:
    """Test membership by binary search, since a long text may have thousands of risky terms."""

    def binary_search(key: Column) -> Column:
        def advance(index: Column, exponent: Column) -> Column:
            next_index = index + F.call_function("shiftleft", F.lit(1), exponent)
            return F.when(F.get(hashes, next_index) <= key, next_index).otherwise(index)

        exponents = F.sequence(F.log2(F.size(hashes)).cast("int"), F.lit(0))
        return F.get(hashes, F.aggregate(exponents, F.lit(0), advance)) == key

    return bind(F.xxhash64(term), binary_search)


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Mask protected entities, and generalise or remove terms above the disclosure threshold.

    A risky term is generalised if its broader term is safe in that document, and removed otherwise.
    Returns ``doc_id``, the sanitised ``text`` and the ``spans`` in the input text: entity spans in
    rule order, followed by the "generalised" and "removed" spans. Spans of different kinds may
    overlap, but a term inside a masked entity gets no span of its own.

    Returns one row per input row, including duplicate rows and null ids. Duplicate texts count
    towards document frequencies but not towards ``min_texts``. Null text is treated as empty, and
    long texts are not truncated. An entity present in every document has zero information content,
    so no term discloses it. Empty input returns no rows, and other columns are ignored.
    """
    text, spans = F.col("text"), F.col("spans")

    def is_risky(value: Column) -> Column:
        return _is_in_sorted_hashes(F.lower(value), F.col("risky"))

    def choose_redaction_kind(value: Column) -> Column:
        broader_term = policy.generalise(F.lower(value))
        is_safe = broader_term.isNotNull() & ~_is_in_sorted_hashes(
            broader_term, F.col("risky")
        )
        return F.when(is_safe, GENERALISED).otherwise(REMOVED)

    def append_term_spans(mentions: Column) -> Column:
        term_spans = filter_uncovered_spans(
            find_spans(text, Rule(REMOVED, _TERM_PATTERN, is_risky)), mentions
        )
        term_spans = F.transform(
            term_spans,
            lambda span: span.withField("kind", choose_redaction_kind(span["value"])),
        )
        return F.when(
            F.col("risky").isNotNull(), F.concat(mentions, term_spans)
        ).otherwise(mentions)

    def get_replacement(span: Column) -> Column:
        broader_term = policy.generalise(F.lower(span["value"]))
        return F.when(span["kind"] == GENERALISED, broader_term).otherwise(
            placeholder(span)
        )

    return (
        _with_risky_terms(select_texts(docs, id_col, text_col), policy)
        .withColumn("spans", bind(policy.mentions(text), append_term_spans))
        .select(
            "doc_id",
            drop_span_values(spans).alias("spans"),
            replace_spans(text, spans, get_replacement).alias("text"),
        )
    )
