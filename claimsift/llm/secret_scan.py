"""Detect credentials in a corpus using its trigram index."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.llm.spans import Rule, find_spans, replace_spans, drop_span_values
from claimsift.llm.trigram_index import TrigramIndex
from claimsift.llm.trigram_query import build_trigram_query

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def _has_long_value(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2)) >= 6


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, _has_long_value),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials in publicly documented formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]*KEY-----)?",
    ),
    Rule("github_token", r"\bgh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_login", r"://[^\s:/@]+:[^\s/@]+@"),
)


def scan_secrets(
    index: TrigramIndex, rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES
) -> DataFrame:
    """Return the ``spans`` of detected secrets and the redacted ``text`` of each indexed document.

    Each rule's regex runs only on documents that pass the trigram prefilter, or on all documents
    if it has no required trigrams. Either way, the result equals that of a full scan. Spans cover
    whole matches, are ordered by rule, and may overlap across rules.

    Returns one row per indexed row, including duplicates and null IDs. Null text is treated as
    empty and has no spans, and long texts are not truncated. Empty input returns no rows. Other
    columns of the indexed table are ignored.
    """
    if not rules:
        raise ValueError("there must be at least one rule")
    text, spans = F.col("text"), F.col("spans")
    spans_by_rule = [
        F.when(F.col("may_match")[i], find_spans(text, rule)).otherwise(F.array())
        for i, rule in enumerate(rules)
    ]
    return (
        index.candidates([build_trigram_query(rule.pattern) for rule in rules])
        .withColumn("spans", F.concat(*spans_by_rule))
        .select(
            "doc_id",
            drop_span_values(spans).alias("spans"),
            replace_spans(text, spans).alias("text"),
        )
    )
