"""Tokenize a text column for an encoder, and build reports that help choose ``max_length``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.cluster.workspace import materialize
from claimsift.functions import tokens
from claimsift.functions.columns import named
from claimsift.functions.tokens import DEFAULT_MAX_LENGTH, Vocabulary
from claimsift.operators.joins import lookup_join

# Pad every row to the length limit, to the longest row of its group, or not at all.
PADDINGS = ("max_length", "longest", "do_not_pad")

_IDS = "_token_ids"
_LONGEST = "_longest"
_GROUP = "_padding_group"


def validate_padding(padding: str) -> None:
    if padding not in PADDINGS:
        raise ValueError(f"padding must be one of {PADDINGS}, not {padding!r}")


def with_token_ids(rows: DataFrame, text_col: str, vocabulary: Vocabulary) -> DataFrame:
    """Encode the text as unpadded token IDs. This first stage of ``tokenize`` runs in Python."""
    return rows.withColumn(
        _IDS, tokens.token_ids(rows.sparkSession, named(text_col), vocabulary)
    )


def pad_and_truncate(
    rows: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = DEFAULT_MAX_LENGTH,
    truncation: bool = True,
    padding: str = "max_length",
    groups: Sequence[str] = (),
) -> DataFrame:
    """Truncate and pad the token IDs. This second stage of ``tokenize`` runs in the JVM.

    A partitioned write needs each partition sorted by ``groups``. The sort happens before padding,
    which makes rows many times larger.
    """
    validate_padding(padding)
    ids = F.col(_IDS)
    max_tokens = tokens.max_text_tokens(max_length)
    retained_ids = F.slice(ids, 1, max_tokens) if truncation else ids
    sequence = tokens.framed(retained_ids, vocabulary)
    pad_length = F.lit(max_length if padding == "max_length" else 0)
    if padding == "longest":
        rows = materialize(rows, "tokens").withColumn(
            _GROUP, F.struct(F.lit(0), *groups)
        )
        longest = F.max(F.array_size(sequence)).alias(_LONGEST)
        max_lengths_df = materialize(rows.groupBy(_GROUP).agg(longest), "widths")
        rows = lookup_join(rows, max_lengths_df, [_GROUP], "inner")
        pad_length = F.col(_LONGEST)
    if groups:
        rows = rows.sortWithinPartitions(*groups)
    n_pad = pad_length - F.array_size(sequence)
    encoding = {
        "input_ids": tokens.pad_array(sequence, vocabulary.pad_id, n_pad),
        "attention_mask": tokens.pad_array(
            F.array_repeat(F.lit(1), F.array_size(sequence)), 0, n_pad
        ),
        "n_tokens": F.array_size(ids),
        "truncated": F.array_size(ids) > F.array_size(retained_ids),
    }
    return rows.withColumns(encoding).drop(_IDS, _LONGEST, _GROUP)


def tokenize(
    rows: DataFrame, text_col: str, vocabulary: Vocabulary, **options
) -> DataFrame:
    """Add ``input_ids`` and ``attention_mask``, right-truncated and right-padded per ``options``.

    Also adds ``n_tokens`` (the count before truncation) and ``truncated``. Null text yields nulls.
    """
    return pad_and_truncate(
        with_token_ids(rows, text_col, vocabulary), vocabulary, **options
    )


def _count_tokens(
    rows: DataFrame, text_col: str, group_col: str, vocabulary: Vocabulary
) -> DataFrame:
    text = named(text_col)
    n_tokens = tokens.token_count(rows.sparkSession, text, vocabulary)
    return rows.where(text.isNotNull()).select(group_col, n_tokens.alias("n_tokens"))


def build_truncation_report(
    rows: DataFrame,
    text_col: str,
    group_col: str,
    vocabulary: Vocabulary,
    limits: Sequence[int],
) -> DataFrame:
    """Count truncated texts and retained, dropped and padding tokens per group and length limit."""
    limit_structs = [
        F.struct(
            F.lit(limit).alias("max_length"),
            F.lit(tokens.max_text_tokens(limit)).alias("room"),
        )
        for limit in limits
    ]
    n_tokens = F.col("n_tokens")
    max_tokens = F.col("room")
    n_retained = F.least(n_tokens, max_tokens)
    return (
        _count_tokens(rows, text_col, group_col, vocabulary)
        .select("*", F.inline(F.array(*limit_structs)))
        .groupBy(group_col, "max_length")
        .agg(
            F.count("*").alias("n_texts"),
            F.count_if(n_tokens > max_tokens).alias("n_truncated"),
            F.sum(n_retained).alias("tokens_kept"),
            F.sum(n_tokens - n_retained).alias("tokens_lost"),
            F.sum(max_tokens - n_retained).alias("pad_tokens"),
        )
    )


def compute_token_length_quantiles(
    rows: DataFrame,
    text_col: str,
    group_col: str,
    vocabulary: Vocabulary,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute named quantiles of untruncated token length per group, within 0.01% rank error."""
    percentiles = F.percentile_approx(
        "n_tokens", list(quantiles.values()), accuracy=10_000
    )
    return (
        _count_tokens(rows, text_col, group_col, vocabulary)
        .groupBy(group_col)
        .agg(F.count("*").alias("n_rows"), percentiles.alias("lengths"))
        .withColumns({name: F.col("lengths")[i] for i, name in enumerate(quantiles)})
        .drop("lengths")
    )
