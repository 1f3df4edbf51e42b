import json
import re
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from claimsift.functions.predictions import decode_label, round_score
from claimsift.functions.tokens import TokenEncoder, Vocabulary, default_vocabulary
from claimsift.functions.words import lookup_word_ids, split_words
from claimsift.operators.softmax import nullify_invalid_logits, evaluate_logits
from claimsift.operators.tokenizing import tokenize
from tests.helpers import records, encode_text
from tests.odd_tables import INVALID_LOGITS

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "'s",
    "'",
    "a",
    "Ab",
    "7",
    ".",
    "é",
    "<s>",
]
any_text = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
batches = st.lists(st.none() | any_text, min_size=1)


def test_top_class_and_loss_of_known_logits(spark):
    cases = [([2.0, 1.0, 0.0], 0), ([1.0, 1.0, 0.0], 1), ([1000.0, 999.0, -1000.0], 2)]
    df = spark.createDataFrame(cases, "logits array<float>, target_class long")
    results = records(evaluate_logits(df))
    assert [row["prediction"] for row in results] == [0, 0, 0]
    assert [round(row["score"], 6) for row in results] == [0.665241, 0.422319, 0.731059]
    assert [round(row["loss"], 6) for row in results] == [
        0.407606,
        0.861995,
        2000.313262,
    ]


def test_invalid_logits_produce_nulls(spark):
    cases = [(logits, 0) for logits in INVALID_LOGITS]
    df = spark.createDataFrame(cases, "logits array<float>, target_class long")
    result_df = evaluate_logits(nullify_invalid_logits(df)).select(
        "prediction", "score", "loss"
    )
    assert [tuple(row) for row in result_df.collect()] == [(None, None, None)] * len(
        cases
    )


def test_class_names_are_parsed_as_ascii_integers(spark):
    expected = {"LABEL_3": 3, "7": 7, "LABEL_-1": -1, "LABEL_03\n": 3, "LABEL_99": 99}
    expected |= dict.fromkeys(
        ["POSITIVE", "label_1", "LABEL_1.5", "LABEL_1_0", "LABEL_4294967297"]
    )
    df = spark.createDataFrame([(name,) for name in expected], "name string")
    assert dict(df.select("name", decode_label(F.col("name"))).collect()) == expected


def test_scores_are_cast_to_float32_before_rounding_half_up(spark):
    # The last value is just below a rounding tie in float64, but exactly on it in float32.
    df = spark.createDataFrame([0.0625, 0.98765, 0.99951, 0.0624999999999], "double")
    rounded = [row[0] for row in df.select(round_score(F.col("value"))).collect()]
    assert rounded == pytest.approx([0.063, 0.988, 1.0, 0.063])


@settings(deadline=None)
@given(batches, st.integers(1, 5), st.booleans())
def test_word_lookup_matches_regex(texts, max_words, distinct):
    vocab = ["a", "Ab", "s", "aa"]
    batch = pa.array(["skipped", *texts], pa.string())[1:]
    actual = lookup_word_ids(
        split_words(batch), pa.array(vocab), max_words, distinct
    ).to_pylist()
    for text, ids in zip(texts, actual, strict=True):
        words = re.findall("[A-Za-z]+", text or "")[:max_words]
        expected = [vocab.index(word) for word in words if word in vocab]
        assert ids == (sorted(set(expected)) if distinct else expected)


def test_piecewise_encoding_matches_full_text_encoding(spark):
    encode = default_vocabulary().distribute(spark)
    encode_prefix = TokenEncoder(default_vocabulary(), max_length=5).distribute(spark)

    @settings(deadline=None, max_examples=500)
    @given(batches)
    def assert_encodings_match(texts):
        batch = pa.array(["skipped", *texts], pa.string())[1:]
        assert encode(batch).to_pylist() == [encode_text(text) for text in texts]
        assert encode_prefix(batch).to_pylist() == [
            encode_text(text or "")[:3] for text in texts
        ]

    assert_encodings_match()


def test_encoding_long_texts_uses_less_memory_than_input_batch(spark):
    encode = TokenEncoder(default_vocabulary()).distribute(spark)
    texts = [f"{n}" + " one more word" * 1_000 for n in range(1_500)]
    batch = pa.array([*texts, None])
    tracemalloc.start()
    try:
        ids = encode(batch)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < batch.nbytes
    assert ids.to_pylist()[::50] == [
        *(encode_text(text)[:254] for text in texts[::50]),
        [],
    ]


def test_out_of_vocabulary_words_do_not_count_towards_max_length(spark):
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1}, []))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    encode = TokenEncoder(
        Vocabulary(tokenizer.to_str().encode()), max_length=4
    ).distribute(spark)
    assert encode(pa.array(["x y z b a b"])).to_pylist() == [[1, 0]]


def test_custom_vocabulary_preserves_tokenizer_config_and_special_token_ids(spark):
    definition = json.loads(default_vocabulary().definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    definition["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    tokenizer.add_special_tokens(["<pad>", "<s>", "</s>"])
    vocabulary = Vocabulary(tokenizer.to_str().encode())
    assert (vocabulary.pad_id, vocabulary.start_id, vocabulary.end_id) == (
        50257,
        50258,
        50259,
    )
    encoded = vocabulary.distribute(spark)(pa.array(["a b d"]))
    assert encoded.to_pylist() == [tokenizer.encode("a b d").ids]


def test_tokenize_adds_special_tokens_truncates_and_pads(spark):
    df = spark.createDataFrame(["", "hello world", "a b c d e f g", None], "string")
    encoded_df = tokenize(df, "value", default_vocabulary(), max_length=6).drop("value")
    assert [tuple(row) for row in encoded_df.collect()] == [
        ([50257, 50258, 50259, 50259, 50259, 50259], [1, 1, 0, 0, 0, 0], 0, False),
        ([50257, 31373, 995, 50258, 50259, 50259], [1, 1, 1, 1, 0, 0], 2, False),
        ([50257, 64, 275, 269, 288, 50258], [1, 1, 1, 1, 1, 1], 7, True),
        (None, None, None, None),
    ]


@pytest.mark.parametrize(
    "options, lengths, truncated",
    [
        ({"padding": "do_not_pad"}, [3, 5], [False, True]),
        ({"truncation": False}, [5, 6], [False, False]),
        ({"truncation": False, "padding": "longest"}, [6, 6], [False, False]),
    ],
)
def test_truncation_and_padding_can_be_disabled(spark, options, lengths, truncated):
    df = spark.createDataFrame(["a", "a b c d"], "string")
    rows = tokenize(
        df, "value", default_vocabulary(), max_length=5, **options
    ).collect()
    assert [len(row.input_ids) for row in rows] == lengths
    assert [len(row.attention_mask) for row in rows] == lengths
    assert [row.truncated for row in rows] == truncated
