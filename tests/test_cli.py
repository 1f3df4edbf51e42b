import pytest

from claimsift.cli import main
from claimsift.queries.scoring import build_substring_model
from claimsift.sources.tables import table_path
from tests.helpers import read_valid_examples


def test_train_without_key_column_resumes_and_scores(spark, tiny_dir, folder, capsys):
    labeled_path, claims_path = (
        table_path(tiny_dir, name) for name in ("labeled_texts", "claims")
    )
    command = f"train --table {labeled_path} --registry {folder}/registry --folder {folder}/run"
    for _ in range(2):
        main(
            f"{command} --num-epochs 2 --epoch-budget 1 --batch-size 8 --train-share 0.8".split()
        )
    assert capsys.readouterr().out.splitlines() == [
        "paused after epoch 0",
        "models:/hazard/1",
    ]
    main(
        f"""score --model-uri models:/hazard/1 --registry {folder}/registry --input-table {claims_path}
        --output-table {folder}/out --date-col arrived_at --run-date 2024-01-01""".split()
    )
    assert (
        spark.read.parquet(f"{folder}/out").count()
        == spark.read.parquet(claims_path).count()
    )


def test_prepare_writes_tokenized_datasets(spark, tiny_dir, folder):
    labeled_path = table_path(tiny_dir, "labeled_texts")
    tokenizer_args = "--max-length 32 --padding do_not_pad --no-truncation"
    main(
        f"prepare --table {labeled_path} --folder {folder}/data {tokenizer_args}".split()
    )
    lengths = [
        len(row.input_ids)
        for row in spark.read.parquet(f"{folder}/data/sets").collect()
    ]
    assert len(lengths) == len(read_valid_examples(tiny_dir)) and min(
        lengths
    ) < 32 < max(lengths)


def test_score_resolves_custom_model_by_alias(spark, tiny_dir, registry, folder):
    registry.put_in_service(
        registry.register("own", build_substring_model("fire", "LABEL_1"))
    )
    main(
        f"""score --model-uri models:/own/serving --registry {registry.root} --run-date 2024-01-01
        --input-table {table_path(tiny_dir, "claims")} --output-table {folder}/out""".split()
    )
    rows = spark.read.parquet(f"{folder}/out").collect()
    assert {row.rec_create_by for row in rows} == {"models:/own/1"}
    assert all(
        row.label == ("fire" in row.narrative if row.narrative else 99) for row in rows
    )


def test_query_runs_by_name(spark, tiny_dir, folder):
    options = ["--data-dir", tiny_dir, "--output-table", f"{folder}/out"]
    main(["query", "experiments.patience_sweep", *options])
    assert spark.read.parquet(f"{folder}/out").count() == 5
    with pytest.raises(SystemExit):
        main(["query", "experiments.missing", *options])
