"""Tests that the role model beats a baseline on held-out data and that both models work after saving and loading."""

from collections import Counter

from pyspark.sql.functions import col, when

from docshred import queries
from docshred.models import name_roles, unusual_structure
from docshred.sources.tables import read_messages, read_requests
from tests.brute_force import clean, group_by_key, collect_tag_texts
from tests.compare import assert_same_rows, collect_rows, table


def labelled_names(data_dir):
    for row in table(data_dir, "parsed_requests"):
        for producer_pos, producer in enumerate(
            (row["doc"] or {}).get("Producer") or []
        ):
            party = (producer or {}).get("GeneralPartyInfo") or {}
            for name_pos, name in enumerate(party.get("NameInfo") or []):
                for text in collect_tag_texts(name, "CommercialName"):
                    role = clean(text.partition(":")[0]) if ":" in text else None
                    split = (
                        "unlabelled"
                        if role is None
                        else "train" if row["request_no"] % 5 else "test"
                    )
                    yield row["request_no"], producer_pos, name_pos, split, role


def test_every_name_gets_a_role_seen_in_training(spark, data_dir):
    predictions = collect_rows(queries.predict_name_roles(spark, data_dir))
    assert_same_rows([row[:-1] for row in predictions], labelled_names(data_dir))
    training_roles = {label for *_, split, label, _ in predictions if split == "train"}
    assert {predicted for *_, predicted in predictions} <= training_roles


def test_model_beats_position_baseline_on_held_out_data(spark, sample_dir):
    predictions = queries.predict_name_roles(spark, sample_dir).collect()
    by_position = group_by_key(
        (row.name_pos, row.known_role) for row in predictions if row.split == "train"
    )
    baseline = {
        position: Counter(sorted(roles)).most_common(1)[0][0]
        for position, roles in by_position.items()
    }
    held_out = [row for row in predictions if row.split == "test"]
    baseline_errors = sum(
        baseline.get(row.name_pos) != row.known_role for row in held_out
    )
    assert (
        sum(row.predicted_role != row.known_role for row in held_out)
        <= 0.75 * baseline_errors
    )


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, odd_dir, tmp_path
):
    examples = name_roles.name_examples(read_requests(spark, odd_dir))
    masked = examples.withColumn(
        "known_role", when(col("split") == "train", col("known_role"))
    )
    predictions = []
    for variant, df in {"as_is": examples, "relabelled": masked.repartition(5)}.items():
        name_roles.fit(df, str(tmp_path / variant))
        model = name_roles.load(spark, str(tmp_path / variant))
        predictions.append(name_roles.predict(df, model).drop("known_role"))
    assert_same_rows(*predictions)


def test_predicts_null_role_without_training_data(spark, odd_dir, tmp_path):
    examples = name_roles.name_examples(read_requests(spark, odd_dir)).filter(
        col("split") != "train"
    )
    name_roles.fit(examples, str(tmp_path))
    predictions = name_roles.predict(examples, name_roles.load(spark, str(tmp_path)))
    assert collect_rows(predictions.groupBy("predicted_role").count()) == [
        (None, examples.count())
    ]


def test_saved_path_count_model_scores_new_dataset(
    spark, sample_dir, odd_dir, tmp_path
):
    unusual_structure.fit(read_messages(spark, sample_dir), str(tmp_path))
    messages = read_messages(spark, odd_dir)
    scores = unusual_structure.score(
        messages, unusual_structure.load(spark, str(tmp_path))
    ).collect()
    assert min(scores, key=lambda row: row.score).unseen_paths == 0
    assert max(scores, key=lambda row: row.score).unseen_paths > 0
