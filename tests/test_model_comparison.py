"""Several frozen models on deliveries with different columns, and models that searches save."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rebuy.constants import MODEL_FEATURES
from rebuy.operators.forest import ForestModel
from rebuy.operators.models import load_logistic
from rebuy.plans import evaluation, training
from rebuy.plans.extract import read_extract
from rebuy.plans.scoring import load_forest
from tests.conftest import table_dir


def _rows(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=repr)


def _report(df, model):
    return _rows(df.filter(F.col("MODEL") == model).drop("MODEL"))


def test_models_with_their_own_features_on_stacked_deliveries(spark):
    rows = read_extract(spark, table_dir("sf0.01"))
    forest = load_forest(spark, table_dir("sf0.01"))
    single = forest.tree(2).with_used_features()
    assert 0 < len(single.features) < len(MODEL_FEATURES)
    later = rows.filter("COHORT = '2021-06'").withColumnRenamed("FREQUENCY_6M", "days_bought")
    others = rows.filter("COHORT != '2021-06'").withColumn("note", F.lit("extra"))
    found = evaluation.validate_models_out_of_time([later, others], {"all": forest, "one": forest.tree(2)}, {"days_bought": "FREQUENCY_6M"})
    assert _report(found, "all") == _rows(evaluation.validate_out_of_time(spark, table_dir("sf0.01")))
    alone = evaluation.validate_models_out_of_time([rows.drop(*set(MODEL_FEATURES) - set(single.features))], {"one": forest.tree(2)})
    assert _report(found, "one") == _report(alone, "one")


def test_every_missing_feature_is_named(spark):
    rows = read_extract(spark, table_dir("sf0.001"))
    forest = load_forest(spark, table_dir("sf0.001"))
    used = forest.with_used_features().features
    with pytest.raises(ValueError) as error:
        evaluation.validate_models_out_of_time([rows, rows.drop(*used[:2])], {"all": forest})
    assert all(name in str(error.value) for name in used[:2]) and used[2] not in str(error.value)


def test_searched_logistic_model_scores_rows_as_delivered(spark):
    ranked = training.random_search(spark, table_dir("sf0.001"), n_iter=2, folds=2, table="searched_logistic").collect()
    assert [r["RANK"] for r in ranked] == [1, 2] and all(0 <= r["MEAN_F1"] <= 1 for r in ranked)
    rows = training.split_rows(spark, table_dir("sf0.001"))
    scored = rows.select("TARGET", load_logistic(spark, "searched_logistic").alias("P"))
    means = {r["TARGET"]: r["p"] for r in scored.groupBy("TARGET").agg(F.avg("P").alias("p")).collect()}
    assert 0 <= means[0] < means[1] <= 1


def test_tuned_forest_is_saved_with_its_deciles(spark):
    scored = training.train_model(spark, table_dir("sf0.001"), n_iter=2, folds=2, table="tuned_forest")
    model = ForestModel.load(spark, "tuned_forest")
    rows = training.split_rows(spark, table_dir("sf0.001"))
    again = rows.select("CUSTOMER_ID", "COHORT", "PREVIOUS_PURCHASE", "IS_TEST", model.probability(rows).alias("P"))
    assert _rows(again) == _rows(scored.drop("DECILE"))
    assert len(model.edges) == 11 and model.edges[0] == 0 and model.edges[-1] == 1
    assert scored.filter("DECILE IS NULL").isEmpty()
