"""Income model: instance validation rules and an end-to-end run on the small tables."""

from __future__ import annotations

from plover.plans import income

VALID = ('{"age": 29, "workclass": "private", "fnlwgt": 1, "education": "x", "education_num": 9, '
         '"marital_status": "m", "occupation": "o", "relationship": "r", "race": "a", "gender": "g", '
         '"capital_gain": 0, "capital_loss": 0, "hours_per_week": 40, "native_region": "n"}')


def test_instance_validation(spark):
    cases = [VALID, VALID.replace('"age": 29', '"age": "29"'), VALID.replace('"occupation": "o", ', ''),
             VALID[:-5], VALID.replace('"age": 29', '"age": 29.5'), VALID + " x"]
    df = spark.createDataFrame(list(enumerate(cases)), "request_id long, instance string")
    got = [r.status for r in income.parse_instances(df).orderBy("request_id").collect()]
    assert got == ["ok", "invalid", "invalid", "invalid", "invalid", "invalid"]


def test_train_and_score(spark, small_tables):
    metrics = income.train_income_classifier(spark, small_tables).first()
    assert metrics.train_rows > 0 and metrics.eval_rows > 0 and 0 <= metrics.auc <= 1
    scored = income.score_requests(spark, small_tables).collect()
    assert all((r.status == "ok") == (r.probability is not None) for r in scored)
    assert all(r.label == (">50K" if r.probability >= 0.5 else "<=50K") for r in scored if r.probability is not None)


def test_new_version_scores_the_requests_that_follow(spark, small_tables):
    rows = {r.request_id: r for r in income.model_rollout(spark, small_tables).collect()}
    requests = spark.read.parquet(f"{small_tables}/predict_requests.parquet").collect()
    ids = sorted(r.request_id for r in requests)
    assert sorted(rows) == ids and [rows[i].version for i in ids] == ["v1"] * (len(ids) // 2) + ["v2"] * (len(ids) - len(ids) // 2)
    by_instance = {}
    for r in requests:
        by_instance.setdefault((r.instance, rows[r.request_id].version), set()).add(rows[r.request_id].probability)
    assert all(len(found) == 1 for found in by_instance.values())
    assert all((r.status == "ok") == (r.probability is not None) == (r.label is not None) for r in rows.values())


def test_classifier_is_accurate_on_rows_it_has_not_seen(spark, data_root):
    metrics = income.train_income_classifier(spark, f"{data_root}/sf0.1").first()
    assert metrics.eval_rows >= 5000 and metrics.accuracy >= 0.75 and metrics.auc >= 0.78
