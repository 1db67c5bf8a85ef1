import hashlib

import numpy as np
import pytest

import frames
from railpulse import queries
from railpulse.plans import model, refunds


@pytest.fixture(scope="module")
def features(spark, small_tables):
    return queries.refund_features(spark, small_tables).toPandas()


def _least_squares(features):
    x = np.column_stack([features.user_id_index, features.trip_id_index, features.price,
                         np.ones(len(features))])
    y = features.reimbursement_for_delay_total.to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    return x, y, beta


def test_fit_matches_closed_form_least_squares(spark, small_tables, features):
    _, _, beta = _least_squares(features)
    row = queries.refund_model_fit(spark, small_tables).first()
    got = [row.coef_user_index, row.coef_trip_index, row.coef_price, row.intercept]
    assert np.allclose(got, beta, rtol=1e-6, atol=1e-9)


def test_metrics_and_predictions_match_closed_form(spark, small_tables, features):
    x, y, beta = _least_squares(features)
    pred = x @ beta
    rmse = float(np.sqrt(np.mean((y - pred) ** 2)))
    r2 = float(1 - np.sum((y - pred) ** 2) / np.sum((y - y.mean()) ** 2))
    m = queries.refund_model_metrics(spark, small_tables).first()
    assert m.rmse == pytest.approx(rmse, rel=1e-6) and m.r2 == pytest.approx(r2, rel=1e-6)
    preds = queries.refund_predictions(spark, small_tables).toPandas()
    assert len(preds) == len(features)
    merged = preds.merge(features, on=["user_id", "trip_id"])
    xm = np.column_stack([merged.user_id_index, merged.trip_id_index, merged.price,
                          np.ones(len(merged))])
    assert np.allclose(merged.prediction, xm @ beta, rtol=1e-6, atol=1e-6)


def test_feature_indexes_have_no_gaps(features):
    for col in ["user_id_index", "trip_id_index"]:
        values = sorted(set(features[col]))
        assert values == [float(i) for i in range(len(values))]


def test_model_job_reads_the_written_report(spark, small_tables):
    row = queries.refund_model_job(spark, small_tables).first()
    fit = queries.refund_model_fit(spark, small_tables).first()
    assert row.coef_price == pytest.approx(fit.coef_price, rel=1e-9)
    assert row.rmse > 0 and row.r2 <= 1


@pytest.mark.parametrize("name", ["passenger_index", "trip_index", "refund_features"])
def test_indexes_match_duckdb(spark, small_tables, name):
    sql = getattr(model, name.upper() + "_SQL").format(report=refunds.PASSENGER_REFUND_REPORT_SQL)
    got = frames.spark_rows(getattr(queries, name)(spark, small_tables))
    expected = frames.duck_rows(frames.duck(small_tables), sql)
    assert frames.same_rows(got, expected), frames.diff(got, expected)


def test_holdout_errors_match_closed_form(spark, small_tables):
    report = queries.passenger_refund_report(spark, small_tables).toPandas().dropna()
    held = report.user_id.map(lambda u: hashlib.md5(u.encode()).hexdigest()[0] in "012")
    x, fit = [report.price, np.ones(len(report))], report[~held]
    for c in ("trip_id", "user_id"):
        counts = fit.groupby(c).size().reset_index(name="n").sort_values(["n", c], ascending=[False, True])
        index = {v: float(i) for i, v in enumerate(counts[c])}
        x.insert(0, report[c].map(lambda v: index.get(v, float(len(index)))))
    x, y = np.column_stack(x), report[model.LABEL].to_numpy()
    beta, *_ = np.linalg.lstsq(x[~held], y[~held], rcond=None)
    expected = []
    for part in (~held, held):
        error = y[part] - x[part] @ beta
        expected += [part.sum(), np.sqrt(np.mean(error ** 2)),
                     1 - np.sum(error ** 2) / np.sum((y[part] - y[part].mean()) ** 2)]
    got = queries.refund_model_holdout(spark, small_tables).first()
    assert np.allclose(list(got), expected, rtol=1e-6)


def test_holdout_without_fitted_passengers_has_no_errors(spark):
    report = spark.createDataFrame([(None, "t", 1.0, 2.0), ("a", "t", float("nan"), 2.0)],
                                   refunds.PASSENGER_REPORT_SCHEMA)
    assert tuple(model.refund_model_holdout(report).first()) == (0, None, None, 0, None, None)
