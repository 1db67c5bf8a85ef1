"""Refund regression: predict a passenger's total refund on a trip from the
passenger's index, the trip's index and the ticket price.

Indexes number values by how many report rows they have (most frequent
first, ties by value), exactly as a frequency-ordered string indexer would,
but are built as tables so that one label per trip never has to pass
through the driver.  The model is Spark's unregularised least squares with
an intercept; metrics are in-sample, on the fitted rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators.ranking import frequency_index
from railpulse.operators.tables import drop_null_rows
from railpulse.session import work_root

LABEL = "reimbursement_for_delay_total"
FEATURES = ["user_id_index", "trip_id_index", "price"]
COEFFICIENT_NAMES = ["coef_user_index", "coef_trip_index", "coef_price"]


def fit_rows(report: DataFrame) -> DataFrame:
    """Report rows usable for fitting: passenger, trip, price and label all known."""
    return drop_null_rows(report.select("user_id", "trip_id", "price", LABEL),
                          ["user_id", "trip_id", "price", LABEL])


def passenger_index(report: DataFrame) -> DataFrame:
    return frequency_index(fit_rows(report), "user_id", "user_id_index")


def trip_index(report: DataFrame) -> DataFrame:
    return frequency_index(fit_rows(report), "trip_id", "trip_id_index")


def refund_features(report: DataFrame) -> DataFrame:
    """Fit rows with both indexes joined on; a feature row per report row.

    The fit rows are checkpointed once, so the report behind them is built a
    single time for both indexes and the join.
    """
    work_root(report.sparkSession)
    rows = fit_rows(report).checkpoint(eager=True)
    users = frequency_index(rows, "user_id", "user_id_index")
    trips = frequency_index(rows, "trip_id", "trip_id_index")
    return (rows.join(users, "user_id").join(trips, "trip_id")
            .select("user_id", "trip_id", "price", LABEL, "user_id_index", "trip_id_index"))


def index_categories(df: DataFrame, cols: list[str]) -> DataFrame:
    """Adds ``<col>_index`` for each column: values numbered by frequency, ties by
    value, as doubles.  Rows with a null in an indexed column drop out."""
    out = df
    for c in cols:
        out = out.join(frequency_index(df, c, f"{c}_index"), c)
    return out


def prepare_features(df: DataFrame, categorical: list[str], numeric: list[str],
                     out: str = "features") -> DataFrame:
    """Indexes the categorical columns and packs them with the numeric ones into
    one vector column, categorical indexes first."""
    indexed = index_categories(df, categorical)
    return assemble_features(indexed, [f"{c}_index" for c in categorical] + list(numeric), out)


def assemble_features(features: DataFrame, cols=FEATURES, out: str = "features") -> DataFrame:
    """Packs the feature columns into one vector; nulls are an error."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(features)


@dataclass
class RefundModel:
    model: LinearRegressionModel
    features: DataFrame


def fit_linear(features: DataFrame, label: str = LABEL) -> LinearRegressionModel:
    """Unregularised least squares with an intercept (normal equations).

    The Gram matrix is aggregated across tasks; only the 4 x 4 system is
    solved on the driver.
    """
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                          regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                          standardization=False, solver="normal")
    return lr.fit(assemble_features(features))


def fit_refund_model(report: DataFrame) -> RefundModel:
    """Fits the model; the feature table is checkpointed because the fit, the
    predictions and the metrics all read it."""
    features = refund_features(report).checkpoint(eager=True)
    return RefundModel(fit_linear(features), features)


def coefficients(spark: SparkSession, model: LinearRegressionModel) -> DataFrame:
    """One row: the three coefficients and the intercept."""
    values = [float(v) for v in model.coefficients.toArray()] + [float(model.intercept)]
    return spark.createDataFrame(
        [tuple(values)], ", ".join(f"{c} double" for c in [*COEFFICIENT_NAMES, "intercept"]))


def predict(model: LinearRegressionModel, features: DataFrame) -> DataFrame:
    """Adds the model's prediction to every feature row."""
    return model.transform(assemble_features(features)).drop("features")


def refund_predictions(report: DataFrame) -> DataFrame:
    fitted = fit_refund_model(report)
    return predict(fitted.model, fitted.features).select(
        "user_id", "trip_id", LABEL, "prediction")


def regression_metrics(predictions: DataFrame, label: str = LABEL,
                       prediction: str = "prediction") -> DataFrame:
    """One row of root mean squared error and coefficient of determination.

    Both come from one distributed aggregation: the squared residuals and the
    label's population variance times the row count (its sum of squared
    deviations).
    """
    residual = F.col(label) - F.col(prediction)
    sums = predictions.agg(
        F.avg(residual * residual).alias("_mse"),
        F.sum(residual * residual).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"))
    # A constant label has no variance, so its R² is undefined (null).
    r2 = F.lit(1.0) - F.col("_sse") / F.when(F.col("_sst") != 0, F.col("_sst"))
    return sums.select(F.sqrt("_mse").alias("rmse"), r2.alias("r2"))


def regression_rmse(predictions: DataFrame, label: str = LABEL,
                    prediction: str = "prediction") -> DataFrame:
    return regression_metrics(predictions, label, prediction).select("rmse")


def regression_r2(predictions: DataFrame, label: str = LABEL,
                  prediction: str = "prediction") -> DataFrame:
    return regression_metrics(predictions, label, prediction).select("r2")


def refund_model_metrics(report: DataFrame) -> DataFrame:
    fitted = fit_refund_model(report)
    return regression_metrics(predict(fitted.model, fitted.features))


def refund_model_summary(spark: SparkSession, report: DataFrame) -> DataFrame:
    """Coefficients, intercept, RMSE and R² of the refund model in one row."""
    fitted = fit_refund_model(report)
    coefs = coefficients(spark, fitted.model).first()
    metrics = regression_metrics(predict(fitted.model, fitted.features))
    return metrics.select(*[F.lit(coefs[c]).alias(c) for c in [*COEFFICIENT_NAMES, "intercept"]],
                          "rmse", "r2")


HOLDOUT_SCHEMA = ("fit_rows bigint, fit_rmse double, fit_r2 double, "
                  "holdout_rows bigint, holdout_rmse double, holdout_r2 double")


def held_out(passenger: str = "user_id") -> Column:
    """Whether a passenger is kept out of the fit: three of sixteen, by a hash of the id."""
    return F.substring(F.md5(passenger), 1, 1).isin("0", "1", "2")


def refund_model_holdout(report: DataFrame) -> DataFrame:
    """Error of the refund model on held-out passengers, beside that on the fitted ones.

    Indexes and coefficients come from the fitted passengers alone.  Passengers
    and trips the fit has not met share the next free index.  One row; a part
    without rows has null errors, and so have both parts if nothing can be fitted.
    """
    spark = report.sparkSession
    work_root(spark)

    def finite(c: str) -> Column:
        return F.abs(F.col(c)) < F.lit(float("inf"))

    rows = (report.where(F.col("user_id").isNotNull() & finite("price") & finite(LABEL))
            .select("user_id", "trip_id", "price", LABEL, held_out().alias("_held"))
            .checkpoint(eager=True))
    fit = rows.where(~F.col("_held"))
    sizes = {r._held: r["count"] for r in rows.groupBy("_held").count().collect()}
    if not sizes.get(False):
        return spark.createDataFrame([(0, None, None, sizes.get(True, 0), None, None)], HOLDOUT_SCHEMA)
    features = rows
    for c in ("user_id", "trip_id"):
        index = frequency_index(fit, c, f"{c}_index")
        features = features.join(index, c, "left").fillna(float(index.count()), [f"{c}_index"])
    features = features.checkpoint(eager=True)
    predictions = predict(fit_linear(features.where(~F.col("_held"))), features)
    figures = []
    for part in (False, True):
        error = regression_metrics(predictions.where(F.col("_held") == part)).first()
        figures += [sizes.get(part, 0), error.rmse, error.r2]
    return spark.createDataFrame([tuple(figures)], HOLDOUT_SCHEMA)


# -- DuckDB statements of the same results, used as test oracles ---------------

PASSENGER_INDEX_SQL = """
WITH r AS (SELECT * FROM ({report}) WHERE user_id IS NOT NULL AND trip_id IS NOT NULL
           AND price IS NOT NULL AND reimbursement_for_delay_total IS NOT NULL)
SELECT user_id, CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS DOUBLE)
       AS user_id_index
FROM r GROUP BY user_id
"""

TRIP_INDEX_SQL = PASSENGER_INDEX_SQL.replace("SELECT user_id,", "SELECT trip_id,").replace(
    "user_id) - 1", "trip_id) - 1").replace("AS user_id_index\nFROM r GROUP BY user_id",
                                            "AS trip_id_index\nFROM r GROUP BY trip_id")

REFUND_FEATURES_SQL = """
WITH r AS (SELECT * FROM ({report}) WHERE user_id IS NOT NULL AND trip_id IS NOT NULL
           AND price IS NOT NULL AND reimbursement_for_delay_total IS NOT NULL),
u AS (""" + PASSENGER_INDEX_SQL + """),
t AS (""" + TRIP_INDEX_SQL + """)
SELECT r.user_id, r.trip_id, r.price, r.reimbursement_for_delay_total,
       u.user_id_index, t.trip_id_index
FROM r JOIN u USING (user_id) JOIN t USING (trip_id)
"""
