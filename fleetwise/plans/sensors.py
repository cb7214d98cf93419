"""Sensor-feature, split and risk jobs over the engine readings.

Jobs marked "stand-in" score readings with the EGT-based stand-in
probability, so their risk roll-ups are exactly reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.operators import evaluation, features, risk
from fleetwise.operators import views as view_ops
from fleetwise.plans import common
from fleetwise.plans.common import with_clean
from fleetwise.session import scratch_path


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.sensor_features(common.raw(spark, data_dir, "sensor_flight_data"))


def write_feature_table(features_df: DataFrame, path: str) -> DataFrame:
    """Write the feature table as Parquet at a new ``path`` and read it back.

    Reading back cuts the windowed lineage: later stages (training, scoring)
    restart from the written files if an executor is lost.
    """
    features_df.write.mode("errorifexists").parquet(path)
    features.release(features_df)
    return features_df.sparkSession.read.parquet(path)


def sensor_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Rolling EGT, vibration and oil means, EGT trend and vibration spike per
    reading, written to ``out_path`` (a new folder by default)."""
    path = out_path or scratch_path(spark, "sensor_features")
    return write_feature_table(feature_table(spark, data_dir), path)


SENSOR_FEATURES_SQL = with_clean("""
, thr AS (SELECT avg(vibration_ips) + 2 * stddev_samp(vibration_ips) AS t FROM rd)
SELECT sensor_record_id, aircraft_id, reading_date, egt_celsius, vibration_ips, oil_pressure_psi, anomaly_flag,
       avg(egt_celsius) OVER w5 AS rolling_avg_egt, avg(vibration_ips) OVER w5 AS rolling_avg_vibration,
       avg(oil_pressure_psi) OVER w5 AS rolling_avg_oil,
       coalesce(egt_celsius - lag(egt_celsius) OVER w, 0) AS egt_trend,
       CASE WHEN vibration_ips > (SELECT t FROM thr) THEN 1 ELSE 0 END AS vibration_spike
FROM rd
WINDOW w AS (PARTITION BY aircraft_id ORDER BY reading_date, sensor_record_id),
       w5 AS (PARTITION BY aircraft_id ORDER BY reading_date, sensor_record_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
""")


def sorted_readings(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ten feature rows in aircraft and date order.

    They are taken at once, so that their persisted blocks can be released.
    """
    top = features.sorted_readings(common.raw(spark, data_dir, "sensor_flight_data"), n)
    rows = top.collect()
    features.release(top)
    return spark.createDataFrame(rows, top.schema)


SORTED_READINGS_SQL = with_clean("""
, thr AS (SELECT avg(vibration_ips) + 2 * stddev_samp(vibration_ips) AS t FROM rd)
SELECT sensor_record_id, aircraft_id, egt_celsius,
       avg(egt_celsius) OVER (PARTITION BY aircraft_id ORDER BY reading_date, sensor_record_id
                              ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling_avg_egt,
       coalesce(egt_celsius - lag(egt_celsius) OVER (PARTITION BY aircraft_id ORDER BY reading_date, sensor_record_id), 0)
         AS egt_trend,
       CASE WHEN vibration_ips > (SELECT t FROM thr) THEN 1 ELSE 0 END AS vibration_spike, anomaly_flag
FROM rd ORDER BY aircraft_id, reading_date, sensor_record_id LIMIT 10
""")


def anomalies_by_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and labelled anomalies per aircraft, most anomalies first."""
    return features.anomalies_by_aircraft(common.readings(spark, data_dir))


ANOMALIES_BY_AIRCRAFT_SQL = with_clean("""
SELECT aircraft_id, count(*)::BIGINT AS readings, coalesce(sum(anomaly_flag), 0)::BIGINT AS total_anomalies
FROM rd WHERE aircraft_id IS NOT NULL GROUP BY aircraft_id ORDER BY total_anomalies DESC, aircraft_id
""")

_SPLIT = "substr(md5('42:' || sensor_record_id), 1, 8) < '33333333'"


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of readings, independent of partitioning."""
    return evaluation.train_test_split(common.readings(spark, data_dir)).select("sensor_record_id", "is_test")


TRAIN_TEST_SPLIT_SQL = with_clean(f"SELECT sensor_record_id, {_SPLIT} AS is_test FROM rd")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal and anomalous readings in the train set, test set and overall."""
    return evaluation.class_balance(evaluation.train_test_split(common.readings(spark, data_dir)))


CLASS_BALANCE_SQL = with_clean(f"""
, s AS (SELECT CASE WHEN {_SPLIT} THEN 'test' ELSE 'train' END AS split, anomaly_flag FROM rd
        WHERE anomaly_flag IS NOT NULL),
c AS (SELECT split, count(*) FILTER (WHERE anomaly_flag = 0) AS negatives,
             count(*) FILTER (WHERE anomaly_flag = 1) AS positives FROM s GROUP BY split
      UNION ALL
      SELECT 'all', count(*) FILTER (WHERE anomaly_flag = 0), count(*) FILTER (WHERE anomaly_flag = 1) FROM s)
SELECT split, negatives::BIGINT AS negatives, positives::BIGINT AS positives,
       negatives::DOUBLE / nullif(positives::DOUBLE, 0) AS ratio FROM c
""")


def stand_in_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings with the stand-in probability, class and risk score."""
    scored = risk.with_stand_in_scores(common.readings(spark, data_dir))
    return scored.withColumn("risk_score", risk.risk_score(F.col("probability")))


def _stand_in_test(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = evaluation.train_test_split(stand_in_scored(spark, data_dir))
    return scored.filter(F.col("is_test") & F.col("anomaly_flag").isNotNull() & F.col("probability").isNotNull())


_STAND_IN = """
, sc AS (SELECT *, CASE WHEN egt_celsius IS NOT NULL
                        THEN least(greatest((egt_celsius - 800.0) / 200.0, 0.0), 1.0) END AS probability FROM rd),
sp AS (SELECT *, CASE WHEN probability > 0.5 THEN 1 ELSE 0 END AS prediction,
              round(probability * 100.0, 2) AS risk_score FROM sc)
"""
_STAND_IN_TEST = _STAND_IN + f""", te AS (SELECT * FROM sp WHERE {_SPLIT} AND anomaly_flag IS NOT NULL
                                            AND probability IS NOT NULL)
"""


def _sql(body: str, prefix: str = _STAND_IN) -> str:
    return with_clean(prefix + body)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the stand-in scores on
    the test readings, with accuracy and macro and weighted means."""
    return evaluation.classification_report(_stand_in_test(spark, data_dir))


CLASSIFICATION_REPORT_SQL = _sql("""
, c AS (SELECT count(*) FILTER (WHERE anomaly_flag = 1 AND prediction = 1) AS tp,
               count(*) FILTER (WHERE anomaly_flag = 0 AND prediction = 1) AS fp,
               count(*) FILTER (WHERE anomaly_flag = 1 AND prediction = 0) AS fn,
               count(*) FILTER (WHERE anomaly_flag = 0 AND prediction = 0) AS tn, count(*) AS n FROM te),
m AS (SELECT *, CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fn)::DOUBLE END AS p0,
             CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fp)::DOUBLE END AS r0,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp)::DOUBLE END AS p1,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn)::DOUBLE END AS r1,
             tn + fp AS s0, tp + fn AS s1 FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2.0 * p0 * r0 / (p0 + r0) END AS f0,
             CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2.0 * p1 * r1 / (p1 + r1) END AS f1 FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / n::DOUBLE END, n::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2.0, (r0 + r1) / 2.0, (f0 + f1) / 2.0, n::BIGINT FROM f
UNION ALL SELECT 'weighted avg',
       CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n::DOUBLE END,
       CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n::DOUBLE END,
       CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n::DOUBLE END, n::BIGINT FROM f
""", _STAND_IN_TEST)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the stand-in probability on the test readings."""
    return evaluation.roc_auc(_stand_in_test(spark, data_dir), "probability", exact=True)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketed ROC AUC of the stand-in probability, for very large sets."""
    return evaluation.roc_auc(_stand_in_test(spark, data_dir), "probability", exact=False)


ROC_AUC_SQL = _sql("""
, g AS (SELECT probability, count(*) FILTER (WHERE anomaly_flag = 1) AS pos,
               count(*) FILTER (WHERE anomaly_flag = 0) AS neg FROM te GROUP BY probability),
r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY probability ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS below FROM g)
SELECT coalesce(sum(pos), 0)::BIGINT AS positives, coalesce(sum(neg), 0)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5 * neg))::DOUBLE / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS roc_auc
FROM r
""", _STAND_IN_TEST)


def risk_score_per_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in probability and 0-100 risk score of every reading."""
    return stand_in_scored(spark, data_dir).select(
        "sensor_record_id", "aircraft_id", "reading_date", "probability", "risk_score")


RISK_SCORE_PER_READING_SQL = _sql(
    "SELECT sensor_record_id, aircraft_id, reading_date, probability, risk_score FROM sp")


def _risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_summary(stand_in_scored(spark, data_dir))


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-aircraft mean and maximum stand-in risk, anomalies and band."""
    return _risk(spark, data_dir)


_RISK_SUMMARY = """
, rs AS (SELECT aircraft_id, sum(CAST(risk_score AS DECIMAL(20,2)))::DOUBLE / count(risk_score) AS avg_risk_score,
               max(risk_score) AS max_risk_score, coalesce(sum(anomaly_flag), 0)::BIGINT AS total_anomalies
        FROM sp WHERE aircraft_id IS NOT NULL GROUP BY aircraft_id),
rsb AS (SELECT *, CASE WHEN avg_risk_score > 0 AND avg_risk_score <= 30 THEN 'Low Risk'
                       WHEN avg_risk_score > 30 AND avg_risk_score <= 60 THEN 'Medium Risk'
                       WHEN avg_risk_score > 60 AND avg_risk_score <= 100 THEN 'High Risk' END AS risk_category
        FROM rs)
"""

RISK_SUMMARY_SQL = _sql("SELECT * FROM rsb", _STAND_IN + _RISK_SUMMARY)


def risk_ranking(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Aircraft by mean stand-in risk, highest first."""
    return risk.risk_ranking(_risk(spark, data_dir), k)


RISK_RANKING_SQL = _sql("""
SELECT aircraft_id, avg_risk_score,
       row_number() OVER (ORDER BY avg_risk_score DESC NULLS LAST, aircraft_id)::INTEGER AS rank_position
FROM rsb ORDER BY rank_position
""", _STAND_IN + _RISK_SUMMARY)


def fleet_risk_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total labelled anomalies and fleet mean risk score."""
    return risk.fleet_risk_cards(_risk(spark, data_dir))


FLEET_RISK_CARDS_SQL = _sql("""
SELECT sum(total_anomalies)::BIGINT AS total_anomalies, avg(avg_risk_score) AS fleet_avg_risk_score FROM rsb
""", _STAND_IN + _RISK_SUMMARY)


def risk_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft per stand-in risk category with percentage share."""
    return risk.risk_category_counts(_risk(spark, data_dir))


RISK_CATEGORY_COUNTS_SQL = _sql("""
SELECT risk_category, count(*)::BIGINT AS aircraft, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS share_pct
FROM rsb GROUP BY risk_category
""", _STAND_IN + _RISK_SUMMARY)


def aircraft_risk_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay-based risk band beside the stand-in sensor risk band."""
    delay = view_ops.aircraft_risk_summary(common.aircraft(spark, data_dir), common.work_orders(spark, data_dir))
    return risk.aircraft_risk_comparison(delay, _risk(spark, data_dir))


AIRCRAFT_RISK_COMPARISON_SQL = _sql("""
, dl AS (SELECT ac.aircraft_id, ac.airline, sum(wo.delay_days) / count(wo.delay_days) AS avg_delay_days
         FROM ac LEFT JOIN wo ON ac.aircraft_id = wo.aircraft_id GROUP BY ac.aircraft_id, ac.airline)
SELECT dl.aircraft_id, dl.airline, dl.avg_delay_days,
       CASE WHEN dl.avg_delay_days > 5 THEN 'High Risk' WHEN dl.avg_delay_days > 2 THEN 'Medium Risk'
            ELSE 'Low Risk' END AS performance_category,
       rsb.avg_risk_score, rsb.risk_category,
       CASE WHEN rsb.risk_category IS NOT NULL THEN
            (CASE WHEN dl.avg_delay_days > 5 THEN 'High Risk' WHEN dl.avg_delay_days > 2 THEN 'Medium Risk'
                  ELSE 'Low Risk' END) = rsb.risk_category END AS bands_agree
FROM dl LEFT JOIN rsb ON dl.aircraft_id = rsb.aircraft_id
""", _STAND_IN + _RISK_SUMMARY)
