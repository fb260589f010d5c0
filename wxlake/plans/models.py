"""Statistical models fitted on Spark: regression, Markov chains, interpolation,
quality-flag scoring and climate clustering.

* ``tavg_regressor``: least squares of daily mean on daily maximum and
  minimum; the fit needs only a handful of sums, aggregated on the cluster,
  and a 2x2 solve.
* ``precip_markov_chain``: wet/dry transition probabilities per station,
  from an equi-join of each day with the next calendar day.
* ``tavg_gap_interpolation``: linear fill of short gaps in daily means.
* ``qc_flag_classifier``: logistic regression (Spark MLlib) on encoded
  reading features, stored and reloaded before scoring.
* ``station_clusters``: k-means (Spark MLlib) on monthly climate profiles.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxlake.functions.columns import day_index, tenths
from wxlake.operators.readings import daily_values, daily_wide, with_obs_date
from wxlake.operators.skew import expand_copies, key_spreads, spread_join, with_copies
from wxlake.operators.stations import small_side
from wxlake.plans.sql_fragments import DAILY_CTE
from wxlake.sources.lake import read_table
from wxlake.workspace import new_workspace, shared_root, stored

# Relative size below which the regressors' covariance determinant counts as zero.
SINGULAR_TOLERANCE = 1e-12


def tavg_regressor(readings: DataFrame) -> DataFrame:
    """One row: intercept and slopes of TAVG on same-day TMAX and TMIN, days used and RMSE.

    All in tenths. When the fit is not unique (fewer than three days, or
    collinear regressors) every column but ``n_days`` is null.
    """
    d = daily_wide(readings, ["TAVG", "TMAX", "TMIN"]).dropna(subset=["tavg", "tmax", "tmin"])
    m = d.agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("tavg").alias("my"), F.avg("tmax").alias("m1"), F.avg("tmin").alias("m2"),
        F.var_pop("tavg").alias("vy"), F.var_pop("tmax").alias("v11"), F.var_pop("tmin").alias("v22"),
        F.covar_pop("tmax", "tmin").alias("v12"),
        F.covar_pop("tmax", "tavg").alias("c1"), F.covar_pop("tmin", "tavg").alias("c2"),
    )
    det = F.expr("v11 * v22 - v12 * v12")
    unique = (F.col("n_days") >= 3) & (det > F.lit(SINGULAR_TOLERANCE) * F.col("v11") * F.col("v22"))
    fit = m.withColumn("det", F.when(unique, det)) \
        .withColumn("coef_tmax", F.expr("(c1 * v22 - c2 * v12) / det")) \
        .withColumn("coef_tmin", F.expr("(c2 * v11 - c1 * v12) / det"))
    # The variance that a least-squares fit leaves; rounding can take that of a perfect fit below 0.
    left = F.when(F.col("det").isNotNull(), F.greatest(F.lit(0.0), F.expr("vy - coef_tmax * c1 - coef_tmin * c2")))
    return fit.select(F.expr("my - coef_tmax * m1 - coef_tmin * m2").alias("intercept"), "coef_tmax", "coef_tmin",
                      "n_days", F.sqrt(left).alias("rmse"))


def precip_markov_chain(readings: DataFrame) -> DataFrame:
    """Wet-after-dry and wet-after-wet probabilities and wet fraction per station."""
    d = daily_values(readings, ["PRCP"]).select(
        "station_id", day_index("obs_date").alias("day"), (F.col("value") > 0).alias("wet")
    )
    nxt = d.select("station_id", (F.col("day") - 1).alias("day"), F.col("wet").alias("wet_next"))
    pairs = d.join(nxt, ["station_id", "day"])
    trans = pairs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_transitions"),
        F.count(F.when(~F.col("wet"), 1)).alias("from_dry"),
        F.count(F.when(~F.col("wet") & F.col("wet_next"), 1)).alias("dry_wet"),
        F.count(F.when(F.col("wet"), 1)).alias("from_wet"),
        F.count(F.when(F.col("wet") & F.col("wet_next"), 1)).alias("wet_wet"),
    )
    frac = d.groupBy("station_id").agg((F.count(F.when(F.col("wet"), 1)) / F.count(F.lit(1))).alias("wet_fraction"))
    return trans.join(frac, "station_id").select(
        "station_id", "n_transitions",
        F.when(F.col("from_dry") > 0, F.col("dry_wet") / F.col("from_dry")).alias("p_wet_after_dry"),
        F.when(F.col("from_wet") > 0, F.col("wet_wet") / F.col("from_wet")).alias("p_wet_after_wet"),
        "wet_fraction",
    )


def tavg_gap_interpolation(readings: DataFrame, max_gap: int = 7) -> DataFrame:
    """Reported daily means plus linear fills of gaps up to ``max_gap`` days, in degrees."""
    d = daily_values(readings, ["TAVG"]).select("station_id", "obs_date", "value")
    w = Window.partitionBy("station_id").orderBy("obs_date")
    d = d.withColumn("next_date", F.lead("obs_date").over(w)).withColumn("next_value", F.lead("value").over(w))
    reported = d.select("station_id", "obs_date", tenths("value").alias("tavg_c"), F.lit(False).alias("filled"))
    gap = F.datediff("next_date", "obs_date") - 1
    short = d.where((gap >= 1) & (gap <= max_gap)).withColumn("span", gap + 1)
    fills = short.withColumn("step", F.explode(F.sequence(F.lit(1), F.col("span") - 1))).select(
        "station_id",
        F.date_add("obs_date", F.col("step")).alias("obs_date"),
        ((F.col("value") + (F.col("next_value") - F.col("value")) * F.col("step") / F.col("span")) / 10).alias("tavg_c"),
        F.lit(True).alias("filled"),
    )
    return reported.unionByName(fills)


# Features of a reading for the quality-flag model.
QC_FEATURES = ["rate_element_source", "rate_station_element", "abs_z", "is_missing", "has_m_flag",
               "no_obs_time", "log_abs_value"]


# Reading columns the quality-flag model looks at.
QC_INPUT = ["station_id", "date_str", "element", "value", "m_flag", "s_flag", "obs_time", "published_at",
            "year", "month", "label", "source_key"]


def _qc_rows(readings: DataFrame) -> DataFrame:
    """Usable readings (station, valid date, value) with year, month, label and source key."""
    df = with_obs_date(readings).where(
        F.col("station_id").isNotNull() & F.col("obs_date").isNotNull() & F.col("value").isNotNull()
    )
    return df.withColumn("year", F.year("obs_date")).withColumn("month", F.month("obs_date")).withColumn(
        "label", F.col("q_flag").isNotNull().cast("double")
    ).withColumn("source_key", F.coalesce(F.col("s_flag"), F.lit("")))


def qc_encodings(train: DataFrame) -> dict[str, DataFrame]:
    """Group-level encodings learnt from training rows (smoothed flag rates, value moments)."""
    prior = F.lit(0.01)
    strength = F.lit(20.0)

    def rate(keys: list[str], name: str) -> DataFrame:
        return train.groupBy(*keys).agg(
            ((F.sum("label") + prior * strength) / (F.count(F.lit(1)) + strength)).alias(name)
        )

    usable = train.where(F.col("value") != -9999)
    moments = usable.groupBy("station_id", "element", "month").agg(
        F.avg("value").alias("mu"), F.stddev_pop("value").alias("sd")
    )
    return {
        "element_source": rate(["element", "source_key"], "rate_element_source"),
        "station_element": rate(["station_id", "element"], "rate_station_element"),
        "moments": moments,
    }


def qc_features(rows: DataFrame, enc: dict[str, DataFrame]) -> DataFrame:
    """Distinct reading rows (with ``_copies``) and the numeric model features.

    Copies are collapsed first and the per-station encodings are joined with
    frequent keys spread, so neither a busy station nor a pile of copies lands in
    one task. Groups unseen in training get the prior rate.
    """
    distinct = with_copies(rows.select(*QC_INPUT))
    j = distinct.join(small_side(enc["element_source"]), ["element", "source_key"], "left")
    for encoding, keys in (("station_element", ["station_id", "element"]), ("moments", ["station_id", "element", "month"])):
        j = spread_join(j, enc[encoding], keys, key_spreads(rows, keys), how="left")
    z = F.when(F.col("sd") > 0, F.abs(F.col("value") - F.col("mu")) / F.col("sd")).otherwise(0.0)
    return j.select(
        *QC_INPUT, "_copies",
        F.coalesce(F.col("rate_element_source"), F.lit(0.01)).alias("rate_element_source"),
        F.coalesce(F.col("rate_station_element"), F.lit(0.01)).alias("rate_station_element"),
        F.least(F.coalesce(z, F.lit(0.0)), F.lit(50.0)).alias("abs_z"),
        (F.col("value") == -9999).cast("double").alias("is_missing"),
        F.col("m_flag").isNotNull().cast("double").alias("has_m_flag"),
        F.col("obs_time").isNull().cast("double").alias("no_obs_time"),
        F.log1p(F.abs(F.col("value"))).alias("log_abs_value"),
    ).withColumn("_weight", F.col("_copies").cast("double"))


def train_qc_model(train_rows: DataFrame) -> tuple[PipelineModel, dict[str, DataFrame]]:
    """Fit encodings and a logistic regression on training rows (copies as weights).

    Encodings and features are stored: fitting reads the features several times,
    and would join them anew each time.
    """
    enc = {name: stored(df, name) for name, df in qc_encodings(train_rows).items()}
    feats = stored(qc_features(train_rows, enc).select(*QC_FEATURES, "label", "_weight"), "features")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=QC_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="_weight",
                           maxIter=50, regParam=1e-4),
    ])
    return pipe.fit(feats), enc


def qc_flag_classifier(spark: SparkSession, readings: DataFrame, model_dir: str,
                       train_years: tuple[int, int] = (2019, 2023), score_year: int = 2024) -> DataFrame:
    """Train on ``train_years``, store model and encodings under ``model_dir``, reload
    them and score every usable reading dated in ``score_year`` (copies included)."""
    rows = _qc_rows(readings)
    train = rows.where(F.col("year").between(*train_years))
    model, enc = train_qc_model(train)
    model.write().overwrite().save(f"{model_dir}/model")
    for name, df in enc.items():
        df.write.mode("overwrite").parquet(f"{model_dir}/{name}")
    stored_model = PipelineModel.load(f"{model_dir}/model")
    stored_enc = {name: spark.read.parquet(f"{model_dir}/{name}") for name in enc}
    scored = stored_model.transform(qc_features(rows.where(F.col("year") == score_year), stored_enc))
    out = scored.select("station_id", "date_str", "element", "published_at",
                        vector_to_array("probability")[1].alias("flag_prob"), "_copies")
    return expand_copies(out)


def monthly_profiles(readings: DataFrame) -> DataFrame:
    """Per station, twelve monthly means of daily maximum, minimum and precipitation."""
    d = daily_values(readings, ["TMAX", "TMIN", "PRCP"]).withColumn("month", F.month("obs_date"))
    g = d.groupBy("station_id", "element", "month").agg(F.avg("value").alias("mean"))
    keys = [(e, m) for e in ["TMAX", "TMIN", "PRCP"] for m in range(1, 13)]
    wide = g.groupBy("station_id").agg(*[
        F.max(F.when((F.col("element") == e) & (F.col("month") == m), F.col("mean"))).alias(f"{e.lower()}_{m:02d}")
        for e, m in keys
    ])
    return wide


def station_clusters(readings: DataFrame, stations: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Climate type per listed station: k-means over standardised monthly profiles.

    Months a station never reported take the mean of its other months of the
    same element. An element it never reported takes no side: each of its
    months counts as the mean over all stations, and what is returned of it is null.
    """
    prof = monthly_profiles(readings).join(stations.select("station_id").distinct(), "station_id")
    cols = [c for c in prof.columns if c != "station_id"]
    for e in ["tmax", "tmin", "prcp"]:
        group = [c for c in cols if c.startswith(e)]
        reported = sum(F.col(c).isNotNull().cast("int") for c in group)
        mean = F.when(reported > 0, sum(F.coalesce(F.col(c), F.lit(0.0)) for c in group) / F.greatest(F.lit(1), reported))
        prof = prof.withColumns({c: F.coalesce(F.col(c), mean) for c in group})
    # One row a station; fitting reads them several times.
    shared_root(readings.sparkSession)
    prof = prof.checkpoint()
    overall = prof.agg(*[F.avg(c).alias(c) for c in cols]).first()
    prof = prof.withColumns({f"full_{c}": F.coalesce(F.col(c), F.lit(overall[c] or 0.0)) for c in cols})
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=[f"full_{c}" for c in cols], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(featuresCol="features", k=k, seed=seed, predictionCol="cluster"),
    ])
    model = pipe.fit(prof)
    out = model.transform(prof)
    return out.select(
        "station_id", "cluster",
        ((F.col("tmax_01") + F.col("tmax_07")) / 20).alias("tmax_jan_jul_mean_c"),
        (sum(F.col(f"prcp_{m:02d}") for m in range(1, 13)) / 10).alias("prcp_monthly_sum_mm"),
    )


# DuckDB statements restating each job --------------------------------------------

PRECIP_MARKOV_CHAIN_SQL = f"""WITH {DAILY_CTE},
p AS (SELECT station_id, obs_date, value > 0 AS wet FROM daily WHERE element = 'PRCP'),
t AS (SELECT a.station_id, a.wet, b.wet AS wet_next FROM p a JOIN p b
        ON a.station_id = b.station_id AND b.obs_date = a.obs_date + 1),
agg AS (SELECT station_id, count(*) AS n_transitions,
               count(*) FILTER (WHERE NOT wet) AS from_dry, count(*) FILTER (WHERE NOT wet AND wet_next) AS dw,
               count(*) FILTER (WHERE wet) AS from_wet, count(*) FILTER (WHERE wet AND wet_next) AS ww
        FROM t GROUP BY station_id),
fr AS (SELECT station_id, count(*) FILTER (WHERE wet) / count(*) AS wet_fraction FROM p GROUP BY station_id)
SELECT station_id, n_transitions,
       CASE WHEN from_dry > 0 THEN dw / from_dry END AS p_wet_after_dry,
       CASE WHEN from_wet > 0 THEN ww / from_wet END AS p_wet_after_wet, wet_fraction
FROM agg JOIN fr USING (station_id)"""

TAVG_GAP_INTERPOLATION_SQL = f"""WITH {DAILY_CTE},
t AS (SELECT station_id, obs_date, value,
             lead(obs_date) OVER w AS nd, lead(value) OVER w AS nv
      FROM daily WHERE element = 'TAVG' WINDOW w AS (PARTITION BY station_id ORDER BY obs_date))
SELECT station_id, obs_date, value / 10 AS tavg_c, false AS filled FROM t
UNION ALL
SELECT station_id, CAST(obs_date + CAST(s AS INTEGER) AS DATE), (value + (nv - value) * s / (nd - obs_date)) / 10, true
FROM t, range(1, 8) r(s)
WHERE nd - obs_date - 1 BETWEEN 1 AND 7 AND s < nd - obs_date"""

TAVG_REGRESSOR_SQL = f"""WITH {DAILY_CTE},
p AS (SELECT station_id, obs_date,
             max(value) FILTER (WHERE element = 'TAVG') AS y,
             max(value) FILTER (WHERE element = 'TMAX') AS x1,
             max(value) FILTER (WHERE element = 'TMIN') AS x2
      FROM daily WHERE element IN ('TAVG', 'TMAX', 'TMIN') GROUP BY ALL),
t AS (SELECT * FROM p WHERE y IS NOT NULL AND x1 IS NOT NULL AND x2 IS NOT NULL),
m AS (SELECT count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2,
             var_pop(x1) AS v11, var_pop(x2) AS v22, covar_pop(x1, x2) AS v12,
             covar_pop(x1, y) AS c1, covar_pop(x2, y) AS c2 FROM t),
b AS (SELECT *, (c1 * v22 - c2 * v12) / (v11 * v22 - v12 * v12) AS b1,
                (c2 * v11 - c1 * v12) / (v11 * v22 - v12 * v12) AS b2 FROM m)
SELECT my - b1 * m1 - b2 * m2 AS intercept, b1 AS coef_tmax, b2 AS coef_tmin, n AS n_days,
       (SELECT sqrt(avg(pow(y - (my - b1 * m1 - b2 * m2 + b1 * x1 + b2 * x2), 2))) FROM t) AS rmse
FROM b"""


# Jobs over a folder of stored tables -------------------------------------------------


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def run_tavg_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares model of daily mean from daily extremes."""
    return tavg_regressor(_readings(spark, tables_dir))


def run_precip_markov_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wet/dry day transition probabilities per station."""
    return precip_markov_chain(_readings(spark, tables_dir))


def run_tavg_gap_interpolation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily means with short gaps filled by linear interpolation."""
    return tavg_gap_interpolation(_readings(spark, tables_dir))


def run_qc_flag_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, store and apply the quality-flag model; scores for 2024 readings."""
    ws = new_workspace(spark)
    return qc_flag_classifier(spark, _readings(spark, tables_dir), ws.path("qc_model"))


def run_station_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Climate types of listed stations from their monthly profiles."""
    return station_clusters(_readings(spark, tables_dir), read_table(spark, tables_dir, "stations"))

