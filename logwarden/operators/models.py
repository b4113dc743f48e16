"""Learned baselines of user behaviour: clusters, volume model, failure forecast.

Features are built with ordinary aggregations, models are fitted with
Spark MLlib or with per-user statistics, and scoring stays in built-in
column expressions, so nothing is gathered on the driver beyond the
fitted model's small parameters (cluster centres).
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.params import param, positive_int
from logwarden.functions.timebounds import require_utc_session
from logwarden.sources.schemas import LOGIN_FAILED, LOGIN_SUCCESS

OPERATIONS = ["READ", "WRITE", "LIST", "DELETE", "ADMIN", "EXPORT"]
BEHAVIOUR_FEATURES = [
    "log_logins", "failed_share", "log_distinct_ips", "night_login_share",
    "log_accesses", "log_bytes", "log_resources", "sensitive_share", "export_share",
]


def behaviour_features(auth: DataFrame, access: DataFrame) -> DataFrame:
    """One row of habit features per account seen in either log."""
    hour = F.hour("ts")
    night = (hour < 6) | (hour >= 22)
    logins = (
        auth.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()
                   & F.col("event_type").isin(LOGIN_FAILED, LOGIN_SUCCESS))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("logins"),
             F.count(F.when(F.col("event_type") == LOGIN_FAILED, 1)).alias("failed"),
             F.count_distinct("source_ip").alias("ips"),
             F.count(F.when(night, 1)).alias("night"))
    )
    usage = (
        access.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("accesses"),
             F.sum(F.greatest(F.col("bytes_transferred").cast("double"), F.lit(0.0)))
             .alias("bytes"),
             F.count_distinct("resource").alias("resources"),
             F.count(F.when(F.col("is_sensitive"), 1)).alias("sensitive"),
             F.count(F.when(F.col("operation_type") == "EXPORT", 1)).alias("exports"))
    )
    both = logins.join(usage, "user_id", "full").na.fill(0)

    def share(a, b):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))

    return both.select(
        "user_id",
        F.log1p("logins").alias("log_logins"), share("failed", "logins").alias("failed_share"),
        F.log1p("ips").alias("log_distinct_ips"), share("night", "logins").alias("night_login_share"),
        F.log1p("accesses").alias("log_accesses"), F.log1p("bytes").alias("log_bytes"),
        F.log1p("resources").alias("log_resources"),
        share("sensitive", "accesses").alias("sensitive_share"),
        share("exports", "accesses").alias("export_share"),
    )


def user_behavior_clusters(auth: DataFrame, access: DataFrame, k=6, seed=7) -> DataFrame:
    """Groups of accounts with similar habits (k-means on scaled features).

    Returns each account's cluster, its distance from the cluster centre
    in scaled feature space, and whether that distance is unusually large
    for its cluster (above the cluster's mean plus three deviations).
    """
    k = positive_int(k, 6, "k")
    # Scaling, fitting and scoring each read the features; writing them to
    # the shared checkpoint folder once keeps the logs from being scanned
    # three times.
    features = behaviour_features(auth, access).checkpoint(eager=True)
    assembled = VectorAssembler(inputCols=BEHAVIOUR_FEATURES, outputCol="raw").transform(features)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    scaled = scaler.fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=int(seed), featuresCol="features",
                   predictionCol="cluster").fit(scaled)
    centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
    scored = model.transform(scaled).withColumn("_v", vector_to_array("features"))
    centre = F.element_at(centres, F.col("cluster") + 1)
    sq = F.aggregate(F.zip_with("_v", centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                     lambda acc, x: acc + x)
    out = scored.select("user_id", F.col("cluster").cast("int").alias("cluster"),
                        F.sqrt(sq).alias("distance"))
    # Per-cluster spread as a partial aggregate: at most k rows, so the
    # broadcast is bounded by k, not by the number of accounts.
    spread = out.groupBy("cluster").agg(
        (F.avg("distance") + 3 * F.coalesce(F.stddev_pop("distance"), F.lit(0.0)))
        .alias("_limit"))
    return (out.join(F.broadcast(spread), "cluster")
            .select("user_id", "cluster", "distance",
                    (F.col("distance") > F.col("_limit")).alias("is_outlier")))


def daily_usage(access: DataFrame) -> DataFrame:
    """Per user and UTC day: bytes, accesses and the share of each operation."""
    require_utc_session(access)
    op = F.col("operation_type")
    aggs = [F.count(F.when(op == o, 1)).alias(f"n_{o.lower()}") for o in OPERATIONS]
    return (
        access.where(F.col("ts").isNotNull())
        .groupBy("user_id", F.to_date("ts").alias("day"))
        .agg(F.sum(F.col("bytes_transferred").cast("decimal(38,0)")).alias("total_bytes"),
             F.count(F.lit(1)).alias("accesses"), *aggs)
    )


def volume_anomaly_model(access: DataFrame, threshold=4.0) -> DataFrame:
    """Score every user-day against a per-user model of normal days.

    The model per user is the median and median absolute deviation of the
    day's log bytes and log accesses, plus the mean share of each
    operation. A day's score is the larger robust z-score of bytes and
    accesses plus the total variation distance of its operation mix from
    the user's usual mix; days scoring above ``threshold`` are anomalies.
    """
    limit = float(param(threshold, 4.0))
    days = daily_usage(access)
    lb = F.log1p(F.greatest(F.col("total_bytes").cast("double"), F.lit(0.0)))
    la = F.log1p(F.col("accesses").cast("double"))
    shares = [(F.col(f"n_{o.lower()}") / F.col("accesses")).alias(f"s_{o.lower()}")
              for o in OPERATIONS]
    feat = days.select("user_id", "day", "total_bytes", "accesses", lb.alias("lb"),
                       la.alias("la"), *shares)
    medians = feat.groupBy("user_id").agg(
        F.percentile_approx("lb", 0.5, 1000).alias("m_lb"),
        F.percentile_approx("la", 0.5, 1000).alias("m_la"),
        *[F.avg(f"s_{o.lower()}").alias(f"u_{o.lower()}") for o in OPERATIONS])
    with_m = feat.join(medians, "user_id")
    mads = with_m.groupBy("user_id").agg(
        F.percentile_approx(F.abs(F.col("lb") - F.col("m_lb")), 0.5, 1000).alias("d_lb"),
        F.percentile_approx(F.abs(F.col("la") - F.col("m_la")), 0.5, 1000).alias("d_la"))
    model = medians.join(mads, "user_id")
    scored = feat.join(model, "user_id")

    def robust_z(x, m, d):
        return F.abs(F.col(x) - F.col(m)) / (1.4826 * F.greatest(F.col(d), F.lit(0.05)))

    mix = reduce(lambda a, b: a + b,
                 [F.abs(F.col(f"s_{o.lower()}") - F.col(f"u_{o.lower()}")) for o in OPERATIONS])
    score = F.greatest(robust_z("lb", "m_lb", "d_lb"), robust_z("la", "m_la", "d_la")) + mix / 2
    return scored.select("user_id", "day", "total_bytes", "accesses",
                         score.alias("anomaly_score"), (score > limit).alias("is_anomaly"))


def login_failure_forecast(auth: DataFrame, history_days=7, sigmas=3.0,
                           min_failures=5) -> DataFrame:
    """Next-day failure forecasts per account and days far above them.

    Daily failure counts fill missing days with zero between an account's
    first and last failure. The forecast for a day is the mean of the
    previous ``history_days`` days; a day is flagged when its count is at
    least ``min_failures`` and exceeds the forecast by more than
    ``sigmas`` standard deviations of those days (at least one failure).
    """
    require_utc_session(auth)
    h = positive_int(history_days, 7, "history_days")
    s = float(param(sigmas, 3.0))
    m = positive_int(min_failures, 5, "min_failures")
    counts = (
        auth.where((F.col("event_type") == LOGIN_FAILED) & F.col("ts").isNotNull()
                   & F.col("user_id").isNotNull())
        .groupBy("user_id", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    )
    spans = counts.groupBy("user_id").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    calendar = spans.select("user_id", F.explode(
        F.sequence("d0", F.date_add("d1", 1))).alias("day"))
    series = calendar.join(counts, ["user_id", "day"], "left").na.fill(0, ["n"])
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(-h, -1)
    with_fc = series.select(
        "user_id", "day", F.col("n").alias("failed_count"),
        F.avg("n").over(before).alias("forecast"),
        F.stddev_pop("n").over(before).alias("spread"))
    flagged = (F.col("failed_count") >= m) & (
        F.col("failed_count") > F.col("forecast")
        + F.greatest(F.lit(1.0), s * F.coalesce(F.col("spread"), F.lit(0.0))))
    return with_fc.select("user_id", "day", "failed_count", "forecast",
                          F.coalesce(flagged, F.lit(False)).alias("is_unexpected"))
