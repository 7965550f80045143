"""Models trained on the stored weather: next-hour temperatures, condition groups and cities with a similar climate."""

from __future__ import annotations

from math import pi

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.clock import seconds_between
from meteolake.operators.sequences import with_neighbours
from meteolake.tables import CONDITIONS, MEASUREMENTS, RAW_READINGS, Tables, fresh_scratch_folder

_FEATURES = ["to_mean", "trend", "rising", "turning"]


def _with_features(readings: DataFrame, hours) -> DataFrame:
    """What tells how a temperature changes within ``hours``: all features are 0 for no time at all."""
    angle = (F.hour("dt") + F.minute("dt") / 60 + F.coalesce("timezone", F.lit(0)) / 3600) * (pi / 12)
    since = seconds_between(F.col("previous.dt"), F.col("dt")) / 3600
    trend = F.when(since <= 6, (F.col("temperature") - F.col("previous.temperature")) / F.greatest(since, F.lit(0.5)))
    features = {
        "to_mean": F.col("mean") - F.col("temperature"), "trend": F.coalesce(trend, F.lit(0.0)),
        "rising": F.sin(angle), "turning": F.cos(angle),
    }
    with_columns = readings.withColumns({name: hours * value for name, value in features.items()})
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(with_columns)


def temperature_forecast(spark: SparkSession, source, held_out_days: int = 28) -> DataFrame:
    """Each city's temperature one hour after its latest reading.

    A linear model learns how much the temperature changes up to the next reading, if that comes
    within six hours: by the local time of day, the latest trend and the distance from the
    city's mean.  It learns from all but the last ``held_out_days`` days.  On those,
    ``model_error`` and ``unchanged_error`` are a city's mean absolute errors of the model and of
    the guess that nothing changes (NULL without readings to compare).  Repeated polls count once.
    Without two readings to learn from, the latest temperature is the forecast.
    """
    log = Tables.of(spark, source).read(RAW_READINGS).where("city_id IS NOT NULL AND dt IS NOT NULL AND temperature IS NOT NULL")
    first = F.min_by(F.struct("temperature", "timezone"), "measurement_id").alias("first")
    observed = log.groupBy("city_id", "dt").agg(first).select("city_id", "dt", "first.*")
    # Written once, as the means, the model and the forecasts each read it.
    folder = fresh_scratch_folder(spark, "neighbours")
    with_neighbours(observed, "city_id", ["dt"], ["dt", "temperature"]).drop("_part").write.parquet(folder)
    placed = spark.read.parquet(folder)
    cut = F.lit(placed.agg(F.max("dt")).first()[0]).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(held_out_days)} DAYS")
    learnt = F.col("next.dt") <= cut
    # A city that only reports later is taken to be at its mean.
    means = placed.where(learnt).groupBy("city_id").agg(F.avg("temperature").alias("mean")).checkpoint(eager=True)
    known = placed.join(means, "city_id", "left").withColumn("mean", F.coalesce("mean", "temperature"))

    hours = seconds_between(F.col("dt"), F.col("next.dt")) / 3600
    pairs = _with_features(known.where(hours <= 6), hours).withColumn("change", F.col("next.temperature") - F.col("temperature"))
    training = pairs.where(learnt).select("features", "change")
    latest = _with_features(known.where("next IS NULL"), F.lit(1.0))
    if training.isEmpty():
        latest, tested = latest.withColumn("prediction", F.lit(0.0)), pairs.limit(0).withColumn("prediction", F.lit(0.0))
    else:
        model = LinearRegression(labelCol="change", fitIntercept=False, regParam=1e-3, solver="normal").fit(training)
        latest, tested = model.transform(latest), model.transform(pairs.where(F.col("dt") > cut))
    errors = tested.groupBy("city_id").agg(
        F.avg(F.abs(F.col("change") - F.col("prediction"))).alias("model_error"), F.avg(F.abs("change")).alias("unchanged_error"),
        F.count(F.lit(1)).alias("compared"),
    )
    return latest.join(errors, "city_id", "left").select(
        "city_id", F.col("dt").alias("latest_dt"), F.col("temperature").alias("latest_temperature"),
        (F.col("dt") + F.expr("INTERVAL 1 HOUR")).alias("forecast_dt"),
        F.round(F.col("temperature") + F.col("prediction"), 2).alias("forecast_temperature"),
        "model_error", "unchanged_error", F.coalesce("compared", F.lit(0)).alias("compared"),
    )


_SIGNS = ["pressure", "humidity", "clouds_all", "visibility", "wind_speed"]


def condition_classifier(spark: SparkSession, source, trees: int = 20, depth: int = 8) -> DataFrame:
    """Each reading's condition group as a random forest tells it from pressure, humidity, clouds, visibility and wind.

    The forest learns from four fifths of the city-days, so repeated polls don't tell it what
    to say about the rest; ``held_out`` marks those.  Readings without a reported group get one
    as well.  Missing measures are values of their own.  Without any reported group there are no rows.
    """
    log = Tables.of(spark, source).read(RAW_READINGS)
    signs = log.select(
        "measurement_id", "weather_main",
        (F.pmod(F.xxhash64("city_id", F.to_date("dt")), F.lit(5)) == 0).alias("held_out"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in _SIGNS],
    )
    vectors = VectorAssembler(inputCols=_SIGNS, outputCol="features").transform(signs)
    training = vectors.where("weather_main IS NOT NULL AND NOT held_out")
    columns = ["measurement_id", "weather_main", "predicted", "held_out"]
    if training.isEmpty():
        return vectors.withColumn("predicted", F.col("weather_main")).select(*columns).limit(0)
    labels = StringIndexer(inputCol="weather_main", outputCol="label").fit(training)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1).fit(labels.transform(training))
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labels)
    return named.transform(forest.transform(vectors)).select(*columns)


def city_climate_clusters(spark: SparkSession, source, clusters: int = 4) -> DataFrame:
    """Cities grouped by their mean temperature in each calendar month and their shares of condition groups.

    A month without readings is taken to differ from the city's mean as it does elsewhere.
    Temperatures and shares are scaled to the same spread.  Returns each city's ``cluster``
    (numbered from the coldest), mean temperature, most frequent condition group and readings.
    """
    t = Tables.of(spark, source)
    facts = t.read(MEASUREMENTS).where("city_id IS NOT NULL AND dt IS NOT NULL AND temperature IS NOT NULL")
    labelled = facts.join(t.read(CONDITIONS).select("weather_id", "weather_main"), "weather_id", "left")
    # At most 12 months and a few dozen groups for each city: all else works on these counts.
    counts = labelled.groupBy("city_id", F.month("dt").alias("month"), "weather_main").agg(
        F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("total")
    ).checkpoint(eager=True)
    cities = counts.groupBy("city_id").agg(F.sum("n").alias("readings"), (F.sum("total") / F.sum("n")).alias("mean_temperature"))
    monthly = counts.groupBy("city_id", "month").agg((F.sum("total") / F.sum("n")).alias("value")).join(cities, "city_id")
    apart = monthly.withColumn("apart", F.col("value") - F.col("mean_temperature"))
    usual = {r.month: r.apart for r in apart.groupBy("month").agg(F.avg("apart").alias("apart")).collect()}  # 12 rows at most
    groups = sorted(r[0] for r in counts.select("weather_main").where("weather_main IS NOT NULL").distinct().collect())
    if not usual:
        return spark.createDataFrame([], "city_id bigint, cluster int, mean_temperature double, main_condition string, readings bigint")

    months = apart.groupBy("city_id").agg(*[F.max(F.when(F.col("month") == m, F.col("apart"))).alias(f"month_{m}") for m in usual])
    by_group = counts.groupBy("city_id", "weather_main").agg(F.sum("n").alias("n"))
    shares = by_group.groupBy("city_id").agg(
        F.max_by("weather_main", F.when(F.col("weather_main").isNotNull(), F.struct("n", "weather_main"))).alias("main_condition"),
        *[(F.coalesce(F.sum(F.when(F.col("weather_main") == g, F.col("n"))), F.lit(0)) / F.sum("n")).alias(f"share_{i}") for i, g in enumerate(groups)],
    )
    profile = cities.join(months, "city_id").join(shares, "city_id").withColumns(
        {f"month_{m}": F.col("mean_temperature") + F.coalesce(f"month_{m}", F.lit(value)) for m, value in usual.items()}
    )
    inputs = [c for c in profile.columns if c.startswith(("month_", "share_"))]
    # In a fixed order, so that the same table gives the same groups.
    vectors = VectorAssembler(inputCols=inputs, outputCol="raw").transform(profile.repartitionByRange("city_id").sortWithinPartitions("city_id"))
    scaled = StandardScaler(inputCol="raw", outputCol="features").fit(vectors).transform(vectors).checkpoint(eager=True)
    found = KMeans(k=clusters, seed=1).fit(scaled).transform(scaled)
    order = found.groupBy("prediction").agg(F.avg("mean_temperature").alias("m")).orderBy("m", "prediction").collect()  # a row for each cluster
    number = F.create_map(*[F.lit(x) for i, r in enumerate(order) for x in (r.prediction, i)])
    return found.select("city_id", number[F.col("prediction")].alias("cluster"), "mean_temperature", "main_condition", "readings")
