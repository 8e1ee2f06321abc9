"""Customer segments for marketing and care, by k-means over the customer profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telmart.session import materialised

FEATURES = ("total_paid", "avg_monthly_usage_gb", "support_tickets", "days_as_customer")
# Runs from different starts; the one with the lowest cost counts.
STARTS = 5
# Of more customers than this, those with similar features enter the runs as one point that weighs as
# much as they do; features that are similar differ by less than WIDTH standard deviations.
MOST_POINTS = 200_000
WIDTH = 0.1
POINTS_PER_TASK = 10_000
# Passes over all customers that settle the centres afterwards, at most.
PASSES = 20


def profile_features(profile: DataFrame) -> DataFrame:
    """``customer_id, paid`` and the standardised logarithms of ``FEATURES``.

    A missing value is 0, and a feature that is equal for all customers becomes 0.
    """
    values = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURES}
    # Kept, since it is read for the means and again for the features.
    logs = materialised(profile.select("customer_id", values["total_paid"].alias("paid"),
                                       *[(F.signum(x) * F.log1p(F.abs(x))).alias(c) for c, x in values.items()]))
    stats = logs.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in FEATURES for f in (F.avg, F.stddev_pop)]).first()

    def standardised(c: str):
        mean, spread = stats[f"avg_{c}"], stats[f"stddev_pop_{c}"]
        # Sums differ in their last digits between runs; rounding hides that.
        return F.round((F.col(c) - mean) / spread, 9) if spread and spread > 1e-9 else F.lit(0.0)

    return logs.select("customer_id", "paid", *[standardised(c).alias(c) for c in FEATURES])


def _summed_up(points: DataFrame) -> DataFrame:
    """``FEATURES`` and ``weight``: the means and the number of customers with similar features, in a fixed order."""
    cells = [F.floor(F.col(c) / WIDTH).alias(f"cell_{c}") for c in FEATURES]
    sums = materialised(points.groupBy(*cells).agg(F.count("*").cast("double").alias("weight"),
                                                   *[F.round(F.avg(c), 9).alias(c) for c in FEATURES]))
    return sums.repartition(-(-sums.count() // POINTS_PER_TASK), *FEATURES).sortWithinPartitions(*FEATURES)


def _nearest(centres: list[tuple]) -> Column:
    """The number of the centre that is nearest to a row's features."""
    distances = [F.struct(sum((F.col(c) - x) * (F.col(c) - x) for c, x in zip(FEATURES, centre)).alias("far"),
                          F.lit(n).alias("n")) for n, centre in enumerate(centres)]
    return F.array_min(F.array(*distances))["n"]


def _settled(points: DataFrame, centres: list[tuple]) -> list[tuple]:
    """``centres`` moved to the means of the customers nearest to them, until they stay in place."""
    for _ in range(PASSES):
        means = points.groupBy(_nearest(centres).alias("n")).agg(*[F.avg(c).alias(c) for c in FEATURES]).collect()
        moved = list(centres)
        for r in means:
            moved[r.n] = tuple(round(r[c], 6) for c in FEATURES)
        far = max(abs(a - b) for old, new in zip(centres, moved) for a, b in zip(old, new))
        centres = moved
        if far < 1e-3:
            break
    return centres


def customer_segments(profile: DataFrame, k: int = 6, starts: int = STARTS, seed: int = 11) -> DataFrame:
    """``customer_id`` and ``segment``, from 1 (highest mean payments) to ``k``.

    Segments are the best of several k-means runs.  With no more than ``k`` different
    profiles each is a segment.  Rows are dealt and sorted by customer before the runs draw their
    starts, and centres are rounded, so the same input gives the same segments.  The runs pass over the
    points many times; of many customers, similar ones are summed up for them, and a few passes over all
    customers then settle the centres.
    """
    spark = profile.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    points = materialised(profile_features(profile).repartition(partitions, "customer_id")
                          .sortWithinPartitions("customer_id", *FEATURES))
    centres = [tuple(r) for r in points.select(*FEATURES).distinct().limit(k + 1).collect()]
    if len(centres) > k:
        many = points.count() > MOST_POINTS
        weighed = _summed_up(points) if many else points.withColumn("weight", F.lit(1.0))
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(weighed).select("features", "weight").cache()
        runs = [KMeans(k=k, seed=seed + n, maxIter=100, tol=1e-4, weightCol="weight").fit(vectors) for n in range(starts)]
        vectors.unpersist()
        best = min(runs, key=lambda run: run.summary.trainingCost)
        centres = [tuple(round(float(x), 6) for x in centre) for centre in best.clusterCenters()]
        centres = _settled(points, centres) if many else centres
    if not centres:
        return points.select("customer_id", F.lit(None).cast("int").alias("segment"))
    placed = points.select("customer_id", "paid", _nearest(sorted(centres)).alias("n"))
    means = placed.groupBy("n").agg(F.round(F.avg("paid"), 6).alias("paid")).collect()
    numbers = [F.lit(x) for rank, r in enumerate(sorted(means, key=lambda r: (-r.paid, r.n)), 1) for x in (r.n, rank)]
    return placed.select("customer_id", F.create_map(*numbers)[F.col("n")].cast("int").alias("segment"))
