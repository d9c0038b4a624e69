"""Drift tests of one feature between a baseline sample and a current sample.

All tests work on histograms (one row per distinct value and side), never on
raw rows: the raw rows are counted with a partial aggregation.  The running sums
over the joint histogram are split by ranges of values, so a feature may have very
many distinct values.

Test choice follows the usual defaults for a numeric column: more than five
distinct baseline values and at most 1,000 baseline rows use two-sample
Kolmogorov-Smirnov (drift at p <= 0.05); more than 1,000 rows use the
Wasserstein-1 distance over the baseline's population standard deviation (drift
at >= 0.1); five or fewer distinct values use a categorical test: chi-square or,
for two values, a two-proportion z-test (drift at p < 0.05) on small baselines,
and the Jensen-Shannon distance (drift at >= 0.1) on large ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelwise.functions.stats import chi2_tail, kolmogorov_tail, normal_two_sided
from labelwise.operators.running import running_sums
from labelwise.session import checkpoint_root, ship_package

KS_ALPHA = 0.05
WASSERSTEIN_THRESHOLD = 0.1
CATEGORICAL_ALPHA = 0.05
JENSEN_SHANNON_THRESHOLD = 0.1
SMALL_BASELINE_ROWS = 1000
MAX_CATEGORICAL_VALUES = 5
MIN_STD = 0.001

DRIFT_SUMMARY_SHARE = 0.3


def histogram(values: DataFrame, col: str = "value") -> DataFrame:
    return values.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
        F.count(F.lit(1)).alias("cnt"))


def joint_histogram(baseline: DataFrame, current: DataFrame, col: str = "value") -> DataFrame:
    """Counts nb and nc of each value on both sides, with the curves of ``with_curves``."""
    b = histogram(baseline, col).withColumnRenamed("cnt", "nb")
    c = histogram(current, col).withColumnRenamed("cnt", "nc")
    return with_curves(b.join(c, "value", "full").na.fill(0, ["nb", "nc"]))


def with_curves(joint: DataFrame, *by: str) -> DataFrame:
    """Adds both sides' sizes, distribution functions and the baseline's mean, per group of ``by``."""
    placed = running_sums(joint.withColumn("mass", F.col("nb") * F.col("value")), [*by], "value", ["nb", "nc", "mass"])
    return placed.withColumns({
        "tot_b": F.col("nb_total"), "tot_c": F.col("nc_total"), "mean_b": F.try_divide("mass_total", "nb_total"),
        "cdf_b": F.try_divide("nb_upto", "nb_total"), "cdf_c": F.try_divide("nc_upto", "nc_total")})


def ks_test(baseline: DataFrame, current: DataFrame, col: str = "value") -> DataFrame:
    """One row: n_baseline, n_current, statistic, p_value (asymptotic), drift."""
    return ks_result(joint_histogram(baseline, current, col))


def ks_result(joint: DataFrame, *by: str) -> DataFrame:
    """The Kolmogorov-Smirnov test on a joint histogram, one row for each group of ``by``."""
    agg = joint.groupBy(*by).agg(
        F.max("tot_b").alias("n_b"), F.max("tot_c").alias("n_c"),
        F.max(F.abs(F.col("cdf_b") - F.col("cdf_c"))).alias("d"))
    n_b = F.coalesce(F.col("n_b"), F.lit(0)).cast("bigint")
    n_c = F.coalesce(F.col("n_c"), F.lit(0)).cast("bigint")
    valid = (n_b > 0) & (n_c > 0)
    lam = F.sqrt(n_b.cast("double") * n_c / (n_b + n_c)) * F.col("d")
    p = kolmogorov_tail(F.when(valid, lam))
    return agg.select(
        *by, n_b.alias("n_baseline"), n_c.alias("n_current"),
        F.when(valid, F.col("d")).alias("statistic"),
        F.when(valid, p).alias("p_value"),
        F.when(valid, p <= KS_ALPHA).alias("drift"))


def wasserstein_test(baseline: DataFrame, current: DataFrame, col: str = "value") -> DataFrame:
    """One row: n_baseline, n_current, distance, normalized distance, drift."""
    return wasserstein_result(joint_histogram(baseline, current, col))


def wasserstein_result(joint: DataFrame, *by: str) -> DataFrame:
    """The normalized Wasserstein distance on a joint histogram, one row for each group of ``by``."""
    step = F.coalesce(F.col("next_value") - F.col("value"), F.lit(0)).cast("double")
    out = joint.groupBy(*by).agg(
        F.max("tot_b").alias("n_b"), F.max("tot_c").alias("n_c"),
        F.sum(F.abs(F.col("cdf_b") - F.col("cdf_c")) * step).alias("dist"),
        F.sqrt(F.try_divide(F.sum(F.col("nb") * (F.col("value") - F.col("mean_b")) ** 2),
                            F.max("tot_b"))).alias("std"))
    n_b = F.coalesce(F.col("n_b"), F.lit(0)).cast("bigint")
    n_c = F.coalesce(F.col("n_c"), F.lit(0)).cast("bigint")
    valid = (n_b > 0) & (n_c > 0)
    norm = F.col("dist") / F.greatest(F.coalesce(F.col("std"), F.lit(0.0)), F.lit(MIN_STD))
    return out.select(
        *by, n_b.alias("n_baseline"), n_c.alias("n_current"),
        F.when(valid, F.col("dist")).alias("distance"),
        F.when(valid, norm).alias("normalized"),
        F.when(valid, norm >= WASSERSTEIN_THRESHOLD).alias("drift"))


def categorical_test(baseline: DataFrame, current: DataFrame, col: str = "value") -> DataFrame:
    """One row: test ('chisquare', 'z' or 'jensenshannon'), statistic, p_value, drift.

    Shares are over the union of values present on either side.
    """
    b = histogram(baseline, col).withColumnRenamed("cnt", "nb")
    c = histogram(current, col).withColumnRenamed("cnt", "nc")
    return categorical_result(b.join(c, "value", "full").na.fill(0, ["nb", "nc"]))


def categorical_result(joint: DataFrame, *by: str) -> DataFrame:
    """The categorical test on counts nb and nc per value, one row for each group of ``by``."""
    ship_package(joint.sparkSession)
    everything = Window.partitionBy(*by)
    joint = (joint.withColumn("tb", F.sum("nb").over(everything))
             .withColumn("tc", F.sum("nc").over(everything))
             .withColumn("pb", F.try_divide(F.col("nb"), F.col("tb")))
             .withColumn("pc", F.try_divide(F.col("nc"), F.col("tc")))
             .withColumn("m", (F.col("pb") + F.col("pc")) / 2))

    def kl(p: str) -> Column:
        return F.when(F.col(p) > 0, F.col(p) * F.log(F.try_divide(F.col(p), F.col("m")))).otherwise(F.lit(0.0))

    expected = F.col("tc") * F.col("pb")
    agg = joint.groupBy(*by).agg(
        F.max("tb").alias("n_b"), F.max("tc").alias("n_c"), F.count(F.lit(1)).alias("k"),
        F.count_if(F.col("pb") > 0).alias("k_b"),
        F.sum(F.when(F.col("pb") > 0, F.try_divide((F.col("nc") - expected) ** 2, expected))).alias("chi2"),
        F.sum(kl("pb")).alias("kl_b"), F.sum(kl("pc")).alias("kl_c"),
        # The z-test compares the share of one value (the smallest) on both sides.
        F.min_by("nb", "value").alias("z_xb"), F.min_by("nc", "value").alias("z_xc"))
    n_b, n_c = F.col("n_b").cast("double"), F.col("n_c").cast("double")
    pooled = F.try_divide(F.col("z_xb") + F.col("z_xc"), n_b + n_c)
    se = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), n_b) + F.try_divide(F.lit(1.0), n_c)))
    diff = F.try_divide(F.col("z_xb"), n_b) - F.try_divide(F.col("z_xc"), n_c)
    z = F.when(se > 0, F.try_divide(diff, se)).otherwise(F.lit(0.0))
    js = F.sqrt(F.greatest(F.lit(0.0), 0.5 * F.col("kl_b") + 0.5 * F.col("kl_c")))
    small = F.col("n_b") <= SMALL_BASELINE_ROWS
    test = (F.when(~small, F.lit("jensenshannon"))
            .when(F.col("k") <= 2, F.lit("z")).otherwise(F.lit("chisquare")))
    chi_p = chi2_tail(F.col("chi2"), F.col("k_b") - 1)
    z_p = F.when(se > 0, normal_two_sided(z)).otherwise(F.lit(1.0))
    stat = (F.when(test == "jensenshannon", js).when(test == "z", z).otherwise(F.col("chi2")))
    p = F.when(test == "z", z_p).when(test == "chisquare", chi_p)
    drift = F.when(test == "jensenshannon", js >= JENSEN_SHANNON_THRESHOLD).otherwise(p < CATEGORICAL_ALPHA)
    valid = (F.col("n_b") > 0) & (F.col("n_c") > 0)
    return agg.select(*by, F.when(valid, test).alias("test"), F.when(valid, stat).alias("statistic"),
                      F.when(valid, p).alias("p_value"), F.when(valid, drift).alias("drift"))


def choose_test(n_baseline: int, distinct_baseline: int) -> str:
    """'ks', 'wasserstein' or 'categorical' by baseline size and cardinality."""
    if distinct_baseline <= MAX_CATEGORICAL_VALUES:
        return "categorical"
    return "ks" if n_baseline <= SMALL_BASELINE_ROWS else "wasserstein"


def drift_summary(baseline: DataFrame, current: DataFrame, col: str = "value") -> DataFrame:
    """One row: test, failed_tests, total_tests, drift_share, dataset_drift for one column.

    Runs one small action for the baseline size and cardinality, then the chosen test.
    """
    base = baseline.where(F.col(col).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(col).alias("d")).first()
    kind = choose_test(base["n"], base["d"])
    if kind == "ks":
        res = ks_test(baseline, current, col).select(F.lit("ks").alias("test"), "drift")
    elif kind == "wasserstein":
        res = wasserstein_test(baseline, current, col).select(F.lit("wasserstein").alias("test"), "drift")
    else:
        res = categorical_test(baseline, current, col).select("test", "drift")
    tested = F.col("drift").isNotNull()
    total = F.when(tested, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    failed = F.when(F.col("drift"), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    share = F.when(tested, failed / F.greatest(total, F.lit(1)))
    return res.select(F.when(tested, F.col("test")).alias("test"), failed.alias("failed_tests"),
                      total.alias("total_tests"), share.alias("drift_share"),
                      F.when(tested, share >= DRIFT_SUMMARY_SHARE).alias("dataset_drift"))


def drift_by_group(baseline: DataFrame, current: DataFrame, group: str, col: str = "value") -> DataFrame:
    """One row per group of ``current``: statistic and drift against the whole baseline.

    Both sides are reduced to counts per value first, and those are checkpointed.
    The baseline's size and cardinality choose one test for all groups.  The verdict
    is null for every group if the baseline is empty; null values are ignored.
    """
    checkpoint_root(current.sparkSession)
    base = histogram(baseline.select(F.col(col).cast("double").alias("value"))).checkpoint()
    counts = (current.where(F.col(col).isNotNull())
              .groupBy(F.col(group).alias("group"), F.col(col).cast("double").alias("value"))
              .agg(F.count(F.lit(1)).alias("nc")).checkpoint())
    size = base.agg(F.coalesce(F.sum("cnt"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("d")).first()
    if not size["n"]:
        unknown = F.lit(None)
        return counts.select(F.col("group").alias(group), unknown.cast("double").alias("statistic"),
                             unknown.cast("boolean").alias("drift")).distinct()
    kind = choose_test(size["n"], size["d"])
    if kind == "categorical":
        known = F.array(*(F.struct(F.lit(r["value"]).alias("value"), F.lit(r["cnt"]).alias("nb")) for r in base.collect()))
        expected = counts.select("group").distinct().select("group", F.inline(known)).withColumn("nc", F.lit(0))
        joint = (expected.unionByName(counts.withColumn("nb", F.lit(0))).groupBy("group", "value")
                 .agg(F.sum("nb").alias("nb"), F.sum("nc").alias("nc")))
        tested = categorical_result(joint, "group")
    elif kind == "ks":
        tested = _ks_by_group(_placed(base, counts, size["n"]), size["n"])
    else:
        tested = _wasserstein_by_group(base, counts, size["n"])
    return tested.select(F.col("group").alias(group), "statistic", "drift")


def _baseline_curve(base: DataFrame, counts: DataFrame, n: int) -> DataFrame:
    """The baseline's distribution at each value of either side.

    ``cdf_b`` and ``below_b`` are its shares up to and below the value, ``area`` is the
    integral of the distribution function up to it, and ``rank`` numbers the
    baseline's own values.
    """
    upto = Window.partitionBy().orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    points = (base.select("value", "cnt").union(counts.select("value", F.lit(0).cast("bigint")))
              .groupBy("value").agg(F.sum("cnt").alias("nb")))
    rows = F.sum("nb").over(upto)
    return points.select(
        "value", "nb", (rows / n).alias("cdf_b"), ((rows - F.col("nb")) / n).alias("below_b"),
        ((F.col("value") * rows - F.sum(F.col("nb") * F.col("value")).over(upto)) / n).alias("area"),
        F.count_if(F.col("nb") > 0).over(upto).alias("rank"))


def _placed(base: DataFrame, counts: DataFrame, n: int) -> DataFrame:
    """``counts`` with the baseline's curve, the group's size and its own distribution function."""
    in_group = Window.partitionBy("group")
    upto = in_group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    return (counts.join(_baseline_curve(base, counts, n), "value")
            .withColumn("n_c", F.sum("nc").over(in_group))
            .withColumn("cdf_c", F.sum("nc").over(upto) / F.col("n_c")))


def _ks_by_group(placed: DataFrame, n: int) -> DataFrame:
    """Between two values of a group only the baseline's curve rises, so the gap is widest beside a value."""
    below_c = F.col("cdf_c") - F.col("nc") / F.col("n_c")
    gap = F.greatest(F.abs(F.col("cdf_b") - F.col("cdf_c")), F.abs(F.col("below_b") - below_c))
    found = placed.groupBy("group").agg(F.max("n_c").alias("n_c"), F.max(gap).alias("statistic"))
    p = kolmogorov_tail(F.sqrt(F.lit(float(n)) * F.col("n_c") / (F.col("n_c") + n)) * F.col("statistic"))
    return found.select("group", "statistic", (p <= KS_ALPHA).alias("drift"))


def _wasserstein_by_group(base: DataFrame, counts: DataFrame, n: int) -> DataFrame:
    """Area between the two distribution functions, over the baseline's standard deviation.

    Between neighbouring values of a group its function is a constant c, and
    ``c * x - area(x)`` rises until the baseline's curve reaches c, then falls.  The
    area between them is the rise plus the fall.  Only where the curve crosses c inside
    the interval are the baseline's values in it looked up, by rank.
    """
    mean = base.agg(F.sum(F.col("cnt") * F.col("value")) / n).first()[0]
    std = math.sqrt(base.agg(F.sum(F.col("cnt") * (F.col("value") - mean) ** 2) / n).first()[0])
    order = Window.partitionBy("group").orderBy("value")
    after = {f"next_{c}": F.lead(c).over(order) for c in ("value", "area", "below_b", "rank")}
    placed = _placed(base, counts, n).withColumns({**after, "first": F.lag("value").over(order).isNull()})
    crosses = (F.col("cdf_b") < F.col("cdf_c")) & (F.col("cdf_c") < F.col("next_below_b"))
    inside = F.when(crosses, F.sequence(F.col("rank") + 1, F.col("next_rank")))
    steps = (_baseline_curve(base, counts, n).where("nb > 0")
             .select(F.col("rank").alias("step"), F.col("value").alias("x"), F.col("area").alias("area_x")))
    start = F.col("cdf_c") * F.col("value") - F.col("area")
    stop = F.col("cdf_c") * F.col("next_value") - F.col("next_area")
    peaks = (placed.withColumn("start", start).withColumn("stop", stop).withColumn("step", F.explode_outer(inside))
             .join(steps, "step", "left").groupBy("group", "value", "area", "first", "start", "stop")
             .agg(F.max(F.col("cdf_c") * F.col("x") - F.col("area_x")).alias("peak")))
    between = 2 * F.greatest("start", "stop", "peak") - F.col("start") - F.col("stop")
    # Below a group's first value and above its last one only the baseline's curve counts.
    ends = F.when(F.col("first"), F.col("area")).otherwise(0.0)
    rest = F.when(F.col("stop").isNull(), F.col("area") + mean - F.col("value")).otherwise(between)
    scaled = F.sum(ends + rest) / max(std, MIN_STD)
    return (peaks.groupBy("group").agg(scaled.alias("statistic"))
            .withColumn("drift", F.col("statistic") >= WASSERSTEIN_THRESHOLD))
