"""Price distributions over the cohort: medians, deciles, quantiles, trimmed
means and outliers.

Exact order statistics first count each distinct price per group (combined
map-side), then sort those counts across the cluster and look up the wanted
ranks, so even a group with very many prices is spread over tasks. Approximate
quantiles use the Greenwald-Khanna sketch of ``percentile_approx``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.session import work_root

DECILES = tuple(d / 10 for d in range(1, 10))
QUARTILES = (0.25, 0.5, 0.75)
# Rank accuracy of percentile_approx: relative rank error at most 1/accuracy.
APPROX_ACCURACY = 10_000


def value_counts(df: DataFrame, keys: Sequence[str], value: Column, name: str = "v") -> DataFrame:
    """(keys..., value, n): how often each distinct value occurs per group."""
    return df.groupBy(*keys, value.alias(name)).agg(F.count(F.lit(1)).alias("n"))


def exact_percentiles(counts: DataFrame, keys: Sequence[str], probs: Sequence[float], name: str = "v") -> DataFrame:
    """(keys..., pct, rows): interpolated percentiles of each group's values, as an array in the order of ``probs``.

    ``counts`` holds each distinct value ``name`` of a group once, with its
    number of rows ``n``; null values take no part. The counts are dealt out
    by ranges of (group, value), so a large group spans many tasks. Each range
    finds its ranks from its own running sum and the total of the ranges
    before it, and only the values at the wanted ranks are gathered.
    """
    spark = counts.sparkSession
    work_root(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once, since a repeated range shuffle may cut elsewhere.
    placed = counts.filter(F.col(name).isNotNull()).select(
        F.struct(*keys).alias("group"), F.col(name).alias("value"), "n").repartitionByRange(
        ranges, "group", "value").withColumn("range", F.spark_partition_id()).checkpoint()
    whole = Window.partitionBy("group")
    totals = placed.groupBy("group", "range").agg(F.sum("n").alias("held")).select(
        "group", "range", (F.sum("held").over(whole.orderBy("range")) - F.col("held")).alias("before"),
        F.sum("held").over(whole).alias("rows"))
    running = F.sum("n").over(Window.partitionBy("group", "range").orderBy("value"))
    wanted = F.array(*[F.lit(float(p)) for p in probs])

    def place(p: Column) -> Column:
        return (F.col("rows") - 1) * p

    ranks = F.array_distinct(F.concat(F.transform(wanted, lambda p: F.floor(place(p))),
                                      F.transform(wanted, lambda p: F.ceil(place(p)))))
    ranked = placed.join(totals, ["group", "range"]).withColumn("end", F.col("before") + running)
    held_ranks = F.filter(ranks, lambda r: (r < F.col("end")) & (r >= F.col("end") - F.col("n")))
    at_ranks = ranked.select("group", "rows", "value", F.explode(held_ranks).alias("rank")).groupBy("group", "rows").agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))  # two entries per percentile at most

    def between(p: Column) -> Column:
        low, high = F.col("at")[F.floor(place(p))], F.col("at")[F.ceil(place(p))]
        return F.when(low == high, low).otherwise(
            (F.ceil(place(p)) - place(p)) * low + (place(p) - F.floor(place(p))) * high)

    return at_ranks.select("group.*", F.transform(wanted, between).alias("pct"), "rows")


def median_price_by_group(cohort: DataFrame) -> DataFrame:
    keys = ["lga", "property_type", "listing_type"]
    medians = exact_percentiles(value_counts(cohort, keys, F.col("price")), keys, [0.5])
    return medians.select(*keys, F.col("pct")[0].alias("median_price"), F.col("rows").alias("listing_count"))


def avg_median_price_by_type(medians: DataFrame) -> DataFrame:
    return medians.groupBy("property_type").agg(F.avg("median_price").alias("avg_median_price"),
                                                F.count(F.lit(1)).alias("num_groups"))


def price_deciles_by_lga(cohort: DataFrame) -> DataFrame:
    keys = ["lga", "listing_type"]
    deciles = exact_percentiles(value_counts(cohort, keys, F.col("price")), keys, DECILES)
    return deciles.select(*keys, F.posexplode("pct").alias("i", "price"), "rows").select(
        *keys, (F.col("i") + 1).cast("int").alias("decile"), "price", "rows")


def approx_median_price_by_lga(cohort: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    return cohort.groupBy("lga", "listing_type").agg(
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"), F.count(F.lit(1)).alias("rows"))


def approx_price_quantiles_by_type(cohort: DataFrame, probs: Sequence[float] = QUARTILES,
                                   accuracy: int = APPROX_ACCURACY) -> DataFrame:
    keys = ["property_type", "listing_type"]
    grouped = cohort.groupBy(*keys).agg(
        F.percentile_approx("price", list(probs), accuracy).alias("qs"), F.count(F.lit(1)).alias("rows"))
    q_values = F.array(*[F.lit(float(p)) for p in probs])
    zipped = grouped.select(*keys, "rows", F.explode(F.arrays_zip(q_values.alias("q"), F.col("qs").alias("price")))
                            .alias("z"))
    return zipped.select(*keys, F.col("z.q").alias("q"), F.col("z.price").alias("price"), "rows")


def trimmed_mean_price_by_lga(cohort: DataFrame, k: float = 3.0) -> DataFrame:
    """Mean price per (lga, feed) after repeatedly dropping prices beyond k population deviations.

    Every pass keeps the prices inside [m - k s, m + k s], so a group's kept
    set is always an interval of its sorted prices. The per-group price
    counts are checkpointed once; each pass is then one aggregation over them,
    joined by broadcast to a small table of per-group intervals (one row per
    group). Sums are taken around the previous mean, so the variance has no
    cancellation error. The loop ends when a pass removes nothing anywhere.
    """
    spark = cohort.sparkSession
    keys = ["lga", "listing_type"]
    work_root(spark)
    counts = value_counts(cohort, keys, F.col("price"), "price").checkpoint()
    first = counts.groupBy(*keys).agg((F.sum(F.col("price") * F.col("n")) / F.sum("n")).alias("m"),
                                      F.sum("n").alias("cnt"))
    state = {tuple(r[k] for k in keys): {"lo": -math.inf, "hi": math.inf, "c": r["m"], "cnt": r["cnt"],
                                          "rounds": 0, "m": r["m"], "done": False}
             for r in first.collect()}
    while True:
        live = [(*g, st["lo"], st["hi"], st["c"]) for g, st in state.items() if not st["done"]]
        if not live:
            break
        bounds = spark.createDataFrame(live, "lga string, listing_type string, lo double, hi double, c double")
        inside = counts.join(F.broadcast(bounds), keys).filter(F.col("price").between(F.col("lo"), F.col("hi")))
        d = F.col("price") - F.col("c")
        sums = inside.groupBy(*keys).agg(F.sum("n").alias("cnt"), F.sum(d * F.col("n")).alias("s1"),
                                         F.sum(d * d * F.col("n")).alias("s2"), F.first("c").alias("c"))
        for r in sums.collect():
            st = state[tuple(r[k] for k in keys)]
            if r["cnt"] < st["cnt"]:
                st["rounds"] += 1
            elif st["lo"] != -math.inf or st["hi"] != math.inf:
                st["done"] = True
                continue
            mean_shift = r["s1"] / r["cnt"]
            m = r["c"] + mean_shift
            sd = math.sqrt(max(r["s2"] / r["cnt"] - mean_shift * mean_shift, 0.0))
            st.update(cnt=r["cnt"], m=m, c=m, lo=max(st["lo"], m - k * sd), hi=min(st["hi"], m + k * sd))
    rows = [(*g, st["m"], int(st["cnt"]), int(st["rounds"])) for g, st in state.items()]
    return spark.createDataFrame(rows, "lga string, listing_type string, trimmed_mean double, kept_rows bigint, "
                                       "rounds int")


def price_anomaly_flags(cohort: DataFrame, min_rows: int = 10, threshold: float = 3.5) -> DataFrame:
    """Cohort rows whose log price lies more than ``threshold`` robust z-scores from the group median.

    Group statistics (median of log price and median absolute deviation) are
    exact, computed from per-group value counts; the statistics table has one
    row per group and is joined back to the rows by broadcast, since the
    groups are bounded by districts x residential types x feeds.
    """
    keys = ["lga", "property_type", "listing_type"]
    logs = cohort.withColumn("_l", F.ln(F.col("price")))
    work_root(cohort.sparkSession)
    counts = value_counts(logs, keys, F.col("_l"), "l").checkpoint()
    medians = exact_percentiles(counts, keys, [0.5], "l").select(*keys, F.col("pct")[0].alias("m"), "rows")
    deviations = counts.join(F.broadcast(medians), keys).groupBy(
        *keys, F.abs(F.col("l") - F.col("m")).alias("d")).agg(F.sum("n").alias("n"))
    mads = exact_percentiles(deviations, keys, [0.5], "d").select(*keys, F.col("pct")[0].alias("mad"))
    stats = medians.join(mads, keys).filter((F.col("rows") >= min_rows) & (F.col("mad") > 0))
    scored = logs.join(F.broadcast(stats), keys).withColumn(
        "robust_z", (F.col("_l") - F.col("m")) / (F.lit(1.4826) * F.col("mad")))
    staged_cols = [c for c in cohort.columns]
    return scored.filter(F.abs(F.col("robust_z")) > threshold).select(*staged_cols, "robust_z")


def stratified_sample(cohort: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Each row kept independently with probability ``fraction``; the same seed and input give the same rows."""
    return cohort.sample(withReplacement=False, fraction=fraction, seed=seed)


def with_group_median(cohort: DataFrame) -> DataFrame:
    """Every cohort row with ``median_price``, the exact median of its (lga, type, feed) group.

    The medians come from per-group price counts and are joined back by
    broadcast (one row per group, bounded by districts x types x feeds), so a
    large group is never gathered into one window partition.
    """
    keys = ["lga", "property_type", "listing_type"]
    medians = median_price_by_group(cohort).select(*keys, "median_price")
    return cohort.join(F.broadcast(medians), keys).select(*cohort.columns, "median_price")


def sale_listing_yields(rents: DataFrame, sales: DataFrame) -> DataFrame:
    """For each home on sale, the median rent that comparable homes ask and the yearly yield it implies, in percent.

    Both inputs are cohort rows; ``sales`` also has listing_url and
    scraped_at. Comparable rents share district, type and bedrooms. They are
    summed up per such group (bounded by districts x types x bedroom counts),
    so no sale listing is paired with rent rows. Of a URL's rows the latest
    counts, then the cheapest.
    """
    keys = ["lga", "property_type", "bedrooms"]
    medians = exact_percentiles(value_counts(rents, keys, F.col("price")), keys, [0.5]).select(
        *keys, F.col("rows").alias("comparable_rents"), F.col("pct")[0].alias("median_rent"))
    newest_first = F.struct((-F.unix_micros("scraped_at")).alias("age"), "price", *keys)
    homes = sales.filter(F.col("listing_url").isNotNull()).groupBy("listing_url").agg(F.min(newest_first).alias("home"))
    return homes.select("listing_url", *[F.col(f"home.{c}").alias(c) for c in (*keys, "price")]).join(
        F.broadcast(medians), keys, "left").select(
        "listing_url", *keys, "price", F.coalesce("comparable_rents", F.lit(0)).alias("comparable_rents"), "median_rent",
        (F.col("median_rent") / F.col("price") * 100).alias("gross_yield_pct"))
