"""Run history of the landed listings: counts, lifespans, churn and price moves.

A landed row's run is the date named by its chunk file. Listing URLs tie
observations across runs. Every job here groups by URL or by (feed, run);
counts are combined map-side before the shuffle, and the one ordered
operation (price changes) orders within small time buckets so that no single
URL's history has to sit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.numbers import NUMBER_PATTERN
from estatelens.functions.rules import KeywordRule, first_match_label
from estatelens.functions.runs import run_date
from estatelens.schemas import RAW_COLUMNS, SCRAPED_COLUMNS

# Groups whose estimated distinct count is below this are counted exactly.
EXACT_DISTINCT_BELOW = 1000


def tagged(raw_rent: DataFrame, raw_sale: DataFrame) -> DataFrame:
    """Both raw feeds with ``listing_type`` and the ``run_date`` of each row."""
    both = raw_rent.withColumn("listing_type", F.lit("rent")).unionByName(
        raw_sale.withColumn("listing_type", F.lit("sale")))
    return both.withColumn("run_date", run_date(F.col("source_file")))


def listing_counts_by_run(rows: DataFrame) -> DataFrame:
    return rows.groupBy("listing_type", "run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("listing_url").alias("distinct_urls"),
        F.count_if(F.col("listing_url").isNull()).alias("null_urls"))


def approx_distinct_listings_by_run(rows: DataFrame, lg_k: int = 12) -> DataFrame:
    """Rows and an HLL estimate of distinct URLs per feed and run.

    Each task builds one sketch per group and only sketches are shuffled.
    Groups whose estimate is small are then counted exactly, which touches
    only those groups' rows; large groups keep the estimate (relative error
    about 1.6% at ``lg_k`` 12).
    """
    sketched = rows.groupBy("listing_type", "run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("listing_url", lg_k)).alias("estimate"))
    small = sketched.filter(F.col("estimate") < EXACT_DISTINCT_BELOW).select("listing_type", "run_date")
    exact = (rows.join(F.broadcast(small), ["listing_type", "run_date"], "left_semi")
             .groupBy("listing_type", "run_date").agg(F.countDistinct("listing_url").alias("exact")))
    joined = sketched.join(exact, ["listing_type", "run_date"], "left")
    return joined.select("listing_type", "run_date", "rows",
                         F.coalesce(F.col("exact"), F.col("estimate")).cast("bigint").alias("approx_distinct_urls"))


def listing_lifespan(rows: DataFrame) -> DataFrame:
    keyed = rows.filter(F.col("listing_url").isNotNull())
    return keyed.groupBy("listing_url").agg(
        F.when(F.min("listing_type") != F.max("listing_type"), F.lit("mixed"))
         .otherwise(F.min("listing_type")).alias("listing_type"),
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
        F.countDistinct("run_date").alias("runs_seen"),
        F.count(F.lit(1)).alias("rows"))


def late_arriving_rows(rows: DataFrame) -> DataFrame:
    late = F.col("scraped_at") < F.col("run_date").cast("timestamp")
    return rows.groupBy("listing_type", "run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.min(F.when(late, F.col("scraped_at"))).alias("earliest_scraped_at"))


def exact_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Rows and distinct rows per feed and chunk file (all 16 columns compared, NULLs equal).

    Copies are combined map-side by the first grouping, so even a group of
    copies holding a large share of rows costs one partial row per task.
    """
    copies = rows.groupBy("listing_type", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_file = copies.groupBy("listing_type", "source_file").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_file.withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))


def new_and_removed_listings(rows: DataFrame) -> DataFrame:
    """Per feed and run: URLs new since the previous run, URLs gone, and the run's URL count."""
    runs = rows.select("listing_type", "run_date").distinct()
    ordinal = runs.withColumn("run_no", F.row_number().over(
        Window.partitionBy("listing_type").orderBy("run_date")))
    present = (rows.filter(F.col("listing_url").isNotNull())
               .select("listing_type", "run_date", "listing_url").distinct()
               .join(F.broadcast(ordinal), ["listing_type", "run_date"]))
    earlier = present.select("listing_type", "listing_url", (F.col("run_no") + 1).alias("run_no"))
    kept = present.join(earlier, ["listing_type", "listing_url", "run_no"], "inner")
    kept_counts = kept.groupBy("listing_type", "run_no").agg(F.count(F.lit(1)).alias("kept"))
    sizes = present.groupBy("listing_type", "run_no").agg(F.count(F.lit(1)).alias("listings"))
    stats = (ordinal.join(sizes, ["listing_type", "run_no"], "left")
             .join(kept_counts, ["listing_type", "run_no"], "left")
             .fillna(0, ["listings", "kept"]))
    previous = stats.select("listing_type", (F.col("run_no") + 1).alias("run_no"),
                            F.col("listings").alias("previous_listings"))
    full = stats.join(previous, ["listing_type", "run_no"], "left").fillna(0, ["previous_listings"])
    return full.select(
        "listing_type", "run_date", F.col("listings").cast("bigint"),
        (F.col("listings") - F.col("kept")).cast("bigint").alias("new_listings"),
        (F.col("previous_listings") - F.col("kept")).cast("bigint").alias("removed_listings"))


def listing_price_changes(rows: DataFrame, bucket: str = "hour") -> DataFrame:
    """Each change of numeric price between consecutive observations of a URL.

    Observations are ordered by scraped_at, then lower price first. The order
    is computed inside (URL, time bucket) groups, and each bucket's first
    observation takes its predecessor from a per-bucket summary that holds one
    row per URL and bucket, so the work per task stays bounded even for a URL
    seen very many times.
    """
    observed = (rows.filter(F.col("listing_url").isNotNull() & F.col("price").rlike(NUMBER_PATTERN))
                .select("listing_type", *RAW_COLUMNS).distinct()
                .select("listing_url", "listing_type", "scraped_at",
                        F.col("price").cast("double").alias("price"),
                        F.date_trunc(bucket, F.col("scraped_at")).alias("bucket")))
    order_key = F.struct(F.col("scraped_at"), F.col("price"))
    point = F.struct(F.col("price").alias("price"), F.col("scraped_at").alias("scraped_at"))
    in_bucket = Window.partitionBy("listing_url", "bucket").orderBy("scraped_at", "price")
    ranked = (observed.withColumn("prev", F.lag(point).over(in_bucket))
              .withColumn("pos", F.row_number().over(in_bucket)))
    last_of_bucket = observed.groupBy("listing_url", "bucket").agg(F.max_by(point, order_key).alias("last"))
    bucket_order = Window.partitionBy("listing_url").orderBy("bucket")
    carried = last_of_bucket.select("listing_url", "bucket",
                                    F.lag("last").over(bucket_order).alias("prev_bucket_last"))
    firsts = ranked.filter(F.col("pos") == 1).drop("prev").join(carried, ["listing_url", "bucket"], "left") \
        .withColumnRenamed("prev_bucket_last", "prev")
    rest = ranked.filter(F.col("pos") > 1)
    paired = rest.unionByName(firsts.select(*rest.columns))
    prev_price = F.col("prev")["price"]
    changed = paired.filter(F.col("prev").isNotNull() & (prev_price != F.col("price")))
    return changed.select(
        "listing_url", "listing_type",
        prev_price.alias("previous_price"), "price",
        F.col("prev")["scraped_at"].alias("previous_scraped_at"), "scraped_at",
        F.when(prev_price != 0, (F.col("price") - prev_price) / prev_price * 100).alias("change_pct"))


def observation_order(*cols: str) -> Column:
    """A sortable struct of the given columns; NULLs sort lowest."""
    return F.struct(*[F.col(c) for c in cols])


WINNER_ORDER = ("scraped_at", "source_file") + SCRAPED_COLUMNS + ("listing_type",)


def latest_per_url(rows: DataFrame, *by: str) -> DataFrame:
    """Each URL's newest observation: later scraped_at, then later chunk file, then greatest values.

    With ``by`` columns, such as the run, one for each of their values.

    ``max`` of a struct is taken per URL with partial aggregation, so a URL
    seen in very many rows still costs one partial row per task.
    """
    keyed = rows.filter(F.col("listing_url").isNotNull())
    best = keyed.groupBy(*by, "listing_url").agg(
        F.max(observation_order(*WINNER_ORDER)).alias("w"),
        F.min("scraped_at").alias("first_scraped_at"))
    return best.select(*by, "listing_url", F.col("w.listing_type").alias("listing_type"),
                       *[F.col(f"w.{c}").alias(c) for c in SCRAPED_COLUMNS],
                       F.col("w.source_file").alias("source_file"), F.col("w.scraped_at").alias("scraped_at"),
                       "first_scraped_at")


def earliest_per_url(rows: DataFrame) -> DataFrame:
    """Each URL's first observation: smallest scraped_at, then smaller chunk file, then smallest values."""
    keyed = rows.filter(F.col("listing_url").isNotNull())
    best = keyed.groupBy("listing_url").agg(F.min(observation_order(*WINNER_ORDER)).alias("w"))
    return best.select("listing_url", F.col("w.listing_type").alias("listing_type"),
                       *[F.col(f"w.{c}").alias(c) for c in SCRAPED_COLUMNS],
                       F.col("w.source_file").alias("source_file"), F.col("w.scraped_at").alias("scraped_at"))


CURRENT_COLUMNS = ("listing_url", "listing_type") + SCRAPED_COLUMNS + ("source_file", "scraped_at",
                                                                       "first_scraped_at")


def _url_slot(slots: int) -> Column:
    return F.pmod(F.xxhash64("listing_url"), F.lit(slots))


def url_bucket(buckets: int) -> Column:
    """The name of a listing URL's bucket."""
    # Declared as never null: the writer then knows that merged rows are sorted by bucket, and doesn't sort them again.
    return F.coalesce(_url_slot(buckets).cast("string"), F.lit("0"))


def merge_current(current: DataFrame, incoming: DataFrame, buckets: int, slices: int = 1) -> DataFrame:
    """Merge two tables of current listings (one row per URL each): newest observation wins.

    Picking the maximum is associative and idempotent, so merging runs one by
    one gives the same table as picking over all rows at once, and merging a
    run twice changes nothing.

    The result has a column ``bucket``, the :func:`url_bucket`, and each bucket
    fills ``slices`` partitions of its own, so it can be stored as it lies.
    """
    both = current.select(*CURRENT_COLUMNS).unionByName(incoming.select(*CURRENT_COLUMNS))
    parts = buckets * slices  # a multiple, so that a part has URLs of one bucket only
    dealt = both.withColumns({"bucket": url_bucket(buckets), "part": _url_slot(parts).cast("int")}).repartitionById(
        parts, "part")
    best = dealt.groupBy("bucket", "part", "listing_url").agg(
        F.max(observation_order(*WINNER_ORDER)).alias("w"), F.min("first_scraped_at").alias("first_scraped_at"))
    return best.select("listing_url", F.col("w.listing_type").alias("listing_type"),
                       *[F.col(f"w.{c}").alias(c) for c in SCRAPED_COLUMNS],
                       F.col("w.source_file").alias("source_file"), F.col("w.scraped_at").alias("scraped_at"),
                       "first_scraped_at", "bucket")


def days_on_market(rows: DataFrame) -> DataFrame:
    """Per feed and property type, the distribution of days between a listing's first and last observation.

    A listing's property type is that of its newest row. Quantiles are exact
    and run over day counts per group, of which there are few.
    """
    listings = rows.filter(F.col("listing_url").isNotNull()).groupBy("listing_type", "listing_url").agg(
        F.min("scraped_at").alias("first_seen"), F.max(F.struct("scraped_at", "property_type")).alias("newest"))
    counted = listings.select(
        "listing_type", F.col("newest.property_type").alias("property_type"),
        F.date_diff(F.to_date("newest.scraped_at"), F.to_date("first_seen")).cast("bigint").alias("days")).groupBy(
        "listing_type", "property_type", "days").agg(F.count(F.lit(1)).alias("n"))
    spread = counted.groupBy("listing_type", "property_type").agg(
        F.sum("n").alias("listings"), (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("mean_days"),
        F.min("days").alias("min_days"), F.max("days").alias("max_days"),
        F.percentile("days", F.array(*map(F.lit, (0.25, 0.5, 0.75, 0.9))), F.col("n")).alias("quantiles"))
    named = [F.col("quantiles")[i].alias(name) for i, name in enumerate(
        ("p25_days", "median_days", "p75_days", "p90_days"))]
    return spread.select("listing_type", "property_type", "listings", "mean_days", "min_days", *named, "max_days")


def price_cut_rates(rows: DataFrame, lga_rules: Sequence[KeywordRule]) -> DataFrame:
    """Per run, feed and district, the shares of listings whose price fell or rose since their previous run.

    Each listing has one observation per run: its latest, and of those the
    cheapest. Its first run is compared with nothing and not counted.
    """
    priced = rows.filter(F.col("listing_url").isNotNull() & F.col("run_date").isNotNull()
                         & F.col("price").rlike(NUMBER_PATTERN))
    newest_first = F.struct((-F.unix_micros("scraped_at")).alias("age"), F.col("price").cast("double").alias("price"),
                            "location")
    observed = priced.groupBy("listing_type", "listing_url", "run_date").agg(F.min(newest_first).alias("seen"))
    before = F.lag("seen.price").over(Window.partitionBy("listing_type", "listing_url").orderBy("run_date"))
    compared = observed.select("run_date", "listing_type", F.col("seen.location").alias("location"),
                               F.col("seen.price").alias("price"), before.alias("before")).filter(
        F.col("before").isNotNull())
    return compared.withColumn("lga", first_match_label("location", list(lga_rules))).groupBy(
        "run_date", "listing_type", "lga").agg(
        F.count(F.lit(1)).alias("compared_listings"),
        (F.count_if(F.col("price") < F.col("before")) / F.count(F.lit(1))).alias("cut_share"),
        (F.count_if(F.col("price") > F.col("before")) / F.count(F.lit(1))).alias("rise_share"))
