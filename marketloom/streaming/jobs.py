"""Streaming jobs. Rerunning a job with the same ``out_dir`` processes only new files.

Late rows are always included, so no watermark is set and the state store keeps one entry per
deduplication key. ``options`` are passed to :class:`~marketloom.streaming.feeds.FileStreamSource`.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    datediff,
    explode,
    lit,
    size,
    unix_date,
    when,
    zeroifnull,
)

from marketloom.functions.accuracy import miss_pct
from marketloom.functions.dates import WEEKS_PER_YEAR
from marketloom.functions.numeric import round_to_cents
from marketloom.operators.baskets.itemsets import basket_items
from marketloom.operators.churn.grading import risk_segment
from marketloom.operators.churn.models import load_model
from marketloom.operators.churn.subscribers import FEATURES, KEYS
from marketloom.operators.customers.transactions import filter_valid_lines
from marketloom.sources.stored import JobOutputs
from marketloom.streaming.feeds import FileStreamSource


def stream_ledger_region_totals(
    spark: SparkSession, inbox: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Incrementally aggregate the sales count, total amount and latest id per region.

    Results are stored in the ``region_totals`` table.
    """
    source = FileStreamSource(inbox, **options)
    totals = (
        source.read(spark, "ledger")
        .groupBy("region")
        .agg(
            count("*").alias("n_sales"),
            F.sum("amount").alias("total_sales"),
            F.max("id").alias("newest_id"),
        )
    )
    return source.keep_current(
        totals, JobOutputs(spark, out_dir), "region_totals", ["region"]
    )


def stream_customer_rfm(
    spark: SparkSession, inbox: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Incrementally aggregate the last purchase date, invoice count and total spend per customer.

    Results are stored in the ``customer_rfm`` table. Recency is computed at read time because it changes for
    every customer whenever data for a later date arrives.
    """
    source = FileStreamSource(inbox, **options)
    lines = filter_valid_lines(source.read(spark, "invoice_lines"))
    distinct_invoices = lines.select("customer_id", "invoice").dropDuplicates()
    totals = (
        lines.select("customer_id", "day", "revenue")
        .unionByName(distinct_invoices, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.max("day").alias("last_date"),
            count("invoice").alias("frequency"),
            F.sum("revenue").alias("monetary"),
        )
    )
    customers = source.keep_current(
        totals, JobOutputs(spark, out_dir), "customer_rfm", ["customer_id"]
    )
    recency = datediff(customers.agg(F.max("last_date")).scalar(), "last_date") + 1
    return customers.select(
        "customer_id", "last_date", recency.alias("recency"), "frequency", "monetary"
    )


def stream_store_week_sales(
    spark: SparkSession, inbox: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Incrementally aggregate weekly store sales from department reports that may be late or duplicated.

    Results are stored in the ``store_week_sales`` table. The year-over-year comparison is computed at read time,
    so a late report also corrects the comparison for the same week of the following year.
    """
    source = FileStreamSource(inbox, **options)
    totals = (
        source.read(spark, "dept_weeks")
        .dropDuplicates()
        .groupBy("store", "week_date")
        .agg(
            count("*").cast("int").alias("depts"),
            round_to_cents(zeroifnull(F.sum("weekly_sales"))).alias("sales"),
        )
    )
    weekly_sales = source.keep_current(
        totals, JobOutputs(spark, out_dir), "store_week_sales", ["store", "week_date"]
    )
    prior_year_window = (
        Window.partitionBy("store")
        .orderBy(unix_date("week_date"))
        .rangeBetween(-7 * WEEKS_PER_YEAR, -7 * WEEKS_PER_YEAR)
    )
    return weekly_sales.withColumn(
        "last_year", F.max("sales").over(prior_year_window)
    ).withColumn("miss_pct", miss_pct("sales", "last_year"))


def stream_basket_item_support(
    spark: SparkSession, inbox: str, out_dir: str | None = None, **options: Any
) -> DataFrame:
    """Incrementally count the baskets containing each item from a stream of receipt lines.

    Results are stored in the ``item_baskets`` table. Each line is also counted under a null item, so the null
    row holds the total basket count.
    """
    source = FileStreamSource(inbox, **options)
    lines = basket_items(source.read(spark, "basket_lines")).withColumn(
        "item", explode(array("item", lit(None)))
    )
    totals = lines.dropDuplicates().groupBy("item").agg(count("*").alias("baskets"))
    counts = source.keep_current(
        totals, JobOutputs(spark, out_dir), "item_baskets", ["item"]
    )
    total_baskets = counts.agg(F.max("baskets")).scalar()
    return counts.dropna().withColumn("support", col("baskets") / total_baskets)


def stream_churn_scoring(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    *,
    model_dir: str,
    model_name: str = "churn_model",
    **options: Any,
) -> DataFrame:
    """Score incoming subscribers with the model that a churn job saved in ``model_dir``.

    Scores are appended to the Parquet directory ``arriving_scores``. Customers with a missing feature or a
    categorical value not seen during training are included in the output but not scored.
    """
    source = FileStreamSource(inbox, **options)
    outputs = JobOutputs(spark, out_dir)
    model, encoder = load_model(JobOutputs(spark, model_dir), model_name)
    has_all_features = size(array_compact(array(*FEATURES))) == len(FEATURES)
    subscribers = source.read(spark, "subscribers").dropna(subset="customer_id")
    customers = encoder.encode(subscribers).withColumn("scored", has_all_features)
    propensity = when(col("scored"), col("propensity"))
    scores = model.score(customers.fillna(0)).select(
        *KEYS,
        "scored",
        propensity.alias("propensity"),
        risk_segment(propensity).alias("segment"),
    )
    path = f"{outputs.folder}/arriving_scores"
    source.run(
        scores.writeStream.format("parquet").option("path", path),
        outputs,
        "arriving_scores",
    )
    return spark.read.schema(scores.schema).parquet(path)
