"""What will be invoiced on existing POs, from how earlier POs were invoiced over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month_number(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time)


def invoicing_forecast(purchase_orders: DataFrame, invoice_lines: DataFrame, as_of: date) -> DataFrame:
    """Expected invoicing per PO month and coming month, by the chain-ladder method.

    POs created in one month form a cohort. What a cohort has been invoiced up to an age in
    months grows to the next age by the factor that all cohorts old enough grew by. Lines dated
    before their PO's month count at age zero. Only the factors, one per month of history, pass
    through the Spark driver.
    """
    start = F.lit(as_of).cast("timestamp_ntz")
    pos = purchase_orders.where(F.col("created_at") < start).select("po_number", F.trunc("created_at", "month").alias("po_month"))
    lines = invoice_lines.where(F.col("created_at") < start).select("po_number", "created_at", "total_price")
    age = F.greatest(_month_number(F.col("created_at")) - _month_number(F.col("po_month")), F.lit(0))
    invoiced = lines.join(pos, "po_number").groupBy("po_month", age.alias("age")).agg(F.sum("total_price").alias("added"))
    known_to = F.lit(as_of.year * 12 + as_of.month) - _month_number(F.col("po_month")) - 1
    cohorts = pos.select("po_month").distinct().withColumn("known_to", known_to)
    by_age = Window.partitionBy("po_month").orderBy("age")
    known = (
        cohorts.withColumn("age", F.explode(F.sequence(F.lit(0), "known_to")))
        .join(invoiced, ["po_month", "age"], "left")
        .withColumn("total", F.sum(F.coalesce("added", F.lit(0))).over(by_age))
        .withColumn("next", F.lead("total").over(by_age))
    )
    grown = known.where(F.col("next").isNotNull()).groupBy("age").agg(F.sum("total").alias("now"), F.sum("next").alias("next"))
    factors = [float(r.next / r.now) if r.now else 1.0 for r in grown.orderBy("age").collect()]
    growth = F.array(*map(F.lit, factors)) if factors else F.array().cast("array<double>")

    def total_at(age: Column) -> Column:
        steps = F.slice(growth, F.col("known_to") + 1, age - F.col("known_to"))
        return F.aggregate(steps, F.col("total").cast("double"), lambda total, factor: total * factor)

    coming = known.where((F.col("age") == F.col("known_to")) & (F.col("known_to") < len(factors))).withColumn(
        "to", F.explode(F.sequence(F.col("known_to") + 1, F.lit(len(factors))))
    )
    expected = total_at(F.col("to")) - total_at(F.col("to") - 1)
    return coming.select(
        "po_month",
        F.add_months("po_month", F.col("to")).alias("month"),
        F.when(F.abs(expected) <= 0.005, F.lit(0.0)).otherwise(expected).alias("expected"),
    )
