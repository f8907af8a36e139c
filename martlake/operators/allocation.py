"""Splitting an order's paid total over its lines, to the cent.

Taking the lines in line-id order, each gets the proportional share
``round(final_total * amount / original_total)`` (halves up), except the first
line whose amount equals the original total minus the earlier lines' amounts:
it takes the final total minus the earlier lines' shares, absorbing rounding.
That first "closing" line is found with running sums over a window partitioned
by order, so the whole rule is a single sort within each order's partition; no
recursion and no per-order Python.  Money is handled as integer cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import from_cents, round_half_up_ratio, to_cents


def allocate(rows: DataFrame, order_col: str = "order_id", line_col: str = "order_detail_id",
             price_col: str = "sku_price", quantity_col: str = "sku_num",
             original_col: str = "original_total_amount", final_col: str = "final_total_amount",
             out_col: str = "final_detail_amount") -> DataFrame:
    """Add ``amount`` (DECIMAL(38,2)) and the allocated share (DECIMAL(16,2)) to order-line rows."""
    amount_c = (to_cents(F.col(price_col)) * F.col(quantity_col).cast("decimal(20,0)")).cast("decimal(38,0)")
    orig_c, fin_c = to_cents(F.col(original_col)), to_cents(F.col(final_col))
    staged = rows.select("*", amount_c.alias("_amt"), orig_c.alias("_orig"), fin_c.alias("_fin"),
                         round_half_up_ratio(fin_c * amount_c, orig_c).alias("_prop"))
    before = Window.partitionBy(order_col).orderBy(line_col).rowsBetween(Window.unboundedPreceding, -1)
    amt_before = F.coalesce(F.sum("_amt").over(before), F.lit(0)).cast("decimal(38,0)")
    closing = (F.col("_amt") == (F.col("_orig") - amt_before)).cast("int")
    staged = staged.select("*", closing.alias("_closing"),
                           F.coalesce(F.sum("_prop").over(before), F.lit(0)).cast("decimal(38,0)").alias("_prop_before"))
    closings_before = F.coalesce(F.sum("_closing").over(before), F.lit(0))
    share = F.when((F.col("_closing") == 1) & (closings_before == 0),
                   F.col("_fin") - F.col("_prop_before")).otherwise(F.col("_prop"))
    helpers = {"_amt", "_orig", "_fin", "_prop", "_closing", "_prop_before"}
    kept = [c for c in staged.columns if c not in helpers]
    return staged.select(*kept, from_cents(share).alias(out_col),
                         from_cents(F.col("_amt"), "decimal(38,2)").alias("amount"))


def allocate_payment(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Allocation over every order's full set of lines, without time bounds."""
    o = orders.select(F.col("id").alias("order_id"), "original_total_amount", "final_total_amount")
    ln = lines.select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("_oid"),
                      F.col("order_price").alias("sku_price"), "sku_num")
    joined = o.join(ln, o.order_id == ln._oid, "inner").drop("_oid")
    return allocate(joined).select("order_id", "order_detail_id", "amount", "final_detail_amount")
