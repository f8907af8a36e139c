"""What people do in the app: visits, product interest, and which devices belong to one person.

All of these read every valid log line.  A line is parsed where it is read and
only the few fields a job needs are shuffled, also to drop repeated deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparts import MILLIS_PER_DAY, floor_div, on_calendar
from ..session import saved
from ..sources.tables import spread
from .applog import MESSAGE_KEY, parse_lines
from .graph import components

#: Pages on the way to a payment, in order.
FUNNEL = ("home", "good_detail", "cart", "trade", "payment_done")

DISPLAY, VIEW, CART = "display", "view", "cart"


def sessions(app_log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each device: a new one starts after every gap of more than ``gap_minutes``.

    Two logs in the same time slot of ``gap_minutes`` always share a visit, so
    logs are first reduced to one row for each device and slot, on the map side
    too.  Only these rows are put in order, which keeps a device that sends a
    large share of all logs small.  Lines whose time no date can hold are left out.
    """
    gap = gap_minutes * 60_000
    parsed = parse_lines(spread(app_log), [*MESSAGE_KEY, "line"], {"page_id": ("$.page.page_id", "string")})
    logs = (parsed.where(F.col("valid") & (F.col("mid") != "") & on_calendar(F.col("ts")))
            .select(*MESSAGE_KEY, "mid", "ts", "page_id").dropDuplicates(MESSAGE_KEY))
    page = F.when(F.col("page_id").isNotNull(), F.struct("ts", *MESSAGE_KEY, "page_id"))
    slots = logs.groupBy("mid", floor_div(F.col("ts"), gap).alias("slot")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("logs"),
        F.count("page_id").alias("page_views"), F.min(page).alias("entry"), F.max(page).alias("exit"))
    in_order = Window.partitionBy("mid").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    visits = slots.withColumn("starts", starts.cast("long")).withColumn("visit", F.sum("starts").over(in_order))
    return visits.groupBy("mid", "visit").agg(
        F.timestamp_millis(F.min("first")).alias("session_start"),
        F.timestamp_millis(F.max("last")).alias("session_end"),
        F.sum("logs").alias("logs"), F.sum("page_views").alias("page_views"),
        F.min("entry").getField("page_id").alias("entry_page"),
        F.max("exit").getField("page_id").alias("exit_page")).drop("visit")


def purchase_funnel(app_log: DataFrame, pages: tuple[str, ...] = FUNNEL, hours: int = 24) -> DataFrame:
    """Devices that get from the first page to each later one, in order and within ``hours``, by day of the start.

    For each view of a page, the latest start from which it can be reached is
    the latest one among earlier views of the page before it.  Views are dealt by
    device and day, and one that a start of the day before can still reach is
    counted there too; so a device with very many logs is spread over its days.
    """
    limit = hours * 3_600_000
    parsed = parse_lines(spread(app_log), ["line"], {"page_id": ("$.page.page_id", "string")})
    step = F.array_position(F.array(*map(F.lit, pages)), F.col("page_id")).cast("int")
    day = lambda ts: floor_div(ts, MILLIS_PER_DAY)
    views = parsed.where(F.col("valid") & (F.col("mid") != "") & on_calendar(F.col("ts"))).select(
        "mid", "ts", step.alias("step")).where("step > 0")
    views = views.select("*", F.explode(F.sequence(F.when(F.col("step") == 1, day(F.col("ts"))).otherwise(
        day(F.col("ts") - limit)), day(F.col("ts")))).alias("day"))
    earlier = Window.partitionBy("mid", "day").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    views = views.withColumn("start", F.when(F.col("step") == 1, F.col("ts")))
    for k in range(2, len(pages) + 1):
        reached = F.max(F.when(F.col("step") == k - 1, F.col("start"))).over(earlier)
        views = views.withColumn("start", F.when(F.col("step") == k, reached).otherwise(F.col("start")))
    devices = (views.where(F.col("ts") - F.col("start") <= limit).groupBy("mid", "day").agg(F.max("step").alias("furthest")))
    counts = devices.groupBy("day").agg(*[F.count_if(F.col("furthest") >= k + 1).alias(f"n{k}") for k in range(len(pages))])
    return counts.select(F.date_from_unix_date(F.col("day").cast("int")).alias("dt"), F.inline(F.array(*[
        F.struct(F.lit(k + 1).alias("step"), F.lit(page).alias("page_id"), F.col(f"n{k}").alias("devices"))
        for k, page in enumerate(pages)])))


def sku_touches(app_log: DataFrame) -> DataFrame:
    """One row ``(uid, kind, sku_id)`` each time a SKU is shown, its page viewed, or put in the cart."""
    parsed = parse_lines(spread(app_log), [*MESSAGE_KEY, "line"], {
        "page": ("$.page", "struct<page_id:string,item:string,item_type:string>"),
        "displays": ("$.displays", "array<struct<item:string,item_type:string>>"),
        "actions": ("$.actions", "array<struct<action_id:string,item:string,item_type:string>>")})
    touched = F.expr(f"""filter(concat(
        transform(coalesce(displays, array()), d -> struct('{DISPLAY}' as kind, d.item_type as type, d.item as item)),
        transform(filter(array(page), p -> p.page_id = 'good_detail'),
                  p -> struct('{VIEW}' as kind, p.item_type as type, p.item as item)),
        transform(filter(coalesce(actions, array()), a -> a.action_id = 'cart_add'),
                  a -> struct('{CART}' as kind, a.item_type as type, a.item as item))),
        t -> t.type = 'sku_id' and try_cast(trim(t.item) as bigint) is not null)""")
    messages = (parsed.where("valid").select(*MESSAGE_KEY, "uid", touched.alias("touched"))
                .where(F.size("touched") > 0).dropDuplicates(MESSAGE_KEY))
    return messages.select("uid", F.inline("touched")).select(
        "uid", "kind", F.trim("item").try_cast("long").alias("sku_id"))


def sku_conversion(touches: DataFrame, lines: DataFrame) -> DataFrame:
    """For each SKU: times shown, viewed and put in the cart, orders, units, and orders for each view.

    ``lines(order_id, sku_id, sku_num)`` holds each order line once.
    """
    none = F.lit(0).cast("long")
    seen = touches.groupBy("sku_id").agg(
        *[F.count_if(F.col("kind") == kind).alias(name)
          for kind, name in ((DISPLAY, "displays"), (VIEW, "detail_views"), (CART, "cart_adds"))],
        none.alias("orders"), none.alias("units"))
    sold = (lines.groupBy("sku_id", "order_id").agg(F.sum("sku_num").alias("units")).groupBy("sku_id")
            .agg(none.alias("displays"), none.alias("detail_views"), none.alias("cart_adds"),
                 F.count("order_id").alias("orders"), F.sum("units").alias("units")))
    figures = ["displays", "detail_views", "cart_adds", "orders", "units"]
    total = seen.unionByName(sold).groupBy("sku_id").agg(*[F.sum(c).alias(c) for c in figures])
    return total.withColumn("order_rate", F.when(F.col("detail_views") > 0, F.col("orders") / F.col("detail_views")))


def person_identities(app_log: DataFrame, history: DataFrame) -> DataFrame:
    """The person behind each device: devices used with the same account, directly or through others.

    ``history(mid, uid)`` adds what was known before the log.  Each account ties
    its devices to the smallest of them, so that an account with many devices
    gives no more links than devices.  A person is named by their smallest device.
    """
    logged = parse_lines(spread(app_log), ["line"]).where("valid").select("mid", "uid")
    uid = F.when(F.col("uid") != "", F.col("uid")).alias("uid")
    seen = saved(logged.union(history.select("mid", "uid")).where("mid <> ''").select("mid", uid).distinct(), "devices")
    links = seen.where("uid is not null")
    accounts = saved(links.groupBy("uid").agg(F.min("mid").alias("first_mid")), "accounts")
    ties = links.join(accounts, "uid").select(F.col("mid").alias("a"), F.col("first_mid").alias("b"))
    roots = components(saved(ties, "ties"))
    devices = seen.select("mid").distinct().join(roots.withColumnRenamed("node", "mid"), "mid", "left").select(
        "mid", F.coalesce("root", "mid").alias("person_id"))
    devices = saved(devices, "persons")
    owners = accounts.select(F.col("first_mid").alias("mid")).join(devices, "mid")
    sizes = devices.groupBy("person_id").agg(F.count("mid").alias("devices"))
    owned = owners.groupBy("person_id").agg(F.count("mid").alias("accounts"))
    people = sizes.join(owned, "person_id", "left")
    return devices.join(people, "person_id").select(
        "mid", "person_id", "devices", F.coalesce("accounts", F.lit(0).cast("long")).alias("accounts"))
