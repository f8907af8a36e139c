"""What was true when an order was placed: its customer's and province's attributes, and how the customer came."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jsonfields import typed_field, with_parsed
from ..functions.people import age_group, gender_label, user_age
from ..functions.timeparts import MICROS_PER_DAY, floor_div, on_calendar, utc_date
from ..sources.tables import spread
from .applog import MESSAGE_KEY, parse_lines
from .changes import maxwell_routed
from .dimensions import PROVINCE_FIELDS, USER_FIELDS

MICROS = 1_000_000


def states_over_time(snapshot: DataFrame, db_changes: DataFrame, table: str, fields: dict[str, str]) -> DataFrame:
    """Each state of each row of ``table`` with the time it held, in epoch microseconds.

    At any time the state is that of the message with the highest offset among
    those sent until then, or else the snapshot's.  ``until`` is null for the
    last one.  Periods of an id neither overlap nor leave gaps.
    """
    key = next(iter(fields))
    changes = with_parsed(maxwell_routed(db_changes.where(F.col("table") == table)), "data",
                          ["msg_offset", "msg_partition", "ts"])
    changes = changes.select("msg_offset", "msg_partition", (F.col("ts") * MICROS).alias("since"),
                             *[typed_field(F.col("_v"), c, t).alias(c) for c, t in fields.items()])
    never = F.lit(-1)  # a snapshot ranks below every message, and held before the first
    known = snapshot.select(never.cast("long").alias("msg_offset"), never.alias("msg_partition"), F.lit(-(2**62)).alias("since"),
                            *[F.col(c).cast(t).alias(c) for c, t in fields.items()])
    until_then = Window.partitionBy(key).orderBy("since")  # rows of the same time included
    states = known.union(changes.where(F.col(key).isNotNull())).select(
        key, "since", F.max(F.struct("msg_offset", "msg_partition", *fields)).over(until_then).alias("state"))
    states = states.dropDuplicates([key, "since"])
    return states.select("since", F.lead("since").over(Window.partitionBy(key).orderBy("since")).alias("until"), "state.*")


def holds(state: str, time: Column) -> Column:
    """Whether the period of the row called ``state`` takes in ``time``."""
    return (time >= F.col(f"{state}.since")) & (F.col(f"{state}.until").isNull() | (time < F.col(f"{state}.until")))


def orders_as_of(orders: DataFrame, user_info: DataFrame, base_province: DataFrame, db_changes: DataFrame) -> DataFrame:
    """Orders with the attributes that their customer and province had when they were placed.

    An order meets the few periods of its own customer and province, of which
    one holds at its time.  Later changes end a period but never alter it.
    """
    users = states_over_time(user_info, db_changes, "user_info", USER_FIELDS)
    provinces = states_over_time(base_province, db_changes, "base_province", PROVINCE_FIELDS)
    at = F.unix_micros("create_time")
    found = (orders.select("id", "user_id", "province_id", "create_time").alias("o")
             .join(users.alias("u"), (F.col("o.user_id") == F.col("u.id")) & holds("u", at), "left")
             .join(provinces.alias("p"), (F.col("o.province_id") == F.col("p.id")) & holds("p", at), "left"))
    age = user_age(F.col("u.birthday"), utc_date(F.col("o.create_time")))
    return found.select("o.*", "u.user_level", age_group(age).alias("user_age_group"),
                        F.when(F.col("u.id").isNotNull(), gender_label(F.col("u.gender"))).alias("user_gender"),
                        F.col("p.name").alias("province_name"))


def order_attribution(orders: DataFrame, app_log: DataFrame, days: int = 7) -> DataFrame:
    """Credit each order to the channel and device of its customer's last log in the ``days`` before it.

    Orders and logs of a customer are put in order by time, and each order takes
    the last log before it.  They are dealt by periods of ``days``, with the logs
    of a period repeated in the next one, so a customer with very many of them is
    spread over several tasks.
    """
    period = days * MICROS_PER_DAY
    logs = parse_lines(spread(app_log), [*MESSAGE_KEY, "line"]).where(
        F.col("valid") & F.col("uid").isNotNull() & on_calendar(F.col("ts")))
    touch = F.struct("ts", *MESSAGE_KEY, "ch", "mid")
    touches = logs.select("uid", (F.col("ts") * 1000).alias("at"), touch.alias("touch"))
    part = floor_div(F.col("at"), period)
    touches = touches.select("*", F.explode(F.array(part, part + 1)).alias("part"))
    placed = orders.select(F.col("user_id").cast("string").alias("uid"), F.unix_micros("create_time").alias("at"),
                           F.struct("id", "user_id", "create_time", "final_total_amount").alias("order"))
    rows = touches.unionByName(placed.withColumn("part", part), allowMissingColumns=True)
    before = Window.partitionBy("uid", "part").orderBy("at")  # logs of the same instant included
    rows = rows.withColumn("last", F.max("touch").over(before)).where("order is not null")
    last = F.when(F.col("last.ts") * 1000 >= F.col("at") - period, F.col("last"))
    return rows.select("order.*", last["ch"].alias("channel"), last["mid"].alias("mid"),
                       F.timestamp_millis(last["ts"]).alias("touched_at"))
