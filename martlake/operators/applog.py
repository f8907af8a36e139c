"""App-log messages: deduplication, validation, routing and decoding.

A message is identified by its position ``(log_partition, log_offset)``; the
feed may deliver one twice, as an identical row.  A line is valid when it is a
JSON object whose ``ts`` is an integer or a string of digits (epoch
milliseconds).  If ``ts`` lies outside the years that a date can have, the line
stays valid but has no event time, and reports by day leave it out.  A valid line with a non-null ``start`` value, even ``{}``, is a
start log; every other valid line is an event log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsonfields import field, field_text, parse, with_parsed
from ..sources.tables import spread
from ..functions.timeparts import MICROS_PER_DAY, floor_div, millis_date, millis_hour, on_calendar

MESSAGE_KEY = ["log_partition", "log_offset"]
COMMON_FIELDS = ["mid", "uid", "ar", "ch", "vc"]

START, EVENT, REJECT = "start", "event", "reject"


def distinct_messages(app_log: DataFrame) -> DataFrame:
    """One row per message position; repeated deliveries are identical rows."""
    return app_log.dropDuplicates(MESSAGE_KEY)


def _epoch_ms(payload: Column) -> Column:
    text, kind = field_text(payload, "$.ts"), F.schema_of_variant(field(payload, "$.ts", "variant"))
    integer = (kind == "BIGINT") | ((kind == "STRING") & text.rlike(r"^[0-9]+\z"))
    return F.when(integer, text.try_cast("long"))


def parse_lines(app_log: DataFrame, keep: list[str] | None = None,
                more: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Add parsed fields to every row: ts, is_start, valid, common fields, event_time.

    The line is parsed once into VARIANT.  ``ts`` is only read from an object
    (a path on an array or scalar is NULL), so ``valid`` implies an object.
    ``more`` names further columns to read from valid lines, each with its path
    and type.
    """
    more = more or {}
    keep = keep if keep is not None else app_log.columns
    parsed = with_parsed(app_log, "line", keep)
    ts = _epoch_ms(F.col("_v"))
    out = parsed.select(
        *keep,
        ts.alias("ts"),
        *[field_text(F.col("_v"), f"$.common.{c}").alias(c) for c in COMMON_FIELDS],
        field_text(F.col("_v"), "$.start").isNotNull().alias("_has_start"),
        F.col("_v").isNull().alias("_unparsed"),
        *[field(F.col("_v"), path, kind).alias(name) for name, (path, kind) in more.items()],
    )
    valid = F.col("ts").isNotNull()
    reason = (F.when(valid, F.lit(None).cast("string"))
              .when(F.col("line").isNull(), F.lit("null line"))
              .when(F.col("_unparsed"), F.lit("malformed json"))
              .when(~F.schema_of_variant(field(parse(F.col("line")), "$", "variant")).startswith("OBJECT"), F.lit("not a json object"))
              .otherwise(F.lit("missing or non-integer ts")))
    return out.select(
        *keep,
        *[F.when(valid, F.col(c)).alias(c) for c in COMMON_FIELDS],
        F.col("ts"),
        F.when(valid & on_calendar(F.col("ts")), F.timestamp_millis(F.col("ts"))).alias("event_time"),
        F.when(valid, F.col("_has_start")).alias("is_start"),
        valid.alias("valid"),
        reason.alias("reason"),
        *[F.when(valid, F.col(name)).alias(name) for name in more],
    )


def route_logs(app_log: DataFrame) -> DataFrame:
    """One row per message with topic 'start', 'event' or 'reject' and the line unchanged."""
    parsed = parse_lines(distinct_messages(app_log), keep=MESSAGE_KEY + ["line"])
    topic = (F.when(~F.col("valid"), F.lit(REJECT))
             .when(F.col("is_start"), F.lit(START))
             .otherwise(F.lit(EVENT)))
    return parsed.select("log_partition", "log_offset", topic.alias("topic"), "line")


def decode_logs(app_log: DataFrame) -> DataFrame:
    """Typed rows for every message; invalid ones carry only their position and a reason."""
    parsed = parse_lines(distinct_messages(app_log), keep=MESSAGE_KEY + ["line"])
    return parsed.select("log_partition", "log_offset", *COMMON_FIELDS, "ts", "event_time",
                         "is_start", "reason")


def rejected_lines(app_log: DataFrame) -> DataFrame:
    """Quarantine: invalid messages with their raw line and the reason."""
    parsed = parse_lines(distinct_messages(app_log), keep=MESSAGE_KEY + ["received_at", "line"])
    return parsed.where(~F.col("valid")).select(*MESSAGE_KEY, "received_at", "line", "reason")


def start_logs(app_log: DataFrame, dedupe: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Valid start logs with a non-empty device id.

    Deduplication can be skipped by callers whose result is unchanged by identical
    repeated rows (a minimum per device, a distinct count), which saves a full
    shuffle of the largest table.
    """
    keep = keep if keep is not None else [*MESSAGE_KEY, "line"]
    src = distinct_messages(app_log) if dedupe else spread(app_log)
    parsed = parse_lines(src, keep=keep)
    return (parsed.where(F.col("valid") & F.col("is_start")
                         & F.col("mid").isNotNull() & (F.length("mid") > 0) & on_calendar(F.col("ts")))
            .withColumn("dt", millis_date(F.col("ts"))))


def log_time_parts(app_log: DataFrame, late_after_seconds: int = 60) -> DataFrame:
    """Date, hour and arrival lateness of every valid message."""
    parsed = parse_lines(distinct_messages(app_log), keep=MESSAGE_KEY + ["received_at", "line"])
    due = F.when(on_calendar(F.col("ts")), F.col("ts")) * 1000 + F.lit(late_after_seconds * 1_000_000)
    late = F.unix_micros(F.col("received_at")) > due
    return (parsed.where("valid")
            .select("log_partition", "log_offset", "ts", millis_date(F.col("ts")).alias("dt"),
                    millis_hour(F.col("ts")).alias("hr"), late.alias("late")))


def late_start_logs(app_log: DataFrame, allowed_hours_after_day: int = 25) -> DataFrame:
    """Start logs that arrive more than the allowed hours after their UTC day ends.

    Repeated deliveries are identical rows, so the (few) late start logs are
    selected first and only they are deduplicated.
    """
    parsed = parse_lines(spread(app_log), keep=MESSAGE_KEY + ["received_at", "line"])
    starts = parsed.where(F.col("valid") & F.col("is_start")).withColumn("dt", millis_date(F.col("ts")))
    limit = (F.unix_date("dt").cast("long") + 1) * F.lit(MICROS_PER_DAY) + F.lit(allowed_hours_after_day * 3_600_000_000)
    late = (starts.where(F.unix_micros(F.col("received_at")) > limit)
            .select(*MESSAGE_KEY, "dt", "mid").dropDuplicates(MESSAGE_KEY))
    return (late.groupBy("dt")
            .agg(F.count(F.lit(1)).alias("late_logs"), F.countDistinct("mid").alias("late_devices")))


def delivery_quality(app_log: DataFrame) -> DataFrame:
    """Per arrival day: rows, distinct messages, repeats and invalid messages.

    Rows are first collapsed per message position (an even, unskewed shuffle),
    then summed per day.
    """
    per_message = (parse_lines(spread(app_log), keep=MESSAGE_KEY + ["received_at", "line"])
                   .groupBy(*MESSAGE_KEY)
                   .agg(F.count(F.lit(1)).alias("copies"),
                        F.min(F.unix_micros("received_at")).alias("received_us"),
                        F.min(F.col("valid").cast("int")).alias("valid")))
    day = F.date_from_unix_date(floor_div(F.col("received_us"), MICROS_PER_DAY).cast("int"))
    return (per_message.groupBy(day.alias("ingest_date"))
            .agg(F.sum("copies").cast("long").alias("rows"),
                 F.count(F.lit(1)).alias("messages"),
                 F.sum(F.when(F.col("valid") == 0, 1).otherwise(0)).cast("long").alias("invalid"))
            .select("ingest_date", "rows", "messages", (F.col("rows") - F.col("messages")).alias("repeats"),
                    "invalid"))
