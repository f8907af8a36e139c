"""Customer attribute expressions: age, age band and gender label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age-band and gender labels used by the shop's reports: under 20, 20 to 30 and
# over 30 (an age of exactly 20 falls in the middle band), then male and female.
AGE_UNDER_20 = "20岁及以下"
AGE_21_TO_30 = "21岁到30岁"
AGE_OVER_30 = "30岁以上"
GENDER_MALE = "男"
GENDER_FEMALE = "女"


def user_age(birthday: Column, as_of: Column) -> Column:
    """Elapsed days from birthday to ``as_of`` divided by 365, floored (not calendar age)."""
    days = F.datediff(as_of, birthday).cast("long")
    return ((days - F.pmod(days, F.lit(365))) / F.lit(365)).cast("int")


def age_group(age: Column, under: str = AGE_UNDER_20, middle: str = AGE_21_TO_30,
              over: str = AGE_OVER_30) -> Column:
    return (F.when(age.isNull(), F.lit(None).cast("string"))
            .when(age < 20, F.lit(under))
            .when(age > 30, F.lit(over))
            .otherwise(F.lit(middle)))


def gender_label(gender: Column, male: str = GENDER_MALE, other: str = GENDER_FEMALE) -> Column:
    """'M' exactly gives the male label; anything else, null included, the other one."""
    return F.when(gender.eqNullSafe(F.lit("M")), F.lit(male)).otherwise(F.lit(other))
