"""Stable A/B assignment from a hash of a customer's contact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from belay.functions.contacts import email_key, phone_digits


def ab_basis(email: Column, phone: Column, customer_id: Column) -> tuple[Column, Column]:
    """The value hashed for the group and the name of its kind.

    Email when non-empty after lower-casing and stripping, else the phone's
    digits when any, else the decimal customer id.
    """
    e = email_key(email)
    d = phone_digits(phone)
    has_e = e.isNotNull() & (F.length(e) > 0)
    has_d = d.isNotNull() & (F.length(d) > 0)
    value = F.when(has_e, e).when(has_d, d).otherwise(customer_id.cast("string"))
    kind = F.when(has_e, "email").when(has_d, "phone").otherwise("id")
    return value, kind


def ab_group_of(value: Column, even_split: bool = False) -> Column:
    """Group A when the last hex digit of MD5(value) mod 10 is at most 4.

    Ten of the sixteen hex digits land in A (a 62.5% share); ``even_split``
    uses the digit's value mod 2 for a 50/50 split instead.
    """
    digit = F.conv(F.substring(F.md5(value), 32, 1), 16, 10).cast("int")
    if even_split:
        return F.when(F.pmod(digit, F.lit(2)) == 0, "A").otherwise("B")
    return F.when(F.pmod(digit, F.lit(10)) <= 4, "A").otherwise("B")
