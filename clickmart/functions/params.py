"""Lookups into the ``event_params`` bag.

The bag is an array of ``(key, value{string,int,float,double})`` entries.
It is not turned into a map: a bag may repeat a key nobody reads, and
``map_from_entries`` fails on any repeated key. Instead each lookup finds the
key's position in ``event_params.key`` and picks that slot, so Spark reads
only the key array and the one value slot a lookup uses.

A key that a lookup reads and that occurs twice in one event has no single
value, so the lookup raises instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys the staging step reads, and the slot each one is read from.
INT_KEYS = ("ga_session_id", "ga_session_number", "engagement_time_msec")
STRING_KEYS = ("page_location", "page_title", "page_referrer", "item_id", "item_name")
TEXT_KEYS = ("session_engaged",)  # string slot, else the integer slot as text
LOOKED_UP_KEYS = INT_KEYS + TEXT_KEYS + STRING_KEYS


def _bag(params: str | Column) -> Column:
    return F.col(params) if isinstance(params, str) else params


def key_count(key: str | Column, params: str | Column = "event_params") -> Column:
    """How many entries of the bag carry ``key`` (NULL for a NULL bag)."""
    keys = _bag(params).getField("key")
    return F.size(keys) - F.size(F.array_remove(keys, F.lit(key)))


def repeats_looked_up_key(params: str | Column = "event_params", keys=LOOKED_UP_KEYS) -> Column:
    """True when the bag carries one of ``keys`` more than once.

    One expression per row for all lookups: the looked-up keys are kept and
    compared with their distinct set. Every guarded lookup uses this same
    expression, so Spark evaluates it once per row.
    """
    looked = F.filter(_bag(params).getField("key"), lambda k: k.isin(*keys))
    return F.size(looked) > F.size(F.array_distinct(looked))


def _slot(key: str, slot: str, params: str | Column, guard: bool) -> Column:
    bag = _bag(params)
    position = F.array_position(bag.getField("key"), F.lit(key))
    value = F.get(bag.getField("value").getField(slot), (position - 1).cast("int"))
    if not guard:
        return value
    message = F.lit("event_params repeats a looked-up key in one event")
    return F.when(repeats_looked_up_key(bag), F.raise_error(message)).otherwise(value)


def param_int(key: str, params: str | Column = "event_params", guard: bool = True) -> Column:
    """Integer slot of ``key``; NULL when the key is missing or only in another slot."""
    return _slot(key, "int_value", params, guard)


def param_string(key: str, params: str | Column = "event_params", guard: bool = True) -> Column:
    """String slot of ``key``; no fallback to the other slots."""
    return _slot(key, "string_value", params, guard)


def param_text(key: str, params: str | Column = "event_params", guard: bool = True) -> Column:
    """String slot of ``key``, else its integer slot written as decimal text."""
    return F.coalesce(
        param_string(key, params, guard), param_int(key, params, guard).cast("string")
    )
