"""Session ids for events that arrived without one.

Some events carry their session id in the wrong slot, or not at all; reports
by session then miss them, purchases included. Such an event gets the id it
carries as text, else that of the same browser's nearest event within half an
hour, earlier ones first.

Neighbours are looked for in half-hour slices of a browser's time: the nearest
one lies in the event's own slice or in one beside it. A browser that sends a
large share of all events is so spread over as many tasks as it has slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmart.functions.params import param_string
from clickmart.operators.staging import STAGED_COLUMNS, staged_columns

REACH = 30 * 60 * 1_000_000  # microseconds between an event and a neighbour, at most


def _slice(at: Column) -> Column:
    return F.floor(at / REACH)


def nearest_ids(known: DataFrame, wanted: DataFrame) -> DataFrame:
    """``earlier_id`` and ``later_id`` for each browser and time in ``wanted``; null where none is within reach.

    ``known`` has ``browser``, ``at`` (microseconds) and ``id``; ``wanted`` has
    ``browser`` and ``at``, without repeated rows. An event at the very same
    time counts as earlier, and of several at one time the greatest id counts.
    """
    beside = F.explode(F.sequence(_slice(F.col("at")) - 1, _slice(F.col("at")) + 1))
    asked = wanted.select("browser", "at", beside.alias("slice"), F.lit(None).cast("long").alias("id"))
    rows = known.select("browser", "at", _slice(F.col("at")).alias("slice"), "id").unionByName(asked)
    slices = Window.partitionBy("browser", "slice")
    here = F.col("id").isNotNull()
    # both windows run on from row to row; one that looks ahead would start anew at each
    until = F.max(F.when(here, F.struct("at", "id"))).over(slices.orderBy("at").rangeBetween(Window.unboundedPreceding, 0))
    since = F.max(F.when(here, F.struct((-F.col("at")).alias("back"), "id"))).over(slices.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0))
    near = (
        rows.withColumn("until", until)
        .withColumn("since", since)
        .where(~here)
        .groupBy("browser", "at")
        .agg(F.max("until").alias("until"), F.max("since").alias("since"))
    )
    earlier = F.when(F.col("at") - F.col("until.at") <= REACH, F.col("until.id"))
    later = F.when(-F.col("since.back") - F.col("at") <= REACH, F.col("since.id"))
    return near.select("browser", "at", earlier.alias("earlier_id"), later.alias("later_id"))


def recover_session_ids(raw: DataFrame) -> DataFrame:
    """All staged events with their lost session ids filled in, and ``id_method``, which says how.

    ``id_method`` is NULL for events that have an id of their own, else
    ``text``, ``before``, ``after`` or ``none``. Only ids that events carry
    themselves are passed on. Events with an id, and those that carry it as
    text, are not shuffled; of the others' neighbours only browser, time and
    id are.
    """
    micros = F.col("_at")
    sent_as_text = F.regexp_extract(param_string("ga_session_id"), r"^[0-9]{1,18}\z", 0)
    staged = raw.select(*staged_columns(), F.nullif(sent_as_text, F.lit("")).cast("long").alias("_text_id"), F.col("event_timestamp").alias("_at"))
    own, browser = F.col("ga_session_id"), F.col("user_pseudo_id")
    alone = own.isNotNull() | F.col("_text_id").isNotNull() | browser.isNull()
    method = F.when(own.isNotNull(), None).when(F.col("_text_id").isNotNull(), "text").otherwise("none")
    settled = staged.where(alone).select(
        *[F.coalesce(own, "_text_id").alias(c) if c == "ga_session_id" else F.col(c) for c in STAGED_COLUMNS],
        method.alias("id_method"),
    )
    lost = staged.where(~alone)
    known = staged.where(own.isNotNull() & browser.isNotNull()).select(browser.alias("browser"), micros.alias("at"), own.alias("id"))
    near = nearest_ids(known, lost.select(browser.alias("browser"), micros.alias("at")).distinct())
    near = near.withColumnRenamed("browser", "_browser").withColumnRenamed("at", "_asked_at")
    found = lost.join(near, (browser == F.col("_browser")) & (micros == F.col("_asked_at")))
    recovered = found.select(
        *[F.coalesce("earlier_id", "later_id").alias(c) if c == "ga_session_id" else F.col(c) for c in STAGED_COLUMNS],
        F.when(F.col("earlier_id").isNotNull(), "before").when(F.col("later_id").isNotNull(), "after").otherwise("none").alias("id_method"),
    )
    return settled.unionByName(recovered)
