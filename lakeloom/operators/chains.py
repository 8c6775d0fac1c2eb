"""Following references from row to row to where they end, over chains of any length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def follow_chains(rows: DataFrame, key: str, following: str, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Where the references of ``rows`` lead: ``key``, ``last``, ``links`` and ``outcome``, for each row that has one.

    A row leads to the one whose ``key`` is its ``following``. ``last`` is the last row reached after
    ``links`` steps. The ``outcome`` is ``complete`` if that row has no reference, ``missing`` if its reference
    is no row's key, and ``cycle`` if the chain returns to one of its rows, which leaves ``last`` and ``links``
    NULL. Keys are unique; rows with a NULL key are never reached.

    Every pass lets each row jump to where its target has got to, so the distance doubles and a chain of a
    million rows takes some twenty joins. While a chain with an end is left, a pass ends at least one; the
    first that ends none leaves only cycles. ``store`` writes an intermediate result and reads it back.
    """
    rows = rows.select(F.col(key).alias("id"), F.col(following).alias("next"))
    targets = rows.where("id is not null").select(F.col("id").alias("found"), F.col("next").alias("after"))
    outcome = F.when(F.col("found").isNull(), "missing").when(F.col("after").isNull(), "complete")
    reached = store(rows.where("next is not null").join(targets, F.col("next") == F.col("found"), "left").select(
        "id", F.coalesce("found", "id").alias("at"), F.col("found").isNotNull().cast("long").alias("links"), outcome.alias("outcome")))
    left, before = reached.where("outcome is null").count(), None
    while left and left != before:
        jumps = reached.select(F.col("id").alias("from"), F.col("at").alias("to"), F.col("links").alias("more"), F.col("outcome").alias("end"))
        going = reached.where("outcome is null").join(jumps, F.col("at") == F.col("from")).select(
            "id", F.col("to").alias("at"), (F.col("links") + F.col("more")).alias("links"), F.col("end").alias("outcome"))
        reached = store(reached.where("outcome is not null").unionByName(going))
        left, before = reached.where("outcome is null").count(), left
    ended = F.col("outcome").isNotNull()
    return reached.select(F.col("id").alias(key), F.when(ended, F.col("at")).alias("last"), F.when(ended, F.col("links")).alias("links"),
                          F.coalesce("outcome", F.lit("cycle")).alias("outcome"))
