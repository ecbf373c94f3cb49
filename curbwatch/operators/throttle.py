"""Rate limiting: emit each key's first event, then the first one after a cooldown, and so on.

Each decision depends on the previous one, so it cannot be expressed as a window function. To avoid
processing all of a key's events in one task, throttling runs in two stages. Time is split into
cooldown-length periods, and each period into the same bands. An emitted event is either the first
in its band and period, or follows an emitted event in the same band one period earlier. Each band
can therefore independently prune events that could never be emitted, leaving only a few candidates
from a burst for the final per-key aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
)

from curbwatch.functions.clock import floor_div
from curbwatch.session import task_slots


def throttle(
    events: DataFrame,
    keys: Sequence[str],
    cooldown: int,
    last_emitted: DataFrame | None = None,
) -> DataFrame:
    """Return each emitted ``instant`` and the number of later events ``suppressed`` until the next.

    ``instant`` is an integer column in the same unit as ``cooldown``. To resume from an earlier
    result, pass its last row per key as ``last_emitted``; those rows are returned with ``is_new`` false.
    """
    counts = (
        events.groupBy(*keys, "instant")
        .count()
        .withColumns({"suppressed": lit(0).cast("long"), "is_new": lit(True)})
    )
    if last_emitted is not None:
        previous_state = last_emitted.withColumns(
            {"count": lit(0), "is_new": lit(False)}
        )
        counts = counts.unionByName(previous_state)
    instant = col("instant")
    band = floor_div(
        pmod(instant, lit(cooldown)), cooldown // task_slots(events.sparkSession) + 1
    )
    candidates = _throttle_within_bands(
        counts, keys, cooldown, band, period=floor_div(instant, cooldown)
    )
    return _throttle_within_bands(
        candidates, keys, cooldown, band=lit(0), period=lit(0)
    ).drop("count")


def _throttle_within_bands(
    df: DataFrame, keys: Sequence[str], cooldown: int, band: Column, period: Column
) -> DataFrame:
    """Per key and band, keep each period's first row and the first at least ``cooldown`` after a kept row.

    Dropped rows are added to the ``suppressed`` count of the preceding kept row.
    """

    def build_state(completed: Column, last: Column, expiries: Column) -> Column:
        """Build the accumulator: earlier kept rows, the last kept row and pending cooldown expiries."""
        pending_expiries = F.filter(expiries, lambda instant: instant > last["instant"])
        expiries = array_append(pending_expiries, last["instant"] + cooldown)
        return struct(
            completed.alias("done"), last.alias("last"), expiries.alias("due")
        )

    def get_kept_rows(acc: Column) -> Column:
        return array_append(acc["done"], acc["last"])

    def merge_row(acc: Column, row: Column) -> Column:
        last = acc["last"]
        is_suppressed = (row["period"] == last["period"]) & (
            row["instant"] < acc["due"][0]
        )
        later_count = when(row["instant"] > last["instant"], row["count"]).otherwise(0)
        suppressed_count = last["suppressed"] + row["suppressed"] + later_count
        updated_acc = acc.withField("last.suppressed", suppressed_count)
        return when(is_suppressed, updated_acc).otherwise(
            build_state(get_kept_rows(acc), row, acc["due"])
        )

    row = struct("is_new", "instant", "count", "suppressed", period.alias("period"))
    block = col("block")
    initial_state = build_state(
        F.slice(block, 1, 0), block[0], array().cast("array<bigint>")
    )
    return (
        df.groupBy(*keys, band.alias("band"))
        .agg(sort_array(collect_list(row)).alias("block"))
        .select(
            *keys,
            inline(
                aggregate(
                    F.slice(block, 2, size(block)),
                    initial_state,
                    merge_row,
                    get_kept_rows,
                )
            )
        )
        .select(*keys, "instant", "count", "is_new", "suppressed")
    )
