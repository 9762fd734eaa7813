"""Daily totals and the current status of every meter, kept up to date as new cycles land.

A run reads only the responses of cycles that it has not seen. What it adds can be merged with what is
stored: hours of a day are summed, and of each status field the newest value counts. A meter's hours are
published in order of time, so its dial increase goes on from the last dial of the run before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifer.functions.timecols import local_date
from aquifer.operators.analytics import dial_steps
from aquifer.operators.health import STATUS_FIELDS, current_status, merged_updates, newest_updates, status_updates
from aquifer.operators.polls import published_readings, replayed_advances
from aquifer.operators.samples import batch_summary, cycle_balances, meter_cycles
from aquifer.operators.tariff import effective_tariff
from aquifer.plans.ledger import Ledger
from aquifer.plans.replay import price

FIELD_TYPES = {"hwm": "timestamp", "push_at": "timestamp", "dial": "double", "clean_rate": "decimal(12,6)",
               "waste_rate": "decimal(12,6)", "water_fixed": "decimal(12,4)", "waste_fixed": "decimal(12,4)", "balance": "double"}
STATE = {
    "totals": "meter string, day date, hours long, litres long, cost decimal(22,6), increase long, last_cycle_id long",
    "dials": "meter string, hour_start timestamp, total long",
    "status": "meter string, " + ", ".join(f"{c} struct<cycle_id: bigint, value: {FIELD_TYPES[c]}>" for c in STATUS_FIELDS),
}


def merged_totals(totals: DataFrame) -> DataFrame:
    """One row per meter and day out of the parts that several runs added."""
    return totals.groupBy("meter", "day").agg(
        F.sum("hours").alias("hours"),
        F.sum("litres").alias("litres"),
        F.sum("cost").cast("decimal(22,6)").alias("cost"),
        F.sum("increase").alias("increase"),
        F.max("last_cycle_id").alias("last_cycle_id"),
    )


class DailyTotals:
    """Totals per meter and local day in a state folder, with each meter's last dial and status."""

    def __init__(self, fleet, state_dir: str):
        self.fleet = fleet
        self.ledger = Ledger(fleet.spark, state_dir, STATE)

    def totals(self) -> DataFrame:
        """All totals up to the last completed run."""
        return merged_totals(self.ledger.changes("totals"))

    def status(self) -> DataFrame:
        """Each meter's ``current_status`` as of the last completed run."""
        return current_status(merged_updates(self.ledger.changes("status")), self.fleet.progress)

    def _dials(self) -> DataFrame:
        """The last published hour of each meter and its dial."""
        last = F.max_by(F.struct("hour_start", "total"), "hour_start").alias("d")
        return self.ledger.changes("dials").groupBy("meter").agg(last).select("meter", "d.hour_start", "d.total")

    def refresh(self) -> None:
        """Add every landed cycle after the last one stored; does nothing when there is none.

        A run that was stopped is repeated over the same cycles first.
        """
        while True:
            last = self.ledger.last()
            responses = self.fleet.responses
            if last is not None:
                responses = responses.where(F.col("cycle_id") > last)
            end = self.ledger.unfinished() or responses.agg(F.max("cycle_id")).first()[0]
            if end is None:
                return
            self.ledger.begin(end)
            self._add(responses.where(F.col("cycle_id") <= end), end)
            self.ledger.commit(end)

    def _add(self, responses: DataFrame, end: int) -> None:
        fleet, ledger = self.fleet, self.ledger
        dials = self._dials()
        reached = dials.select("meter", F.col("hour_start").alias("reached"))
        start = fleet.progress.select("meter", "hwm").join(reached, "meter", "full").select(
            "meter", F.coalesce("reached", "hwm").alias("hwm")
        )
        effective = ledger.write("effective", effective_tariff(fleet.landed.tariff_fetches, responses.select("cycle_id")), end)
        advances = replayed_advances(responses, start, fleet.zone)
        hours = ledger.write("hours", price(published_readings(responses, advances, fleet.zone), effective), end)

        before = dials.withColumn("cycle_id", F.lit(None).cast("long"))
        steps = dial_steps(hours.unionByName(before, allowMissingColumns=True), "cycle_id", "usage", "cost")
        added = steps.where("cycle_id is not null").groupBy("meter", local_date("hour_start", fleet.zone).alias("day")).agg(
            F.count(F.lit(1)).alias("hours"),
            F.sum("usage").alias("litres"),
            F.sum("cost").cast("decimal(22,6)").alias("cost"),
            F.coalesce(F.sum("increase"), F.lit(0)).cast("long").alias("increase"),
            F.max("cycle_id").alias("last_cycle_id"),
        )
        updates = newest_updates(
            status_updates(
                meter_cycles(responses), batch_summary(hours), effective, cycle_balances(fleet.landed.account_fetches), fleet.meters
            )
        )
        moved = hours.groupBy("meter").agg(F.max_by(F.struct("hour_start", "total"), "hour_start").alias("d"))
        moved = moved.select("meter", "d.hour_start", "d.total")
        if ledger.whole_due():
            added = merged_totals(ledger.changes("totals").drop("upto").unionByName(added))
            updates = merged_updates(ledger.changes("status").drop("upto").unionByName(updates))
            moved = moved.unionByName(dials.join(moved, "meter", "left_anti"))
        ledger.write("totals", added, end)
        ledger.write("status", updates, end)
        ledger.write("dials", moved, end)
