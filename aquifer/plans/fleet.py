"""Derived frames of one landed folder, shared by the jobs.

Each property is a lazy plan; only the replay writes a table (its per-cycle progress), which
also cuts the lineage of everything built on published hours.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.config import LOCAL_ZONE
from aquifer.operators.polls import cut_readings, newest_spans, published_spans
from aquifer.operators.readings import cycle_hours, deduplicated_hours
from aquifer.operators.tariff import effective_tariff
from aquifer.plans.replay import ResumableReplay, replay_final_hours
from aquifer.session import ship_package, use_utc, work_root
from aquifer.sources.state import progress_scan
from aquifer.sources.tables import Landed


class Fleet:
    """The landed tables of ``folder`` and what the collector derives from them.

    With a ``replay_dir`` the replay keeps its progress there and only replays cycles after it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zone: str = LOCAL_ZONE,
        work_dir: str | None = None,
        replay_dir: str | None = None,
    ):
        use_utc(spark)
        ship_package(spark)
        self.spark = spark
        self.folder = folder
        self.zone = zone
        self.landed = Landed(spark, folder)
        self._work_dir = work_dir
        self._replay_dir = replay_dir

    @property
    def work_dir(self) -> str:
        if self._work_dir is None:
            self._work_dir = f"{work_root(self.spark)}/replay-{uuid.uuid4().hex}"
        return self._work_dir

    @cached_property
    def responses(self) -> DataFrame:
        return self.landed.usage_responses

    @cached_property
    def meters(self) -> DataFrame:
        return self.landed.meters

    @cached_property
    def progress(self) -> DataFrame:
        """Each meter's saved progress (``progress_scan``)."""
        return progress_scan(self.landed.state_files, self.meters)

    @cached_property
    def hours(self) -> DataFrame:
        """One reading per meter, cycle and hour, written once to the work folder and read back.

        For the audits that compare what different polls said of an hour. Published hours do not need it.
        """
        path = f"{self.work_dir}/cycle_hours"
        cycle_hours(self.responses, self.zone).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def deduplicated(self) -> DataFrame:
        """``hours`` with the count of responses claiming each hour (``deduplicated_hours``)."""
        return deduplicated_hours(self.responses, self.zone)

    @cached_property
    def effective(self) -> DataFrame:
        """The tariff each poll cycle prices with (``effective_tariff``), written once per job.

        One row per poll cycle; every priced output joins it, so it is computed a single time.
        """
        path = f"{self.work_dir}/effective_tariff"
        effective_tariff(self.landed.tariff_fetches, self.responses.select("cycle_id")).write.mode(
            "overwrite"
        ).parquet(path)
        return self.spark.read.parquet(path)

    def first_cycle(self) -> int:
        return self.responses.agg(F.min("cycle_id")).first()[0]

    def last_cycle(self) -> int:
        return self.responses.agg(F.max("cycle_id")).first()[0]

    @cached_property
    def advances(self) -> DataFrame:
        """Per meter and publishing cycle, the HWM before and after; persisted and resumable."""
        return ResumableReplay(self.spark, self._replay_dir or self.work_dir, self.zone).run(self.responses, self.progress)

    @cached_property
    def published(self) -> DataFrame:
        """Every published hour with its cycle, values and cost (``replay_final_hours``).

        Written once to the work folder: most reports read it, some of them several times, and it
        holds each hour once where the landed polls repeat it dozens of times.
        """
        path = f"{self.work_dir}/published"
        hours = replay_final_hours(self.responses, self.advances, self.effective, self.zone)
        hours.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(hours.schema).parquet(path)

    @cached_property
    def known(self) -> DataFrame:
        """The readings of published hours (``sent``) and the newest reading of every hour, written once.

        Both are cut from the landed lines together, so an hour is unfolded at most twice.
        """
        path = f"{self.work_dir}/known"
        sent = published_spans(self.advances).withColumn("sent", F.lit(True))
        newest = newest_spans(self.responses, self.zone).withColumn("sent", F.lit(False))
        hours = cut_readings(self.responses, sent.unionByName(newest), self.zone)
        hours.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(hours.schema).parquet(path)
