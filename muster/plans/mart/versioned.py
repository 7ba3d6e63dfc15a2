"""Load and maintain type 2 slowly changing dimensions (SCD2) in the warehouse."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions.dates import HISTORY_START_DATE, OPEN_END_DATE
from muster.functions.hashing import surrogate_key_hash
from muster.operators.deliveries import build_delivery_calendar
from muster.operators.reshape import union_by_name
from muster.operators.versions import (
    merge_scd2,
    as_current_versions,
    build_scd2_history,
    with_change_hash,
)
from muster.run import Run
from muster.session import materialize
from muster.sources.tables import create_literal_df

# Maps each delivery (feed, date) to a checksum of its raw rows.
DeliveryChecksums = dict[tuple[str, date], str]

_PARTITION_COLUMNS = ("is_current", "valid_to")


class Deliveries(NamedTuple):
    """The snapshots to merge into a dimension, read from the input table ``source``.

    ``rows`` has one row per ``dt`` and key. ``arrivals`` holds the raw rows of the accepted deliveries:
    ``rows`` for other dates are ignored, and a delivery with no ``rows`` closes every current version.
    Deliveries on the ``rejected`` dates are excluded, even if they were merged previously.
    """

    source: str
    rows: DataFrame
    arrivals: DataFrame
    rejected: Collection[date] = ()


def _checksums_to_metadata(checksums: DeliveryChecksums) -> dict[str, Any]:
    return {
        "deliveries": [
            [feed, day.isoformat(), checksum]
            for (feed, day), checksum in sorted(checksums.items())
        ]
    }


def _build_audit_columns(run: Run) -> dict[str, Column]:
    return {"batch_id": F.lit(run.batch_id), "updated_at": run.load_time}


@dataclass(frozen=True)
class Scd2Dimension:
    """An SCD2 dimension table. If its key includes a ``feed`` column, each feed is delivered separately.

    The table is partitioned by ``is_current`` and ``valid_to``. A merge reads and rewrites the current
    versions and appends the ones it closes, so its cost doesn't grow with the history. The ``overwritten``
    columns are type 1: changing them creates no new version. ``clustered_by`` is passed to `merge_scd2`.
    """

    table: str
    key: tuple[str, ...]
    surrogate_key: str
    overwritten: tuple[str, ...] = ()
    clustered_by: tuple[str, ...] = ()

    def hashed(self, df: DataFrame) -> DataFrame:
        """Add a ``change_hash`` of the tracked columns and drop ``load_seq``."""
        return with_change_hash(
            df.drop("load_seq"), [*self.key, *self.overwritten, "dt"]
        )

    def merge_snapshot(
        self, run: Run, snapshot_df: DataFrame, metadata: dict | None = None, **options
    ) -> DataFrame:
        """Merge a full snapshot as of the run's data date and return the whole dimension."""
        last_merge_date = run.warehouse.notes(self.table).get("merged_on")
        if last_merge_date and last_merge_date > run.data_date.isoformat():
            raise ValueError(
                f"{self.table} is already at {last_merge_date}; it can't go back to {run.data_date}."
            )
        valid_from = F.lit(run.data_date if last_merge_date else HISTORY_START_DATE)
        metadata = {**(metadata or {}), "merged_on": run.data_date.isoformat()}
        return self._merge(
            run,
            self.hashed(snapshot_df),
            run.data_date,
            valid_from,
            notes=metadata,
            **options,
        )

    def merge_deliveries(
        self, run: Run, deliveries: Deliveries, in_one_pass: bool = False
    ) -> DataFrame:
        """Merge deliveries incrementally and return the whole dimension.

        The table metadata stores a checksum of each merged delivery, so unchanged deliveries are skipped and
        an interrupted load can resume. New deliveries are merged one at a time, oldest first; ``in_one_pass``
        gives the same result in a single pass. If a delivery is late, corrected or rejected, the history is
        rolled back to the preceding delivery and rebuilt from there. The input need not include older deliveries.
        """
        merged, incoming = self._ledger(run), self._checksums(deliveries.arrivals)
        expected = {
            delivery: checksum
            for delivery, checksum in merged.items()
            if delivery[1] not in deliveries.rejected
        }
        expected |= incoming
        changed = sorted(
            delivery
            for delivery in merged | expected
            if merged.get(delivery) != expected.get(delivery)
        )
        hashed_df = self.hashed(deliveries.rows)
        provenance = run.provenance(deliveries.source)
        if not changed:
            empty_df = self._opened(
                run, hashed_df.drop("dt").limit(0), F.lit(HISTORY_START_DATE)
            )
            return run.warehouse.append(
                self.table,
                empty_df,
                partition_by=_PARTITION_COLUMNS,
                notes=_checksums_to_metadata(merged) | provenance,
            )
        watermarks = dict(sorted(merged))
        if in_one_pass or any(
            day <= watermarks.get(feed, date.min) for feed, day in changed
        ):
            start_date = min(day for _, day in changed)
            versions_df = self._replayed(run, hashed_df, expected, incoming, start_date)
            end_dates = {
                OPEN_END_DATE,
                *[day - timedelta(days=1) for _, day in merged if day >= start_date],
            }
            replaced_partitions = [{"valid_to": end_date} for end_date in end_dates]
            metadata = _checksums_to_metadata(expected) | provenance
            return run.warehouse.append(
                self.table,
                versions_df,
                replaced_partitions,
                partition_by=_PARTITION_COLUMNS,
                notes=metadata,
            )

        pending_by_day = defaultdict(list)
        for feed, day in changed:
            pending_by_day[day].append(feed)
        if len(pending_by_day) > 1:
            hashed_df = materialize(
                hashed_df.filter(F.col("dt").isin(list(pending_by_day))),
                partition_by=["dt"],
            )
        for day, feeds in sorted(pending_by_day.items()):
            is_initial_load = self._feed.isin(
                sorted(set(feeds) - {feed for feed, _ in merged})
            )
            merged |= {(feed, day): incoming[feed, day] for feed in feeds}
            dimension_df = self._merge(
                run,
                hashed_df.filter((F.col("dt") == day) & self._feed.isin(feeds)).drop(
                    "dt"
                ),
                day,
                valid_from=F.when(is_initial_load, HISTORY_START_DATE).otherwise(day),
                covered=self._feed.isin(feeds),
                notes=_checksums_to_metadata(merged)
                | (provenance if day == max(pending_by_day) else {}),
            )
        return dimension_df

    def unchanged_days(self, run: Run, raw_df: DataFrame) -> list[date]:
        """Return the delivery dates already merged with a matching checksum. For single-feed dimensions only."""
        merged = self._ledger(run)
        return (
            [day for (_, day), _ in merged.items() & self._checksums(raw_df).items()]
            if merged
            else []
        )

    @property
    def _feed(self) -> Column:
        return F.col("feed") if "feed" in self.key else F.lit(self.table)

    def _ledger(self, run: Run) -> DeliveryChecksums:
        entries = run.warehouse.notes(self.table).get("deliveries", [])
        return {
            (feed, date.fromisoformat(day)): checksum for feed, day, checksum in entries
        }

    def _checksums(self, raw_df: DataFrame) -> DeliveryChecksums:
        # xxhash64 ignores nulls, so also hash a null indicator for each column.
        row_hash = F.expr(
            f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in raw_df.columns)})"
        )
        checksums_df = raw_df.groupBy(self._feed, "dt").agg(
            F.sum(row_hash.cast("decimal(38,0)"))
        )
        return {
            (feed, day): str(checksum) for feed, day, checksum in checksums_df.collect()
        }

    def _replayed(
        self,
        run: Run,
        hashed_df: DataFrame,
        expected: DeliveryChecksums,
        incoming: DeliveryChecksums,
        start_date: date,
    ) -> DataFrame:
        """Rebuild the versions that are valid on or after the day before ``start_date``."""
        group_columns = ["feed"] if "feed" in self.key else []
        calendar_df = build_delivery_calendar(
            create_literal_df(run.spark, expected, {"feed": "string", "dt": "date"}),
            group_columns,
        )
        hashed_df = hashed_df.filter(F.col("dt") >= start_date)
        audit_columns = {"inserted_at": run.load_time, **_build_audit_columns(run)}
        if not run.warehouse.has(self.table):
            return self._keyed(
                build_scd2_history(hashed_df, calendar_df, self.key)
            ).withColumns(audit_columns)

        # Reconstruct from the stored history each feed's last delivery before start_date, and later ones missing from the input.
        stored_df = run.warehouse.read(self.table).filter(
            F.col("valid_to") >= start_date - timedelta(days=1)
        )
        baseline_dates = dict(
            sorted(delivery for delivery in expected if delivery[1] < start_date)
        )
        missing = [
            *baseline_dates.items(),
            *[
                delivery
                for delivery in expected.keys() - incoming.keys()
                if delivery[1] >= start_date
            ],
        ]
        missing_keys = F.lit([f"{feed} {day}" for feed, day in missing]).cast(
            "array<string>"
        )
        reconstructed_df = (
            stored_df.withColumn(
                "dt",
                F.explode(
                    F.lit(sorted({day for _, day in missing})).cast("array<date>")
                ),
            )
            .filter(F.col("dt").between(F.col("valid_from"), F.col("valid_to")))
            .filter(F.array_contains(missing_keys, F.concat_ws(" ", self._feed, "dt")))
            .select(
                *hashed_df.columns,
                F.when(F.col("dt") < start_date, F.col("valid_from")).alias(
                    "valid_from"
                ),
            )
        )
        versions_df = self._keyed(
            build_scd2_history(
                union_by_name([hashed_df, reconstructed_df]), calendar_df, self.key
            )
        )
        previous_df = stored_df.select(
            self.surrogate_key,
            "change_hash",
            F.struct("valid_to", *audit_columns).alias("before"),
        )
        keep_previous = dict.fromkeys(
            audit_columns, F.col("before.valid_to") == F.col("valid_to")
        )
        keep_previous["inserted_at"] = F.col("before").isNotNull()
        audit_updates = {
            name: F.when(keep_previous[name], F.col("before")[name]).otherwise(value)
            for name, value in audit_columns.items()
        }
        joined_df = versions_df.join(
            previous_df, [self.surrogate_key, "change_hash"], "left"
        )
        return joined_df.withColumns(audit_updates).select(*stored_df.columns)

    def _keyed(self, versions_df: DataFrame) -> DataFrame:
        return versions_df.withColumn(
            self.surrogate_key, surrogate_key_hash([*self.key, "valid_from"])
        )

    def _opened(self, run: Run, hashed_df: DataFrame, valid_from: Column) -> DataFrame:
        return self._keyed(as_current_versions(hashed_df, valid_from)).withColumns(
            {"inserted_at": run.load_time, **_build_audit_columns(run)}
        )

    def _merge(
        self,
        run: Run,
        hashed_df: DataFrame,
        day: date,
        valid_from: Column,
        covered: Column | None = None,
        **options,
    ) -> DataFrame:
        versions_df = self._opened(run, hashed_df, valid_from)
        if run.warehouse.has(self.table):
            current_df = run.warehouse.read(self.table).filter("is_current")
            is_current = F.col("is_current")
            audit_updates = {
                name: F.when(is_current, F.col(name)).otherwise(value)
                for name, value in _build_audit_columns(run).items()
            }
            versions_df = merge_scd2(
                current_df,
                versions_df,
                self.key,
                day,
                covered,
                self.overwritten,
                self.clustered_by,
            ).withColumns(audit_updates)
        return run.warehouse.append(
            self.table,
            versions_df,
            [{"is_current": True}],
            partition_by=_PARTITION_COLUMNS,
            **options,
        )
