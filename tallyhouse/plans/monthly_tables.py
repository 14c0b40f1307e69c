"""Published tables partitioned by month, with support for upserting restated invoices."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, year_month
from tallyhouse.operators.joins import lookup, sparse_lookup
from tallyhouse.sources.published import DraftVersion, Version
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class MonthlyTable:
    """A table partitioned by month on the date column `day`. Each partition is a published part, e.g. `name/2010-03`."""

    name: str
    day: str = "invoice_date"
    sort_by: tuple[str, ...] = ()
    rebalanced: bool = True

    def months(self, version: Version) -> list[str]:
        """List the months that have a partition in `version`."""
        return sorted(
            part.removeprefix(f"{self.name}/")
            for part in version.parts
            if part.startswith(f"{self.name}/")
        )

    def months_of(self, df: DataFrame) -> list[str]:
        """List the monthly partitions that the rows of `df` belong to."""
        month_starts = df.select(month_start(self.day).alias("month_start")).distinct()
        return sorted(
            month
            for (month,) in month_starts.select(year_month("month_start")).collect()
        )

    def read(self, version: Version, months: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given months, pruning all other partitions."""
        parts = [
            f"{self.name}/{month}"
            for month in (self.months(version) if months is None else months)
        ]
        if existing_parts := [part for part in parts if part in version.parts]:
            return version.read(*existing_parts)
        return version.spark.createDataFrame(
            [], version.notes[f"{self.name} schema"]
        ).limit(0)

    def put(
        self, draft: DraftVersion, df: DataFrame, overwrite_months: Iterable[str] = ()
    ) -> list[str]:
        """Drop the partitions in `overwrite_months`, write `df`, and return the months written.

        Rebalancing writes a small partition as a single file and splits a large one across as many tasks as needed.
        Without it there is no shuffle, and each task writes one file per month in its input.
        """
        draft.drop(*[f"{self.name}/{month}" for month in overwrite_months])
        draft.notes[f"{self.name} schema"] = df.schema.toNullable().toDDL()
        with_period = df.withColumn("period", year_month(self.day))
        if self.rebalanced:
            with_period = with_period.hint("rebalance", "period")
        return draft.put_each(
            self.name,
            with_period.sortWithinPartitions("period", *self.sort_by),
            "period",
        )


def _is_superseded() -> Column:
    """Return a predicate matching stored lines that are superseded by their invoice's `new_revision` in the feed."""
    is_older = F.col("message_id").isNull() | (
        F.col("revision") < F.col("new_revision")
    )
    return F.col("new_revision").isNotNull() & is_older


@dataclass(frozen=True)
class InvoiceLinesTable(MonthlyTable):
    """Invoice lines with their source `revision` and `message_id`, which are 0 and null for the initial load.

    A restatement can change an invoice's date, so its existing lines may be in any partition. A sorted index of
    each month's invoices is published with the lines, so a merge scans only the partitions that contain them.
    """

    invoice: str = "invoice_no"

    @property
    def index(self) -> MonthlyTable:
        return MonthlyTable(f"{self.name}_index", "month_start", (self.invoice,))

    def start(self, draft: DraftVersion, lines: DataFrame) -> list[str]:
        """Write the initial load and return the months written."""
        lineage_cols = {"revision": F.lit(0), "message_id": F.lit(None).cast("long")}
        return self._put_indexed(draft, lines.withColumns(lineage_cols))

    def _put_indexed(
        self,
        draft: DraftVersion,
        lines: DataFrame,
        overwrite_months: Iterable[str] = (),
    ) -> list[str]:
        months = self.put(draft, lines, overwrite_months)
        invoices = (
            self.read(draft, months)
            .select(self.invoice, month_start(self.day).alias("month_start"))
            .distinct()
        )
        self.index.put(draft, invoices, overwrite_months)
        return months

    def _months_holding(self, version: Version, invoices: DataFrame) -> list[str]:
        min_invoice, max_invoice = invoices.agg(
            F.min(self.invoice), F.max(self.invoice)
        ).first()
        in_range = self.index.read(version).filter(
            F.col(self.invoice).between(min_invoice, max_invoice)
        )
        return self.index.months_of(in_range.join(invoices, self.invoice, "semi"))

    def merge(
        self, draft: DraftVersion, messages: DataFrame
    ) -> tuple[list[str], DataFrame]:
        """Upsert the latest revision of each invoice in `messages`.

        Returns the rewritten months and the deleted or inserted lines. Messages may replay or continue earlier
        batches: duplicate messages and stale revisions are ignored, and additional lines for the stored revision
        are appended.
        """
        join_keys = [self.invoice]
        columns = self.read(draft, []).columns
        revisions = materialize(
            messages.groupBy(*join_keys).agg(F.max("revision").alias("new_revision"))
        )
        candidate_lines = self.read(draft, self._months_holding(draft, revisions))
        matched_lines = materialize(
            sparse_lookup(candidate_lines, revisions, join_keys, "inner")
        )

        current_lines = matched_lines.filter(~_is_superseded())
        stale_feed_keys = (
            current_lines.filter(F.col("revision") > F.col("new_revision"))
            .select(*join_keys)
            .distinct()
        )
        valid_revisions = materialize(
            revisions.join(stale_feed_keys, join_keys, "anti").toDF(
                self.invoice, "revision"
            )
        )
        incoming_lines = lookup(
            messages.select(*columns), valid_revisions, valid_revisions.columns, "semi"
        ).distinct()
        new_lines = materialize(
            incoming_lines.join(current_lines, "message_id", "anti").select(*columns)
        )

        changed_lines = (
            matched_lines.filter(_is_superseded()).select(*columns).union(new_lines)
        )
        if months := self.months_of(changed_lines):
            unchanged_lines = sparse_lookup(
                self.read(draft, months), revisions, join_keys
            ).filter(~_is_superseded())
            self._put_indexed(
                draft, unchanged_lines.select(*columns).union(new_lines), months
            )
        return months, changed_lines
