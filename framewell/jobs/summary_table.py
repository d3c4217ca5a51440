"""A materialized table of clip summaries that can be refreshed incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewell.analytics.clips import summarize_clips
from framewell.functions.instants import utc_day
from framewell.functions.keys import RAW_PREFIX
from framewell.schema import CLIP_KEY, CLIP_SUMMARY
from framewell.sources.catalog import Catalog
from framewell.sources.keyed_table import KeyedTable
from framewell.sources.scratch import materialize


class SummaryTable:
    """The `clip_summary` table, stored alongside a catalog's detections."""

    def __init__(self, catalog: Catalog, raw_prefix: str = RAW_PREFIX) -> None:
        self._catalog = catalog
        self._raw_prefix = raw_prefix
        self._table = KeyedTable(
            catalog.location / "clip_summary", CLIP_SUMMARY, CLIP_KEY
        )

    def read(self) -> DataFrame:
        """Return one row per clip, as of the last build or refresh."""
        return self._table.read()

    def build(self) -> None:
        """Summarize every clip in the catalog and overwrite the table."""
        self._table.overwrite(summarize_clips(self._catalog.read(), self._raw_prefix))

    def refresh(self, changed_clip_days: DataFrame) -> None:
        """Recompute and upsert the summaries of clips whose clip-days were added or replaced.

        Counts and peaks can decrease, so each affected clip is reread in full. Only the date
        partitions covered by its stored date range or its new rows are scanned.
        """
        changed_keys = materialize(
            changed_clip_days.select(*CLIP_KEY, "date").distinct()
        )
        date_ranges = (
            self._table.read(keys=changed_keys)
            .select(utc_day("started_at"), utc_day("ended_at"))
            .union(changed_keys.select("date", "date"))
            .distinct()
            .collect()
        )
        dates = [
            day
            for day in self._catalog.dates()
            if any(start <= day <= end for start, end in date_ranges)
        ]
        detections = self._catalog.read().filter(F.col("date").isin(dates))
        affected = detections.join(changed_keys, list(CLIP_KEY), "left_semi")
        self._table.upsert(summarize_clips(affected, self._raw_prefix))
