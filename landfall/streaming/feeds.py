"""Registry of named streaming jobs that read from the tables in an input folder."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.documents import DEFAULT_HOME, home_scores
from landfall.operators.star import Dimensions
from landfall.sources.inputs import read_lookups, stream_input
from landfall.sources.tables import Warehouse
from landfall.streaming import arrivals, extracts, revisions
from landfall.streaming.sinks import StreamOptions


@dataclass(frozen=True)
class Feeds:
    """Starts streaming jobs on an input folder. Output tables and checkpoints are stored in the warehouse.

    With an ``interval`` a job keeps polling; without one it processes all available data and stops.
    """

    data_dir: str
    warehouse: Warehouse
    interval: str | None = None
    home: str = DEFAULT_HOME

    def clean(self) -> StreamingQuery:
        """Append clean arrivals to the fact table."""
        return arrivals.append_clean(
            self._stream("arrivals"), self.warehouse, self._options("clean")
        )

    def distinct(self) -> StreamingQuery:
        """Deduplicate clean arrivals and append them to the distinct fact table."""
        return arrivals.append_distinct(
            self._stream("arrivals"), self.warehouse, self._options("distinct")
        )

    def documents(self) -> StreamingQuery:
        """Append arrival documents to the document store."""
        lookups = read_lookups(self.warehouse.spark, self.data_dir)
        return arrivals.append_documents(
            self._stream("arrivals"),
            Dimensions.from_lookups(lookups),
            home_scores(lookups.happiness, self.home),
            self.warehouse.table(arrivals.STREAMED_DOCUMENTS),
            self._options("documents"),
        )

    def weekly(self) -> StreamingQuery:
        """Maintain the weekly traffic metrics."""
        raw_df = self._stream("arrivals")
        dimensions = Dimensions.from_lookups(
            read_lookups(self.warehouse.spark, self.data_dir)
        )
        return arrivals.track_weekly_traffic(
            raw_df, dimensions, self.warehouse, self._options("weekly")
        )

    def quality(self) -> StreamingQuery:
        """Maintain the feed's daily data quality metrics."""
        return arrivals.monitor_quality(
            self._stream("arrivals"), self.warehouse, self._options("quality")
        )

    def revisions(self) -> StreamingQuery:
        """Upsert the latest revision of each record."""
        return revisions.apply_revisions(
            self._stream("arrival_revisions"),
            self.warehouse,
            self._options("revisions"),
        )

    def open_stays(self) -> StreamingQuery:
        """Match open stays with the revisions that close them."""
        raw_df = self._stream("arrivals")
        revisions_df = self._stream("arrival_revisions")
        return revisions.close_open_stays(
            raw_df, revisions_df, self.warehouse, self._options("open_stays")
        )

    def extracts(self) -> StreamingQuery:
        """Load the daily extracts from the table of raw text lines."""
        return extracts.load_extracts(
            self._stream("arrival_lines"), self.warehouse, self._options("extracts")
        )

    def _stream(self, table_name: str) -> DataFrame:
        return stream_input(self.warehouse.spark, self.data_dir, table_name)

    def _options(self, job_name: str) -> StreamOptions:
        return StreamOptions.of(job_name, self.warehouse, self.interval)


JOBS: dict[str, Callable[[Feeds], StreamingQuery]] = {
    "clean": Feeds.clean,
    "distinct": Feeds.distinct,
    "documents": Feeds.documents,
    "weekly": Feeds.weekly,
    "quality": Feeds.quality,
    "revisions": Feeds.revisions,
    "open-stays": Feeds.open_stays,
    "extracts": Feeds.extracts,
}
