"""Storage locations and shared job settings."""

from dataclasses import dataclass

from placetally.categories import TOP_RATED, Categories, standard_categories

# Default paths relative to the root directory.
_DEFAULT_PATHS = {
    "landing": "landing",
    "history": "processed/maps_data.parquet",
    "ledger": "processed_files",
    "rejects": "rejects",
    "serving": "serving",
    "state": "state",
}


@dataclass(frozen=True)
class Settings:
    """Locations and names shared by the jobs. Paths may be on any file system that the cluster can reach.

    Attributes:
        landing: Directory of JSON snapshots, with one subdirectory per collector.
        history: Parquet directory to which loads are appended.
        ledger: Parquet directory with the names of processed files.
        rejects: Parquet directory with the rejection reasons for skipped files, cities and responses.
        serving: Directory that the dashboard reads. The export is in its ``dashboard_metrics`` subdirectory.
        state: Directory for streaming checkpoints and incrementally maintained tables.
        pattern: Restricts the loader to file names with this pattern's prefix.
        single_collector: Whether snapshots are directly in the landing directory, without a collector subdirectory.
        database: Database containing the history and metrics tables.
        table: Name of the history table.
        warehouse: Location for the database if it has to be created; defaults to the catalog's default location.
        threshold: Minimum rating that counts as top-rated in the metrics.
        categories: Categories to query for each city; defaults to the standard categories at ``threshold``.
        inherited_history: Older, read-only history files that are read along with ``history``.
        inherited_ledger: Older, read-only ledger files that are read along with ``ledger``.
    """

    landing: str
    history: str
    ledger: str
    rejects: str
    serving: str
    state: str
    pattern: str = ""
    single_collector: bool = False
    database: str = "maps_data"
    table: str = "raw_maps_data"
    warehouse: str | None = None
    threshold: float = TOP_RATED
    categories: Categories = ()
    inherited_history: tuple[str, ...] = ()
    inherited_ledger: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        missing = [
            name
            for name in (*_DEFAULT_PATHS, "database", "table")
            if not getattr(self, name)
        ]
        if missing:
            raise ValueError(f"missing settings: {', '.join(missing)}")
        if not self.categories:
            object.__setattr__(self, "categories", standard_categories(self.threshold))

    @classmethod
    def under(cls, root: str, **overrides) -> "Settings":
        """Build settings with default paths under ``root``, applying any keyword overrides."""
        if not root:
            raise ValueError("missing settings: root")
        defaults = {
            name: f"{root.rstrip('/')}/{subdir}"
            for name, subdir in _DEFAULT_PATHS.items()
        }
        return cls(**(defaults | overrides))
