"""Settings for running a job on input tables without changing them."""

import uuid

from placetally.settings import Settings
from placetally.sources.storage import Scratch
from placetally.sources.tables import Tables


def create_empty_workspace(tables: Tables, **overrides) -> Settings:
    """Return settings that point to new directories and a new database in scratch space."""
    root = Scratch(tables.spark).folder
    database = f"maps_data_{uuid.uuid4().hex[:12]}"
    return Settings.under(
        root, database=database, warehouse=f"{root}/warehouse", **overrides
    )


def create_workspace_with_history(tables: Tables) -> Settings:
    """Create a workspace that uses the input tables' categories and inherits their history and ledger."""
    return create_empty_workspace(
        tables,
        categories=tables.categories,
        inherited_history=(tables.path("raw_maps_data"),),
        inherited_ledger=(tables.path("processed_files"),),
    )
