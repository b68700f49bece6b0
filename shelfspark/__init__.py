"""shelfspark: Spark jobs for exploring a game store's product catalog.

The catalog is one wide table of apps (22 columns, money in cents). The jobs
browse and look up records, derive release years and fit a yearly release
trend, segment items with k-means on price and review counts, index the
plotted cluster sample for drill-down, ingest raw CSV exports, and merge a
change feed of store observations into the catalog, in batch or as a stream.

Every job is a DataFrame plan: nothing but bounded results (cluster centres,
a handful of parameters) ever reaches the Spark driver.
"""

from shelfspark.schema import (
    CATALOG_COLUMNS,
    CATALOG_SCHEMA,
    DISPLAY_LABELS,
    FEATURES,
    UPDATE_FIELDS,
)

__all__ = [
    "CATALOG_COLUMNS",
    "CATALOG_SCHEMA",
    "DISPLAY_LABELS",
    "FEATURES",
    "UPDATE_FIELDS",
]
