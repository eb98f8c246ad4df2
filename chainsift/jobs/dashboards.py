"""Export the feeds for the two summary dashboards from a verdict index."""

from functools import partial

from pyspark.sql import DataFrame

from chainsift.domain.dashboards import feeds
from chainsift.operators.unions import union_with_label
from chainsift.session import run_concurrently
from chainsift.sources.folders import Folder, materialize
from chainsift.sources.formats import JSON_LINES
from chainsift.sources.sinks import replace_table

# The index columns that the dashboards need for each address.
INDEX_COLUMNS = (
    "prediction",
    "supply",
    "tx_list",
    "num_transactions",
    "num_internal_transactions",
)


def write_feeds(index: DataFrame, folder: Folder) -> DataFrame:
    """Overwrite each JSON Lines feed in ``folder`` and return all rows labelled by ``dashboard``.

    All panels are computed from a single snapshot of the index to keep them consistent.
    """
    feed_dfs = feeds(materialize(index.select("address", *INDEX_COLUMNS)))
    write_tasks = [
        partial(replace_table, feed_dfs[name], folder / name, JSON_LINES)
        for name in feed_dfs
    ]
    return union_with_label(
        dict(zip(feed_dfs, run_concurrently(folder.spark, write_tasks))), "dashboard"
    )
