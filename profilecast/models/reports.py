"""Model evaluation reports."""

import logging

from pyspark.sql import DataFrame

from profilecast.sources.storage import Folder

logger = logging.getLogger(__name__)


def write_report(folder: Folder, name: str, report_df: DataFrame) -> None:
    """Write a small report as JSON and log its rows."""
    saved_df = folder.replace(name, report_df, "json")
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "%s: %s", folder.path(name), [row.asDict() for row in saved_df.collect()]
        )
