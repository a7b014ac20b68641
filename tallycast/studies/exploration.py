"""Exploratory data analysis for any table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallycast.operators.correlation import pairwise_correlations
from tallycast.operators.profiling import (
    column_distributions,
    column_histograms,
    preview,
    quality_report,
    value_counts,
)
from tallycast.operators.roles import FeatureRoles
from tallycast.plans.execution import run_concurrently
from tallycast.sources.storage import RunFolder


def explore_table(df: DataFrame, run: RunFolder, keys: Sequence[str] = ()) -> DataFrame:
    """Return the table's `quality_report`. Column roles are inferred from the schema; only `keys` must be specified.

    Also writes `shape.json` and the tables `preview`, `numeric_summary`, `histograms`,
    `category_frequencies` and `correlations` to the run folder.
    """
    roles = FeatureRoles.of(df, exclude=keys)
    numeric_summary, *_ = run_concurrently(
        df.sparkSession,
        lambda: (run / "numeric_summary").write_frame(
            column_distributions(df, roles.numeric).summary()
        ),
        lambda: run.write_frames(histograms=column_histograms(df, roles.numeric)),
        lambda: run.write_frames(
            preview=preview(df, keys),
            category_frequencies=value_counts(df, roles.categorical),
            correlations=pairwise_correlations(df, roles.numeric),
        ),
        lambda: run.report(
            "shape", n_rows=df.count(), n_columns=len(df.columns), types=dict(df.dtypes)
        ),
    )
    return quality_report(df, keys, numeric_summary)
