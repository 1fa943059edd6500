"""Feature job: build the master table from the stored cleaned tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from churnloom.operators.cleaning import with_tenure
from churnloom.operators.master import master_accounts
from churnloom.operators.rollups import (
    aggregate_usage_by_subscription,
    aggregate_tickets,
)
from churnloom.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

FEATURE_INPUTS = (
    "account_churn_status",
    "subscriptions_clean",
    "feature_usage_clean",
    "support_tickets_clean",
)


def run_features(
    cleaned_folder: OutputFolder, output: OutputFolder, as_of: date
) -> DataFrame:
    """Write the master table and return it read back from storage.

    Tenure is recomputed from the stored dates, so ``as_of`` can change without rerunning the cleaning job.
    """
    status_df, subscriptions_df, usage_df, tickets_df = map(
        cleaned_folder.read, FEATURE_INPUTS
    )
    df = master_accounts(
        status_df,
        with_tenure(subscriptions_df, as_of),
        aggregate_usage_by_subscription(usage_df),
        aggregate_tickets(tickets_df),
    )
    master_df = output.write("master_accounts", df)
    log.info(
        "Master table: %d rows, %d columns",
        output.row_count("master_accounts"),
        len(master_df.columns),
    )
    return master_df
