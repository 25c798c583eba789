"""Run the models on the ``call_reports`` panel in a data directory, saving artifacts to a new scratch store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterbook.models import deposits, exits
from quarterbook.models import growth_regression as regression
from quarterbook.models import peer_groups as peers
from quarterbook.sources.store import create_scratch_store
from quarterbook.sources.tables import read_table

# Models are trained on reports up to this date and evaluated on later ones.
TRAINING_CUTOFF = date(2011, 7, 21)


def predict_bank_exit(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the bank's one-year exit probability and actual outcome for each report after the cutoff."""
    panel = read_table(spark, data_dir, "call_reports")
    store = create_scratch_store(spark)
    exits.train(panel, store, cutoff)
    return exits.score(panel, store, cutoff)


def forecast_deposits(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return next quarter's forecast and actual deposits for each report after the cutoff."""
    panel = read_table(spark, data_dir, "call_reports")
    store = create_scratch_store(spark)
    deposits.train(panel, store, cutoff)
    return deposits.forecast(panel, store, cutoff)


def peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the reports into six peer groups by balance sheet composition."""
    panel = read_table(spark, data_dir, "call_reports")
    store = create_scratch_store(spark)
    peers.train(panel, store)
    return peers.assign_peer_groups(panel, store)


def growth_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of ownership change, capital and size on deposit growth."""
    return regression.growth_regression(read_table(spark, data_dir, "call_reports"))
