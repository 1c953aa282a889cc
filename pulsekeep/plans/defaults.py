"""Default dates and the store factory shared by the plans."""

from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from pulsekeep.runtime import new_work_folder
from pulsekeep.sources.store import Store

# Date range and end timestamp of the sample export. For any other dataset, pass the dates to the plan as
# keyword arguments; the CLI requires them.
FIRST_DATE = date(2026, 3, 23)
LAST_DATE = date(2026, 4, 1)
NOW = datetime(2026, 4, 2)
NEXT_REFRESH = NOW + timedelta(minutes=5)
REFRESH_CLOCKS = (
    NOW,
    NOW + timedelta(hours=12),
    NOW + timedelta(days=2),
    NEXT_REFRESH + timedelta(days=2),
)

# Train/test cutoff: models are trained on earlier data and evaluated on later data.
TRAINING_END = datetime(2026, 3, 30)

BATCH = "backlog"


def create_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared directory."""
    return Store(spark, new_work_folder(spark, "store"))
