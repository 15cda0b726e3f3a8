"""Bulk jobs over all playbooks in the lake, both stored playbooks and those submitted with their files.

Each job takes its store root as ``output_dir``, which defaults to a scratch directory. Jobs that run entire playbooks
are incremental: a rerun on the same store processes only what has changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from playlake.functions.paths import (
    CLASSIFICATION,
    CLUSTERING,
    MODEL_TITLES,
    REGRESSION,
)
from playlake.operators.rows import get_latest_by_key
from playlake.plans.queries import SAMPLE_TOKEN
from playlake.plans.store import Store
from playlake.records.log import RECORD_ORDER
from playlake.session import scratch_folder
from playlake.sources.tables import read_table

# Record id column of the lake's study files.
ENTRY_ID = "entry_id"


def _create_study_store(spark: SparkSession, output_dir: str | None) -> Store:
    return Store(spark, output_dir or scratch_folder(spark), identifiers=[ENTRY_ID])
