import os
from pathlib import Path

import pytest

# Python workers import the library too; set before a session starts.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session", autouse=True)
def workers_find_the_library(spark):
    """Also for a session that another test has started."""
    spark.sparkContext.environment["PYTHONPATH"] = os.environ["PYTHONPATH"]
