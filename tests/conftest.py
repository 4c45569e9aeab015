import os
import tempfile
import time

import pytest

from ferrite.session import build_session

# Python turns collected timestamps into local wall-clock time; read them as UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.driver.memory": "8g"}
    if not os.environ.get("SPARK_CHECKPOINT_DIR"):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="ferrite-tests-")
    else:
        extra["spark.checkpoint.dir"] = os.environ["SPARK_CHECKPOINT_DIR"]
    session = build_session(app_name="ferrite-tests", master="local[8]", shuffle_partitions=8, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
