import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ["bookmaker_quotes", "exchange_quotes", "exchange_ratings", "race_results",
          "model_scores", "model_specs", "captured_pages"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from furlong.session import OUTPUT_DIR_CONF, build_session
    session = build_session(shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="furlong-test-ckpt-"))
    session.conf.set(OUTPUT_DIR_CONF, tempfile.mkdtemp(prefix="furlong-test-out-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")
