import os
from pathlib import Path

import pytest

from docshred.session import build_session
from docshred.workspace import run_concurrently
from tests import odd_data


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[4]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory containing a small edge-case dataset."""
    return odd_data.write_data_folder(tmp_path_factory.mktemp("odd"), odd_data.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_data.write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def in_every_folder(spark, sample_dir, odd_dir, empty_dir):
    """Run a check on all three datasets concurrently, since single-threaded query planning dominates its runtime."""

    def run(check) -> None:
        def check_dataset(data_dir: str) -> None:
            try:
                check(data_dir)
            except Exception as error:
                error.add_note(f"in {data_dir}")
                raise

        run_concurrently(spark, check_dataset, [sample_dir, odd_dir, empty_dir])

    return run


@pytest.fixture(scope="session")
def odd_files(tmp_path_factory) -> str:
    """Directory containing the edge-case uploads from ``odd_dir`` as XML files."""
    return odd_data.write_xml_files(tmp_path_factory.mktemp("xml"), odd_data.uploads())
