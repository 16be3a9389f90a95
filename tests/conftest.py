import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from obole.session import SPLIT_SETTING, build_session
from obole.sources.tables import SCHEMAS
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark configuration for one test, restoring it afterwards."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def four_splits_dir(tmp_path_factory, configure, monkeypatch) -> str:
    """A synthetic four-file snapshot: four input splits if split size is limited, otherwise one."""
    data_dir = made_up.write_tables(tmp_path_factory.mktemp("four_splits"))
    table_path = Path(data_dir, "contributions.parquet")
    table_path.unlink()
    table_path.mkdir()
    for part in range(4):
        contributions = [
            made_up.make_contribution(f"donor {part} {n}", "Aube") for n in range(10)
        ]
        arrow_table = made_up.make_arrow_table(SCHEMAS["contributions"], contributions)
        pq.write_table(arrow_table, table_path / f"{part}.parquet")
    max_file_size = max(file.stat().st_size for file in table_path.iterdir())
    monkeypatch.setattr("obole.session.SPLIT_BYTES", max_file_size)
    configure(SPLIT_SETTING, "128m")
    configure("spark.sql.files.minPartitionNum", 1)
    return data_dir
