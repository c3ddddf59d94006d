from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest

from tests.awkward import write_edge_case_dataset
from tests.support import sample_dataset_path
from wattledger import Warehouse, build_session
from wattledger.operators import joins, ranking, slices


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The test data is tiny, so the JVM's optimising compiler costs more time than it saves.
        "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1",
        "spark.sql.maxMetadataStringLength": "2000",
        # Results must not depend on the session time zone, so test with a fractional-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session(8, settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def started_cases():
    pool = ThreadPoolExecutor(5)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def with_other_cases(request, started_cases):
    """Run ``check(**params)`` concurrently for all selected cases of a parametrised test and wait for the current case.

    On small data, a single Spark job leaves most cores idle.
    """
    pool, futures = started_cases

    def run(check) -> None:
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        futures[request.node.nodeid].result()

    return run


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    dataset_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(dataset_dir)
    return str(dataset_dir)


@pytest.fixture(params=["awkward", "sf0.001", "sf0.01"])
def data_dir(request, awkward_dir) -> str:
    return (
        awkward_dir
        if request.param == "awkward"
        else sample_dataset_path(request.param)
    )


@pytest.fixture
def outages(data_dir) -> pd.DataFrame:
    """Load the outage readings sorted by generator and date, adding the date's ordinal as a ``day`` column."""
    pdf = pd.read_parquet(f"{data_dir}/outages.parquet").astype(
        {"period_date": "datetime64[ns]"}
    )
    return pdf.assign(day=pdf.period_date.map(pd.Timestamp.toordinal)).sort_values(
        ["generator_id", "day"]
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower size thresholds to exercise the code paths for lookups, groups and pages too large for a single task."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(ranking, "GROUP_ROW_LIMIT", 5)
    monkeypatch.setattr(slices, "TOP_K_LIMIT", 0)
    monkeypatch.setattr(ranking, "GROUP_TOP_K_LIMIT", 0)
