from __future__ import annotations

import pytest

from spokehouse.plans.warehouse import Warehouse
from tests import support


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return support.start_spark(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    return support.create_data_folders(tmp_path_factory.mktemp("data"))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def without_broadcast(spark):
    with support.setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
