import pytest


@pytest.fixture(scope="session", autouse=True)
def library(spark):
    from shelfwatch.llm.shipping import ship_library

    ship_library(spark)
