import os
from pathlib import Path

import duckdb
import pytest

from stratum.session import build_session

TABLES = ["trade_book", "stock_quotes", "fx_quotes", "desk_targets", "product_feed", "employee_payloads",
          "phone_orders", "hotel_bookings", "hotel_guests", "query_history", "warehouse_load", "task_history", "network_log",
          "json_documents", "customer", "orders", "lineitem", "nation", "region", "part", "supplier"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("stratum-tests", {"spark.master": "local[*]", "spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g", "spark.ui.enabled": "false"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con
