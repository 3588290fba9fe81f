"""Shared fixtures: a local Spark session and the hand-written golden catalog."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    ckpt = tempfile.mkdtemp(prefix="lexora-ckpt-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("lexora-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setCheckpointDir(ckpt)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d


# Golden catalog: three owners, three schemas, five tables, seven columns, made up for the tests.
OWNERS = [(1, "Ada Park", "ada@example.com"), (2, "Ben Ruiz", "ben@example.com"), (3, "Cy Idle", "cy@example.com")]
SCHEMAS = [(1, "sales", "Customer orders and invoices"), (2, "user", "Identity data"), (3, "audit_user", None)]
TABLES = [
    (1, "users", "Registered user accounts", 2, 1),
    (2, "orders", "Purchases made by a customer", 1, 2),
    (3, "user_account", "Admin settings", 2, None),
    (4, "sessions", "Login history of each user", 3, 1),
    (5, "invoices", None, 1, 2),
]
COLUMNS = [
    (1, "user", "Login handle", 1),
    (2, "email", "Email of the user", 1),
    (3, "user_id", "The user who placed the order", 2),
    (4, "notes", "Free text from the user", 2),
    (5, "admin_user", "Account holder", 3),
    (6, "created_at", "Session start", 4),
    (7, "total", None, 5),
]


@pytest.fixture(scope="session")
def golden(spark):
    from lexora.sources.catalog import COLUMNS_SCHEMA, OWNERS_SCHEMA, SCHEMAS_SCHEMA, TABLES_SCHEMA, Catalog

    return Catalog(
        spark.createDataFrame([o + (None,) for o in OWNERS], OWNERS_SCHEMA),
        spark.createDataFrame([s + (None,) for s in SCHEMAS], SCHEMAS_SCHEMA),
        spark.createDataFrame([t + (None,) for t in TABLES], TABLES_SCHEMA),
        spark.createDataFrame([c + (None,) for c in COLUMNS], COLUMNS_SCHEMA),
    )


@pytest.fixture(scope="session")
def golden_index(golden):
    from lexora.plans.search import IndexedCatalog

    return IndexedCatalog.build(golden)
