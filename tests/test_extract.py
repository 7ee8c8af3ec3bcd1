"""Tests for JDBC extraction, using an in-memory Derby database in the test JVM."""

import json
from contextlib import closing

import pytest
from meterbook.cli import main
from meterbook.jobs.table_sizing import size_stored_tables
from meterbook.sources.remote import AccountConnectionConfig
from tests.tables import GIB, make_ticket_row, write_tables

JDBC_URL = "jdbc:derby:memory:usage_service"

SETUP_SQL = f"""
CREATE TABLE u.database_inventory (database_name VARCHAR(99), created_on DATE, dropped_on DATE);
CREATE TABLE u.table_inventory (table_id INT, table_catalog VARCHAR(99), table_schema VARCHAR(99),
    table_name VARCHAR(99), table_type VARCHAR(99), row_count BIGINT);
CREATE TABLE u.storage_usage (usage_date DATE, database_name VARCHAR(99) DEFAULT 'APP_DEV_X',
    average_database_bytes BIGINT DEFAULT {31 * GIB}, average_failsafe_bytes BIGINT DEFAULT 0,
    loaded_at TIMESTAMP DEFAULT '2024-02-02 00:00:00');
CREATE TABLE u.warehouse_metering (start_time TIMESTAMP,
    warehouse_name VARCHAR(99) DEFAULT 'APP_DEV_SPM_X', credits_used DECIMAL(20,9) DEFAULT 1.25,
    loaded_at TIMESTAMP DEFAULT '2024-02-02 00:00:00');
CREATE VIEW u.failing AS SELECT start_time, warehouse_name, loaded_at,
    1 / (credits_used - 1.25) AS credits_used FROM u.warehouse_metering;
INSERT INTO u.database_inventory VALUES ('APP_DEV_X', '2023-01-01', NULL);
INSERT INTO u.table_inventory VALUES (1, 'APP_DEV_X', 'PUBLIC', 'T', 'VIEW', {GIB});
INSERT INTO u.storage_usage (usage_date)
    VALUES '2023-12-31', '2024-01-01', '2024-01-16', '2024-01-31', '2024-02-01', '2024-02-02';
INSERT INTO u.warehouse_metering (start_time)
    VALUES '2023-12-31 23:59:59', '2024-01-01 00:00:00',
           '2024-01-31 23:59:59', '2024-02-01 00:00:00'
"""


@pytest.fixture(scope="module", autouse=True)
def service(spark):
    driver_manager = spark.sparkContext._jvm.java.sql.DriverManager
    with closing(driver_manager.getConnection(f"{JDBC_URL};create=true")) as connection:
        for statement in SETUP_SQL.split(";"):
            connection.createStatement().execute(statement)


def test_cli_builds_report_from_extract(spark, tmp_path):
    services_file = tmp_path / "services.json"
    services_file.write_text(
        json.dumps([{"account": "A", "url": JDBC_URL, "namespace": "u"}])
    )
    config = [("A", "e-r", None)]
    ticket_rows = [make_ticket_row(1, 1, 62)]
    input_dir = write_tables(
        tmp_path / "local", account_config=config, ticket_rows=ticket_rows
    )
    period_args = [
        "--run-date=2024-02-02",
        "--date-from=2023-12-31",
        "--date-to=2024-1-1",
    ]
    main(
        [
            "extract",
            *period_args,
            f"--services={services_file}",
            f"--output={tmp_path}/extract",
        ]
    )
    path_args = [
        f"--input={input_dir}",
        f"--extract={tmp_path}/extract",
        f"--ratios={tmp_path}/ratios",
    ]
    main(
        ["report", *period_args, *path_args, f"--output={tmp_path}", "--credit-price=2"]
    )
    _, row = (tmp_path / "cost_report.csv").read_text().split()
    assert row == "2024-02-02,A,X,DEV,APP_DEV_X,62.0,31.0,2.5,0.0,5.71"


def test_estimates_remote_table_size_via_jdbc_catalog(spark):
    catalog_class = (
        "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
    )
    spark.conf.set("spark.sql.catalog.service", catalog_class)
    spark.conf.set("spark.sql.catalog.service.url", JDBC_URL)
    size = size_stored_tables(
        spark, ["service.U.DATABASE_INVENTORY"], repeatable=False
    ).first()
    assert size.estimated_bytes == len('"APP_DEV_X","2023-01-01",\n')


def test_connection_config_repr_hides_credentials():
    # Dummy password, used only in this test.
    config = AccountConnectionConfig(
        "A", "jdbc:x:y;password=sesame", "u", options={"password": "sesame"}
    )
    assert "sesame" not in repr(config)
