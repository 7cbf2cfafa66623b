"""Declared schemas, schema validation and readers for the input tables."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Schema DDL per table. In order_images, the first three columns are CDC metadata and the other 73 are order data.
TABLE_DDL = {
    "members": """
        id STRING, title STRING, company STRING, company_sort STRING, company_record INT,
        full_address STRING, city STRING, state_province STRING, zip STRING, chapter STRING,
        last_updated TIMESTAMP_NTZ, updated_by STRING
    """,
    "member_attrs": """
        id STRING, bookstore INT
    """,
    "member_addresses": """
        id STRING, address_num BIGINT, purpose STRING, address_1 STRING, address_2 STRING, city STRING,
        state_province STRING, zip STRING, country STRING, full_address STRING, mail_code STRING,
        last_updated TIMESTAMP_NTZ
    """,
    "products": """
        product_major STRING, product_minor STRING
    """,
    "address_moves": """
        clientid STRING, addressid BIGINT, ncoa_mtype STRING, new_add1 STRING, new_add2 STRING,
        new_city STRING, new_state STRING, new_zip STRING, new_zip4 STRING, status INT,
        received_at TIMESTAMP_NTZ
    """,
    "order_images": """
        statement_id BIGINT, image STRING, changed_at TIMESTAMP_NTZ, order_number DOUBLE, org_code STRING,
        order_type_code STRING, stage STRING, source_system STRING, batch_num STRING, hold_code STRING,
        order_date TIMESTAMP_NTZ, bt_id STRING, st_id STRING, entered_date_time TIMESTAMP_NTZ,
        entered_by STRING, updated_date_time TIMESTAMP_NTZ, updated_by STRING, number_lines INT,
        full_name STRING, company STRING, address_1 STRING, address_2 STRING, city STRING,
        state_province STRING, zip STRING, country STRING, phone STRING, total_charges DECIMAL(19,4),
        total_payments DECIMAL(19,4), balance DECIMAL(19,4), line_total DECIMAL(19,4),
        line_taxable DECIMAL(19,4), freight_1 DECIMAL(19,4), handling_1 DECIMAL(19,4), tax_1 DECIMAL(19,4),
        line_pay DECIMAL(19,4), other_pay DECIMAL(19,4), ar_pay DECIMAL(19,4), tax_author_1 STRING,
        tax_rate_1 DECIMAL(19,4), tax_exempt STRING, terms_code STRING, scheduled_date TIMESTAMP_NTZ,
        source_code STRING, discount_rate DECIMAL(19,4), priority INT, hold_comment STRING,
        affect_inventory INT, hold_flag INT, customer_reference STRING, undiscounted_total DECIMAL(19,4),
        backorders INT, member_type STRING, pay_type STRING, pay_number STRING, credit_card_expires STRING,
        authorize STRING, credit_card_name STRING, bo_status INT, bo_release_date TIMESTAMP_NTZ,
        ship_method STRING, total_weight DECIMAL(19,4), cash_gl_acct STRING, line_pst_taxable DECIMAL(19,4),
        intent_to_edit STRING, prepaid_invoice_reference_num BIGINT, invoice_reference_num BIGINT,
        invoice_number BIGINT, auto_calc_freight INT, co_id STRING, co_member_type STRING, email STRING,
        fax STRING, last_first STRING, company_sort STRING, is_fr_order INT
    """,
    "stored_objects": """
        object_key STRING, bucket STRING, stored_at TIMESTAMP_NTZ, content BINARY
    """,
    "arrival_events": """
        event_id BIGINT, received_at TIMESTAMP_NTZ, payload STRING
    """,
    "source_files": """
        file_name STRING, source_year INT, source_month INT, published_at TIMESTAMP_NTZ, content BINARY
    """,
    "ingest_ledger": """
        job_id BIGINT, seq INT, run_id BIGINT, process STRING, file_name STRING, file_date DATE,
        dataset_id BIGINT, entity STRING, event STRING, event_ts TIMESTAMP_NTZ, detail STRING
    """,
    "symbol_quotes": """
        symbol STRING, trade_date DATE, quoted_at TIMESTAMP_NTZ, open_price DOUBLE, high_price DOUBLE,
        low_price DOUBLE, close_price DOUBLE, volume BIGINT, provider_error STRING
    """,
    "portfolio_symbols": """
        portfolio_id BIGINT, list_index INT, symbol STRING
    """,
    "events": """
        event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING
    """,
}

# Lossless casts, as (stored type, declared type) pairs.
_TYPE_WIDENINGS = {
    ("smallint", "int"),
    ("smallint", "bigint"),
    ("int", "bigint"),
    ("float", "double"),
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


@cache
def table_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_DDL[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def require_schema(df: DataFrame, name: str) -> None:
    """Validate ``df`` against the schema of table ``name``, raising ``SchemaMismatch`` with all mismatches."""
    actual_types = {column.lower(): data_type for column, data_type in df.dtypes}
    mismatches = []
    for field in table_schema(name):
        actual = actual_types.get(field.name, "missing")
        expected = field.dataType.simpleString()
        if actual != expected and (actual, expected) not in _TYPE_WIDENINGS:
            mismatches.append(f"{field.name} is {actual}, expected {expected}")
    if mismatches:
        raise SchemaMismatch(f"{name} does not fit its schema: {'; '.join(mismatches)}")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` as table ``name``.

    The stored schema is validated first, because Spark would read a missing column as all nulls.
    """
    df = spark.read.parquet(path)
    require_schema(df, name)
    return df.to(table_schema(name))


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return read_table(spark, table_path(data_dir, name), name)
