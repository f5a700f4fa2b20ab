"""Schemas for the input tables and the text files exchanged between jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampNTZType()

# Partition columns for log tables: the date of a row's timestamp and, for some tables, its hour.
LOG_DATE = "log_date"
LOG_HOUR = "log_hour"


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


STORAGE_IDS = {"site_id": BIGINT, "storage_id": BIGINT, "storage_type_id": INT}

TABLE_SCHEMAS = {
    "log_inventory": columns(
        **STORAGE_IDS,
        date_time=TIME,
        last_updated=TIME,
        gross_volume=DOUBLE,
        net_volume=DOUBLE,
        ullage=DOUBLE,
        gross_water_volume=DOUBLE,
        water_level=DOUBLE,
        product_level=DOUBLE,
        temperature=DOUBLE,
    ),
    "site_master": columns(
        site_id=BIGINT,
        name=TEXT,
        export_site_id=BIGINT,
        group_id=BIGINT,
        enabled=INT,
        push_frequency=INT,
        time_zone_id=TEXT,
        time_zone_offset=INT,
    ),
    "storage_master": columns(
        **STORAGE_IDS, name=TEXT, product_name=TEXT, combined_name=TEXT
    ),
    "log_alarms": columns(
        alarm_id=BIGINT,
        site_id=BIGINT,
        code=INT,
        date_time=TIME,
        device=BIGINT,
        device_name=TEXT,
        is_active=INT,
        status=INT,
        last_updated=TIME,
    ),
    "const_alarm": columns(
        list_name=TEXT, code=INT, name=TEXT, category=INT, device=INT, alarm_type=INT
    ),
    "log_limit_status": columns(
        site_id=BIGINT,
        tank_id=BIGINT,
        last_updated=TIME,
        high_high_product_level_limit=DOUBLE,
        high_product_level_limit=DOUBLE,
        high_water_level_limit=DOUBLE,
        low_product_volume_limit=DOUBLE,
        low_low_product_volume_limit=DOUBLE,
        hhpll_status=INT,
        hpll_status=INT,
        hwll_status=INT,
        lpvl_status=INT,
        llpvl_status=INT,
    ),
    "product_levels": columns(
        store_name=TEXT, product_name=TEXT, warning_level=INT, manifold_rule=FLAG
    ),
    "level_file": columns(line_no=BIGINT, line=TEXT),
    "level_edits": columns(
        edit_id=BIGINT, posted_at=TIME, field_name=TEXT, field_value=TEXT
    ),
    "setup_export": columns(line_no=BIGINT, store_no=BIGINT, tank_no=BIGINT, line=TEXT),
    "limit_sheet": columns(line_no=BIGINT, line=TEXT),
    "published_docs": columns(doc_id=BIGINT, title=TEXT, published_at=TIME, html=TEXT),
}

DATED_READINGS_SCHEMA = StructType(
    [*TABLE_SCHEMAS["log_inventory"], StructField(LOG_DATE, DateType())]
)

# Shared by the snapshot file and the rows of published snapshot documents.
SNAPSHOT_SCHEMA = columns(
    **STORAGE_IDS,
    gross_volume=DOUBLE,
    ullage=DOUBLE,
    gross_water_volume=DOUBLE,
    last_updated=TIME,
    tank_name=TEXT,
    product_name=TEXT,
    store_name=TEXT,
)

THRESHOLDS_SCHEMA = columns(
    store_name=TEXT, **STORAGE_IDS, tank_name=TEXT, product_name=TEXT, warning_level=INT
)

SETUP_TABLE_SCHEMA = columns(
    site_id=BIGINT,
    storage_type_id=INT,
    storage_id=BIGINT,
    tank_name=TEXT,
    product_name=TEXT,
    store_name=TEXT,
    capacity=DOUBLE,
    diameter=DOUBLE,
    max_product=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    overfill=DOUBLE,
    delivery_limit=DOUBLE,
    water_level_limit=DOUBLE,
)
