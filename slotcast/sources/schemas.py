"""Explicit schemas for the input tables, since types cannot be inferred for all-null template columns."""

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


def _schema(**columns: type[DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in columns.items()]
    )


VOLUME_HISTORY = _schema(
    work_date=DateType,
    post_id=StringType,
    biz_type=StringType,
    periods=IntegerType,
    amount=LongType,
)
WORK_CALENDAR = _schema(orig_dt=DateType, wkd_typ_cd=StringType)
SLOT_TEMPLATE = _schema(
    work_date=DateType, post_id=StringType, periods=IntegerType, amount=LongType
)
DAY_TEMPLATE = _schema(work_date=DateType, post_id=StringType, amount=LongType)
SLOT_PREDICTIONS = _schema(
    work_date=DateType, post_id=StringType, periods=IntegerType, amount=DoubleType
)
RAW_PREDICTIONS = StructType([StructField("run_id", LongType()), *SLOT_PREDICTIONS])
VOLUME_UPDATES = _schema(
    update_id=LongType,
    received_at=TimestampNTZType,
    work_date=DateType,
    post_id=StringType,
    biz_type=StringType,
    periods=IntegerType,
    amount=LongType,
    withdrawn=BooleanType,
)
VOLUME_VERSIONS = _schema(
    work_date=DateType,
    post_id=StringType,
    biz_type=StringType,
    periods=IntegerType,
    version_no=IntegerType,
    update_id=LongType,
    amount=LongType,
    valid_from=TimestampNTZType,
    valid_to=TimestampNTZType,
)
VOLUME_LINES = _schema(file_name=StringType, line_no=LongType, line_text=StringType)
NETWORK_WEIGHTS = _schema(
    layer_no=IntegerType, unit_no=IntegerType, input_no=IntegerType, weight=DoubleType
)

TABLES = {
    "volume_history": VOLUME_HISTORY,
    "work_calendar": WORK_CALENDAR,
    "slot_template": SLOT_TEMPLATE,
    "day_template": DAY_TEMPLATE,
    "raw_predictions": RAW_PREDICTIONS,
    "volume_updates": VOLUME_UPDATES,
    "volume_lines": VOLUME_LINES,
    "network_weights": NETWORK_WEIGHTS,
}
