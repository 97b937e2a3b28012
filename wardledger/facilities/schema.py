"""Explicit schemas for facility records. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


RECORD_SCHEMA = _struct(
    facility_id=_TEXT,
    facility_name=_TEXT,
    location=_struct(address=_TEXT, city=_TEXT, state=_TEXT, zip=_TEXT),
    employee_count=LongType(),
    services=ArrayType(_TEXT),
    labs=ArrayType(_struct(lab_name=_TEXT, certifications=ArrayType(_TEXT))),
    accreditations=ArrayType(
        _struct(accreditation_body=_TEXT, accreditation_id=_TEXT, valid_until=_TEXT)
    ),
    snapshot_date=DateType(),
)
RECORD_FIELDS = tuple(RECORD_SCHEMA.names)

# A record plus its lineage columns: source file, line number and file arrival time.
LANDED_RECORD_SCHEMA = StructType(
    [
        *RECORD_SCHEMA,
        *_struct(source_key=_TEXT, line_no=LongType(), landed_at=TimestampType()),
    ]
)
