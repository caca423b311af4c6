"""Explicit schemas for the inputs and the curated table. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INTEGER = LongType()
_DATE = DateType()
_CLOCK_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LINES = _build_schema(file_path=_TEXT, line_no=_INTEGER, line_text=_TEXT)
LINE_KEY = ("file_path", "line_no")

FILE_LISTING = _build_schema(file_path=_TEXT, sender=_TEXT, landed_at=_CLOCK_TIME)

INSURANCE_RECORD = _build_schema(
    issuerid=_INTEGER,
    issuerid2=_INTEGER,
    businessdate=_DATE,
    statecode=_TEXT,
    sourcename=_TEXT,
    networkname=_TEXT,
    networkurl=_TEXT,
    custnum=_INTEGER,
    marketcoverage=_TEXT,
    dentalonlyplan=_TEXT,
)
INSURANCE_FIELDS = tuple(INSURANCE_RECORD.names)

CURATED_RECORD = _build_schema(
    businessdate=_DATE,
    stcd=_TEXT,
    srcnm=_TEXT,
    networkname=_TEXT,
    networkurl=_TEXT,
    custnum=_INTEGER,
    marketcoverage=_TEXT,
    issueridcomposite=_TEXT,
    sysdt=_DATE,
    systs=_CLOCK_TIME,
)

CUSTOMER_FIELDS = ("custid", "fname", "lname", "age", "profession")
STATE_FIELDS = ("stated", "statedesc")

CHAT_RECORD = _build_schema(
    partition_no=_INTEGER, offset_no=_INTEGER, sent_at=_CLOCK_TIME, payload=_TEXT
)

CHAT_MESSAGE = _build_schema(id=_INTEGER, chattext=_TEXT, agentcustind=_TEXT)

CHAT_WORD = _build_schema(id=_INTEGER, chat_splits=_TEXT)

STOPWORD = _build_schema(stopword=_TEXT)
