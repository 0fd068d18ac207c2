"""Required schemas for the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tranchebook.errors import MissingColumnError

TEXT = StringType()
MONEY = DecimalType(20, 4)
NUMBER = DoubleType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


PORTFOLIOS = columns(portfolio_code=TEXT, profile=TEXT, portfolio_name=TEXT)

RATING_SCALE = columns(rating=TEXT, tranche_rating=TEXT)

HOLDINGS = columns(
    portfolio_code=TEXT,
    cusip=TEXT,
    current_face=MONEY,
    market_value=MONEY,
    original_cost=MONEY,
    issuer_name=TEXT,
    coupon_rate=TEXT,
    security_description=TEXT,
    maturity_date=DATE,
    spread=NUMBER,
    factor=NUMBER,
    yield_rate=NUMBER,
    investment_type=TEXT,
)

BOOKING = columns(
    portfolio_code=TEXT,
    cusip=TEXT,
    tran_type=TEXT,
    security_description=TEXT,
    coupon_rate=NUMBER,
    trade_date=DATE,
    settle_date=DATE,
    maturity_date=DATE,
    quantity=MONEY,
    price=NUMBER,
    cost_proceeds=MONEY,
)
TRANSACTIONS = StructType([*columns(source_order=LONG), *BOOKING])

ATTRIBUTES = columns(
    attribute_cusip=TEXT,
    manager=TEXT,
    issuer_name=TEXT,
    sp_rating=TEXT,
    moody_rating=TEXT,
    fitch_rating=TEXT,
    kbra_rating=TEXT,
    dbrs_rating=TEXT,
    wal=TEXT,
    implied_dm=NUMBER,
    vintage=TEXT,
    collateral_type=TEXT,
    market_price=NUMBER,
    par_sub=NUMBER,
    issue_date=TEXT,
    next_payment_date=DATE,
    non_call_date=DATE,
)

REQUESTS = columns(cusip=TEXT)

RECORD_LINEAGE = columns(response_id=LONG, record_pos=IntegerType(), request_date=DATE)

POSITION_RECORD = columns(
    portfolio=TEXT,
    security_id=TEXT,
    current_face=MONEY,
    wal=NUMBER,
    next_payment_date=DATE,
    next_call_date=DATE,
    dm=NUMBER,
    market_price=NUMBER,
    portfolio_manager=TEXT,
    issue_date=TEXT,
    sp=TEXT,
    moody=TEXT,
    fitch=TEXT,
    kbra=TEXT,
    issuer_name=TEXT,
)
FEED_POSITIONS = StructType([*columns(as_of_date=DATE), *POSITION_RECORD])

TRANSACTION_RECORD = columns(
    txn_num=LONG,
    last_update_date_time=TIMESTAMP,
    is_canceled=BOOLEAN,
    is_settled=BOOLEAN,
    profit_center_code=TEXT,
    transaction_type=TEXT,
    security_id=TEXT,
    security_desc=TEXT,
    trade_date=DATE,
    settle_date=DATE,
    maturity_date=DATE,
    quantity=MONEY,
    trade_price=NUMBER,
    cost_proceeds=MONEY,
    coupon_rate=NUMBER,
    broker_abbr=TEXT,
)
FEED_TRANSACTIONS = StructType(
    [*columns(record_no=LONG, received_at=TIMESTAMP), *TRANSACTION_RECORD]
)

FEED_RESPONSES = columns(
    response_id=LONG,
    endpoint=TEXT,
    request_date=DATE,
    fetched_at=TIMESTAMP,
    http_status=IntegerType(),
    payload=TEXT,
)

INBOUND_FILES = columns(
    file_name=TEXT,
    file_kind=TEXT,
    file_format=TEXT,
    file_date=DATE,
    content=BinaryType(),
)

TABLES = {
    "portfolios": PORTFOLIOS,
    "rating_scale": RATING_SCALE,
    "bond_holdings": HOLDINGS,
    "bond_transactions": TRANSACTIONS,
    "bond_attributes": ATTRIBUTES,
    "security_requests": REQUESTS,
    "feed_positions": FEED_POSITIONS,
    "feed_transactions": FEED_TRANSACTIONS,
    "feed_responses": FEED_RESPONSES,
    "inbound_files": INBOUND_FILES,
}


def conform(df: DataFrame, table_name: str) -> DataFrame:
    """Validate that ``df`` has the table's required columns and cast them to the declared types.

    Extra columns pass through. Reading with the schema alone is not enough, because Spark fills
    a missing column with nulls, and the report would silently show zeros.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in TABLES[table_name].names if name not in actual_types]
    if missing:
        raise MissingColumnError(f"{table_name} lacks the columns {', '.join(missing)}")
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in TABLES[table_name]
        if actual_types[field.name] != field.dataType
    }
    return df.withColumns(casts) if casts else df
