"""Declared schemas of the raw inputs and a reader for them.

Every raw table is read with its schema declared up front, so no job pays for
schema inference and a drifted file fails loudly instead of silently changing
types.  Parquet scans then prune columns and push filters into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _F = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.FloatType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMER_LANDING = _schema(
    ("customerName", _S), ("email", _S), ("phone", _S), ("birthDay", _S), ("serialNumber", _S),
    ("registrationDate", _L), ("lastUpdateDate", _L), ("shareWithResearchAsOfDate", _L),
    ("shareWithPublicAsOfDate", _L),
)
ACCELEROMETER_LANDING = _schema(("user", _S), ("timeStamp", _L), ("x", _F), ("y", _F), ("z", _F))
STEP_TRAINER_LANDING = _schema(("sensorReadingTime", _L), ("serialNumber", _S), ("distanceFromObject", _I))
# Raw text of the landing feeds: one record per line, with the file that it came in.
LANDING_LINES = _schema(("file_name", _S), ("line", _S))

PLAY_LOG = _schema(
    ("ts", _L), ("userId", _S), ("sessionId", _L), ("artist", _S), ("auth", _S), ("firstName", _S),
    ("gender", _S), ("itemInSession", _L), ("lastName", _S), ("length", _D), ("level", _S),
    ("location", _S), ("method", _S), ("page", _S), ("registration", _L), ("song", _S),
    ("status", _L), ("userAgent", _S),
)
SONG_CATALOG = _schema(
    ("num_songs", _L), ("artist_id", _S), ("artist_latitude", _D), ("artist_longitude", _D),
    ("artist_location", _S), ("artist_name", _S), ("song_id", _S), ("title", _S), ("duration", _D),
    ("year", _I),
)

CART_ITEM = _schema(
    ("product_id", _S), ("vendor", _S), ("vendor: ", _S), ("product_category", _S),
    ("product_name", _S), ("quantity", _I), ("price", _D),
)
SHOP_TRANSACTIONS = _schema(
    ("transaction_id", _S), ("transaction_date", T.DateType()), ("shipping_method", _S),
    ("total_amount", _D),
    ("customer", _schema(("customer_id", _S), ("name", _S), ("email", _S), ("phone", _S), ("address", _S))),
    ("shopping_cart", T.ArrayType(CART_ITEM, True)),
)

ORDER_LINES = _schema(
    ("OrderID", _S), ("ProductName", _S), ("Quantity", _I), ("OrderPriority", _S),
    ("CustomerOrderSatisfaction", _S), ("Region", _S), ("Segment", _S),
)

CHURN_ACCOUNTS = _schema(
    ("CaseOrder", _L), ("Customer_id", _S), ("Interaction", _S), ("UID", _S), ("City", _S),
    ("State", _S), ("County", _S), ("Zip", _I), ("Lat", _D), ("Lng", _D), ("Population", _I),
    ("Area", _S), ("TimeZone", _S), ("Job", _S), ("Children", _I), ("Age", _I), ("Income", _D),
    ("Marital", _S), ("Gender", _S), ("Churn", _S), ("Outage_sec_perweek", _D), ("Email", _I),
    ("Contacts", _I), ("Yearly_equip_failure", _I), ("Techie", _S), ("Contract", _S),
    ("Port_modem", _S), ("Tablet", _S), ("InternetService", _S), ("Phone", _S), ("Multiple", _S),
    ("OnlineSecurity", _S), ("OnlineBackup", _S), ("DeviceProtection", _S), ("TechSupport", _S),
    ("StreamingTV", _S), ("StreamingMovies", _S), ("PaperlessBilling", _S), ("PaymentMethod", _S),
    ("Tenure", _D), ("MonthlyCharge", _D), ("Bandwidth_GB_Year", _D),
    ("Item1", _I), ("Item2", _I), ("Item3", _I), ("Item4", _I), ("Item5", _I), ("Item6", _I),
    ("Item7", _I), ("Item8", _I),
)

HOUSES = _schema(
    ("house_id", _L), ("Price", _D), ("SquareFootage", _D), ("NumBathrooms", _D), ("NumBedrooms", _I),
    ("BackyardSpace", _D), ("CrimeRate", _D), ("SchoolRating", _D), ("AgeOfHome", _D),
    ("DistanceToCityCenter", _D), ("EmploymentRate", _D), ("PropertyTaxRate", _D),
    ("RenovationQuality", _D), ("LocalAmenities", _D), ("TransportAccess", _D), ("Fireplace", _I),
    ("Garage", _S), ("HouseColor", _S), ("PreviousSalePrice", _D), ("IsLuxury", _I),
)

EMPLOYEE_RECORDS = _schema(
    ("EmployeeNumber", _L), ("Age", _I), ("Tenure", _I), ("Turnover", _S), ("HourlyRate", _D),
    ("HoursWeekly", _I), ("CompensationType", _S), ("AnnualSalary", _D),
    ("DrivingCommuterDistance", _D), ("JobRoleArea", _S), ("Gender", _S), ("MaritalStatus", _S),
    ("NumCompaniesPreviouslyWorked", _I), ("AnnualProfessionalDevHrs", _I), ("PaycheckMethod", _S),
    ("TextMessageOptIn", _S),
)

BUSINESS_FINANCE = _schema(
    ("business_id", _L), ("business_state", _S), ("total_long_term_debt", _D), ("total_equity", _D),
    ("debt_to_equity", _D), ("total_liabilities", _D), ("total_revenue", _D), ("profit_margin", _D),
)

DAILY_WEATHER = _schema(
    ("station", _S), ("city", _S), ("time", T.DateType()), ("tavg", _D), ("tmin", _D), ("tmax", _D),
    ("prcp", _D), ("snow", _D), ("wdir", _D), ("wspd", _D), ("wpgt", _D), ("pres", _D), ("tsun", _D),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "customer_landing": CUSTOMER_LANDING,
    "accelerometer_landing": ACCELEROMETER_LANDING,
    "step_trainer_landing": STEP_TRAINER_LANDING,
    "customer_landing_lines": LANDING_LINES,
    "accelerometer_landing_lines": LANDING_LINES,
    "step_trainer_landing_lines": LANDING_LINES,
    "play_log": PLAY_LOG,
    "song_catalog": SONG_CATALOG,
    "shop_transactions": SHOP_TRANSACTIONS,
    "order_lines": ORDER_LINES,
    "churn_accounts": CHURN_ACCOUNTS,
    "houses": HOUSES,
    "employee_records": EMPLOYEE_RECORDS,
    "business_finance": BUSINESS_FINANCE,
    "daily_weather": DAILY_WEATHER,
}


def table_path(root: str, name: str) -> str:
    """Location of raw table ``name`` under ``root`` (one Parquet file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))
