"""Column names, schemas and label constants of the delivery export and the clean table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 11 business columns of an ERP delivery export, in export order.
BUSINESS_COLUMNS = [
    "delivery_id",
    "order_id",
    "region",
    "carrier",
    "ship_date",
    "promised_delivery_date",
    "actual_delivery_date",
    "delivery_status",
    "failure_reason_code",
    "order_complete",
    "distance_miles",
]

# Header names the export files carry, in the same order as BUSINESS_COLUMNS.
EXPORT_HEADER = [
    "Delivery_ID",
    "Order_ID",
    "Region",
    "Carrier",
    "Ship_Date",
    "Promised_Delivery_Date",
    "Actual_Delivery_Date",
    "Delivery_Status",
    "Failure_Reason_Code",
    "Order_Complete",
    "Distance_Miles",
]

# Where a line came from: its file, its line number (header is line 1) and extraction time.
SOURCE_COLUMNS = ["source_file", "source_line", "extracted_at"]
SOURCE_ORDER = ["extracted_at", "source_file", "source_line"]

LABEL_FIELDS = ["region", "carrier", "delivery_status"]
DATE_FIELDS = ["ship_date", "promised_delivery_date", "actual_delivery_date"]

# The export as text: every business field a string, plus its source position.
RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in BUSINESS_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_line", T.LongType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

# The headered CSV file as it lands: 11 text columns under the export's header names.
EXPORT_FILE_SCHEMA = T.StructType([T.StructField(h, T.StringType()) for h in EXPORT_HEADER])

# The clean, typed deliveries table: one row per delivery id.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("ship_date", T.DateType()),
        T.StructField("promised_delivery_date", T.DateType()),
        T.StructField("actual_delivery_date", T.DateType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("failure_reason_code", T.StringType()),
        T.StructField("order_complete", T.StringType()),
        T.StructField("distance_miles", T.IntegerType()),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

UNKNOWN = "Unknown"

# Delivery statuses of the export and the failure code that belongs to each failed one.
DELIVERED = "Delivered"
DELIVERED_LATE = "Delivered - Late"
FAILED_WRONG_ADDRESS = "Failed - Wrong Address"
FAILED_CARRIER_DELAY = "Failed - Carrier Delay"
FAILED_CUSTOMER_UNAVAILABLE = "Failed - Customer Unavailable"
DELIVERED_STATUSES = [DELIVERED, DELIVERED_LATE]
KNOWN_STATUSES = [
    DELIVERED,
    DELIVERED_LATE,
    FAILED_WRONG_ADDRESS,
    FAILED_CARRIER_DELAY,
    FAILED_CUSTOMER_UNAVAILABLE,
]
FAILURE_CODE_OF_STATUS = {
    FAILED_WRONG_ADDRESS: "ADDR_ERR",
    FAILED_CARRIER_DELAY: "CARRIER_DELAY",
    FAILED_CUSTOMER_UNAVAILABLE: "CUST_UNAVAIL",
}
