"""Column names and declared types of the ticket export."""

from __future__ import annotations

from pyspark.sql import types as T

# The 37 columns of the ticket export, in file order.
RAW_COLUMNS = (
    "etd_final_depot_name",
    "etd_waybill_no",
    "etd_etm_no",
    "etd_cond_no",
    "etd_drvr_no",
    "etd_bus_no",
    "etd_trip_no",
    "etd_route_no",
    "etd_ticket_no",
    "etd_adult",
    "etd_child",
    "etd_lugg",
    "etd_other",
    "etd_ticket_time",
    "etd_ticket_date",
    "etd_amount",
    "etd_doc_no",
    "etd_last_upd_date",
    "etd_rfid_slno",
    "etd_rfid_cardno",
    "etd_rfid_bal_amt",
    "etd_gender",
    "etd_age",
    "etd_cash_or_card",
    "etd_schd_no",
    "etd_schd_name",
    "etd_bus_type_name",
    "etd_route_name",
    "etd_route_no_ucode",
    "etd_from_stage_name",
    "etd_to_stage_name",
    "etd_from_stage_ucode",
    "etd_to_stage_ucode",
    "etd_kms",
    "etd_trip_direction",
    "etd_ticket_name",
    "etd_route_kms",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Columns a ticket must carry to be kept.
REQUIRED_COLUMNS = (
    "etd_ticket_no",
    "etd_amount",
    "etd_kms",
    "etd_from_stage_name",
    "etd_to_stage_name",
)

# Columns declared as integers in the export's schema.
DECLARED_INTEGER_COLUMNS = (
    "etd_waybill_no",
    "etd_etm_no",
    "etd_trip_no",
    "etd_route_no",
    "etd_ticket_no",
    "etd_adult",
    "etd_child",
    "etd_lugg",
    "etd_other",
    "etd_rfid_slno",
    "etd_rfid_cardno",
    "etd_gender",
    "etd_age",
    "etd_cash_or_card",
    "etd_schd_no",
    "etd_from_stage_ucode",
    "etd_to_stage_ucode",
    "etd_route_kms",
)

# Integer columns that cleaning leaves as text (stage codes).
TEXT_CODE_COLUMNS = ("etd_from_stage_ucode", "etd_to_stage_ucode")

# Card numbers run past 2^31, so they are typed as 64-bit.
LONG_COLUMNS = ("etd_rfid_cardno",)

# Columns declared as numbers: money and distance.
MEASURE_COLUMNS = ("etd_amount", "etd_rfid_bal_amt", "etd_kms")

DATE_COLUMNS = ("etd_ticket_date", "etd_last_upd_date")

TIME_COLUMNS = ("etd_ticket_time",)

STAGE_COLUMNS = ("etd_from_stage_name", "etd_to_stage_name")

MEASURE_TYPE = T.DecimalType(18, 4)
TOTAL_TYPE = T.DecimalType(28, 4)

# Columns that cleaning types, with their clean type.
CLEAN_INTEGER_COLUMNS = tuple(c for c in DECLARED_INTEGER_COLUMNS if c not in TEXT_CODE_COLUMNS)


def declared_kind(column: str) -> str:
    """The declared type of an export column: integer, number, date, time or string."""
    if column in DECLARED_INTEGER_COLUMNS:
        return "integer"
    if column in MEASURE_COLUMNS:
        return "number"
    if column in DATE_COLUMNS:
        return "date"
    if column in TIME_COLUMNS:
        return "time"
    return "string"
