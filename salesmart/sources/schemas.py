"""Declared schemas of the source tables.

Reading with a declared schema (never inferring) fixes the column types
the reports depend on: money as decimal(14,4), organogram levels as
tinyint, dates as local wall-clock timestamps without zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(14, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CALL_REGISTER = _schema(
    ("call_ref_no", S), ("company_id", S), ("country_code", S),
    ("call_category", S), ("call_type", S), ("call_status", S),
    ("won_lost_indicator", S), ("asset_in_warranty_ind", T.BooleanType()),
    ("asset_id", S), ("equipment_id", S), ("company_location_code", S),
    ("organogram_level_no", T.ByteType()), ("organogram_level_code", S),
    ("call_mapped_to_employee_id", S), ("proforma_net_amount", MONEY),
    ("charges_net_amount", MONEY), ("udf_float_2", T.DoubleType()),
    ("udf_float_3", T.DoubleType()), ("udf_char_4", S), ("remarks", S),
    ("created_on_date", TS), ("closed_on_date", TS),
)

CALL_STATUS_HISTORY = _schema(
    ("call_ref_no", S), ("company_id", S), ("country_code", S), ("change_no", T.LongType()),
    ("call_status", S), ("won_lost_indicator", S), ("changed_on_date", TS),
)

ASSET_MASTER = _schema(
    ("asset_id", S), ("company_id", S), ("country_code", S), ("equipment_id", S),
    ("customer_id", S), ("servicing_org_level_no", T.ByteType()),
    ("servicing_org_level_code", S), ("installation_date", TS),
    ("lastcheck_date", TS), ("lastcheck_value", T.DoubleType()),
)

ASSET_SERVICE_CONTRACT = _schema(
    ("contract_no", S), ("company_id", S), ("country_code", S), ("asset_id", S),
    ("contract_type", S), ("effective_from_date", TS), ("effective_to_date", TS),
    ("contract_value", MONEY),
)

CUSTOMER_MASTER = _schema(
    ("customer_id", S), ("company_id", S), ("country_code", S),
    ("customer_name", S), ("contact_person_1_mobile_no", S), ("city", S),
    ("created_on_date", TS),
)

EQUIPMENT = _schema(
    ("equipment_id", S), ("company_id", S), ("country_code", S),
    ("equipment_category", S), ("equipment_type", S), ("equipment_description", S),
)

CATEGORY_TYPE_LINK = _schema(
    ("link_type", S), ("company_id", S), ("country_code", S),
    ("category_code_value", S), ("type_code_value", S),
)

EMPLOYEE = _schema(
    ("employee_id", S), ("company_id", S), ("country_code", S), ("employee_name", S),
    ("location_code", S), ("organogram_level_no", T.ByteType()), ("organogram_level_code", S),
)

USERS = _schema(
    ("user_id", S), ("company_id", S), ("country_code", S), ("employee_id", S),
    ("user_group_id", S), ("active_ind", T.BooleanType()),
)

DEALER_MAPPING_TO_EMPLOYEE = _schema(
    ("dealer_id", S), ("company_id", S), ("country_code", S), ("mapping_purpose_code", S),
    ("employee_id", S), ("equipment_category", S), ("equipment_type", S),
)

DEALER_COMPANY_LOCATION_MAPPING = _schema(
    ("dealer_id", S), ("company_id", S), ("country_code", S), ("company_location_code", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "call_register": CALL_REGISTER,
    "call_status_history": CALL_STATUS_HISTORY,
    "asset_master": ASSET_MASTER,
    "asset_service_contract": ASSET_SERVICE_CONTRACT,
    "customer_master": CUSTOMER_MASTER,
    "equipment": EQUIPMENT,
    "category_type_link": CATEGORY_TYPE_LINK,
    "employee": EMPLOYEE,
    "users": USERS,
    "dealer_mapping_to_employee": DEALER_MAPPING_TO_EMPLOYEE,
    "dealer_company_location_mapping": DEALER_COMPANY_LOCATION_MAPPING,
}

TENANT = ["company_id", "country_code"]
