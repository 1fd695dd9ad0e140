"""Schema definitions for the inputs and the tables shared between jobs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
COUNT = LongType()
INTEGER = IntegerType()
DATE = DateType()
TIME = TimestampType()

# Type for weighted counts, wide enough to hold any integer count as well.
FRACTION = DecimalType(38, 18)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schemas of the two feed layouts. CSV files use the same column names in upper case.
NEW_LAYOUT = schema(
    quality_service=TEXT,
    name=TEXT,
    org_code=TEXT,
    ach_date=TEXT,
    ind_code=TEXT,
    field_name=TEXT,
    value=COUNT,
    default_values_used=TEXT,
    submit_user_id=TEXT,
    submit_date=TEXT,
    submit_time=TEXT,
    last_submission=TEXT,
)
OLD_LAYOUT = schema(
    prmry_mdcl_care_srvc_shrt_name=TEXT,
    org_code=TEXT,
    ach_date=TEXT,
    ind_code=TEXT,
    field_name=TEXT,
    value=COUNT,
    approved_status=TEXT,
)
OLD_SERVICE_COLUMN = OLD_LAYOUT.names[0]

DROP_FILES = schema(file_name=TEXT, landed_at=TIME, content=TEXT)

ORG_REGISTER = schema(
    code=TEXT,
    name=TEXT,
    prescribing_setting=INTEGER,
    open_date=DATE,
    close_date=DATE,
    record_start_date=DATE,
    record_end_date=DATE,
)

FIELD_MAP = schema(service_year=TEXT, ind_code=TEXT, field_name=TEXT, short_name=TEXT)

INDICATOR_METADATA = schema(
    aid=TEXT,
    service_year=TEXT,
    quality_service=TEXT,
    service=TEXT,
    ruleset=TEXT,
    care_domain=TEXT,
    dpo_flg=TEXT,
    indicator_type=TEXT,
    indicator_id=TEXT,
    indicator_description=TEXT,
    measure_type=TEXT,
    measure=TEXT,
    measure_description=TEXT,
    dpo=TEXT,
    dpo_description=TEXT,
    dpo_breakdown=TEXT,
    short_code=TEXT,
)

CHECK_HISTORY = schema(check_name=TEXT, run_date=TEXT, code=TEXT)

REMOVAL_RULES = schema(kind=TEXT, ind_code=TEXT, measure=TEXT)

NETWORK_MEMBERS = schema(
    practice_code=TEXT,
    network_code=TEXT,
    district_code=TEXT,
    region_code=TEXT,
    start_date=DATE,
    end_date=DATE,
)

CODE_HISTORY = schema(old_code=TEXT, new_code=TEXT, effective_date=DATE)

# Common schema of both layouts after cleaning.
FACTS = schema(
    quality_service=TEXT,
    org_code=TEXT,
    ach_date=DATE,
    ind_code=TEXT,
    measure=TEXT,
    value=COUNT,
)
CONFORMED = StructType([*FACTS, StructField("service_year", TEXT)])

# Published columns in output order. Release files format the date as dd/MM/yyyy.
RELEASE = schema(
    practice_code=TEXT,
    practice_name=TEXT,
    quality_service=TEXT,
    ach_date=DATE,
    ind_code=TEXT,
    measure=TEXT,
    value=TEXT,
)
