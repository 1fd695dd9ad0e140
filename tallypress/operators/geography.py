"""Point-in-time lookup of an organisation's network, district and region on a reporting date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.functions.dates import is_within_intervals
from tallypress.keys import RETURN_KEY
from tallypress.operators.joins import join_lookup


def get_active_memberships(df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return every membership that is active for each organisation and date in ``df``."""
    return_keys_df = df.select(RETURN_KEY).distinct()
    memberships_df = members_df.withColumnRenamed("practice_code", "org_code")
    is_active = is_within_intervals(F.col("ach_date"), ("start_date", "end_date"))
    return join_lookup(
        memberships_df, return_keys_df, ["org_code"], condition=is_active
    )


def resolve_geography(df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return one network, district and region per organisation and date in ``df`` with an active membership.

    If memberships overlap, the latest start date is used. Ties go to the smallest codes, nulls last.
    """
    sort_key = F.struct(
        -F.unix_date("start_date"),
        "network_code",
        F.col("district_code").isNull(),
        "district_code",
        F.col("region_code").isNull(),
        "region_code",
    )
    resolved_df = (
        get_active_memberships(df, members_df)
        .groupBy(RETURN_KEY)
        .agg(F.min(sort_key).alias("spell"))
    )
    return resolved_df.select(
        *RETURN_KEY, "spell.network_code", "spell.district_code", "spell.region_code"
    )
