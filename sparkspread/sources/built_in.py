"""Seed data for a new commodity catalog."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.functions.dates import timestamp_literal
from sparkspread.functions.identifiers import commodity_id
from sparkspread.sources.schemas import CATALOG, to_ddl, select_fields

# The benchmark commodities with their EIA and FRED series IDs.
_COLUMNS = ("code", "name", "energy_type", "unit", "eia_series_id", "fred_series_id")
_COMMODITIES = (
    (
        "WTI",
        "West Texas Intermediate",
        "Crude Oil",
        "USD/barrel",
        "PET.RWTC.D",
        "DCOILWTICO",
    ),
    ("BRENT", "Brent Crude", "Crude Oil", "USD/barrel", "PET.RBRTE.D", "DCOILBRENTEU"),
    (
        "HH",
        "Henry Hub Natural Gas",
        "Natural Gas",
        "USD/MMBtu",
        "NG.RNGWHHD.D",
        "DHHNGSP",
    ),
    (
        "RBOB",
        "RBOB Gasoline",
        "Gasoline",
        "USD/gallon",
        "PET.EER_EPMRU_PF4_YCG_DPG.D",
        None,
    ),
    (
        "HO",
        "No. 2 Heating Oil",
        "Heating Oil",
        "USD/gallon",
        "PET.EER_EPD2F_PF4_Yhou_DPG.D",
        None,
    ),
    ("URANIUM", "Uranium U3O8", "Nuclear", "USD/lb", "", None),
)


def create_built_in_catalog(spark: SparkSession, created_at: datetime) -> DataFrame:
    """Create catalog entries for the built-in commodities, with a placeholder price of zero."""
    defaults = {
        "commodity_id": commodity_id("code"),
        "current_price": F.lit(0.0),
        "updated_at": timestamp_literal(created_at),
    }
    return (
        spark.createDataFrame(_COMMODITIES, to_ddl(select_fields(CATALOG, *_COLUMNS)))
        .withColumns(defaults)
        .select(*CATALOG)
    )
