"""Typed lookup files ("seeds") such as the FIPS county table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The county lookup: every code is text so '04' and '001' keep their zeros.
FIPS_COUNTY_SCHEMA = T.StructType([
    T.StructField("fips_state", T.VarcharType(2), True),
    T.StructField("fips_county", T.VarcharType(3), True),
    T.StructField("fips_statecounty", T.VarcharType(5), True),
    T.StructField("statecode", T.StringType(), True),
    T.StructField("countyname", T.StringType(), True),
])
# Quoted values keep their line breaks, white space and quotes. Missing values are
# written as a control character, so that empty text stays text.
CSV_OPTIONS = {"header": True, "escape": '"', "emptyValue": "", "nullValue": "\0", "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def write_seed(df: DataFrame, path: str) -> None:
    """Deliver a lookup as CSV with a header and every value in quotes."""
    df.write.options(**CSV_OPTIONS, quoteAll=True).csv(path)


def read_typed_seed(spark: SparkSession, path: str,
                    schema: T.StructType = FIPS_COUNTY_SCHEMA) -> DataFrame:
    """Read a CSV lookup with a header under a declared schema.

    No type inference: inference would turn '001' into the integer 1. Text longer
    than its declared type allows stops the read; nothing is cut.
    """
    def checked(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if not isinstance(field.dataType, (T.CharType, T.VarcharType)):
            return value
        message = F.concat(F.lit(f"{field.name} is longer than {field.dataType.length}: "), value)
        return F.when(F.char_length(value) > field.dataType.length, F.raise_error(message)).otherwise(
            value).alias(field.name)

    plain = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.CharType, T.VarcharType))
                                        else f.dataType, f.nullable) for f in schema])
    rows = spark.read.schema(plain).options(**CSV_OPTIONS, mode="FAILFAST", multiLine=True).csv(path)
    return rows.select(*map(checked, schema))
