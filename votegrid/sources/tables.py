"""Raw input tables: declared schemas and readers.

Each table is one Parquet dataset named ``<table>.parquet`` inside a tables
folder. Codes (zip, FIPS, districts, precincts) are text so leading zeros
survive; timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _B, _TS = (T.StringType(), T.LongType(), T.IntegerType(),
                           T.DoubleType(), T.BooleanType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "voters": _schema(
        ("dwid", _L), ("statecode", _S), ("regaddrzip", _S), ("race", _S),
        ("gender", _S), ("voterstatus", _S), ("deceased", _B),
        ("countyname", _S), ("countyfips", _S), ("congressionaldistrict", _S),
        ("statehousedistrict", _S), ("statesenatedistrict", _S),
        ("uniqueprecinctcode", _S), ("precinctname", _S), ("bin_age", _S),
        ("bin_gender", _S), ("bin_partyreg", _S),
        ("partisanshippropensity", _D), ("votepropensity", _D),
        ("bin_partisanshippropensity", _S), ("bin_votepropensity", _S),
        ("e2020gst", _S), ("e2020gvm", _S), ("e2022gst", _S), ("e2022gvm", _S),
        ("prob_race_white", _D), ("prob_race_black", _D),
        ("prob_race_latinx", _D), ("prob_race_aapi", _D),
        ("prob_race_nativeamerican", _D), ("prob_race_other", _D)),
    "voter_districts": _schema(
        ("dwid", _L), ("countyname", _S), ("precinctname", _S)),
    "vote_history": _schema(("dwid", _L), ("e2018gvm", _S)),
    "canvass_universe": _schema(
        ("dwid", _L), ("statecode", _S), ("region", _S),
        ("uniqueprecinctcode", _S), ("bin_race", _S), ("bin_race_bipoc", _S),
        ("is_canvassable", _I), ("van_door_hhid", _L), ("vb_smartvan_id", _L),
        ("latino_combined_field_score", _D), ("record_state", _S)),
    "universe_plan": _schema(("dwid", _L), ("statecode", _S), ("uni_type", _S)),
    "contact_attempts": _schema(
        ("avccid", _L), ("dwid", _L), ("statecode", _S), ("region", _S),
        ("uniqueprecinctcode", _S), ("bin_race", _S), ("bin_race_bipoc", _S),
        ("is_canvassable", _I), ("datecanvassed", _TS), ("contacttypeid", _I),
        ("loaded_at", _TS)),
    "precinct_districts": _schema(
        ("statecode", _S), ("uniqueprecinctcode", _S), ("precinctname", _S)),
    "fips_counties": _schema(
        ("fips_state", _S), ("fips_county", _S), ("fips_statecounty", _S),
        ("statecode", _S), ("countyname", _S)),
    "block_districts": _schema(("geoid", _S), ("cdfp", _S)),
    "cvap_lines": _schema(
        ("census_bg_geoname", _S), ("census_bg_geoid", _S), ("fips_state", _S),
        ("fips_county", _S), ("census_tract", _S), ("census_bg", _S),
        ("line_number", _I), ("line_title", _S), ("cit_est", _L),
        ("cvap_est", _L), ("cit_moe", _L), ("cvap_moe", _L)),
    "block_precincts": _schema(("geoid", _S), ("statecode", _S), ("uniqueprecinctcode", _S)),
    "canvass_shifts": _schema(
        ("shift_id", _L), ("canvasser_id", _L), ("statecode", _S), ("started_at", _TS),
        ("ended_at", _TS)),
    "shift_contacts": _schema(("avccid", _L), ("shift_id", _L)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table. Projection and filters written later are pushed
    into the Parquet scan by the optimizer, so callers never pre-select."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, source: str, name: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of a table under folder ``source`` (optionally only
    file names matching ``file_glob``) as a stream, under the table's
    declared schema, in file arrival order."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)
