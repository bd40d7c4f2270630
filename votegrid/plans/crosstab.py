"""Registered-voter crosstab: distinct voters per zip, county and precinct,
split by 2018 vote method, race and gender.

Each cell is an exact distinct count of people. Vote history is reduced to
one row of method flags per person *before* it meets the voter file, so a
person with many history rows never multiplies the join; the cells are then
counted with the two-level plan of
:func:`votegrid.operators.distinct.conditional_distinct_counts`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votegrid.operators.distinct import (approx_conditional_distinct_counts,
                                         conditional_distinct_counts)

# Registration statuses that count as registered voters.
REGISTERED_STATUSES = ("active", "inactive")

# Cell name -> stored value of e2018gvm (2018 general-election vote method).
VOTE_METHOD_CELLS = {
    "g2018_vote": "vote",
    "g2018_absentee": "absentee",
    "g2018_ev": "earlyVote",
    "g2018_mail": "mail",
    "g2018_polling": "polling",
    "g2018_unknown": "unknown",
}
# Cell name -> stored value of race.
RACE_CELLS = {
    "race_asian": "asian",
    "race_black": "black",
    "race_white": "caucasian",
    "race_latinx": "hispanic",
    "race_native": "nativeAmerican",
    "race_other": "other",
    "race_unknown": "unknown",
}
# Cell name -> stored value of gender ('unspeficied' is spelled as stored).
GENDER_CELLS = {
    "gender_male": "male",
    "gender_female": "female",
    "gender_gdu": "GDU",
    "gender_unspecified": "unspeficied",
}

CELL_COLUMNS = [*VOTE_METHOD_CELLS, *RACE_CELLS, *GENDER_CELLS]


def _joined(voters: DataFrame, districts: DataFrame, history: DataFrame,
            statuses: Sequence[str], vote_cells: Mapping[str, str]) -> DataFrame:
    persons = (voters.where(F.col("voterstatus").isin(*statuses))
               .select("dwid", "statecode", F.col("regaddrzip").alias("zip"),
                       "race", "gender"))
    places = districts.select("dwid", F.col("countyname").alias("county"),
                              F.col("precinctname").alias("precinct"))
    methods = history.groupBy("dwid").agg(
        *[F.bool_or(F.coalesce(F.col("e2018gvm") == v, F.lit(False))).alias(f"_{c}")
          for c, v in vote_cells.items()])
    return persons.join(places, "dwid", "left").join(methods, "dwid", "left")


def _cells(vote_cells, race_cells, gender_cells):
    cells = {c: F.col(f"_{c}") for c in vote_cells}
    cells.update({c: F.col("race") == v for c, v in race_cells.items()})
    cells.update({c: F.col("gender") == v for c, v in gender_cells.items()})
    return cells


def voter_crosstab(voters: DataFrame, districts: DataFrame, history: DataFrame,
                   by_state: bool = False,
                   statuses: Sequence[str] = REGISTERED_STATUSES,
                   vote_cells: Mapping[str, str] = VOTE_METHOD_CELLS,
                   race_cells: Mapping[str, str] = RACE_CELLS,
                   gender_cells: Mapping[str, str] = GENDER_CELLS) -> DataFrame:
    """Distinct registered voters per (zip, county, precinct) and cell.

    People with no district row form a null county and precinct group; a
    person with two district rows counts in both groups. ``total`` counts
    every person, including those matching no cell. With ``by_state`` the
    state leads the grain. Sorted ascending by the grain, nulls last.
    """
    joined = _joined(voters, districts, history, statuses, vote_cells)
    keys = (["state"] if by_state else []) + ["zip", "county", "precinct"]
    if by_state:
        joined = joined.withColumnRenamed("statecode", "state")
    counts = conditional_distinct_counts(
        joined, keys, "dwid", _cells(vote_cells, race_cells, gender_cells), total="total")
    return counts.orderBy(*[F.asc_nulls_last(k) for k in keys])


def approx_voter_crosstab(voters: DataFrame, districts: DataFrame,
                          history: DataFrame,
                          statuses: Sequence[str] = REGISTERED_STATUSES) -> DataFrame:
    """The crosstab with estimates in place of exact distinct counts: one
    aggregation and no distinct shuffle, for very large voter files. Groups
    are exact."""
    joined = _joined(voters, districts, history, statuses, VOTE_METHOD_CELLS)
    keys = ["zip", "county", "precinct"]
    counts = approx_conditional_distinct_counts(
        joined, keys, "dwid", _cells(VOTE_METHOD_CELLS, RACE_CELLS, GENDER_CELLS),
        total="total")
    return counts.orderBy(*[F.asc_nulls_last(k) for k in keys])


def _plain_sql(grain: Sequence[tuple[str, str]]) -> str:
    cells = ([(c, f"h.e2018gvm = '{v}'") for c, v in VOTE_METHOD_CELLS.items()]
             + [(c, f"p.race = '{v}'") for c, v in RACE_CELLS.items()]
             + [(c, f"p.gender = '{v}'") for c, v in GENDER_CELLS.items()])
    select = ",\n  ".join([f"{expr} AS {name}" for name, expr in grain]
                          + [f"count(DISTINCT p.dwid) FILTER (WHERE {cond}) AS {c}"
                             for c, cond in cells]
                          + ["count(DISTINCT p.dwid) AS total"])
    order = ", ".join(f"{name} NULLS LAST" for name, _ in grain)
    return (f"SELECT\n  {select}\n"
            "FROM voters p\n"
            "LEFT JOIN voter_districts d ON d.dwid = p.dwid\n"
            "LEFT JOIN vote_history h ON h.dwid = p.dwid\n"
            "WHERE p.voterstatus IN ('active', 'inactive')\n"
            f"GROUP BY ALL\nORDER BY {order}")


# Plain-SQL statement of the crosstab (one FILTERed distinct count per cell),
# used by the tests to check the two-level plan above.
VOTER_CROSSTAB_SQL = _plain_sql(
    [("zip", "p.regaddrzip"), ("county", "d.countyname"), ("precinct", "d.precinctname")])
VOTER_CROSSTAB_BY_STATE_SQL = _plain_sql(
    [("state", "p.statecode"), ("zip", "p.regaddrzip"), ("county", "d.countyname"),
     ("precinct", "d.precinctname")])
