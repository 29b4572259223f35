"""Sets of clubs as bit fields, so an offer is not repeated for every club.

A large offer runs at hundreds of clubs and lists hundreds of items.  Rather
than a row for each of their combinations, rows carry 64 neighbouring club
numbers as the bits of one number; they are told apart only in the task that
needs single clubs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_CLUBS = 64


def club_field(club: Column) -> Column:
    """The number of the field that holds a club."""
    return F.floor(club / FIELD_CLUBS)


def _place(club: Column) -> Column:
    return F.pmod(club, F.lit(FIELD_CLUBS)).cast("int")


def pack_clubs(rows: DataFrame, keys: Sequence[str], club: str = "club") -> DataFrame:
    """One row for each combination of ``keys`` and field of clubs, with the
    clubs as the bits of ``clubs``."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _place(F.col(club)))
    return rows.groupBy(*keys, club_field(F.col(club)).alias("field")).agg(F.bit_or(bit).alias("clubs"))


def holds_club(clubs: Column, club: Column) -> Column:
    """Whether the bits of the club's own field hold it."""
    return F.getbit(clubs, _place(club)) == 1


def clubs_of(field: Column, clubs: Column) -> Column:
    """All clubs of a field's bits, as an array."""
    places = F.sequence(F.lit(0), F.lit(FIELD_CLUBS - 1))
    return F.transform(F.filter(places, lambda i: F.getbit(clubs, i) == 1), lambda i: (field * FIELD_CLUBS + i).cast("int"))
