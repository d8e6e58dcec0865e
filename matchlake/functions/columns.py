"""Scalar column functions.

Each function returns a ``Column`` made only of built-in expressions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.schemas import AWAY_TEAM, DRAW, HOME_TEAM


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: An ISO-8601 instant: date, time of day and an offset from UTC.
_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def kickoff_ts(text: str | Column) -> Column:
    """Kick-off text (ISO-8601 instant) as a UTC timestamp; NULL when it is anything else.

    The form is checked first, because Spark's parser also reads a year or a time of
    day alone.  ``try_to_timestamp`` never fails the query, so ``'TBD'``, empty text
    and a 31st of February become NULL.
    """
    text = _col(text)
    return F.when(text.rlike(_INSTANT), F.try_to_timestamp(text))


def ingest_ts(text: str | Column) -> Column:
    """Ingest instant text (no offset, read as UTC) as a timestamp.

    This is a strict cast: text that does not parse fails the query instead of
    silently becoming NULL and reordering versions.
    """
    return _col(text).cast("timestamp")


def total_goals(home: str | Column = "home_score", away: str | Column = "away_score") -> Column:
    """Home plus away full-time goals; NULL when either is NULL."""
    return _col(home) + _col(away)


def home_result(winner: str | Column = "winner") -> Column:
    """The home side's result from the provider's winner code; never NULL."""
    w = _col(winner)
    return (F.when(w == HOME_TEAM, "WIN")
            .when(w == AWAY_TEAM, "LOSS")
            .when(w == DRAW, "DRAW")
            .otherwise("UNKNOWN"))


def home_points(result: str | Column = "home_result") -> Column:
    """League points of the home side from its result; NULL for anything else."""
    r = _col(result)
    return (F.when(r == "WIN", F.lit(3)).when(r == "DRAW", F.lit(1))
            .when(r == "LOSS", F.lit(0)).cast("bigint"))


def away_points(result: str | Column = "home_result") -> Column:
    """League points of the away side from the home result; NULL for anything else."""
    r = _col(result)
    return (F.when(r == "LOSS", F.lit(3)).when(r == "DRAW", F.lit(1))
            .when(r == "WIN", F.lit(0)).cast("bigint"))


def home_goal_diff(home: str | Column = "home_score", away: str | Column = "away_score") -> Column:
    """Home minus away full-time goals; NULL when either is NULL."""
    return _col(home) - _col(away)


def date_part(date_text: str | Column, n: int) -> Column:
    """The n-th ``-``-separated part of a ``YYYY-MM-DD`` text, zero padding kept."""
    return F.split_part(_col(date_text), F.lit("-"), F.lit(n))


def match_count(envelope_data: str | Column = "data") -> Column:
    """Number of elements in ``data.matches``; 0 when data or matches is NULL.

    Counted on the array of ids (same length as the elements), so a Parquet
    scan reads one nested leaf instead of whole elements.
    """
    ids = _col(envelope_data).getField("matches").getField("id")
    return F.coalesce(F.array_size(ids), F.lit(0))


def side_letter(winner: Column, is_home: Column) -> Column:
    """Form letter of one side: W, L, D, or '-' for an unknown winner."""
    own = F.when(is_home, F.lit(HOME_TEAM)).otherwise(F.lit(AWAY_TEAM))
    other = F.when(is_home, F.lit(AWAY_TEAM)).otherwise(F.lit(HOME_TEAM))
    return (F.when(winner == own, "W").when(winner == other, "L")
            .when(winner == DRAW, "D").otherwise("-"))
