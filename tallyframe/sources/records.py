"""Parsers for one text record of each kind.

Each parser maps a line (one trailing carriage return already removed, not
empty) to typed columns plus ``reason``: null for a well-formed line, else a
short code for the first rule it breaks. The same expressions serve the
strict file scanners, the quarantining loaders, the reports and the stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.text import (
    last_field,
    parse_date,
    parse_decimal,
    parse_double,
    parse_int,
    parse_long,
    split_fields,
    tokenize,
)

MOVIE_COLUMNS = ("movie_id", "title", "genres")
RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
TRIP_COLUMNS = ("region", "trip_date", "vehicles", "trips")
VIDEO_COLUMNS = ("video_id", "uploader", "category", "rating", "related")
SCORE_COLUMNS = ("label", "score")


def movie_record(line: Column) -> dict[str, Column]:
    """``id::title[::...]::genres``: genres is the last non-empty field from the third on."""
    f = split_fields(line, "::")
    n = F.size(f)
    return {
        "movie_id": F.get(f, 0),
        "title": F.get(f, 1),
        "genres": tokenize(F.coalesce(last_field(f, 3), F.lit("")), "|"),
        "reason": F.when(n < 2, F.lit("too_few_fields")),
    }


def rating_record(line: Column) -> dict[str, Column]:
    """``user::movie::stars[::epoch_seconds]``: stars a whole 32-bit number."""
    f = split_fields(line, "::")
    n = F.size(f)
    rating = parse_int(F.get(f, 2))
    seconds = parse_long(F.get(f, 3))
    return {
        "user_id": F.get(f, 0),
        "movie_id": F.get(f, 1),
        "rating": rating,
        # null outside the years 1 to 9999, which a timestamp can't be relied on to hold
        "rated_at": F.timestamp_seconds(F.when(seconds.between(-62135596800, 253402300799), seconds)),
        "reason": F.when(n < 3, F.lit("too_few_fields")).when(rating.isNull(), F.lit("bad_rating")),
    }


def trip_record(line: Column) -> dict[str, Column]:
    """``region,date,vehicles,trips`` with a month-first date."""
    f = split_fields(line, ",")
    n = F.size(f)
    trip_date = parse_date(F.get(f, 1))
    vehicles = parse_int(F.get(f, 2))
    trips = parse_int(F.get(f, 3))
    return {
        "region": F.get(f, 0),
        "trip_date": trip_date,
        "vehicles": vehicles,
        "trips": trips,
        "reason": F.when(n < 4, F.lit("too_few_fields"))
        .when(trip_date.isNull(), F.lit("bad_date"))
        .when(vehicles.isNull() | trips.isNull(), F.lit("bad_number")),
    }


def video_record(line: Column) -> dict[str, Column]:
    """``id|uploader|age|category|length|views|rating|ratings|comments|related...``."""
    f = split_fields(line, "|", keep_trailing=True)
    n = F.size(f)
    rating = parse_decimal(F.get(f, 6))
    return {
        "video_id": F.get(f, 0),
        "uploader": F.get(f, 1),
        "category": F.get(f, 3),
        "rating": rating,
        "related": F.array_remove(F.slice(f, 10, F.greatest(n - 9, F.lit(0))), ""),
        "reason": F.when(n < 7, F.lit("too_few_fields")).when(rating.isNull(), F.lit("bad_rating")),
    }


def score_record(line: Column) -> dict[str, Column]:
    """``label[::]<TAB>score``: split at the last tab; one trailing '::' leaves the label."""
    pattern = r"(?s)^(.*)\t([^\t]*)\z"
    has_tab = line.contains("\t")
    score = parse_double(F.regexp_extract(line, pattern, 2))
    return {
        "label": F.when(has_tab, F.regexp_replace(F.regexp_extract(line, pattern, 1), r"::\z", "")),
        "score": score,
        "reason": F.when(~has_tab, F.lit("no_tab")).when(score.isNull(), F.lit("bad_score")),
    }


RECORD_PARSERS = {
    "movies": (movie_record, MOVIE_COLUMNS),
    "ratings": (rating_record, RATING_COLUMNS),
    "trips": (trip_record, TRIP_COLUMNS),
    "videos": (video_record, VIDEO_COLUMNS),
    "scores": (score_record, SCORE_COLUMNS),
}
