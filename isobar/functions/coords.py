"""Coordinate checks, request URLs and great-circle distance as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# A plain decimal number: optional sign, digits, optional dot followed by digits.
_PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def strip_blanks(text: Column) -> Column:
    """Text with surrounding white space removed."""
    return F.regexp_replace(text, r"\A\s+|\s+\z", "")


def is_plain_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(_PLAIN_DECIMAL), F.lit(False))


def coordinate_status(lat_text: Column, lon_text: Column) -> Column:
    """missing_coordinate, bad_number, out_of_range or ok for trimmed coordinate text."""
    lat_num = lat_text.try_cast("double")
    lon_num = lon_text.try_cast("double")
    missing = (lat_text.isNull() | (lat_text == "") | lon_text.isNull() | (lon_text == ""))
    return (F.when(missing, "missing_coordinate")
            .when(~is_plain_decimal(lat_text) | ~is_plain_decimal(lon_text), "bad_number")
            .when((F.abs(lat_num) > 90) | (F.abs(lon_num) > 180), "out_of_range")
            .otherwise("ok"))


def canonical_decimal(text: Column) -> Column:
    """A plain decimal's canonical text: no leading or trailing zeros, no plus, no negative zero.

    "-31.4200" and "-31.42" give the same text, so numbers compare exactly, digit for digit.
    """
    unsigned = F.regexp_replace(text, r"\A[+-]", "")
    negative = text.startswith("-")
    int_part = F.regexp_replace(F.regexp_extract(unsigned, r"\A([0-9]+)", 1), r"\A0+", "")
    frac_part = F.regexp_replace(F.regexp_extract(unsigned, r"\.([0-9]+)\z", 1), r"0+\z", "")
    magnitude = F.concat(F.when(int_part == "", "0").otherwise(int_part),
                         F.when(frac_part != "", F.concat(F.lit("."), frac_part)).otherwise(""))
    return F.when(negative & (magnitude != "0"), F.concat(F.lit("-"), magnitude)).otherwise(magnitude)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Point on the unit sphere for (lat, lon) in degrees."""
    phi, lmb = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)


def chord_for_km(km: float) -> float:
    """Straight-line distance on the unit sphere matching a great-circle distance."""
    return 2.0 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2.0)


def form_encode(text: Column) -> Column:
    """Percent-encode text as HTML form data ("/" becomes %2F, space becomes +)."""
    return F.url_encode(text)
