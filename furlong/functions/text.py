"""Text cleaning of names, keys, going, race class and distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furlong.functions import try_cast

# Raw going texts (lower-cased, cut at '(' and trimmed) that map to another
# ground description; every other value passes through unchanged.
GOING_MAP = {
    "standard to slow": "standard",
    "chase course: good": "good",
    "chase course: soft to heavy, hurdles course: soft": "soft",
    "chase course: good, hurdles course: good to soft": "good",
    "chase course: heavy, hurdles course: soft to heavy": "heavy",
    "chase course: good to soft": "good to soft",
    "chase course: soft": "soft",
}

# Case-blind substrings that flag race classes in exchange market names.
MARKET_CLASS_TOKENS = {
    "hurdle": "hrd", "chase": "chs", "stakes": "stks",
    "handicap": "hcap", "novice": "nov",
}
# Case-blind substrings that flag race classes in results-page titles.
TITLE_CLASS_TOKENS = {
    "hurdle": "hurdle", "chase": "chase", "stakes": "stakes",
    "handicap": "handicap", "novice": "novice",
}
CLASS_FLAGS = ["hurdle", "chase", "stakes", "handicap", "novice"]


def clean_horse(c: Column | str) -> Column:
    """Horse name as a join key: trim, drop apostrophes, drop one trailing
    parenthesised suffix such as ' (IRE)', trim again; case is kept."""
    c = F.col(c) if isinstance(c, str) else c
    no_quotes = F.replace(F.trim(c), F.lit("'"), F.lit(""))
    return F.trim(F.regexp_replace(no_quotes, r"\([^()]*\)\s*$", ""))


def city_from_url(url: Column | str) -> Column:
    """Racecourse from a bookmaker race url: third-last path segment,
    without its leading yyyy-mm-dd- prefix, hyphens turned into spaces."""
    url = F.col(url) if isinstance(url, str) else url
    seg = F.try_element_at(F.split(url, "/"), F.lit(-3))
    return F.replace(F.regexp_replace(seg, r"^\d{4}-\d{2}-\d{2}-", ""),
                     F.lit("-"), F.lit(" "))


def time_from_url(url: Column | str) -> Column:
    """Race time (HH:MM) from a bookmaker race url: second-last segment."""
    url = F.col(url) if isinstance(url, str) else url
    return F.try_element_at(F.split(url, "/"), F.lit(-2))


def time_from_venue(venue: Column | str) -> Column:
    """Race time from an exchange venue text 'HH:MM City'."""
    venue = F.col(venue) if isinstance(venue, str) else venue
    return F.regexp_extract(F.trim(venue), r"^(\S+)", 1)


def city_from_venue(venue: Column | str) -> Column:
    """Racecourse from an exchange venue text: the rest, lower-cased, trimmed."""
    venue = F.col(venue) if isinstance(venue, str) else venue
    return F.lower(F.trim(F.regexp_extract(F.trim(venue), r"^\S+\s*(.*)$", 1)))


def normalise_going(going: Column | str) -> Column:
    """Lower-case, cut at the first '(', trim, then apply :data:`GOING_MAP`."""
    going = F.col(going) if isinstance(going, str) else going
    base = F.trim(F.split(F.lower(going), r"\(").getItem(0))
    mapping = F.create_map(*[F.lit(x) for kv in GOING_MAP.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, base), base)


def class_flags(text: Column | str, tokens: dict[str, str]) -> dict[str, Column]:
    """0/1 flags per race class for case-blind substring tests."""
    text = F.col(text) if isinstance(text, str) else text
    low = F.lower(text)
    return {flag: F.when(low.contains(tok), 1).otherwise(0)
            for flag, tok in tokens.items()}


def distance_yards(distance: Column | str) -> Column:
    """Yards from miles and furlongs (1760 per mile, 220 per furlong).

    Yards and trailing race words are ignored; null when neither unit is
    present.
    """
    distance = F.col(distance) if isinstance(distance, str) else distance
    miles = F.regexp_extract(distance, r"(\d+)\s*m", 1)
    furlongs = F.regexp_extract(distance, r"(\d+)\s*f", 1)
    m = F.coalesce(try_cast(F.nullif(miles, F.lit("")), "int"), F.lit(0))
    f = F.coalesce(try_cast(F.nullif(furlongs, F.lit("")), "int"), F.lit(0))
    has_unit = (miles != "") | (furlongs != "")
    return F.when(has_unit, m * 1760 + f * 220).cast("int")


def digits_int(c: Column | str) -> Column:
    """Integer value of a trimmed text made only of digits, else null."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    return F.when(t.rlike(r"^\d+$"), try_cast(t, "int"))


def capitalise_first(c: Column | str) -> Column:
    """Upper-case the first character only (``initcap`` does every word)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))


def feature_list(text: Column | str) -> Column:
    """Feature names typed by hand: commas deleted, split on whitespace."""
    text = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.trim(F.replace(text, F.lit(","), F.lit(""))), r"\s+")
    return F.filter(parts, lambda x: x != "")
