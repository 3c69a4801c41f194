"""Prices, quote cells, payoffs and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furlong.functions import try_cast

#: Starting-price value given to '-' (no price); rows at or above it are unpriced.
NO_STARTING_PRICE = 1000.0
#: Exchange price meaning that no price was offered.
NO_EXCHANGE_PRICE = 999.0
#: Stakes of the three staking plans on a bankroll of 100.
STAKES = {"conservador": 2.0, "mediano": 4.0, "agressivo": 8.0}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(x: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` places, ties to even on its exact binary
    value (the rounding of Python's ``round``).

    ``bround`` rounds the shortest decimal text instead (2.675 gives 2.68,
    Python gives 2.67); ``format_number`` uses the exact value.
    """
    x = _col(x)
    text = F.replace(F.format_number(x, digits), F.lit(","), F.lit(""))
    return F.when(x.isNotNull(), try_cast(text, "double"))


def scaled_round_half_even(x: Column | str, digits: int) -> Column:
    """Scale, round half to even, unscale (the rounding of ``numpy.round``)."""
    x = _col(x)
    scale = float(10 ** digits)
    return F.rint(x * scale) / scale


def floor_cents(x: Column | str) -> Column:
    """``floor(x * 100) / 100`` in double arithmetic."""
    return F.floor(_col(x) * 100) / 100


def starting_price(odds: Column | str) -> Column:
    """Fractional price of a results odds text.

    First whitespace token; a trailing favourite mark (f, jf, F) removed;
    'Evens' (any case) is 1, '-' is 1000, 'a/b' is a/b unrounded, an integer
    n is n; anything else is null.
    """
    odds = _col(odds)
    # One match for each kind of text: prices are read from every result.
    end = r"(?i:j?f)?(?!\S)"
    fraction, whole = rf"^\s*(\d+)/(\d+){end}", rf"^\s*(\d+){end}"
    num, den = (try_cast(F.regexp_extract(odds, fraction, k), "double") for k in (1, 2))
    return (
        F.when(odds.rlike(fraction), F.try_divide(num, den))
        .when(odds.rlike(whole), try_cast(F.regexp_extract(odds, whole, 1), "double"))
        .when(odds.rlike(rf"^\s*(?i:evens){end}"), F.lit(1.0))
        .when(odds.rlike(r"^\s*-(?!\S)"), F.lit(NO_STARTING_PRICE))
    )


def quote_value(cell: Column) -> Column:
    """Value of one bookmaker cell: trimmed 'a/b' rounded to 2 places (ties
    to even) or an integer n; anything else is null."""
    t = F.trim(cell)
    num = try_cast(F.regexp_extract(t, r"^(\d+)/(\d+)$", 1), "double")
    den = try_cast(F.regexp_extract(t, r"^(\d+)/(\d+)$", 2), "double")
    return (
        F.when(t.rlike(r"^\d+/\d+$"), round_half_even(F.try_divide(num, den), 2))
        .when(t.rlike(r"^\d+$"), try_cast(t, "double"))
    )


def parse_cells(cells: Column | str) -> Column:
    """Parsed quotes of a bookmaker row in cell order; unparsable cells skipped."""
    values = F.transform(_col(cells), quote_value)
    return F.filter(values, lambda v: v.isNotNull())


def mean_quote(odd_list: Column | str) -> Column:
    """Mean of a parsed quote list rounded to 2 places; null when empty."""
    lst = _col(odd_list)
    total = F.aggregate(lst, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(lst) > 0, round_half_even(total / F.size(lst), 2))


def nth_quote(odd_list: Column | str, n: int = 11, default: float = 0.0) -> Column:
    """The n-th parsed quote (1-based), ``default`` when the list is shorter."""
    return F.coalesce(F.try_element_at(_col(odd_list), F.lit(n)), F.lit(default))


def finish_text(finished: Column | str) -> Column:
    return F.trim(_col(finished))


def is_win(finished: Column | str) -> Column:
    """True when the trimmed finish is '1' (or '1.0'); false otherwise."""
    t = F.trim(_col(finished))
    return F.coalesce(t.isin("1", "1.0"), F.lit(False))


def is_void(finished: Column | str) -> Column:
    """True when the runner did not run ('NR') or has no result (null)."""
    t = F.trim(_col(finished))
    return t.isNull() | (t == "NR")


def finish_position(finished: Column | str, horses_race: Column | str) -> Column:
    """Numeric finish: the finish if digits (optionally '.0'), else the field
    size if digits, else 99."""
    t = F.trim(_col(finished))
    fin = F.when(t.rlike(r"^\d+(\.0)?$"),
                 try_cast(F.regexp_replace(t, r"\.0$", ""), "int"))
    hr = F.trim(_col(horses_race))
    field = F.when(hr.rlike(r"^\d+$"), try_cast(hr, "int"))
    return F.coalesce(fin, field, F.lit(99)).cast("int")


def payoff(stake: float, back: Column | str, finished: Column | str) -> Column:
    """Payoff of a back bet: a win pays stake x (back - 1); 'NR' or a null
    finish pays 0; any other finish loses the stake. Without a price only a
    void bet has a payoff. Rounded to 2 places."""
    back = _col(back)
    won = is_win(finished)
    raw = (F.when(is_void(finished), F.lit(0.0))
           .when(back.isNull(), F.lit(None).cast("double"))
           .when(won, F.lit(stake) * (back - 1))
           .otherwise(F.lit(-stake)))
    return round_half_even(raw, 2)
