"""Text forms of numbers.

Exported chart values carry a number twice: as text (``value``) and as a
double (``valuenum``). A row is *numeric* when the text is exactly the printed
form of the double, as Python and pandas print floats: the shortest decimal
that reads back to the same double, ``.0`` on whole numbers, and no exponent
for magnitudes from 1e-4 up to 1e16. Spark's own cast prints the same digits
but switches to an exponent outside [1e-3, 1e7); this module re-spells those
cases, JVM-side, so the comparison stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def python_float_text(c: Column | str) -> Column:
    """The text Python's ``repr(float)`` gives for a double column."""
    x = _col(c).cast("double")
    s = x.cast("string")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    mant = F.regexp_extract(s, r"^-?([0-9.]+)E", 1)
    exp = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).cast("int")
    # Significant digits of the mantissa, trailing zeros removed ("1.0" -> "1").
    stripped = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), "0+$", "")
    digits = F.when(stripped == "", F.lit("0")).otherwise(stripped)
    ndig = F.length(digits)
    int_len = exp + F.lit(1)

    # exponent >= 0: the point falls after int_len digits, padding with zeros.
    whole = F.concat(digits, F.repeat(F.lit("0"), F.greatest(int_len - ndig, F.lit(0))), F.lit(".0"))
    split = F.concat(F.substr(digits, F.lit(1), int_len), F.lit("."), F.substr(digits, int_len + F.lit(1), ndig))
    positive_exp = F.when(ndig <= int_len, whole).otherwise(split)
    # exponent < 0: "0." then -exp - 1 zeros, then the digits.
    negative_exp = F.concat(F.lit("0."), F.repeat(F.lit("0"), F.lit(-1) - exp), digits)
    plain = F.concat(sign, F.when(exp >= 0, positive_exp).otherwise(negative_exp))

    # Python's exponent spelling: no trailing ".0" on the mantissa, signed two-digit exponent.
    expo = F.concat(
        sign,
        F.regexp_replace(mant, r"\.0$", ""),
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp) < 10, F.concat(F.lit("0"), F.abs(exp).cast("string"))).otherwise(F.abs(exp).cast("string")),
    )
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(s == "Infinity", F.lit("inf"))
        .when(s == "-Infinity", F.lit("-inf"))
        .when(F.instr(s, "E") == 0, s)
        .when((exp >= -4) & (exp < 16), plain)
        .otherwise(expo)
    )
