"""Column expressions shared by every job: blank tests, strict date parsing,
exact money arithmetic.  All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from snowcart.functions.dates import calendar_parts, mdy_texts, parse_mdy
from snowcart.functions.money import cents, exact_avg, exact_sum, to_double, two_decimals
from snowcart.functions.text import is_blank, non_blank

__all__ = ["calendar_parts", "mdy_texts", "parse_mdy", "cents", "exact_avg", "exact_sum", "to_double",
           "two_decimals", "is_blank", "non_blank"]
