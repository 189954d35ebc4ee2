"""Column expressions shared by the readers, rules and reports.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation with no Python in the task.
"""

from repayscore.functions.dates import format_day_first, month_of, parse_day_first, try_parse_day_first
from repayscore.functions.draws import bernoulli, uniform_choice, uniform_int
from repayscore.functions.numbers import floor_div, is_int_text, parse_int_text
from repayscore.functions.text import is_blank, require_text, strip_ws

__all__ = [
    "bernoulli",
    "floor_div",
    "format_day_first",
    "is_blank",
    "is_int_text",
    "month_of",
    "parse_day_first",
    "parse_int_text",
    "require_text",
    "strip_ws",
    "try_parse_day_first",
    "uniform_choice",
    "uniform_int",
]
