"""Column expressions: keys, dates, text parsing and CSV line splitting.

Everything here builds built-in Spark expressions, so it stays inside
whole-stage code generation.  The one exception is ``normalised_name``, a
vectorised pandas UDF meant for the (small) set of distinct country names.
"""

from starmart.functions.keys import (
    calendar_day, date_key, date_parts, hashed_key, location_key, month_label,
    period_label, region_key, truncate_int, week_start,
)
from starmart.functions.text import normalised_name, parse_count_text
