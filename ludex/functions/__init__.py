"""Column expressions shared by the jobs."""

from ludex.functions.values import (
    blank_to_null,
    falsy_to_null,
    falsy_or,
    is_blank,
    truthy_or_false,
)
from ludex.functions.timegrid import (
    floor_to_minutes,
    next_slot,
    utc_month,
    utc_text,
)
from ludex.functions.codes import MAP_CODE_PATTERN, is_map_code
