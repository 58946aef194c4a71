"""Column expressions used across the operators."""

from lendscore.functions.bands import band, risk_band, risk_tier, salary_band, salary_bracket
from lendscore.functions.ids import normalize_id, person_key, valid_national_id
from lendscore.functions.dates import month_start, months_before
from lendscore.functions.draws import uniform_draw

__all__ = [
    "band", "risk_band", "risk_tier", "salary_band", "salary_bracket",
    "normalize_id", "person_key", "valid_national_id",
    "month_start", "months_before", "uniform_draw",
]
