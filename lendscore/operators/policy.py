"""A lending policy as data: band edges and the limit multiplier of each pair of bands.

``LimitPolicy`` turns income and default probability into bands and a credit
limit with plain column expressions, so two policies can be applied to the
same rows side by side.  A policy can be changed with ``dataclasses.replace``
and kept as JSON.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscore import config
from lendscore.functions.bands import band


@dataclass(frozen=True)
class LimitPolicy:
    """Right-closed bands and ``multipliers[salary_label]``, one per risk band.

    A pair of bands without a multiplier gives no limit.
    """
    salary_edges: tuple = tuple(config.SALARY_BAND_EDGES)
    salary_labels: tuple = tuple(config.SALARY_BAND_LABELS)
    risk_edges: tuple = tuple(config.RISK_BAND_EDGES)
    risk_labels: tuple = tuple(config.RISK_BAND_LABELS)
    multipliers: tuple = tuple((label, tuple(m)) for label, m in config.POLICY_MULTIPLIERS.items())

    def __post_init__(self):
        unknown = [label for label, _ in self.multipliers if label not in self.salary_labels]
        uneven = [label for label, m in self.multipliers if len(m) != len(self.risk_labels)]
        if unknown or uneven:
            raise ValueError(f"multipliers need a salary band and one value per risk band: {unknown + uneven}")

    def salary_band(self, income: Column | str) -> Column:
        return band(income, self.salary_edges, self.salary_labels)

    def risk_band(self, prob: Column | str) -> Column:
        return band(prob, self.risk_edges, self.risk_labels)

    def multiplier(self, income: Column | str, prob: Column | str) -> Column:
        """The multiplier of a pair of bands; null without one."""
        table = F.create_map(*[F.lit(v) for label, row in self.multipliers
                               for risk, m in zip(self.risk_labels, row) for v in (f"{label}|{risk}", float(m))])
        return F.try_element_at(table, F.concat(self.salary_band(income), F.lit("|"), self.risk_band(prob)))

    def credit_limit(self, income: Column | str, prob: Column | str) -> Column:
        income = F.col(income) if isinstance(income, str) else income
        return income * self.multiplier(income, prob)

    def cells(self) -> list[tuple[str, str, float]]:
        """(salary band, risk band, multiplier) of the whole table."""
        return [(label, risk, float(m)) for label, row in self.multipliers for risk, m in zip(self.risk_labels, row)]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "LimitPolicy":
        data = {k: tuple(v) for k, v in json.loads(text).items()}
        data["multipliers"] = tuple((label, tuple(m)) for label, m in data["multipliers"])
        return cls(**data)


CURRENT_POLICY = LimitPolicy()
