"""A stacking rule that clamps the expiry to a ceiling and forfeits the excess. ``apply_ordered`` runs it in parallel."""

from dataclasses import dataclass

from assayer.functions.times import MS_PER_DAY
from assayer.operators.ordered_rules import Rule, Transitions
from assayer.operators.stacking import PERIOD_DAYS

# (shift, lower bound, upper bound): add the shift to an expiry, then clamp it to the bounds.
_Transition = tuple[int, int, int]


@dataclass(frozen=True)
class CeilingStacking:
    """Limit each expiry to ``ceiling_days`` after its purchase time, which is given in epoch milliseconds."""

    ceiling_days: int = 120
    period_days: int = PERIOD_DAYS

    schema = "expire_ms bigint, forfeited_ms bigint"

    def __post_init__(self) -> None:
        if not 1 <= self.period_days <= self.ceiling_days:
            raise ValueError(
                "period_days must be positive, and no more than ceiling_days"
            )

    @property
    def rule(self) -> Rule:
        """The per-row step function. Its state is the chain's current expiry."""
        ceiling_ms = self.ceiling_days * MS_PER_DAY
        period_ms = self.period_days * MS_PER_DAY

        def step(expiry: int | None, start: int) -> tuple[int, tuple[int, int]]:
            stacked_expiry = (
                start if expiry is None else max(expiry, start)
            ) + period_ms
            clamped_expiry = min(stacked_expiry, start + ceiling_ms)
            return clamped_expiry, (clamped_expiry, stacked_expiry - clamped_expiry)

        return step

    @property
    def transitions(self) -> Transitions:
        """The rule as composable state transitions: any sequence of purchases reduces to a single shift and clamp."""
        ceiling_ms = self.ceiling_days * MS_PER_DAY
        period_ms = self.period_days * MS_PER_DAY

        def apply(transition: _Transition, expiry: int | None) -> int:
            shift, lower_bound, upper_bound = transition
            return (
                lower_bound
                if expiry is None
                else min(max(expiry + shift, lower_bound), upper_bound)
            )

        return Transitions(
            of_row=lambda start: (period_ms, start + period_ms, start + ceiling_ms),
            compose=lambda first, second: (
                first[0] + second[0],
                apply(second, first[1]),
                apply(second, first[2]),
            ),
            apply=apply,
        )
