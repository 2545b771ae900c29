"""Business rules that are configurable per distributor."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from channelwise.sources.schemas import PORTAL_HEADERS


@dataclass(frozen=True)
class Branch:
    """A branch of the distributor and the state whose customers it serves."""

    id: int
    name: str
    state: str


@dataclass(frozen=True)
class Rules:
    """Configuration for the digital channel, the sales lookback window and branch coverage.

    Attributes:
        channel_layout: the order layout that marks an invoice as ordered through the portal.
        channel_label: the display name of that channel in reports.
        window_months: the lookback window of the sales fact, in months before the anchor.
        cycle_start_month: the first month of the commercial year.
        branches: the branches that have a name and a region.
        portal_sheet: the name of the users sheet in the portal's workbooks.
        portal_headers: the header of each export column in the portal's files.
    """

    channel_layout: str = "PORTAL"
    channel_label: str = "Portal"
    window_months: int = 24
    cycle_start_month: int = 7
    branches: tuple[Branch, ...] = (
        Branch(1, "Matriz", "MG"),
        Branch(2, "Filial", "GO"),
    )
    portal_sheet: str = "Relatorio"
    portal_headers: Mapping[str, str] = field(default_factory=PORTAL_HEADERS.copy)

    def __post_init__(self) -> None:
        if self.window_months < 1:
            raise ValueError(
                f"window_months must be positive, not {self.window_months}"
            )
        if not 1 <= self.cycle_start_month <= 12:
            raise ValueError(
                f"cycle_start_month must be 1 to 12, not {self.cycle_start_month}"
            )
        states = [branch.state for branch in self.branches]
        if not states or len(set(states)) < len(states):
            raise ValueError(
                "there must be at least one branch, and only one per state"
            )
        if list(self.portal_headers) != list(PORTAL_HEADERS):
            raise ValueError(
                f"portal_headers must name the columns {', '.join(PORTAL_HEADERS)}"
            )

    @classmethod
    def from_dict(cls, settings: Mapping) -> Rules:
        """Build rules from parsed JSON. Omitted settings, including individual headers, keep their defaults."""
        kwargs = {
            **settings,
            "portal_headers": {**PORTAL_HEADERS, **settings.get("portal_headers", {})},
        }
        if "branches" in kwargs:
            kwargs["branches"] = tuple(
                Branch(**branch) for branch in kwargs["branches"]
            )
        return cls(**kwargs)

    @property
    def branch_names(self) -> dict[int, str]:
        """Mapping of branch ID to branch name."""
        return {branch.id: branch.name for branch in self.branches}

    @property
    def branch_of_state(self) -> dict[str, int]:
        """Mapping of state to the ID of the branch that serves it."""
        return {branch.state: branch.id for branch in self.branches}


DEFAULT_RULES = Rules()
