"""Business rules that can be configured without code changes."""

from collections.abc import Sequence
from dataclasses import dataclass, fields

from tallylake.functions.accounting import FOREIGN_CURRENCIES, LOCAL_CURRENCY


@dataclass(frozen=True)
class RuleSet:
    """Validation rules for loads and calculation rules for marts.

    Messages are validated at load time; ``quarantine_release`` revalidates rejected ones.
    The last three options apply whenever silver is read and don't require a reload.

    Attributes:
        document_statuses: Allowed document header statuses.
        currencies: Allowed document header currencies.
        receivable_statuses: Allowed customer invoice statuses.
        payable_statuses: Allowed vendor invoice statuses.
        cost_center_by_account: Whether to require a cost center only where the chart of accounts
            allows one for the line's account, rather than on every line.
        revenue_accounts: Revenue account number prefixes. Export revenue uses 512.
        convert_missing_amounts: Whether to convert a line without a local amount at its header's
            exchange rate, rather than fall back to its document amount.
        convert_paid_amounts: Whether to compute the outstanding local amount as the unpaid share
            of the local amount, rather than the local amount minus the paid document amount.
    """

    document_statuses: Sequence[str] = ("POSTED", "DRAFT", "VOID")
    currencies: Sequence[str] = (LOCAL_CURRENCY, *FOREIGN_CURRENCIES)
    receivable_statuses: Sequence[str] = (
        "OPEN",
        "PARTIAL",
        "PAID",
        "OVERDUE",
        "DISPUTED",
    )
    payable_statuses: Sequence[str] = ("OPEN", "PARTIAL", "PAID", "OVERDUE")
    cost_center_by_account: bool = False
    revenue_accounts: Sequence[str] = ("511",)
    convert_missing_amounts: bool = False
    convert_paid_amounts: bool = False

    def __post_init__(self):
        for option in fields(self):
            value = getattr(self, option.name)
            if option.type is not bool and (isinstance(value, str) or not value):
                raise ValueError(f"{option.name} must be a list of one or more texts")


STANDARD_RULES = RuleSet()
