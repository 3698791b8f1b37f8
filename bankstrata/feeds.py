"""File formats and declared schemas for the bank's six source feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A feed column with its source name (``declared``), normalized name and data type.

    A load rejects a batch if the column's null fraction exceeds ``max_null_share``.
    """

    declared: str
    name: str
    type: str = "string"
    strict_type: str | None = None
    max_null_share: float = 1.0


@dataclass(frozen=True)
class Feed:
    """A source table delivered as files to the bronze directory of the same name.

    ``multiline`` allows line breaks in quoted CSV values, but makes files non-splittable (one task
    per file). ``timestamp_format`` overrides the default ISO format with a Spark datetime pattern.
    ``json_nan`` accepts the ``"NaN"`` and ``"Infinity"`` that some JSON writers use for numbers.
    """

    name: str
    file_format: str
    fields: tuple[Field, ...]
    multiline: bool = False
    timestamp_format: str | None = None
    json_nan: bool = True

    @property
    def columns(self) -> list[str]:
        """The business columns in file order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The business columns and their types, as a DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def key(self) -> str:
        """The business key column. Source data may contain null or duplicate keys."""
        return self.fields[0].name

    @property
    def archive_name(self) -> str:
        """The name of the Parquet table that stores the feed's full history."""
        return f"bank_{self.name}"

    @property
    def archive_schema(self) -> str:
        """``schema`` followed by lineage columns for the source file and its landing time."""
        return f"{self.schema}, source_file string, landed_at timestamp_ntz"

    def strict(self) -> Feed:
        """Return a copy that accepts only standard JSON and whose types preserve cents and leading zeros."""
        fields = tuple(
            replace(field, type=field.strict_type or field.type)
            for field in self.fields
        )
        return replace(self, fields=fields, json_nan=False)

    def with_null_limits(self, limits: Mapping[str, float]) -> Feed:
        """Return a copy with ``max_null_share`` overridden for the feed's columns listed in ``limits``."""
        fields = (
            replace(field, max_null_share=limits.get(field.name, field.max_null_share))
            for field in self.fields
        )
        return replace(self, fields=tuple(fields))


# Column names and types agreed with the source systems, in file order.
CUSTOMERS = Feed(
    "customers",
    "csv",
    (
        Field("Customer_id", "customer_id"),
        Field("Full_Name", "full_name"),
        Field("Customer_Email", "customer_email"),
        Field("dob", "dob"),
        Field("Customer_Phone", "customer_phone", "int", strict_type="string"),
    ),
)
BRANCHES = Feed(
    "branches",
    "csv",
    (
        Field("BranchId", "branch_id"),
        Field("Bank_Name", "bank_name"),
        Field("Branch_Registration", "branch_registration"),
        Field("Bank_city", "bank_city"),
    ),
)
ACCOUNTS = Feed(
    "accounts",
    "csv",
    (
        Field("AccountId", "account_id"),
        Field("CustomerID", "customer_id"),
        Field("AccountType", "account_type"),
        Field("Balance", "balance", "int", strict_type="decimal(10,2)"),
        Field("last_kyc_updated", "last_kyc_updated"),
        Field("branch_id", "branch_id"),
        Field("account_created", "account_created"),
    ),
)
TRANSACTIONS = Feed(
    "transactions",
    "csv",
    (
        Field("transaction_id", "transaction_id"),
        Field("AccountID", "account_id"),
        Field("TransactionOperation", "transaction_operation"),
        Field("transaction_type", "transaction_type"),
        Field("transaction_date", "transaction_date", "timestamp_ntz"),
        Field("Amount", "amount", "double"),
    ),
)
LOANS = Feed(
    "loans",
    "csv",
    (
        Field("Loan_id", "loan_id"),
        Field("Customer_id", "customer_id"),
        Field("Current Loan Amount", "current_loan_amount"),
        Field("Term", "term"),
        Field("Annual Income", "annual_income", "double"),
        Field("Years in current job", "years_in_current_job"),
        Field("Home Ownership", "home_ownership"),
        Field("Purpose", "purpose"),
        Field("Monthly Debt", "monthly_debt", "double"),
        Field("loan_sanctioned_date", "loan_sanctioned_date"),
    ),
)
CREDITS = Feed(
    "credits",
    "json",
    (
        Field("Customer_id", "customer_id"),
        Field("Credit Score", "credit_score", "double"),
        Field("Annual Income", "annual_income", "double"),
        Field("Years of Credit History", "years_of_credit_history", "double"),
        Field("Number of Open Accounts", "number_of_open_accounts", "double"),
        Field("Number of Credit Problems", "number_of_credit_problems", "double"),
        Field("Current Credit Balance", "current_credit_balance", "double"),
        Field("Maximum Open Credit", "maximum_open_credit", "double"),
        Field("Bankruptcies", "bankruptcies", "double"),
        Field("Tax Liens", "tax_liens", "double"),
        Field("Months since last delinquent", "months_since_last_delinquent", "double"),
    ),
)

FEEDS = {
    feed.name: feed
    for feed in (TRANSACTIONS, ACCOUNTS, CUSTOMERS, BRANCHES, LOANS, CREDITS)
}
