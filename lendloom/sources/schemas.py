"""Schema definitions for the source tables.

One-to-many relationships:

    application -> bureau -> bureau_balance
    application -> previous_application -> pos_cash_balance, installments_payments

Columns named ``days_*`` and ``months_balance`` are offsets from the client's current
application; negative values are earlier. DPD means days past due.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from lendloom.operators.columns import MissingColumnsError, conform, missing_columns

CLIENT_ID = "sk_id_curr"
LOAN_ID = "sk_id_bureau"
CONTRACT_ID = "sk_id_prev"
CLIENT_CONTRACT_KEY = (CLIENT_ID, CONTRACT_ID)

# The categorical value that sources use for "not available".
PLACEHOLDER = "XNA"


@dataclass(frozen=True, eq=False)
class Source:
    """The schema of an input table, with its required and optional columns."""

    name: str
    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)
    aliases: tuple[str, ...] = ()

    @property
    def columns(self) -> dict[str, str]:
        """All declared columns with their types."""
        return {**self.required, **self.optional}

    def named(self, name: str) -> "Source":
        """Return a copy with the same schema, a new name and no aliases."""
        return replace(self, name=name, aliases=())

    def types(self, *columns: str) -> dict[str, str]:
        """Return the types of the given columns (default: the required columns)."""
        return {name: self.columns[name] for name in columns or self.required}

    def schema(self, *columns: str) -> str:
        """Return a DDL schema string for the given columns (default: the required columns)."""
        return ", ".join(map(" ".join, self.types(*columns).items()))

    def conform(
        self, df: DataFrame, *columns: str, keep: Iterable[str] = ()
    ) -> DataFrame:
        """Select the given columns (default: the required columns), cast to their declared types.

        Raises ``MissingColumnsError`` if any are missing. Columns in ``keep`` pass through unchanged.
        """
        return conform(df, self.types(*columns), self.name, keep)


APPLICATION = Source(
    "application",
    required={
        CLIENT_ID: "bigint",
        "target": "int",
        "name_contract_type": "string",
        "code_gender": "string",
        "amt_income_total": "double",
    },
    optional={
        "amt_credit": "double",
        "days_birth": "bigint",
        "remark": "string",
        "decided_at": "timestamp_ntz",
    },
    aliases=("application_train",),
)

BUREAU = Source(
    "bureau",
    required={
        CLIENT_ID: "bigint",
        LOAN_ID: "bigint",
        "credit_active": "string",
        "days_credit": "double",
        "amt_credit_sum": "double",
        "amt_credit_sum_debt": "double",
        "amt_credit_max_overdue": "double",
    },
    optional={"credit_type": "string", "received_at": "timestamp_ntz"},
)

BUREAU_BALANCE = Source(
    "bureau_balance",
    required={LOAN_ID: "bigint", "months_balance": "double", "status": "string"},
    optional={"received_at": "timestamp_ntz"},
)

PREVIOUS_APPLICATION = Source(
    "previous_application",
    required={
        CLIENT_ID: "bigint",
        CONTRACT_ID: "bigint",
        "name_contract_status": "string",
        "days_decision": "double",
        "amt_application": "double",
        "amt_credit": "double",
        "amt_annuity": "double",
        "cnt_payment": "double",
    },
    optional={
        "amt_down_payment": "double",
        "name_contract_type": "string",
        "received_at": "timestamp_ntz",
    },
)

POS_CASH_BALANCE = Source(
    "pos_cash_balance",
    required={
        CLIENT_ID: "bigint",
        "months_balance": "double",
        "sk_dpd": "double",
        "sk_dpd_def": "double",
        "cnt_instalment": "double",
        "cnt_instalment_future": "double",
    },
    optional={
        CONTRACT_ID: "bigint",
        "name_contract_status": "string",
        "received_at": "timestamp_ntz",
    },
)

INSTALLMENTS_PAYMENTS = Source(
    "installments_payments",
    required={
        CLIENT_ID: "bigint",
        CONTRACT_ID: "bigint",
        "days_instalment": "double",
        "days_entry_payment": "double",
        "amt_instalment": "double",
        "amt_payment": "double",
    },
    optional={"num_instalment_number": "bigint", "received_at": "timestamp_ntz"},
)

HISTORY_SOURCES = (
    BUREAU,
    BUREAU_BALANCE,
    PREVIOUS_APPLICATION,
    POS_CASH_BALANCE,
    INSTALLMENTS_PAYMENTS,
)
SOURCES = (APPLICATION, *HISTORY_SOURCES)
CLIENT_HISTORY_SOURCES = tuple(
    source for source in HISTORY_SOURCES if CLIENT_ID in source.required
)

BUREAU_CORRECTIONS = Source(
    "bureau_corrections",
    required={
        "correction_id": "bigint",
        "change_type": "string",
        "issued_at": "timestamp_ntz",
        **BUREAU.required,
        "credit_type": "string",
    },
    optional={"received_at": "timestamp_ntz"},
)

CSV_LINES = Source(
    "csv_lines",
    required={"file_name": "string", "line_no": "bigint", "line_text": "string"},
)

COLUMNS_DESCRIPTION = Source(
    "columns_description",
    required={
        "entry_no": "bigint",
        "table_name": "string",
        "column_name": "string",
        "description": "string",
    },
)

DICTIONARY_FILES = Source(
    "dictionary_files", required={"file_name": "string", "file_bytes": "binary"}
)

Tables = Mapping[Source, DataFrame]


def get_source_by_name(name: str) -> Source:
    """Look up one of the six sources by name."""
    for source in SOURCES:
        if source.name == name:
            return source
    raise ValueError(
        f"Unknown source {name!r}; choose from {[source.name for source in SOURCES]}"
    )


def require_sources(tables: Tables) -> Tables:
    """Return the tables, or raise one ``MissingColumnsError`` listing missing columns per table."""
    missing = {
        source.name: columns
        for source, df in tables.items()
        if (columns := missing_columns(df, source.required))
    }
    if missing:
        raise MissingColumnsError(missing)
    return tables
