"""Declared bank tables: column types and the rules each table must follow.

Types: ids are 64-bit; money is ``decimal(10,2)`` for balances and
``decimal(7,2)`` for transaction amounts; dates are ``date``. Rules are kept as
plain metadata so the audit jobs (``operators.quality``) and the write
operators (``operators.writes``) check the same things.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
D = T.DateType()
B = T.BooleanType()
I = T.IntegerType()
BALANCE = T.DecimalType(10, 2)
AMOUNT = T.DecimalType(7, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "cities": _schema(("city_id", L), ("city_name", S), ("region", S), ("postal_code", S)),
    "customers": _schema(
        ("customer_id", L), ("last_name", S), ("first_name", S), ("phone_number", S),
        ("email", S), ("city_id", L), ("address", S), ("identification_code_number", S),
        ("passport_number", S)),
    "branches": _schema(("branch_id", L), ("branch_name", S), ("city_id", L), ("address", S)),
    "employees": _schema(
        ("employee_id", L), ("last_name", S), ("first_name", S), ("phone_number", S),
        ("employee_email", S), ("speciality", S), ("branch_id", L)),
    "accounts": _schema(
        ("account_id", L), ("account_number", S), ("account_status", S), ("balance", BALANCE),
        ("currency", S), ("date_opened", D), ("customer_id", L)),
    "bank_cards": _schema(
        ("card_id", L), ("card_number", S), ("card_type", S), ("expiration_date", D),
        ("cvv_code", S), ("name_on_card", S), ("validity", B), ("account_id", L)),
    "transaction_types": _schema(
        ("transaction_type_id", L), ("type_name", S), ("is_positive", B),
        ("is_reversible", B), ("is_internal", B)),
    "counterparts": _schema(
        ("counterpart_id", L), ("counterpart_card_number", S), ("counterpart_name", S)),
    "card_transactions": _schema(
        ("transaction_id", L), ("transaction_type_id", L), ("bank_card_id", L), ("date", D),
        ("amount", AMOUNT), ("counterpart_id", L)),
    "feedback": _schema(
        ("feedback_id", L), ("customer_id", L), ("employee_id", L), ("rating", I),
        ("date_submitted", D), ("comments", S)),
    "service_requests": _schema(
        ("request_id", L), ("customer_id", L), ("request_type", S), ("request_status", S),
        ("date_requested", D), ("date_resolved", D), ("branch_id", L), ("employee_id", L)),
    "dump_lines": _schema(("line_id", L), ("file_name", S), ("line_no", L), ("line", S)),
}

BANK_TABLES = [
    "cities", "customers", "branches", "employees", "accounts", "bank_cards",
    "transaction_types", "counterparts", "card_transactions", "feedback", "service_requests",
]


def id_column(table: str) -> str:
    """Every table's key is its first column."""
    return SCHEMAS[table].fields[0].name


# Value lists of the enum rules, in declared order.
REGIONS = [
    "Vinnytska", "Volynska", "Dnipropetrovska", "Donetska", "Zhytomyrska", "Zakarpatska",
    "Zaporizka", "Ivano-Frankivska", "Kyivska", "Kirovohradska", "Luhanska", "Lvivska",
    "Mykolaivska", "Odeska", "Poltavska", "Rivnenska", "Sumska", "Ternopilska", "Kharkivska",
    "Khersonska", "Khmelnytska", "Cherkaska", "Chernihivska", "Chernivetska",
]
# "Finansial" is the stored spelling.
SPECIALITIES = [
    "Customer Consultant", "Branch Manager", "Finansial Consultant",
    "Customer Relationship Manager", "Card Services Specialist",
    "Internet Banking Specialist", "General Analyst",
]
REQUEST_TYPES = [
    "Account Inquiry", "Account Opening", "Account Closure", "Card Opening", "Card Inquiry",
    "Card Replacement", "Address Change", "Document Change", "Account Freeze/Unfreeze",
    "Card Freeze/Unfreeze", "Change of Contact Information", "Financial Advice",
    "Personal meeting request",
]
ACCOUNT_STATUSES = ["Open", "Closed", "Frozen"]
CURRENCIES = ["UAH", "USD", "EUR"]
CARD_TYPES = ["Visa", "Mastercard"]
REQUEST_STATUSES = ["Open", "Closed"]


@dataclass(frozen=True)
class TableRules:
    """The declared rules of one table."""

    required: list[str] = field(default_factory=list)
    max_length: dict[str, int] = field(default_factory=dict)
    # column -> exclusive bound on the absolute value
    max_abs: dict[str, int] = field(default_factory=dict)
    enums: dict[str, list[str]] = field(default_factory=dict)
    # column -> ("length", n) | ("prefix", text) | ("between", lo, hi)
    formats: dict[str, tuple] = field(default_factory=dict)
    unique: list[str] = field(default_factory=list)
    # column -> parent table (matched against the parent's id column)
    references: dict[str, str] = field(default_factory=dict)


RULES: dict[str, TableRules] = {
    "cities": TableRules(
        required=["city_id", "city_name", "region", "postal_code"],
        max_length={"city_name": 30, "region": 20, "postal_code": 5},
        enums={"region": REGIONS},
        formats={"postal_code": ("length", 5)},
    ),
    "customers": TableRules(
        required=["customer_id", "last_name", "first_name", "phone_number", "city_id",
                  "identification_code_number", "passport_number"],
        max_length={"last_name": 50, "first_name": 50, "phone_number": 17, "email": 255,
                    "address": 255, "identification_code_number": 10, "passport_number": 20},
        formats={"phone_number": ("prefix", "+380-")},
        unique=["phone_number", "identification_code_number", "passport_number"],
        references={"city_id": "cities"},
    ),
    "branches": TableRules(
        required=["branch_id", "branch_name", "city_id", "address"],
        max_length={"branch_name": 100, "address": 100},
        references={"city_id": "cities"},
    ),
    "employees": TableRules(
        required=["employee_id", "last_name", "first_name", "phone_number", "employee_email",
                  "branch_id"],
        max_length={"last_name": 50, "first_name": 50, "phone_number": 17,
                    "employee_email": 255, "speciality": 40},
        enums={"speciality": SPECIALITIES},
        formats={"phone_number": ("prefix", "+380-")},
        unique=["phone_number"],
        references={"branch_id": "branches"},
    ),
    "accounts": TableRules(
        required=["account_id", "account_status", "balance", "date_opened", "customer_id"],
        max_length={"account_number": 40, "account_status": 7, "currency": 3},
        max_abs={"balance": 10 ** 8},
        enums={"account_status": ACCOUNT_STATUSES, "currency": CURRENCIES},
        formats={"account_number": ("prefix", "UA")},
        unique=["account_number"],
        references={"customer_id": "customers"},
    ),
    "bank_cards": TableRules(
        required=["card_id", "expiration_date", "cvv_code", "name_on_card", "account_id"],
        max_length={"card_number": 20, "card_type": 12, "cvv_code": 4, "name_on_card": 80},
        enums={"card_type": CARD_TYPES},
        unique=["card_number"],
        references={"account_id": "accounts"},
    ),
    "transaction_types": TableRules(
        required=["transaction_type_id", "type_name"],
        max_length={"type_name": 20},
    ),
    "counterparts": TableRules(
        required=["counterpart_id", "counterpart_card_number"],
        max_length={"counterpart_card_number": 20, "counterpart_name": 255},
    ),
    "card_transactions": TableRules(
        required=["transaction_id", "transaction_type_id", "bank_card_id", "date", "amount"],
        max_abs={"amount": 10 ** 5},
        references={"transaction_type_id": "transaction_types", "bank_card_id": "bank_cards",
                    "counterpart_id": "counterparts"},
    ),
    "feedback": TableRules(
        required=["feedback_id", "customer_id", "employee_id", "rating", "date_submitted"],
        formats={"rating": ("between", 1, 5)},
        references={"customer_id": "customers", "employee_id": "employees"},
    ),
    "service_requests": TableRules(
        required=["request_id", "customer_id", "date_requested", "branch_id"],
        max_length={"request_type": 40, "request_status": 7},
        enums={"request_type": REQUEST_TYPES, "request_status": REQUEST_STATUSES},
        references={"customer_id": "customers", "branch_id": "branches",
                    "employee_id": "employees"},
    ),
}
