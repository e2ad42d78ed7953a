"""Schemas, keys and column limits of the tables that the library reads and writes."""

from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def make_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


HOLDER, INSURED, BENEFICIARY = 1, 2, 3
ROLE_NAMES = {HOLDER: "holder", INSURED: "insured", BENEFICIARY: "beneficiary"}

# Policy system codes for an in-force policy, an effective change, and the last committed row of a change.
IN_FORCE = 0
EFFECTIVE = 2
LAST_COMMIT = "Y"

# Sentinel stored in the contact table for a missing record ID.
MISSING_ID = 0

CONTACT_SCHEMA = make_schema(
    role_type=_INT,
    list_id=_ID,
    policy_id=_ID,
    name=_TEXT,
    certi_code=_TEXT,
    mobile_tel=_TEXT,
    email=_TEXT,
    update_time=DateType(),
    address_id=_ID,
    address_1=_TEXT,
    insert_timestamp=_TIME,
    update_timestamp=_TIME,
    scn=_ID,
    commit_scn=_ID,
    row_id=_TEXT,
)
CONTACT_COLUMNS = tuple(CONTACT_SCHEMA.names)
RECORD_KEY = ("role_type", "list_id")
KEY_SCHEMA = StructType([CONTACT_SCHEMA[name] for name in RECORD_KEY])

# The contact schema plus lineage columns and the quarantine reason, if any.
TRACED_SCHEMA = StructType(
    [
        *CONTACT_SCHEMA,
        *make_schema(load_id=_TEXT, table_name=_TEXT, range_key=_ID, reason=_TEXT),
    ]
)

# Maximum lengths of the contact table's string columns, in UTF-8 bytes.
BYTE_LIMITS = MappingProxyType(
    {
        "name": 300,
        "certi_code": 50,
        "mobile_tel": 40,
        "email": 100,
        "address_1": 600,
        "row_id": 18,
    }
)

# Contact table columns that can be indexed and searched.
INDEXED_COLUMNS = (
    "address_1",
    "email",
    "mobile_tel",
    "certi_code",
    "policy_id",
    "update_time",
    "update_timestamp",
)

# Contact channel columns.
CHANNEL_COLUMNS = ("mobile_tel", "email", "address_1")

_PARTY_FIELDS = dict(
    list_id=_ID,
    policy_id=_ID,
    name=_TEXT,
    certi_code=_TEXT,
    mobile_tel=_TEXT,
    email=_TEXT,
    update_time=_TIME,
    address_id=_ID,
)
_CURRENT_SCHEMA = make_schema(**_PARTY_FIELDS, row_id=_TEXT, scn=_ID)
_LOG_SCHEMA = make_schema(
    log_id=_ID,
    policy_chg_id=_ID,
    last_cmt_flg=_TEXT,
    **_PARTY_FIELDS,
    row_id=_TEXT,
    scn=_ID,
)

SCHEMAS = {
    "t_policy_holder": _CURRENT_SCHEMA,
    "t_insured_list": _CURRENT_SCHEMA,
    "t_contract_bene": _CURRENT_SCHEMA,
    "t_policy_holder_log": _LOG_SCHEMA,
    "t_insured_list_log": _LOG_SCHEMA,
    "t_contract_bene_log": _LOG_SCHEMA,
    "t_contract_master": make_schema(policy_id=_ID, liability_state=_INT),
    "t_policy_change": make_schema(policy_chg_id=_ID, policy_chg_status=_INT),
    "t_address": make_schema(address_id=_ID, address_1=_TEXT),
    "stored_contacts": CONTACT_SCHEMA,
    "change_feed": make_schema(
        event_id=_ID,
        table_name=_TEXT,
        op_type=_TEXT,
        scn=_ID,
        commit_scn=_ID,
        commit_time=_TIME,
        captured_at=_TIME,
        row_id=_TEXT,
        **_PARTY_FIELDS,
        address_1=_TEXT,
    ),
    "lookup_requests": make_schema(
        request_id=_ID,
        requested_at=_TIME,
        column_name=_TEXT,
        search_text=_TEXT,
        policy_id=_ID,
        range_start=_TIME,
        range_end=_TIME,
    ),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def check_schema(name: str, actual_schema: StructType) -> None:
    """Validate ``actual_schema`` against the table's declared schema, ignoring case, column order and extra columns."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[name]:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")


@dataclass(frozen=True)
class PartyTable:
    """A source table holding either the current state or the change log of one role's records."""

    name: str
    role_type: int
    is_log: bool

    @property
    def key(self) -> str:
        """The range key column used to split a load into chunks."""
        return "log_id" if self.is_log else "list_id"

    @property
    def needs(self) -> tuple[str, ...]:
        """The names of the source tables required to load this table."""
        return (
            self.name,
            "t_policy_change" if self.is_log else "t_contract_master",
            "t_address",
        )


POLICY_HOLDER = PartyTable("t_policy_holder", HOLDER, is_log=False)
INSURED_LIST = PartyTable("t_insured_list", INSURED, is_log=False)
CONTRACT_BENE = PartyTable("t_contract_bene", BENEFICIARY, is_log=False)
POLICY_HOLDER_LOG = PartyTable("t_policy_holder_log", HOLDER, is_log=True)
INSURED_LIST_LOG = PartyTable("t_insured_list_log", INSURED, is_log=True)
CONTRACT_BENE_LOG = PartyTable("t_contract_bene_log", BENEFICIARY, is_log=True)

CURRENT_TABLES = (POLICY_HOLDER, INSURED_LIST, CONTRACT_BENE)
LOG_TABLES = (POLICY_HOLDER_LOG, INSURED_LIST_LOG, CONTRACT_BENE_LOG)
PARTY_TABLES = CURRENT_TABLES + LOG_TABLES

# Maps each foreign key of a party record to its lookup table.
LOOKUP_TABLES = {
    "policy_id": "t_contract_master",
    "policy_chg_id": "t_policy_change",
    "address_id": "t_address",
}
SOURCE_TABLES = (*(table.name for table in PARTY_TABLES), *LOOKUP_TABLES.values())


def party_table(name: str) -> PartyTable:
    """Look up a party table by name (case-insensitive)."""
    tables_by_name = {table.name: table for table in PARTY_TABLES}
    if name.lower() not in tables_by_name:
        raise ValueError(
            f"{name!r} is not a party table; choose from {', '.join(tables_by_name)}"
        )
    return tables_by_name[name.lower()]


def indexed_column(name: str) -> str:
    """Validate that ``name`` is an indexable column (case-insensitive) and return it in lowercase."""
    if name.lower() not in INDEXED_COLUMNS:
        raise ValueError(
            f"{name!r} cannot be indexed; choose from {', '.join(INDEXED_COLUMNS)}"
        )
    return name.lower()
