"""Tests for loads between relational databases, using embedded Derby databases."""

import threading
from dataclasses import replace
from datetime import timedelta

import pytest
from rolebook.database import ORACLE, Database, embedded_database
from rolebook.schemas import (
    BYTE_LIMITS,
    CONTACT_SCHEMA,
    RECORD_KEY,
)
from tests.support import NOON, values

LATER = NOON + timedelta(days=1)


@pytest.fixture
def database(spark):
    with embedded_database(spark) as empty_db:
        yield empty_db


@pytest.fixture
def contact_store(spark):
    """A target database that commits every four rows."""
    with embedded_database(spark) as empty_db:
        yield replace(empty_db, batch_size=4)


def test_oracle_uses_byte_length_semantics_and_repr_hides_credentials(spark):
    # The URL and password are dummy values.
    database = Database(
        spark, "jdbc:oracle:thin:@db.example:1521/policies", {"password": "made-up"}
    )
    assert database.dialect is ORACLE and "made-up" not in repr(database)
    columns = database.dialect.columns(CONTACT_SCHEMA, BYTE_LIMITS, RECORD_KEY)
    assert (
        "list_id NUMBER(19) NOT NULL" in columns
        and "email VARCHAR2(100 BYTE)," in columns
    )
