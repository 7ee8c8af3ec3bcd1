"""Build and parse the names that link databases, warehouses, customers and accounts.

Databases are named ``<prefix>_<account type>_<customer>``. Each has two warehouses, whose names add
a workload token before the customer, so ``DESK_UAT_X`` runs on ``DESK_UAT_SPM_X`` and
``DESK_UAT_INT_X``. Tokens may be empty, and names are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every database has one warehouse for each of these workloads.
WORKLOADS = ("SPM", "INT")


def customer(name: Column | str) -> Column:
    """Extract the customer, which is the last token of a database or warehouse name."""
    return F.substring_index(name, "_", -1)


def account_type(database: Column | str) -> Column:
    """Extract the second-last token of a database name, or null if it has only one token."""
    return _second_last_token(database)


def workload(warehouse: Column | str) -> Column:
    """Extract the workload from a warehouse name, or null if it does not follow the convention."""
    token = _second_last_token(warehouse)
    return F.when(token.isin(*WORKLOADS), token)


def build_warehouse_name(database: Column | str, workload_name: str) -> Column:
    """Build the warehouse name for a database and workload."""
    customer_name = customer(database)
    return F.concat(
        _strip_suffix(database, customer_name),
        F.lit(f"{workload_name}_"),
        customer_name,
    )


def parse_warehouse_database(warehouse: Column | str) -> Column:
    """Invert ``build_warehouse_name``, returning null if the name does not follow the convention."""
    prefix = _strip_suffix(warehouse, F.substring_index(warehouse, "_", -2))
    return F.when(
        _second_last_token(warehouse).isin(*WORKLOADS),
        F.concat(prefix, customer(warehouse)),
    )


def parse_environment(account_key: Column | str) -> Column:
    """Extract the capitalized environment from an ``<env>-<region>`` account key."""
    return _capitalized_key_part(account_key, 1)


def region(account_key: Column | str) -> Column:
    """Extract the capitalized region from an account key, or an empty string if it has none."""
    return _capitalized_key_part(account_key, 2)


def file_label(account_key: Column | str) -> Column:
    """Build the ``<Env>_<Region>`` label that legacy installations use for an account's ratio file."""
    return F.concat_ws("_", parse_environment(account_key), region(account_key))


def ratio_key(account_key: Column | str, database: Column | str) -> Column:
    """Build the ``<Env>_<Region>_<database>`` key used in JSON ratio files."""
    return F.concat_ws("_", file_label(account_key), database)


def parse_ratio_key_database(key: Column | str) -> Column:
    """Extract everything after a ratio key's second underscore; empty if it has fewer than two."""
    return F.substr(key, F.length(F.substring_index(key, "_", 2)) + 2)


def _second_last_token(name: Column | str) -> Column:
    last_two_tokens = F.substring_index(name, "_", -2)
    return F.when(F.instr(name, "_") > 0, F.substring_index(last_two_tokens, "_", 1))


def _strip_suffix(name: Column | str, suffix: Column) -> Column:
    return F.left(name, F.length(name) - F.length(suffix))


def _capitalized_key_part(account_key: Column | str, position: int) -> Column:
    part = F.split_part(account_key, F.lit("-"), F.lit(position))
    return F.concat(F.upper(F.left(part, F.lit(1))), F.lower(F.substr(part, F.lit(2))))
