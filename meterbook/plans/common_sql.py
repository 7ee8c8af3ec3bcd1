"""Shared DuckDB SQL fragments for the reference queries. Input tables are referenced by name."""

IN_JANUARY = "BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'"
ON_RUN_DATE = "usage_date = DATE '2024-02-01'"

TOTAL_BYTES = "(average_database_bytes::HUGEINT + average_failsafe_bytes)"
CUSTOMER = "string_split(database_name, '_')[-1]"
ACCOUNT_TYPE = "string_split(database_name, '_')[-2]"
WORKLOAD = "string_split(warehouse_name, '_')[-2]"

COST = """(spm_credits::DOUBLE + int_credits::DOUBLE) * 3.52::DOUBLE
          + (avg_storage_gib::DOUBLE / 1000) * 23"""

BILL_TOTALS = """count(*) AS database_count, sum(avg_storage_gib) AS avg_storage_gib,
                 sum(spm_credits + int_credits) AS credits, sum(cost) AS cost"""

REFUSED = "(SELECT account FROM access_errors WHERE database_name IS NULL)"


def bytes_to_gib(total_bytes: str, days: str | int = 1) -> str:
    """Convert bytes to GiB per day, rounding half-up to two decimals with integer arithmetic."""
    divisor = f"(1073741824::HUGEINT * ({days}))"
    hundredths = f"sign({total_bytes}) * ((200 * abs({total_bytes}) + {divisor}) // (2 * {divisor}))"
    return f"(({hundredths})::DECIMAL(36,0) * 0.01)::DECIMAL(38,2)"


def round_double(value: str, as_type: str = "DOUBLE") -> str:
    """Round a double to two decimal places based on its exact binary value."""
    return f"printf('%.2f', {value})::{as_type}"


def warehouse_name_for(database: str, workload: str) -> str:
    tokens = f"string_split({database}, '_')"
    return f"array_to_string({tokens}[:-2] || ['{workload}', {tokens}[-1]], '_')"


def account_key_part(position: int) -> str:
    part = f"split_part(account_key, '-', {position})"
    return f"upper({part}[:1]) || lower({part}[2:])"


def build_bills_sql(
    storage_sql: str, metering_sql: str, by: str = "", days: str | int = 31
) -> str:
    """Build the SQL that computes per-database bills from two usage subqueries.

    ``storage_sql`` provides ``bytes`` per database and ``metering_sql`` provides ``credits`` per
    warehouse. ``by`` is an optional additional join key that must be present in both.
    """
    warehouse_joins = "\n".join(
        f"LEFT JOIN ({metering_sql}) w_{workload} ON w_{workload}.account = s.account"
        f" AND w_{workload}.warehouse_name = {warehouse_name_for('s.database_name', workload)}"
        + (f" AND w_{workload}.{by} = s.{by}" if by else "")
        for workload in ("SPM", "INT")
    )
    return f"""
SELECT *, {round_double(COST, "DECIMAL(38,2)")} AS cost
FROM (SELECT s.* EXCLUDE (bytes), {bytes_to_gib("coalesce(s.bytes, 0)", days)} AS avg_storage_gib,
             round(coalesce(w_SPM.credits, 0), 2)::DECIMAL(38,2) AS spm_credits,
             round(coalesce(w_INT.credits, 0), 2)::DECIMAL(38,2) AS int_credits
      FROM ({storage_sql}) s
      {warehouse_joins})
"""


def build_january_costs_sql(
    storage: str = "storage_usage", metering: str = "warehouse_metering"
) -> str:
    return build_bills_sql(
        f"""SELECT account, database_name, sum({TOTAL_BYTES}) AS bytes FROM {storage}
            WHERE usage_date {IN_JANUARY} GROUP BY ALL""",
        f"""SELECT account, warehouse_name, sum(credits_used) AS credits FROM {metering}
            WHERE start_time::DATE {IN_JANUARY} GROUP BY ALL""",
    )


def build_monthly_costs_sql(
    storage: str = "storage_usage", metering: str = "warehouse_metering"
) -> str:
    return build_bills_sql(
        f"""SELECT date_trunc('month', usage_date)::DATE AS month_start, account, database_name,
                   sum({TOTAL_BYTES}) AS bytes
            FROM {storage} GROUP BY ALL""",
        f"""SELECT date_trunc('month', start_time)::DATE AS month_start, account, warehouse_name,
                   sum(vast)::DECIMAL(36,0) + round(sum(credits_used - vast), 2) AS credits
            FROM (SELECT *, if(abs(credits_used) >= 1e18, floor(credits_used), 0) AS vast
                  FROM {metering})
            GROUP BY ALL""",
        by="month_start",
        days="day(last_day(s.month_start))",
    )


JANUARY_COSTS = build_january_costs_sql()

MONTHLY_COSTS = build_monthly_costs_sql()

DAILY_CREDITS = """
SELECT account, warehouse_name, start_time::DATE AS usage_date,
       coalesce(sum(credits_used), 0) AS credits
FROM warehouse_metering GROUP BY ALL
"""

EXPECTED_WAREHOUSES = f"""
SELECT account, database_name,
       unnest([{warehouse_name_for("database_name", "SPM")},
               {warehouse_name_for("database_name", "INT")}]) AS warehouse_name
FROM (SELECT DISTINCT account, database_name FROM storage_usage WHERE usage_date {IN_JANUARY})
"""
