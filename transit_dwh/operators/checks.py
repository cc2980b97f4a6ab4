"""Integrity and data-quality checks; each returns the violating rows or counts.

Parquet tables cannot declare keys, so every guarantee the warehouse relies on
(unique keys, not-null columns, foreign keys, documented domains, type 2
history shape, one payment per ride) is a query. Child references are
aggregated to one row per distinct value before any anti join, so a hot key
(a shared guest account) costs one row, not millions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transit_dwh.functions.columns import END_OF_TIME, UUID_PATTERN, row_hash, rows_mark, ts_literal

# Documented domains of the coded attributes.
VEHICLE_TYPES = ["bus", "tram", "metro"]
PAYMENT_METHODS = ["card", "sbp", "wallet"]
PAYMENT_STATUSES = ["success", "failed", "pending"]


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_keys(df: DataFrame, table: str, keys: list[str], key_value: Column) -> DataFrame:
    """Keys held by two or more rows, with the number of distinct whole rows among them.

    ``key_value`` shows the key columns as text; rows are grouped by the keys themselves.
    Two 64-bit hashes stand for a row among the few that share its key, so only
    keys and hashes are shuffled.
    """
    whole = F.struct(row_hash(df.columns, 1), row_hash(df.columns, 2))
    return (
        df.where(key_value.isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(whole).alias("distinct_rows"))
        .where(F.col("copies") >= 2)
        .select(F.lit(table).alias("table_name"), key_value.alias("key_value"), "copies", "distinct_rows")
    )


def raw_duplicate_keys(raw: dict[str, DataFrame]) -> DataFrame:
    snap_key = F.concat(
        F.col("route_id").cast("string"), F.lit("|"), F.date_format("extracted_at", "yyyy-MM-dd HH:mm:ss")
    )
    return _union(
        [
            duplicate_keys(raw["riders"], "riders", ["user_id"], F.col("user_id").cast("string")),
            duplicate_keys(raw["route_snapshots"], "route_snapshots", ["route_id", "extracted_at"], snap_key),
            duplicate_keys(raw["vehicles"], "vehicles", ["vehicle_id"], F.col("vehicle_id").cast("string")),
            duplicate_keys(raw["rides"], "rides", ["ride_id"], F.col("ride_id")),
            duplicate_keys(raw["payments"], "payments", ["payment_id"], F.col("payment_id")),
        ]
    )


REQUIRED_RAW = [
    ("riders", ["user_id"]),
    ("route_snapshots", ["route_id"]),
    ("vehicles", ["vehicle_id"]),
    ("rides", ["ride_id", "user_id", "route_id", "start_time"]),
    ("payments", ["payment_id", "user_id", "created_at"]),
]


def missing_required(raw: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of each required column; one scan per table, zero counts included."""
    frames = []
    for table, cols in REQUIRED_RAW:
        counts = raw[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])
            ).alias("s")
        )
        frames.append(
            stacked.select(F.lit(table).alias("table_name"), "s.column_name", F.col("s.null_rows").cast("long").alias("null_rows"))
        )
    return _union(frames)


def missing_parents(child: DataFrame, col: str, parent: DataFrame, parent_col: str, reference: str) -> DataFrame:
    """Non-NULL child values without a parent row, with the number of child rows carrying each."""
    values = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(parent_col).alias("_v")).distinct()
    return values.join(parents, "_v", "left_anti").select(
        F.lit(reference).alias("reference"), F.col("_v").cast("string").alias("value"), "rows"
    )


def orphan_references(clean: dict[str, DataFrame], positions: DataFrame) -> DataFrame:
    riders, snaps, vehicles = clean["riders"], clean["route_snapshots"], clean["vehicles"]
    rides, payments = clean["rides"], clean["payments"]
    return _union(
        [
            missing_parents(rides, "user_id", riders, "user_id", "rides.user_id"),
            missing_parents(payments, "user_id", riders, "user_id", "payments.user_id"),
            missing_parents(rides, "route_id", snaps, "route_id", "rides.route_id"),
            missing_parents(vehicles, "route_id", snaps, "route_id", "vehicles.route_id"),
            missing_parents(rides, "vehicle_id", vehicles, "vehicle_id", "rides.vehicle_id"),
            missing_parents(positions, "vehicle_id", vehicles, "vehicle_id", "position_messages.vehicle_id"),
            missing_parents(payments, "ride_id", rides, "ride_id", "payments.ride_id"),
        ]
    )


def _outside(df: DataFrame, col: str, attribute: str, allowed: Column) -> DataFrame:
    return (
        df.where(F.col(col).isNotNull() & ~allowed)
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(attribute).alias("attribute"), "value", "rows")
    )


def domain_violations(clean: dict[str, DataFrame]) -> DataFrame:
    snaps, rides, payments = clean["route_snapshots"], clean["rides"], clean["payments"]

    def uuid_ok(c: str) -> Column:
        return F.col(c).rlike(UUID_PATTERN)

    return _union(
        [
            _outside(snaps, "vehicle_type", "route_snapshots.vehicle_type", F.col("vehicle_type").isin(*VEHICLE_TYPES)),
            _outside(payments, "payment_method", "payments.payment_method", F.col("payment_method").isin(*PAYMENT_METHODS)),
            _outside(payments, "status", "payments.status", F.col("status").isin(*PAYMENT_STATUSES)),
            _outside(rides, "ride_id", "rides.ride_id", uuid_ok("ride_id")),
            _outside(payments, "payment_id", "payments.payment_id", uuid_ok("payment_id")),
            _outside(payments, "ride_id", "payments.ride_id", uuid_ok("ride_id")),
        ]
    )


def ride_payment_mismatches(ride_ids: DataFrame, payment_fact: DataFrame) -> DataFrame:
    """Unpaid rides, rides paid several times and payments for unknown rides."""
    per_ride = (
        payment_fact.where(F.col("ride_id_nk").isNotNull())
        .groupBy(F.col("ride_id_nk").alias("ride_id"))
        .agg(F.count(F.lit(1)).alias("payments"))
    )
    rides = ride_ids.select("ride_id", F.lit(True).alias("_ride"))
    both = rides.join(per_ride, "ride_id", "full_outer")
    n = F.coalesce(F.col("payments"), F.lit(0)).cast("long")
    issue = (
        F.when(F.col("_ride").isNull(), F.lit("unknown_ride"))
        .when(n == 0, F.lit("unpaid"))
        .when(n >= 2, F.lit("multiple_payments"))
    )
    return both.select("ride_id", issue.alias("issue"), n.alias("payments")).where(F.col("issue").isNotNull())


def route_history_violations(dim: DataFrame, key: str = "route_id_nk") -> DataFrame:
    """Type 2 shape errors per key: current-version count, empty intervals, gaps, overlaps, flags."""
    end = ts_literal(END_OF_TIME)
    currents = dim.groupBy(key).agg(F.count_if("is_current").alias("_n"))
    count_issue = currents.where(F.col("_n") != 1).select(
        key,
        F.when(F.col("_n") == 0, F.lit("no_current")).otherwise(F.lit("several_current")).alias("violation"),
        F.lit(None).cast("timestamp").alias("valid_from"),
    )
    w = Window.partitionBy(key).orderBy("valid_from", "valid_to")
    nxt = dim.select(key, "valid_from", "valid_to", "is_current", F.lead("valid_from").over(w).alias("_next"))
    per_version = nxt.select(
        key,
        "valid_from",
        F.array(
            F.when(F.col("valid_from") >= F.col("valid_to"), F.lit("empty_interval")),
            F.when(F.col("_next") > F.col("valid_to"), F.lit("gap")),
            F.when(F.col("_next") < F.col("valid_to"), F.lit("overlap")),
            F.when((F.col("valid_to") == end) & ~F.col("is_current"), F.lit("open_not_current")),
            F.when((F.col("valid_to") != end) & F.col("is_current"), F.lit("closed_current")),
        ).alias("_issues"),
    )
    version_issue = per_version.select(key, F.explode("_issues").alias("violation"), "valid_from").where(
        F.col("violation").isNotNull()
    )
    return count_issue.unionByName(version_issue.select(key, "violation", "valid_from"))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, one aggregate per table unioned into one result."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
         for name, df in tables.items()]
    )


def violations_unique(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Rows whose key value occurs more than once."""
    dup = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return dup.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(name).alias("check_name"), "violations"
    )


def violations_not_null(df: DataFrame, cols: Sequence[str], table: str) -> list[DataFrame]:
    """NULLs of each column, counted in one scan of the table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    named = [F.struct(F.lit(f"{table}.{c} not null").alias("check_name"), F.col(c).cast("long").alias("violations")) for c in cols]
    return [counts.select(F.inline(F.array(*named)))]


def violations_of_key(
    parents: dict[str, DataFrame], table: str, column: str, references: Sequence[tuple[str, str]]
) -> DataFrame:
    """Repeats of a surrogate key, and per reference (child table, column) the child rows whose value it lacks.

    Keys are whole numbers. Parent and children meet in one aggregation by value,
    which combines repeated values before they are shuffled; a NULL child passes.
    """
    names = ["held", *[f"n{i}" for i in range(len(references))]]
    one = lambda value, name: F.struct(value.cast("long").alias("value"), *[F.lit(int(n == name)).cast("long").alias(n) for n in names])
    rows = [parents[table].select(F.inline(F.array(one(F.col(column), "held"))))]
    for child in dict.fromkeys(child for child, _ in references):
        columns = [(name, col) for name, (of, col) in zip(names[1:], references) if of == child]
        held = parents[child].select(F.inline(F.array(*[one(F.col(col), name) for name, col in columns])))
        rows.append(held.where("value is not null"))
    values = _union(rows).groupBy("value").agg(*[F.sum(n).alias(n) for n in names])
    found = values.agg(
        F.sum(F.when(F.col("held") > 1, F.col("held"))).alias("held"),
        *[F.sum(F.when(F.col("held") == 0, F.col(n))).alias(n) for n in names[1:]],
    )
    checks = [f"{table}.{column} unique", *[f"{child}.{col} references {table}.{column}" for child, col in references]]
    return found.select(F.inline(F.array(*[
        F.struct(F.lit(check).alias("check_name"), F.coalesce(n, F.lit(0)).cast("long").alias("violations"))
        for check, n in zip(checks, names)
    ])))


def integrity_report(wh: dict[str, DataFrame]) -> DataFrame:
    """Violations per check over a loaded warehouse; 0 everywhere for a correct load."""
    from transit_dwh.schemas import WAREHOUSE_SCHEMAS, required_columns

    frames = [
        violations_unique(wh["dim_datetime"], ["ts"], "dim_datetime.ts unique"),
        violations_unique(wh["dim_user"], ["user_id_nk"], "dim_user.user_id_nk unique"),
        violations_unique(wh["dim_vehicle"], ["vehicle_id_nk"], "dim_vehicle.vehicle_id_nk unique"),
        violations_unique(wh["fact_ride"], ["ride_id_nk"], "fact_ride.ride_id_nk unique"),
        violations_unique(wh["fact_payment"], ["payment_id_nk"], "fact_payment.payment_id_nk unique"),
        violations_of_key(wh, "dim_datetime", "time_sk", [
            ("fact_ride", "start_time_sk"), ("fact_ride", "end_time_sk"), ("fact_payment", "time_sk"),
        ]),
        violations_of_key(wh, "dim_user", "user_sk", [("fact_ride", "user_sk"), ("fact_payment", "user_sk")]),
        violations_of_key(wh, "dim_route", "route_sk", [("fact_ride", "route_sk")]),
        violations_of_key(wh, "dim_vehicle", "vehicle_sk", [("fact_ride", "vehicle_sk")]),
    ]
    for table in ["dim_datetime", "dim_user", "dim_route", "dim_vehicle", "fact_ride", "fact_payment"]:
        frames.extend(violations_not_null(wh[table], required_columns(WAREHOUSE_SCHEMAS[table]), table))
    return _union(frames)


def table_changes(name: str, before: DataFrame, after: DataFrame, key: Sequence[str], ignore: Sequence[str] = ("load_dt",)) -> DataFrame:
    """How many rows of a table were added, removed and changed between two loads, matched by ``key``.

    NULL equals NULL. Two 64-bit hashes stand for the columns outside the key, so
    only keys and hashes are shuffled.
    """
    rest = [c for c in before.columns if c not in key and c not in ignore]
    row = F.struct(row_hash(rest, 1), row_hash(rest, 2))
    old, new = before.select(*key, row.alias("_old")), after.select(*key, row.alias("_new"))
    both = old.join(new, list(key), "full_outer")
    was, stays = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    return both.agg(
        F.count_if(was).alias("rows_before"),
        F.count_if(stays).alias("rows_after"),
        F.count_if(~was).alias("rows_added"),
        F.count_if(~stays).alias("rows_removed"),
        F.count_if(was & stays & (F.col("_old") != F.col("_new"))).alias("rows_changed"),
    ).select(F.lit(name).alias("table_name"), "*")


# Parts of a table whose checksums are compared before any of its rows.
DIFF_PARTS = 1024


def diff_tables(first: dict[str, DataFrame], second: dict[str, DataFrame], ignore: Sequence[str] = ("load_dt",)) -> DataFrame:
    """Rows present in one run's table and not the other's (by multiplicity), as JSON.

    Rows are dealt by their hash into parts with a checksum each. Only the rows of
    parts that differ are compared, so equal tables shuffle no rows.
    """
    frames = []
    for name in first:
        cols = [c for c in first[name].columns if c not in ignore]
        a, b = (side[name].select(*cols, F.pmod(row_hash(cols), F.lit(DIFF_PARTS)).alias("_part")) for side in (first, second))
        marks = [side.groupBy("_part").agg(rows_mark(cols).alias("_mark")) for side in (a, b)]
        parts = _union(marks).groupBy("_part", "_mark").count().where("count = 1").select("_part").distinct().collect()
        unequal = F.col("_part").isin([r[0] for r in parts])
        for side, x, y in (("first", a, b), ("second", b, a)):
            frames.append(
                x.where(unequal).drop("_part").exceptAll(y.where(unequal).drop("_part")).select(
                    F.lit(name).alias("table_name"), F.lit(side).alias("side"),
                    F.to_json(F.struct(*cols)).alias("row_json"),
                )
            )
    return _union(frames)
